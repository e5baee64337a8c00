"""Requests to a Graphite-style render endpoint and the fetcher that runs them.

Topics are packed into batches of ten, each batch becomes one render URL with
the batch spliced into the braces of the target expression, and the fetcher
runs the GETs on the executors (``mapInPandas``), retrying each batch.
"""

from __future__ import annotations

import http.client
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brokerstat.operators.ranking import with_global_position

RENDER_TARGET = ("aliasByNode(sumSeriesWithWildcards("
                 "servers.*.KafkaBrokerTopicMetrics.{topics}.MessagesInPerSec.OneMinuteRate, 1), 2)")


def topic_batches(topics: DataFrame, size: int = 10) -> DataFrame:
    """``batch_id, topics, n_topics``: sorted topics cut into groups of ``size``.

    Topic ``i`` (0-based, ascending by code point) goes to batch ``i // size``;
    the numbering is computed without a single-partition window.
    """
    numbered = with_global_position(topics.select("topic"), [F.col("topic").asc()], "_i")
    batched = numbered.withColumn("batch_id", F.floor((F.col("_i") - 1) / size).cast("long"))
    return batched.groupBy("batch_id").agg(
        F.array_join(F.array_sort(F.collect_list("topic")), ",").alias("topics"),
        F.count(F.lit(1)).cast("int").alias("n_topics"))


def render_url(endpoint: str, start: Column, target: Column, until: Column | None = None) -> Column:
    """The URL that asks for the column ``topics``, a comma-joined batch.

    Only the text ``{topics}`` of the target is replaced (braces kept around the
    batch); parameters are percent-encoded.  Without ``until`` the range ends now.
    """
    spliced = F.replace(target, F.lit("{topics}"), F.concat(F.lit("{"), F.col("topics"), F.lit("}")))
    end = [] if until is None else [F.lit("&until="), F.url_encode(until)]
    return F.concat(F.lit(f"http://{endpoint}/render?from="), F.url_encode(start), *end,
                    F.lit("&target="), F.url_encode(spliced), F.lit("&format=json&tz=UTC"))


def render_requests(batches: DataFrame, endpoint: str, start: str = "-5minutes",
                    target: str = RENDER_TARGET, until: str | None = None) -> DataFrame:
    """``batch_id, url``: one render request per batch."""
    end = None if until is None else F.lit(until)
    return batches.select("batch_id", render_url(endpoint, F.lit(start), F.lit(target), end).alias("url"))


# No connection, no answer in time, or one that was cut off.
NO_REPLY = (OSError, http.client.HTTPException)


def http_get(request: dict, attempt: int, timeout: float = 30.0) -> tuple[int | None, str | None]:
    """The default transport: one GET of ``request['url']``, returning ``(status, body)``.

    Raises one of NO_REPLY when there is no whole reply."""
    try:
        with urllib.request.urlopen(request["url"], timeout=timeout) as reply:
            return reply.status, reply.read().decode("utf-8", errors="replace")
    except urllib.error.HTTPError as err:
        return err.code, err.read().decode("utf-8", errors="replace")


FETCH_SCHEMA = ("batch_id long, attempt int, requested_at timestamp, status int, "
                "url string, body string")

Transport = Callable[[dict, int], tuple]


def replies_to(request: dict, get: Transport, attempts: int, backoff: float) -> Iterator[tuple]:
    """One row of FETCH_SCHEMA per attempt, up to the first complete 2xx reply."""
    for attempt in range(1, attempts + 1):
        started = pd.Timestamp.now(tz="UTC")
        try:
            status, body = get(request, attempt)
        except NO_REPLY:
            status, body = None, None
        status = None if status is None or pd.isna(status) else int(status)
        yield request["batch_id"], attempt, started, status, request["url"], body
        if status is not None and 200 <= status <= 299:
            return
        if attempt < attempts and backoff:
            time.sleep(backoff * attempt)


def render_fetch(requests: DataFrame, transport: Transport | None = None, attempts: int = 3,
                 backoff: float = 0.5, partitions: int | None = None) -> DataFrame:
    """Run every request on the executors with up to ``attempts`` tries.

    One output row per attempt, like the saved replies: a batch stops after its
    first complete 2xx reply; a connection failure or a reply that was cut off
    gives a null status.  ``transport`` is any picklable ``(request row as dict, attempt) -> (status, body)``
    callable (HTTP by default); extra request columns reach it unchanged, so a
    recorded or fake endpoint can stand in.  Resolving the attempts into one
    outcome is :func:`brokerstat.operators.responses.batch_outcomes`.
    """
    get = transport or http_get
    if partitions:
        requests = requests.repartition(partitions)

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in batches:
            rows = [row for request in frame.to_dict("records") for row in replies_to(request, get, attempts, backoff)]
            out = pd.DataFrame(rows, columns=["batch_id", "attempt", "requested_at", "status",
                                              "url", "body"])
            out["status"] = out["status"].astype("Int32")
            out["attempt"] = out["attempt"].astype("int32")
            yield out

    return requests.mapInPandas(fetch, FETCH_SCHEMA)
