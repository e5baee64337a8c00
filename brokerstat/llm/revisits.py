"""Resolving not-modified revisits in a web archive.

A revisit capture says that a page had not changed and holds no body.  It is joined to the latest
earlier full response of the same canonical URL.  If the validators of both agree (entity tags,
else modification dates), the revisit takes over the response's body and headers, updated with the
headers that a not-modified reply may change.

``captures`` has capture_id, url, captured_at, is_revisit, headers (a map) and body.  Every revisit
gives one row; ``outcome`` is 'resolved', 'changed' (the validators disagree) or 'missing' (no
earlier response, or no URL or time).  Of responses at one time the largest id counts.  Ids may be
null or repeat: a revisit stored k times gives k rows, copies of a response count once.  Null headers
are empty, and a revisit without validators accepts the response.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brokerstat.llm.corpus import stored

SLOT_SECONDS = 3600  # captures of one URL are ordered within an hour; hours hand over their latest
SHARES = 5_000       # a response takes a task for each such share of all revisits that refer to it
LEAST_SHARE = 100    # revisits

# Headers of a not-modified reply that describe the connection or a body it doesn't have.
NOT_MERGED = ["connection", "content-encoding", "content-length", "content-range", "content-type",
              "keep-alive", "proxy-authenticate", "te", "trailer", "transfer-encoding", "upgrade"]


def canonical_url(url: Column) -> Column:
    """Scheme, default port, fragment, host case and the order of parameters don't tell pages apart."""
    bare = F.regexp_replace(F.regexp_replace(F.trim(url), "#.*$", ""), "^[A-Za-z][A-Za-z0-9+.-]*://", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(bare, "^[^/?]*", 0)), "(:80|:443|\\.)$", "")
    path = F.regexp_extract(bare, "^[^/?]*([^?]*)", 1)
    query = F.regexp_extract(bare, "\\?(.*)$", 1)
    return F.concat(host, F.when(path == "", "/").otherwise(path), F.when(query == "", "").otherwise(
        F.concat(F.lit("?"), F.array_join(F.array_sort(F.split(query, "&")), "&"))))


def lower_names(headers: Column) -> Column:
    """Header names in lower case; of names that differ only in case the last in order counts."""
    entries = F.array_sort(F.map_entries(F.coalesce(headers, F.create_map().cast("map<string,string>"))))
    names = F.array_distinct(F.transform(entries, lambda e: F.lower(e["key"])))
    return F.map_from_arrays(names, F.transform(names, lambda n: F.element_at(
        F.filter(entries, lambda e: F.lower(e["key"]) == n), -1)["value"]))


def placed(captures: DataFrame) -> DataFrame:
    """``captures`` with their canonical URL ``page`` and their time ``at`` in microseconds."""
    return captures.withColumns({"page": canonical_url(F.col("url")), "at": F.unix_micros("captured_at")})


def latest_responses(captures: DataFrame) -> DataFrame:
    """Every revisit with its own columns, its page, and time and id of the latest earlier response
    as ``response``, which is null without one."""
    own = F.struct("capture_id", "url", "captured_at", "headers")
    rows = placed(captures).select(
        "capture_id", "is_revisit", "page", "at", F.when(F.col("is_revisit"), own).alias("revisit"),
        F.floor(F.col("at") / (SLOT_SECONDS * 1_000_000)).alias("slot"))
    response = F.when(~F.coalesce("is_revisit", F.lit(False)), F.struct("at", "capture_id"))
    earlier = Window.partitionBy("page", "slot").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    before = Window.partitionBy("page").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    handed = rows.where("page is not null and at is not null").groupBy("page", "slot").agg(
        F.max(response).alias("latest")).select("page", "slot", F.max("latest").over(before).alias("handed"))
    return rows.withColumn("within", F.max(response).over(earlier)).where("is_revisit").join(
        handed, ["page", "slot"], "left").select(
        "revisit.*", "page", F.when(F.col("page").isNotNull() & F.col("at").isNotNull(),
                                    F.coalesce("within", "handed")).alias("response"))


def full_responses(captures: DataFrame, hot: DataFrame) -> DataFrame:
    """(page, response, part, full): headers and body of each response, one row per page, time and id,
    repeated for each of the ``parts`` that ``hot`` gives it.  If their contents differ, a hash chooses."""
    rows = placed(captures.where(~F.coalesce("is_revisit", F.lit(False)))).where("page is not null and at is not null").select(
        "page", F.struct("at", "capture_id").alias("response"), lower_names(F.col("headers")).alias("stored"), "body")
    parts = F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1)
    rows = rows.join(F.broadcast(hot), ["page", "response"], "left").withColumn("part", F.explode(parts))
    return rows.groupBy("page", "response", "part").agg(F.max_by(
        F.struct("stored", "body"), F.xxhash64(F.map_entries("stored"), "body")).alias("full"))


def shared_out(revisits: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``revisits`` with a ``part``, so that no page, response and part has many of them, and the responses
    with several ``parts``: fewer than SHARES, so they may be sent to all tasks.  Bodies then move once only."""
    drawn = stored(revisits.withColumn("draw", F.rand(7)), "revisits")  # stored, so that a repeated task draws alike
    share = max(LEAST_SHARE, -(-drawn.count() // SHARES))
    hot = drawn.where("response is not null").groupBy("page", "response").agg(
        F.ceil(F.count(F.lit(1)) / share).cast("int").alias("parts")).where("parts > 1")
    parts = F.when(F.col("response").isNull(), SHARES).otherwise(F.coalesce("parts", F.lit(1)))
    return drawn.join(F.broadcast(hot), ["page", "response"], "left").withColumn(
        "part", F.floor(F.col("draw") * parts).cast("int")).drop("draw", "parts"), hot


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """One row per revisit: outcome, the response it refers to, merged headers and the body."""
    revisits, hot = shared_out(latest_responses(captures).withColumn("sent", lower_names(F.col("headers"))).drop("headers"))
    tag = lambda headers: F.regexp_replace(headers["etag"], "^W/", "")
    agree = F.when(F.col("sent")["etag"].isNotNull(), F.coalesce(tag(F.col("sent")) == tag(F.col("stored")), F.lit(False))).when(
        F.col("sent")["last-modified"].isNotNull(),
        F.coalesce(F.col("sent")["last-modified"] == F.col("stored")["last-modified"], F.lit(False))).otherwise(True)
    # Structs are equal also where both ids are null.
    joined = revisits.join(full_responses(captures, hot), ["page", "response", "part"], "left").select(
        *[c for c in revisits.columns if c not in ("response", "part")], F.col("response.capture_id").alias("response_id"), "full.*").withColumn(
        "outcome", F.when(F.col("stored").isNull(), "missing").when(agree, "resolved").otherwise("changed"))
    resolved = F.col("outcome") == "resolved"
    update = F.map_filter("sent", lambda name, _: ~name.isin(NOT_MERGED))
    kept = F.map_filter("stored", lambda name, _: ~F.array_contains(F.map_keys(update), name))
    return joined.select(
        "capture_id", "url", "captured_at", "outcome", "response_id",
        F.when(resolved, F.map_concat(kept, update)).alias("headers"), F.when(resolved, F.col("body")).alias("body"))
