"""The render endpoint as a Spark data source.

    spark.dataSource.register(RenderSource)
    replies = spark.read.format("render").options(endpoint="graphite.example", topics="orders,payments").load()

Options: ``endpoint`` and ``topics`` (comma-joined), and if need be ``target`` (a render expression with
``{topics}``), ``from``, ``until``, ``attempts`` and ``backoff`` (seconds).  Each batch of ten topics is a
partition of its own, so requests run in parallel and a lost task asks again for its own batch only.  Rows are
those of :func:`brokerstat.sources.render.render_fetch`: one per attempt.
"""

from __future__ import annotations

from collections.abc import Iterator
from urllib.parse import quote_plus

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from brokerstat.sources.render import FETCH_SCHEMA, RENDER_TARGET, Transport, http_get, replies_to

BATCH = 10


def encoded(text: str) -> str:
    """Percent-encoding as Spark's ``url_encode`` does it."""
    return quote_plus(text, safe="*").replace("~", "%7E")


class RenderSource(DataSource):
    """Subclasses may answer requests themselves with another ``transport``."""

    transport: Transport = staticmethod(http_get)

    @classmethod
    def name(cls) -> str:
        return "render"

    def schema(self) -> str:
        return FETCH_SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return RenderReader(dict(self.options), self.transport)


class RenderReader(DataSourceReader):
    def __init__(self, options: dict, transport: Transport):
        missing = {"endpoint", "topics"} - options.keys()
        if missing:
            raise ValueError(f"the render source needs the options {sorted(missing)}")
        self.options, self.transport = options, transport

    def partitions(self) -> list[InputPartition]:
        options = self.options
        topics = sorted({t for t in options["topics"].split(",") if t})
        until = f"&until={encoded(options['until'])}" if "until" in options else ""
        requests = []
        for at in range(0, len(topics), BATCH):
            target = options.get("target", RENDER_TARGET).replace("{topics}", "{" + ",".join(topics[at:at + BATCH]) + "}")
            url = (f"http://{options['endpoint']}/render?from={encoded(options.get('from', '-5minutes'))}{until}"
                   f"&target={encoded(target)}&format=json&tz=UTC")
            requests.append(InputPartition({"batch_id": at // BATCH, "url": url}))
        return requests or [InputPartition(None)]

    def read(self, partition: InputPartition) -> Iterator[tuple]:
        if partition.value:
            for batch_id, attempt, at, *rest in replies_to(partition.value, self.transport, int(self.options.get("attempts", 3)),
                                                           float(self.options.get("backoff", 0.5))):
                yield batch_id, attempt, at.to_pydatetime(), *rest
