"""Keep a table of samples current from the raw feed read as a stream.

Each micro-batch is reduced to the latest delivery per ``(path, slot)`` and appended as it is, so
late rows cost no more than others, and its hours are noted while it is written.  Readers take the latest delivery over the appended batches and
the compacted store.  Every ``compact_every`` batches the appended rows are merged into the store, which
is partitioned by day and hour, rewriting each hour they reach once.  Derived tables (topic windows,
hourly reports) are recomputed after each batch for exactly the hours it touched and swapped in with a
dynamic partition overwrite.

Restarts are safe: the checkpoint records which files were consumed; a batch that was written but not
yet committed is replayed, and replaying it changes nothing, because the latest delivery is a maximum,
quarantine rows are written to a partition named after the batch id, and derived hours are recomputed
whole.  A batch leaves the appended ones only after its merge is complete.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from brokerstat import schemas
from brokerstat.plans.store import (APPLIED, PARTITIONS, STORE_LAYOUT, _folder, _write_quarantine, _write_store,
                                    complete_folders, in_partitions, partitioned_rows, quarantined_rows,
                                    read_store_partitions, replace_partitions)

Refresher = Callable[[DataFrame], None]


def raw_sample_stream(spark: SparkSession, source_dir: str, glob: str = "*.parquet",
                      max_files_per_trigger: int | None = None, max_bytes_per_trigger: int = 2 ** 30) -> DataFrame:
    """Raw samples arriving as Parquet files in ``source_dir`` (declared schema).

    A batch takes the waiting files up to ``max_bytes_per_trigger``, so a backlog of many small files
    costs few batches; ``max_files_per_trigger`` limits their number instead.
    """
    limit = ("maxBytesPerTrigger", max_bytes_per_trigger) if max_files_per_trigger is None else (
        "maxFilesPerTrigger", max_files_per_trigger)
    return (spark.readStream.schema(schemas.METRIC_SAMPLES)
            .option("pathGlobFilter", glob)
            .option(*limit)
            .parquet(source_dir))


class SampleTable:
    """The latest delivery of every ``(path, slot)`` under ``base``, written by one stream at a time.

    ``base/recent`` holds a folder for each batch since the last compaction, ``base/store`` all others.
    ``validate`` keeps the clean store (bad rows go to ``base/quarantine``); without it the table keeps
    every path with NaN as a gap, the input the report windows are defined on.
    """

    def __init__(self, spark: SparkSession, base: str, validate: bool = True):
        self.spark, self.base, self.validate = spark, base, validate
        self.store, self.recent = f"{base}/store", f"{base}/recent"
        self.own: dict[str, list] = {}  # batches appended by this object, which it may remove, and their hours

    def append(self, batch: DataFrame, batch_id: int) -> list:
        """Add one batch of raw rows; return the ``(day, hour)`` pairs it touches."""
        name = f"{batch_id:012d}-{uuid.uuid4().hex}"
        if self.validate:
            _write_quarantine(quarantined_rows(batch), f"{self.base}/quarantine", f"stream-{batch_id}")
        seen = Observation()
        rows = partitioned_rows(batch, self.validate, gather="none")
        rows.observe(seen, F.collect_set(F.struct(*PARTITIONS)).alias("hours")).write.parquet(f"{self.recent}/{name}")
        self.own[name] = [tuple(pair) for pair in seen.get["hours"]]
        return self.own[name]

    def rows(self, hours: list | None = None, latest: bool = True) -> DataFrame:
        """The table's present rows, of all hours or of the given ``(day, hour)`` pairs.

        Without ``latest`` a slot that several batches delivered has a row for each of them.
        """
        rows = self._appended(self._waiting())
        if self._has_store():
            rows = rows.unionByName(read_store_partitions(self.spark, self.store))
        if hours is not None:
            rows = rows.filter(in_partitions(hours))
        rows = rows.select(*schemas.METRIC_SAMPLES.fieldNames())
        return partitioned_rows(rows, validate=False, gather="all") if latest else rows

    def compact(self) -> None:
        """Merge the appended batches into the store."""
        names = self._waiting()
        hours = self._hours(names)
        if hours and self._has_store():
            replace_partitions(self.spark, lambda: self.rows(hours), self.store, f"{self.base}/stage")
        elif hours:
            _write_store(self.rows(hours), self.store)
        for name in names:
            path = f"{self.recent}/{name}"
            if name in self.own:
                for done in (f"{path}/_SUCCESS", path):  # without its mark a half-removed batch isn't read
                    files, target = _folder(self.spark, done)
                    files.delete(target, True)
                del self.own[name]
            else:
                self.spark.range(1).write.mode("append").parquet(path + APPLIED)

    def _waiting(self) -> list[str]:
        names = complete_folders(self.spark, self.recent)
        return [n for n in names if not n.endswith(APPLIED) and n + APPLIED not in names]

    def _appended(self, names: list[str]) -> DataFrame:
        if not names:
            return self.spark.createDataFrame([], STORE_LAYOUT)
        return self.spark.read.schema(STORE_LAYOUT).parquet(*[f"{self.recent}/{n}" for n in names])

    def _hours(self, names: list[str]) -> list:
        """The ``(day, hour)`` pairs of appended batches; only those of an earlier run are read for it."""
        hours = {pair for n in names for pair in self.own.get(n, [])}
        if earlier := [n for n in names if n not in self.own]:
            hours.update(tuple(r) for r in self._appended(earlier).select(*PARTITIONS).distinct().collect())
        return list(hours)

    def _has_store(self) -> bool:
        files, target = _folder(self.spark, self.store)
        return files.exists(target)


def start_store_stream(table: SampleTable, raw: DataFrame, refreshers: tuple[Refresher, ...] = (),
                       available_now: bool = True, checkpoint: str | None = None,
                       compact_every: int = 60) -> StreamingQuery:
    """Start the stream that feeds ``table``.

    ``refreshers`` get the rows of the hours each batch touches, and find a slot's latest delivery themselves.
    """

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        hours = table.append(batch, batch_id)
        if hours:
            for refresh in refreshers:
                refresh(table.rows(hours, latest=False))
        if (batch_id + 1) % compact_every == 0:
            table.compact()

    writer = raw.writeStream.foreachBatch(on_batch).option(
        "checkpointLocation", checkpoint or f"{table.base}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute")
    return writer.start()


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now stream to drain and surface its error, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def overwrite_partitions(result: DataFrame, path: str, stage: str) -> None:
    """Replace the day/hour partitions present in ``result`` (staged first to cut lineage)."""
    result.write.mode("overwrite").parquet(stage)
    staged = result.sparkSession.read.schema(result.schema).parquet(stage)
    # An hour's rows are gathered in a task or a few, which write one file each.
    (staged.hint("rebalance", *PARTITIONS).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*PARTITIONS).parquet(path))
