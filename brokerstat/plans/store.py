"""The clean sample store: one value per ``(path, minute slot)``, partitioned by day.

Raw deliveries are validated first.  Bad rows (malformed paths, NaN or
infinite values) go to a quarantine table with a reason; good rows are reduced
to the latest delivery per ``(path, slot)`` (ties: a non-null value, then the
larger) and written partitioned by UTC day, and inside each day by hour of the
slot, so an upsert rewrites only the hours it reaches rather than whole days.
Readers see the columns ``path, epoch, value, received_at, day``.  Null values
stay as gaps.

* :func:`ingest_samples` builds or rebuilds the store from raw rows.
* :func:`merge_samples` folds a late batch into an existing store, rewriting
  only the day/hour partitions the batch reaches (dynamic partition overwrite).
  Both are idempotent: the winner of a slot is a maximum, so re-running on the
  same input reproduces the same table.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brokerstat import schemas
from brokerstat.functions.timefmt import slot_of, utc_day, utc_hour
from brokerstat.operators.samples import latest_per_slot
from brokerstat.session import small_tasks, work_dir
from brokerstat.sources.tables import samples as read_samples

# Possessive quantifiers: a path is read once, however long it is.
GOOD_PATH = r"\A[A-Za-z0-9_-]++(?:\.[A-Za-z0-9_-]++)*+\z"

STORE_SCHEMA = T.StructType(list(schemas.METRIC_SAMPLES.fields) + [T.StructField("day", T.DateType())])
STORE_LAYOUT = T.StructType(list(STORE_SCHEMA.fields) + [T.StructField("hour", T.IntegerType())])
PARTITIONS = ["day", "hour"]
APPLIED = "-applied"  # ends the name of the mark beside rows that are in the store
QUARANTINE_SCHEMA = T.StructType(list(schemas.METRIC_SAMPLES.fields) + [
    T.StructField("reason", T.StringType()), T.StructField("batch", T.StringType())])


def good_path(path: Column) -> Column:
    """Nodes of letters, digits, ``_`` and ``-``, separated by single dots."""
    return path.rlike(GOOD_PATH)


def in_partitions(pairs: list) -> Column:
    """A condition on ``(day, hour)`` pairs made of literals, so that only their files are listed and read."""
    hours: dict = {}
    for day, hour in pairs:
        hours.setdefault(day, []).append(hour)
    return reduce(lambda a, b: a | b,
                  [(F.col("day") == F.lit(day)) & F.col("hour").isin(sorted(h)) for day, h in sorted(hours.items())],
                  F.lit(False))


def _folder(spark: SparkSession, path: str):
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()), target


def complete_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in ``path`` whose write has finished, in order."""
    files, target = _folder(spark, path)
    names = [s.getPath().getName() for s in files.listStatus(target)] if files.exists(target) else []
    return sorted(n for n in names if files.exists(_folder(spark, f"{path}/{n}/_SUCCESS")[1]))


def replace_partitions(spark: SparkSession, rows: Callable[[], DataFrame], store_path: str, staging: str) -> None:
    """Write ``rows()`` to a folder of its own in ``staging``, then over the store's partitions.

    Replacing a partition deletes its old files first, so a run that stops in between leaves a
    damaged store and its complete rows in ``staging``.  The next call puts those in place before
    it computes its own rows, whatever batch it brings.  A store's merges run one at a time and
    share one ``staging`` folder.  A run removes only what it has staged itself.
    """
    small_tasks(spark)  # each task sorts the staged rows that it reads
    staged = complete_folders(spark, staging)
    for name in staged:
        if not name.endswith(APPLIED) and name + APPLIED not in staged:
            _apply(spark, f"{staging}/{name}", store_path)
    stage = f"{staging}/{time.time_ns():020d}-{uuid.uuid4().hex}"
    rows().write.parquet(stage)
    _apply(spark, stage, store_path)
    for own in (stage, stage + APPLIED):  # the mark goes last: without it the rows would be put in place again
        files, target = _folder(spark, own)
        files.delete(target, True)


def _apply(spark: SparkSession, stage: str, store_path: str) -> None:
    _write_store(spark.read.schema(STORE_LAYOUT).parquet(stage), store_path)
    spark.range(1).write.mode("append").parquet(stage + APPLIED)


def quarantine_reason(path: Column | str = "path", value: Column | str = "value") -> Column:
    """``bad_path`` or ``non_finite_value`` for a bad raw row, null for a good one."""
    p = F.col(path) if isinstance(path, str) else path
    v = F.col(value) if isinstance(value, str) else value
    bad_value = F.coalesce(F.isnan(v) | v.isin(float("inf"), float("-inf")), F.lit(False))
    return (F.when(~F.coalesce(good_path(p), F.lit(False)), F.lit("bad_path"))
            .when(bad_value, F.lit("non_finite_value")))


def quarantined_rows(raw: DataFrame, good: Observation | None = None) -> DataFrame:
    """Every bad raw row (repeats kept) with its reason.

    While the result is written, ``good`` gathers the ``hours`` of all other rows: their ``(day, hour)`` pairs.
    """
    rows = raw.withColumn("reason", quarantine_reason())
    if good is not None:
        slot = slot_of("epoch")
        pair = F.when(F.col("reason").isNull(), F.struct(utc_day(slot), hour_of(slot)))
        rows = rows.observe(good, F.collect_set(pair).alias("hours"))
    return rows.filter(F.col("reason").isNotNull())


def store_rows(raw: DataFrame, validate: bool = True) -> DataFrame:
    """Raw rows reduced to the store's columns: one latest row per ``(path, slot)``.

    With ``validate`` (the clean store) bad rows are left out; without it every
    row takes part and NaN counts as a gap, which is what the reports use.
    """
    return partitioned_rows(raw, validate).drop("hour")


def partitioned_rows(raw: DataFrame, validate: bool = True, gather: str = "latest") -> DataFrame:
    """:func:`store_rows` plus the ``hour`` partition column, clustered for writing.

    With ``validate`` (the clean store) bad rows are left out; without it every
    row takes part and NaN counts as a gap, which is what the reports use.

    ``gather`` names the rows that are brought together by output partition: the
    ``latest`` ones, ``all`` rows, or ``none``.  ``all`` is for rows that were
    reduced before and hold few deliveries of a slot: the latest are then found in
    their partition, without a shuffle of their own.  With ``all`` and ``none``
    each task's rows come out in order of day, hour, path and slot.
    """
    if validate:
        rows = raw.filter(quarantine_reason().isNull())
    else:
        rows = raw.withColumn("value", F.when(~F.isnan("value"), F.col("value")))
    rows = rows.withColumn("epoch", slot_of("epoch"))
    place = {"day": utc_day("epoch"), "hour": hour_of(),
             "_bucket": F.pmod(F.xxhash64("path"), F.lit(_buckets(raw)))}
    # Rows are gathered by output partition (day, hour) and a path bucket, so
    # each task writes one file per bucket it holds instead of one file per
    # partition it happens to touch.
    if gather == "latest":
        latest = latest_per_slot(rows, keep_received=True).withColumns(place).repartition(*place)
    else:
        order, rows = (*PARTITIONS, "path", "epoch"), rows.withColumns(place)
        latest = latest_per_slot(rows.repartition(*place), order, carry=["_bucket"], keep_received=True) \
            if gather == "all" else latest_per_slot(rows, order, keep_received=True)
    return latest.select("path", "epoch", "value", "received_at", "day", "hour")


def hour_of(epoch="epoch"):
    return utc_hour(epoch)


def _buckets(df: DataFrame) -> int:
    """Path buckets per hour: about one hour's share of the shuffle partitions.

    Keys are (day, hour, bucket), so a day spreads over roughly as many keys as
    there are shuffle partitions; file count stays near days x partitions.
    """
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(1, -(-partitions // 24))


def _write_store(rows: DataFrame, store_path: str) -> None:
    # Sorting inside each task writes one file per partition at a time, and
    # sorted files give later readers tight path/epoch statistics to skip on.
    if "hour" not in rows.columns:
        rows = rows.withColumn("hour", hour_of())
    (rows.sortWithinPartitions("day", "hour", "path", "epoch").write
     .mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*PARTITIONS).parquet(store_path))


def _write_quarantine(bad: DataFrame, quarantine_path: str, batch: str) -> None:
    (bad.withColumn("batch", F.lit(batch)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(quarantine_path))


def read_store(spark: SparkSession, store_path: str) -> DataFrame:
    return read_store_partitions(spark, store_path).drop("hour")


def read_store_partitions(spark: SparkSession, store_path: str) -> DataFrame:
    """The store with its ``hour`` partition column, for pruning by day and hour."""
    return spark.read.schema(STORE_LAYOUT).parquet(store_path)


def read_quarantine(spark: SparkSession, quarantine_path: str) -> DataFrame:
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(quarantine_path)


def ingest_samples(raw: DataFrame, store_path: str, quarantine_path: str,
                   batch: str = "initial") -> None:
    """Write the clean store (by day) and the quarantine (by batch label)."""
    _write_quarantine(quarantined_rows(raw), quarantine_path, batch)
    _write_store(partitioned_rows(raw), store_path)


def merge_samples(spark: SparkSession, batch_rows: DataFrame, store_path: str,
                  quarantine_path: str, batch: str, staging_path: str) -> None:
    """Merge a batch of raw rows into the store, touching only its days and hours.

    The batch is read twice: once for its bad rows and the day/hour pairs of the
    good ones, once to merge.  The affected partitions are read (the pairs become
    literal partition filters), combined with the batch, reduced again and staged
    to ``staging_path``; the staged rows then replace exactly those partitions.  A
    merge that stopped halfway is finished by the next one with the same
    ``staging_path``, which may bring the same batch or another.
    """
    seen = Observation()
    _write_quarantine(quarantined_rows(batch_rows, seen), quarantine_path, batch)
    pairs = [tuple(pair) for pair in seen.get["hours"]]
    good = batch_rows.filter(quarantine_reason().isNull())
    columns = schemas.METRIC_SAMPLES.fieldNames()

    def combined() -> DataFrame:
        existing = read_store_partitions(spark, store_path).filter(in_partitions(pairs))
        return partitioned_rows(existing.select(*columns).unionByName(good.select(*columns)))

    replace_partitions(spark, combined, store_path, staging_path)


def resend_conflicts(raw: DataFrame) -> DataFrame:
    """``(path, slot)`` pairs delivered with at least two distinct values.

    Null counts as a value and NaN equals NaN.  Level one groups by the value
    itself (one row per distinct value), with partial aggregation before its
    shuffle so repeated rows collapse where they are read; level two groups
    the distinct values by slot.
    """
    rows = raw.withColumn("epoch", slot_of("epoch")).withColumn("_r", F.unix_micros("received_at"))
    per_value = rows.groupBy("path", "epoch", "value").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_r").alias("_first"), F.max("_r").alias("_last"))
    nn = F.col("value").isNotNull()
    out = per_value.groupBy("path", "epoch").agg(
        F.sum("_n").alias("n_rows"), F.count(F.lit(1)).alias("n_values"),
        F.max_by("value", F.struct(-F.col("_first"), nn, F.col("value"))).alias("first_value"),
        F.max_by("value", F.struct(F.col("_last"), nn, F.col("value"))).alias("last_value"),
        ((F.max("_last") - F.min("_first")) / F.lit(1e6)).alias("spread_s"))
    return out.filter(F.col("n_values") >= 2)


def samples_ingest_job(spark: SparkSession, folder: str) -> DataFrame:
    base = work_dir(spark, "samples_ingest")
    ingest_samples(read_samples(spark, folder), f"{base}/store", f"{base}/quarantine")
    return read_store(spark, f"{base}/store")


def samples_quarantine_job(spark: SparkSession, folder: str) -> DataFrame:
    return quarantined_rows(read_samples(spark, folder))


def sample_resend_conflicts_job(spark: SparkSession, folder: str) -> DataFrame:
    return resend_conflicts(read_samples(spark, folder))


_GOOD = r"regexp_full_match(path, '[A-Za-z0-9_-]+(\.[A-Za-z0-9_-]+)*')"
_BAD_VALUE = "coalesce(isnan(value) OR isinf(value), false)"

SAMPLES_QUARANTINE_SQL = f"""
SELECT path, epoch, value, received_at,
       CASE WHEN NOT {_GOOD} THEN 'bad_path' ELSE 'non_finite_value' END AS reason
FROM metric_samples WHERE NOT {_GOOD} OR {_BAD_VALUE}
"""

SAMPLES_INGEST_SQL = f"""
WITH good AS (
  SELECT path, epoch - epoch % 60 AS slot, value, received_at FROM metric_samples
  WHERE {_GOOD} AND NOT {_BAD_VALUE})
SELECT path, slot AS epoch, value, received_at, CAST(make_timestamp(slot * 1000000) AS DATE) AS day
FROM (SELECT *, row_number() OVER (PARTITION BY path, slot
                                   ORDER BY received_at DESC, value IS NULL, value DESC) AS rn
      FROM good) WHERE rn = 1
"""

SAMPLE_RESEND_CONFLICTS_SQL = """
WITH r AS (SELECT path, epoch - epoch % 60 AS slot, value, received_at FROM metric_samples),
g AS (
  SELECT path, slot, count(*) AS n_rows,
         count(DISTINCT coalesce(CAST(value AS VARCHAR), '<null>')) AS n_values,
         arg_max_null(value, (epoch_us(received_at), value IS NOT NULL, coalesce(value, 0)))
           AS last_value,
         arg_max_null(value, (-epoch_us(received_at), value IS NOT NULL, coalesce(value, 0)))
           AS first_value,
         (epoch_us(max(received_at)) - epoch_us(min(received_at))) / 1e6 AS spread_s
  FROM r GROUP BY path, slot)
SELECT path, slot AS epoch, n_rows, n_values, first_value, last_value, spread_s
FROM g WHERE n_values >= 2
"""
