"""The clean store: a late batch merges in place, only into its days, idempotently."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from brokerstat import schemas
from brokerstat.functions.timefmt import utc_day
from brokerstat.plans.store import (ingest_samples, merge_samples, quarantined_rows,
                                    read_quarantine, read_store, store_rows)
from brokerstat.sources.tables import samples as read_samples
from tests.conftest import assert_same_rows


def _files(root):
    """Data files per day partition (hour sub-partitions included)."""
    out = {}
    for day in sorted(os.listdir(root)):
        if day.startswith("day="):
            out[day] = sorted(os.path.relpath(os.path.join(d, f), root)
                              for d, _, files in os.walk(os.path.join(root, day))
                              for f in files if f.endswith(".parquet"))
    return out


def test_late_batch_merges_into_its_days_only(spark, sf001):
    raw = read_samples(spark, sf001)
    cutoff = F.timestamp_seconds(F.lit(1778889600))  # 2026-05-16 00:00 UTC
    base = tempfile.mkdtemp(prefix="brokerstat-store-")
    store, quarantine = f"{base}/store", f"{base}/quarantine"
    ingest_samples(raw.filter(F.col("received_at") < cutoff), store, quarantine)
    before = _files(store)
    batch = raw.filter(F.col("received_at") >= cutoff)
    batch_days = {f"day={r[0]}" for r in batch.select(
        utc_day(F.col("epoch") - F.pmod("epoch", F.lit(60)))).distinct().collect()}
    merge_samples(spark, batch, store, quarantine, "late", f"{base}/stage-1")
    after = _files(store)
    untouched = set(before) - batch_days
    assert untouched, "the batch should leave some days alone"
    for day in untouched:
        assert after[day] == before[day]
    for day in batch_days & set(before):
        assert after[day] != before[day]
    expected = store_rows(raw).collect()
    assert_same_rows(read_store(spark, store).collect(), expected)
    # The same batch again: same store, quarantine not doubled.
    merge_samples(spark, batch, store, quarantine, "late", f"{base}/stage-2")
    assert_same_rows(read_store(spark, store).collect(), expected)
    assert read_quarantine(spark, quarantine).count() == quarantined_rows(raw).count()


def test_rerun_of_ingest_leaves_store_unchanged(spark):
    t = dt.datetime
    rows = [("a.b", 60, 1.0, t(2026, 5, 4, 0, 2)), ("a.b", 60, 2.0, t(2026, 5, 4, 0, 1)),
            ("a..b", 60, 1.0, t(2026, 5, 4)), ("a.b", 86460, float("nan"), t(2026, 5, 5)),
            ("a.b", 86460, None, t(2026, 5, 5))]
    raw = spark.createDataFrame(rows, "path string, epoch long, value double, received_at timestamp")
    base = tempfile.mkdtemp(prefix="brokerstat-store-")
    for _ in range(2):
        ingest_samples(raw, f"{base}/store", f"{base}/q")
    got = sorted((r["path"], r["epoch"], r["value"], str(r["day"])) for r in read_store(spark, f"{base}/store").collect())
    assert got == [("a.b", 60, 1.0, "1970-01-01"), ("a.b", 86460, None, "1970-01-02")]
    reasons = sorted(r["reason"] for r in read_quarantine(spark, f"{base}/q").collect())
    assert reasons == ["bad_path", "non_finite_value"]


def test_merge_reads_its_batch_twice(spark):
    """Once for bad rows and hours, once to merge; an hour that only bad rows reach stays as it is."""
    at, t = 1777856400, dt.datetime(2026, 5, 4, 1)
    base = tempfile.mkdtemp(prefix="brokerstat-store-")
    store, quarantine = f"{base}/store", f"{base}/quarantine"
    old = [("a.b", at, 1.0, t), ("a.b", at + 3600, 1.0, t)]
    ingest_samples(spark.createDataFrame(old, schemas.METRIC_SAMPLES), store, quarantine)
    before = _files(store)["day=2026-05-04"]
    batch = [("a.b", at + 5, None, t), ("a.b", at + 60, 2.0, t), ("a.b", at + 60, 2.0, t), ("c", -30, 3.0, t),
             ("a..b", at + 3600, 1.0, t), ("a..b", at + 3600, 1.0, t), ("a.b", at + 3600, float("nan"), t)]
    sc = spark.sparkContext
    for rows in (batch, []):
        read = sc.accumulator(0)
        counted = sc.parallelize(rows, 2).map(lambda row, read=read: read.add(1) or row)
        merge_samples(spark, spark.createDataFrame(counted, schemas.METRIC_SAMPLES), store, quarantine,
                      f"late-{len(rows)}", f"{base}/stage")
        assert read.value == 2 * len(rows)
        got = {(r["path"], r["epoch"], r["value"], str(r["day"])) for r in read_store(spark, store).collect()}
        assert got == {("a.b", at, 1.0, "2026-05-04"), ("a.b", at + 60, 2.0, "2026-05-04"),
                       ("a.b", at + 3600, 1.0, "2026-05-04"), ("c", -60, 3.0, "1969-12-31")}
        assert read_quarantine(spark, quarantine).count() == 3
    after = _files(store)["day=2026-05-04"]
    assert [f for f in after if "hour=2" in f] == [f for f in before if "hour=2" in f]
    assert [f for f in after if "hour=1" in f] != [f for f in before if "hour=1" in f]
