"""Streaming jobs survive a stop and restart and end equal to the batch jobs."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from brokerstat import schemas
from brokerstat.plans.store import quarantined_rows, read_quarantine, read_store, store_rows
from brokerstat.sources.tables import samples as read_samples
from brokerstat.streaming.reports import (hourly_reports, stream_hourly_reports,
                                          stream_samples_ingest, stream_topic_rates, topic_windows)
from brokerstat.streaming.store_stream import SampleTable
from tests.conftest import assert_same_rows


def _feed_files(spark, folder, n_files=6):
    """Split the raw samples by arrival time into ``n_files`` parquet files."""
    raw = read_samples(spark, folder)
    bucket = F.ntile(n_files).over(Window.orderBy("received_at"))
    staged = os.path.join(tempfile.mkdtemp(prefix="brokerstat-feed-"), "feed")
    raw.withColumn("_b", bucket).write.partitionBy("_b").parquet(staged)
    parts = sorted((int(d.split("=")[1]), os.path.join(staged, d)) for d in os.listdir(staged)
                   if d.startswith("_b="))
    return [spark.read.parquet(p).drop("_b") for _, p in parts]


def test_ingest_stream_restarts_cleanly(spark, sf001):
    frames = _feed_files(spark, sf001)
    source = tempfile.mkdtemp(prefix="brokerstat-source-")
    base = tempfile.mkdtemp(prefix="brokerstat-stream-")
    glob = "*.parquet"
    # Files arrive in two waves; the stream is stopped in between.
    for i, frame in enumerate(frames[:3]):
        frame.coalesce(1).write.parquet(os.path.join(source, f"wave1-{i}"))
    stream_samples_ingest(spark, os.path.join(source, "*"), base, glob)
    for i, frame in enumerate(frames[3:]):
        frame.coalesce(1).write.parquet(os.path.join(source, f"wave2-{i}"))
    stream_samples_ingest(spark, os.path.join(source, "*"), base, glob)
    # A third run with nothing new must change nothing.
    stream_samples_ingest(spark, os.path.join(source, "*"), base, glob)
    raw = read_samples(spark, sf001)
    assert_same_rows(read_store(spark, f"{base}/store").collect(), store_rows(raw).collect())
    assert_same_rows(read_quarantine(spark, f"{base}/quarantine").drop("batch").collect(),
                     quarantined_rows(raw).collect())


def test_batches_are_appended_and_compacted_once(spark, sf001):
    """Appending leaves the store's files alone; a batch may repeat, and a stopped run's batches still count."""
    frames = _feed_files(spark, sf001, 4)
    base = tempfile.mkdtemp(prefix="brokerstat-append-")
    store_files = lambda: sorted(os.path.join(d, f) for d, _, names in os.walk(f"{base}/store") for f in names)
    waiting = lambda: [n for n in os.listdir(f"{base}/recent") if not n.startswith(".")]
    table = SampleTable(spark, base)
    table.append(frames[0], 0)
    table.append(frames[1], 1)
    table.compact()
    before = store_files()
    assert before and not waiting()
    table.append(frames[2], 2)
    again = SampleTable(spark, base)  # a restarted run repeats its last batch
    again.append(frames[2], 2)
    again.append(frames[3], 3)
    assert store_files() == before
    expected = store_rows(read_samples(spark, sf001)).collect()
    assert_same_rows(again.rows().drop("hour").collect(), expected)
    for _ in range(2):
        again.compact()
        assert_same_rows(read_store(spark, f"{base}/store").collect(), expected)
        assert_same_rows(again.rows().drop("hour").collect(), expected)
    assert len(waiting()) == 2  # the other run's batch, marked as merged


def test_appended_batches_merge_with_one_shuffle(spark):
    """Batches are reduced when they are appended, so that merging them gathers rows by hour only."""
    at, t = 1777856400, [dt.datetime(2026, 5, 4, hour) for hour in range(4)]
    first = [("a.b", at, 1.0, t[1]), ("a.b", at + 9, 5.0, t[0]), ("a.b", at + 3600, None, t[1]), ("a..b", at + 7200, 1.0, t[1])]
    second = [("a.b", at, None, t[1]), ("a.b", at + 3600, 2.0, t[1]), ("c", at, 3.0, t[2]), ("c", at, 4.0, t[2]), ("c", -30, 0.0, t[3])]
    base = tempfile.mkdtemp(prefix="brokerstat-merge-")
    table = SampleTable(spark, base)
    day = dt.date(2026, 5, 4)
    assert sorted(table.append(spark.createDataFrame(first, schemas.METRIC_SAMPLES), 0)) == [(day, 1), (day, 2)]
    table.append(spark.createDataFrame(second, schemas.METRIC_SAMPLES), 1)
    assert table.append(spark.createDataFrame([], schemas.METRIC_SAMPLES), 2) == []
    assert table.rows()._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1
    expected = store_rows(spark.createDataFrame(first + second, schemas.METRIC_SAMPLES)).collect()
    assert len(expected) == 4
    assert_same_rows(table.rows().drop("hour").collect(), expected)
    SampleTable(spark, base).compact()  # another run has to read the batches' hours
    assert_same_rows(read_store(spark, f"{base}/store").collect(), expected)


def test_windows_shuffle_appended_rows_once(spark):
    """Appended rows go to their topic's slot at once; slots that several batches delivered count once."""
    at, t = 1777856400, [dt.datetime(2026, 5, 4, hour) for hour in range(4)]
    path = lambda host, topic: f"servers.{host}.KafkaBrokerTopicMetrics.{topic}.MessagesInPerSec.OneMinuteRate"
    a, b, c = path("h1", "app_in_a"), path("h2", "app_in_a"), path("h1", "app_in_c")
    batches = [[(a, at, 1.0, t[1]), (b, at + 5, 2.0, t[1]), (a, at + 60, float("nan"), t[1]), (c, at, None, t[1])],
               [(a, at, 8.0, t[2]), (b, at, 9.0, t[0]), (a, at + 60, 4.0, t[1]), (a, at + 60, 4.0, t[1]), (c, at, None, t[1])]]
    table = SampleTable(spark, tempfile.mkdtemp(prefix="brokerstat-windows-"), validate=False)
    for batch_id, rows in enumerate(batches):
        hours = table.append(spark.createDataFrame(rows, schemas.METRIC_SAMPLES), batch_id)
    kept, raw = table.rows(hours, latest=False), spark.createDataFrame(sum(batches, []), schemas.METRIC_SAMPLES)
    windows = topic_windows(kept, few_repeats=True)
    assert windows._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 2  # slots, then windows
    assert_same_rows(windows.collect(), [("app_in_a", at, 14.0, 2, 10.0), ("app_in_c", at, 0.0, 1, None)])
    assert_same_rows(topic_windows(raw).collect(), windows.collect())
    assert_same_rows(hourly_reports(kept, few_repeats=True).collect(), hourly_reports(raw).collect())


def test_derived_streams_match_batch(spark, sf001):
    frames = _feed_files(spark, sf001, 4)
    source = tempfile.mkdtemp(prefix="brokerstat-source-")
    for i, frame in enumerate(frames):
        frame.coalesce(1).write.parquet(os.path.join(source, f"f-{i}"))
    raw = read_samples(spark, sf001)
    rates = spark.read.parquet(stream_topic_rates(
        spark, os.path.join(source, "*"), tempfile.mkdtemp(), "*.parquet")).drop("day", "hour")
    assert_same_rows(rates.collect(), topic_windows(raw).collect())
    reports = spark.read.parquet(stream_hourly_reports(
        spark, os.path.join(source, "*"), tempfile.mkdtemp(), "*.parquet")).drop("day", "hour")
    assert_same_rows(reports.select("window_start", "position", "at_timestamp", "target",
                                    "message_count").collect(), hourly_reports(raw).collect())


def test_waiting_files_share_a_batch(spark, sf0001):
    """A backlog of small files costs one batch; late rows in a later one still update their windows."""
    frames = _feed_files(spark, sf0001)
    source = tempfile.mkdtemp(prefix="brokerstat-source-")
    bases = [tempfile.mkdtemp(prefix="brokerstat-backlog-") for _ in range(3)]
    for wave in (0, 1):
        for i, frame in enumerate(frames[3 * wave:3 * wave + 3]):
            frame.coalesce(1).write.parquet(os.path.join(source, f"w{wave}-{i}"))
        stream_samples_ingest(spark, os.path.join(source, "*"), bases[0])
        rates = stream_topic_rates(spark, os.path.join(source, "*"), bases[1])
        reports = stream_hourly_reports(spark, os.path.join(source, "*"), bases[2])
        for base in bases:
            assert len([n for n in os.listdir(f"{base}/checkpoint/commits") if n.isdigit()]) == wave + 1
    raw = read_samples(spark, sf0001)
    assert_same_rows(read_store(spark, f"{bases[0]}/store").collect(), store_rows(raw).collect())
    for path, builder in ((rates, topic_windows), (reports, hourly_reports)):
        expected = builder(raw)
        assert_same_rows(spark.read.parquet(path).select(*expected.columns).collect(), expected.collect())


def test_rate_streams_store_message_rates_only(spark, sf0001):
    source, base = tempfile.mkdtemp(prefix="brokerstat-source-"), tempfile.mkdtemp(prefix="brokerstat-rates-")
    read_samples(spark, sf0001).coalesce(1).write.parquet(os.path.join(source, "w"))
    stream_topic_rates(spark, os.path.join(source, "*"), base)
    kept = SampleTable(spark, base, validate=False).rows()
    assert kept.count() and not kept.filter(~F.col("path").endswith(".MessagesInPerSec.OneMinuteRate")).count()
