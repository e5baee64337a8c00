"""Inputs that jobs must survive: folders of part files, odd replies, stopped writes, flat series."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from brokerstat import schemas
from brokerstat.operators.catalog import catalog_history, live_catalog
from brokerstat.plans import settings, store
from brokerstat.plans.traffic_models import anomaly_scores
from brokerstat.sinks.delivery import deliver_to_kafka, report_messages, send_to_kafka
from brokerstat.sources.series_files import series_source
from brokerstat.sources.tables import samples as read_samples
from brokerstat.streaming.reports import samples_stream_ingest_job
from tests.conftest import assert_same_rows


def test_stream_reads_a_table_of_part_files(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="brokerstat-parts-")
    read_samples(spark, sf0001).repartition(3).write.parquet(f"{folder}/metric_samples.parquet")
    streamed = samples_stream_ingest_job(spark, folder)
    assert_same_rows(streamed.collect(), store.store_rows(read_samples(spark, sf0001)).select(streamed.columns).collect())


def test_paths_are_checked_without_deep_matching(spark):
    paths = ["a.b-c_1", "a\n", "", ".a", "a.", "a..b", "a b", ".".join(["n"] * 10_000)]
    rows = spark.createDataFrame([(p, 1.0) for p in paths], "path string, value double")
    assert [r[0] for r in rows.select(store.quarantine_reason()).collect()] == [None] + ["bad_path"] * 6 + [None]


def _rows(spark, *values):
    at = dt.datetime(2026, 5, 4, 1)
    return spark.createDataFrame([(p, 1777856400, v, at) for p, v in values], schemas.METRIC_SAMPLES)


def test_a_stopped_merge_is_finished_from_its_stage(spark, monkeypatch):
    base = tempfile.mkdtemp(prefix="brokerstat-merge-")
    store.ingest_samples(_rows(spark, ("old.path", 1.0)), f"{base}/store", f"{base}/bad")
    write = store._write_store

    def stops_after_deleting(rows, path):
        write(rows.filter("path = 'new.path'"), path)  # the old row is gone, the merge not done
        raise RuntimeError("stopped")

    merge = lambda: store.merge_samples(spark, _rows(spark, ("new.path", 2.0)), f"{base}/store", f"{base}/bad", "b", f"{base}/stage")
    monkeypatch.setattr(store, "_write_store", stops_after_deleting)
    with pytest.raises(RuntimeError):
        merge()
    monkeypatch.setattr(store, "_write_store", write)
    for _ in range(2):
        merge()
        assert {r["path"] for r in store.read_store(spark, f"{base}/store").collect()} == {"old.path", "new.path"}


def test_no_batch_is_lost_when_merges_stop(spark, monkeypatch):
    """Two stops, each followed by another batch with the same staging folder."""
    base = tempfile.mkdtemp(prefix="brokerstat-merge-")
    store.ingest_samples(_rows(spark, ("first", 1.0)), f"{base}/store", f"{base}/bad")
    write = store._write_store

    def stops_after_deleting(rows, path):
        write(rows.orderBy("path").limit(1), path)  # the hour's other rows are gone
        raise RuntimeError("stopped")

    def merge(path):
        store.merge_samples(spark, _rows(spark, (path, 2.0)), f"{base}/store", f"{base}/bad", path, f"{base}/stage")

    expected = {"first"}
    for stopped, after in (("second", "third"), ("fourth", "fifth")):
        monkeypatch.setattr(store, "_write_store", stops_after_deleting)
        with pytest.raises(RuntimeError):
            merge(stopped)
        monkeypatch.setattr(store, "_write_store", write)
        merge(after)
        expected |= {stopped, after}
        assert {r["path"] for r in store.read_store(spark, f"{base}/store").collect()} == expected


def test_touched_hours_prune_partitions(spark):
    base = tempfile.mkdtemp(prefix="brokerstat-prune-")
    store.ingest_samples(_rows(spark, ("a.b", 1.0)), f"{base}/store", f"{base}/bad")
    rows = store.read_store_partitions(spark, f"{base}/store").filter(store.in_partitions([(dt.date(2026, 5, 4), 1)]))
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "hour" in plan.split("PartitionFilters: [")[1].split("]")[0]


def _setting(spark, **changes):
    row = {"setting_id": 1, "app_name": "job", "topic_regex": "t.*", "aggregation": "sum\t", "lookback": "-1h",
           "target": "aliasByNode(sumSeriesWithWildcards(servers.*.KafkaBrokerTopicMetrics.{topics}.MessagesInPerSec.OneMinuteRate, -5), -3)",
           "as_of": dt.datetime(2026, 5, 4, 2), "top_k": 500, "console_writer": True, "output_topic": "out"} | changes
    return spark.createDataFrame([tuple(row[f.name] for f in schemas.TABLES["report_settings"])], schemas.TABLES["report_settings"])


def test_console_job_prints_every_row(spark, capsys):
    folder = tempfile.mkdtemp(prefix="brokerstat-wide-")
    path = "servers.h.KafkaBrokerTopicMetrics.t{}.MessagesInPerSec.OneMinuteRate"
    _rows(spark, *[(path.format(i), float(i)) for i in range(400)]).write.parquet(f"{folder}/metric_samples.parquet")
    _setting(spark).write.parquet(f"{folder}/report_settings.parquet")
    now = 1777860000
    report = settings.run_configured_setting(spark, folder, 1, now)
    assert report.count() == 401 and {"t0", "t399"} <= {r["target"] for r in report.collect()}
    doubled = settings.run_configured_setting(
        spark, folder, 1, now, transform=lambda r: r.withColumn("message_count", 2 * F.col("message_count")))
    assert doubled.agg(F.max("message_count")).first()[0] == 2 * report.agg(F.max("message_count")).first()[0]
    printed = capsys.readouterr().out
    assert not printed or "only showing" not in printed


def test_an_unsent_report_is_an_error(spark):
    report = spark.createDataFrame([("1", "t", 1.0, 0)], "at_timestamp string, target string, message_count double, position int")
    with pytest.raises(RuntimeError):
        deliver_to_kafka(report, "out", environ={})
    message = deliver_to_kafka(report, "out", environ={}, dry_run=True).first()["value"]
    assert json.loads(message) == {"@timestamp": "1", "target": "t", "message_count": 1.0}


def test_messages_reach_the_writer_in_order(spark):
    """Text files in place of a broker."""
    path = os.path.join(tempfile.mkdtemp(prefix="brokerstat-sent-"), "out")
    rows = [(str(i), f"t{i}", float(i), i) for i in range(50)]
    report = spark.createDataFrame(rows, "at_timestamp string, target string, message_count double, position int").repartition(5)
    send_to_kafka(report_messages(report, "out"), "out", {"path": path}, writer="text")
    (part,) = [f for f in os.listdir(path) if f.endswith(".txt")]
    with open(os.path.join(path, part)) as file:
        assert [json.loads(line)["target"] for line in file] == [r[1] for r in rows]
    uncut = os.path.join(os.path.dirname(path), "uncut")
    send_to_kafka(report.select(F.col("target").alias("value")), "out", {"path": uncut}, writer="text")
    assert len([f for f in os.listdir(uncut) if f.endswith(".txt")]) > 1


def test_series_files_need_their_columns(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="brokerstat-series-"), "s")
    spark.createDataFrame([("t",)], "target string").write.parquet(path)
    with pytest.raises(ValueError, match="datapoints"):
        series_source(spark, path)


def test_a_jump_from_a_flat_level_is_an_anomaly(spark):
    hourly = spark.createDataFrame([("t", d * 86400, 1e6 if d == 9 else 100.0) for d in range(10)],
                                   "topic string, hour_start long, avg_rate double")
    assert [r["hour_start"] for r in anomaly_scores(hourly).filter("is_anomaly").collect()] == [9 * 86400]


def test_changes_from_before_the_listing(spark):
    listed, before = dt.datetime(2026, 5, 4, 0, 0, 5), dt.datetime(2026, 5, 4, 0, 0, 1)
    listing = spark.createDataFrame([(1, "t", 3, 2, "delete", None, False, before, listed)], schemas.TABLES["broker_topics"])
    changes = spark.createDataFrame([(7, 1, "t", "ALTER_PARTITIONS", 6, None, before, listed)], schemas.TABLES["topic_changes"])
    assert live_catalog(listing, changes).select("partitions", F.col("updated_at").cast("string")).first() == (6, "2026-05-04 00:00:01")
    versions = catalog_history(listing, changes).collect()
    assert [(v["partitions"], v["valid_to"]) for v in versions] == [(6, None)]
