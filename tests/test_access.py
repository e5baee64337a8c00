"""Other ways in: the endpoint as a data source, reports as SQL functions, percentiles from sketches."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from brokerstat.operators.samples import topic_slots
from brokerstat.plans import rate_sketches
from brokerstat.plans.ingestion import SPAN_END, ReportSpec, records_from_samples
from brokerstat.plans.sql_reports import register_reports
from brokerstat.sources.render import render_fetch, render_requests, topic_batches
from brokerstat.sources.render_source import RenderSource
from brokerstat.sources.tables import samples as read_samples
from tests.conftest import assert_same_rows
from tests.test_live import cuts_off_first


class ScriptedSource(RenderSource):
    """Answers made up for the test."""

    transport = staticmethod(cuts_off_first)

    @classmethod
    def name(cls) -> str:
        return "scripted_render"


def test_the_endpoint_reads_like_a_table(spark):
    names = [f"app_{i}" for i in range(23)]
    spark.dataSource.register(ScriptedSource)
    read = spark.read.format("scripted_render").options(endpoint="render.example", topics=",".join(names), backoff="0").load()
    requests = render_requests(topic_batches(spark.createDataFrame([(n,) for n in names], "topic string")), "render.example")
    fetched = render_fetch(requests, cuts_off_first, backoff=0.0)
    columns = ["batch_id", "attempt", "status", "url", "body"]
    rows = sorted(map(tuple, read.select(*columns).collect()), key=str)
    assert rows == sorted(map(tuple, fetched.select(*columns).collect()), key=str) and len(rows) == 6
    assert read.rdd.getNumPartitions() == 3
    assert spark.read.format("scripted_render").options(endpoint="e", topics="").load().count() == 0


def test_sql_functions_equal_the_reports(spark, sf001):
    rows = read_samples(spark, sf001)
    rows.createOrReplaceTempView("metric_samples")
    register_reports(spark)
    for regex, lookback in (("app_in_.*", 300), (".*", 3600), ("none", 60)):
        got = spark.sql(f"SELECT * FROM topic_totals('{regex}', {SPAN_END}, {lookback})").collect()
        expected = records_from_samples(rows, ReportSpec(regex=regex, as_of=SPAN_END, lookback=lookback))
        assert_same_rows(got, expected.select("at_timestamp", "target", "value").collect())
    topic = topic_slots(rows, start=SPAN_END - 3600, end=SPAN_END).groupBy("topic").count().orderBy(F.desc("count"), "topic").first()["topic"]
    got = spark.sql(f"SELECT * FROM topic_rates('{topic}', {SPAN_END - 3600}, {SPAN_END}) ORDER BY epoch").collect()
    slots = topic_slots(rows, start=SPAN_END - 3600, end=SPAN_END).where(F.col("topic") == topic).orderBy("epoch").collect()
    assert [r["epoch"] for r in got] == [r["epoch"] for r in slots] and len(got) > 30
    assert [r["rate"] or 0 for r in got] == pytest.approx([r["value"] or 0 for r in slots])


def test_percentiles_from_sketches_stay_close(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    got = {r["topic"]: r for r in rate_sketches.weekly_rate_percentiles_job(spark, folder).collect()}
    slots = topic_slots(read_samples(spark, folder), start=SPAN_END - 7 * 86400, end=SPAN_END - 60).where("value is not null")
    exact = {r["topic"]: np.sort(r["v"]) for r in slots.groupBy("topic").agg(F.collect_list("value").alias("v")).collect()}
    assert got.keys() == exact.keys() and exact
    for topic, values in exact.items():
        assert got[topic]["n"] == len(values)
        for name, share in rate_sketches.SHARES.items():
            low, high = np.searchsorted(values, got[topic][name], "left"), np.searchsorted(values, got[topic][name], "right")
            assert low - 0.03 * len(values) - 1 <= share * len(values) <= high + 0.03 * len(values) + 1
