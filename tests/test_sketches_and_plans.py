"""Approximate jobs stay inside their error bounds; the flagship plan has the intended shape."""

from __future__ import annotations

import math
import os
import re

import pytest

from brokerstat.plans import rollup_jobs
from brokerstat.plans.ingestion import ingestion_report_job
from brokerstat.plans.rollup_jobs import merged_slots_sql
from tests.conftest import duck_rows


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_distinct_counts_within_bounds(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    got = {r["day_start"]: r for r in rollup_jobs.approx_distinct_series_job(spark, folder).collect()}
    exact = duck_rows(folder, """
        SELECT epoch - epoch % 86400, count(DISTINCT path),
               count(DISTINCT CASE WHEN len(string_split(path, '.')) = 6
                                    AND starts_with(path, 'servers.')
                                    AND split_part(path, '.', 3) = 'KafkaBrokerTopicMetrics'
                                   THEN split_part(path, '.', 4) END), count(*)
        FROM metric_samples GROUP BY 1""")
    assert len(got) == len(exact)
    for day, n_paths, n_topics, n_rows in exact:
        row = got[day]
        assert row["n_rows"] == n_rows
        for est, true in ((row["n_paths"], n_paths), (row["n_topics"], n_topics)):
            assert abs(est - true) <= (2 if true < 40 else 0.05 * true)


def test_percentiles_within_rank_bounds(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    got = {r["topic"]: r for r in rollup_jobs.topic_rate_percentiles_job(spark, folder).collect()}
    values = duck_rows(folder, "WITH" + merged_slots_sql() +
                       " SELECT topic, list(value ORDER BY value) FROM merged WHERE value IS NOT NULL GROUP BY topic")
    assert len(got) == len(values)
    for topic, vals in values:
        n = len(vals)
        row = got[topic]
        assert row["n"] == n
        for q, col in ((0.5, "p50"), (0.95, "p95"), (0.99, "p99")):
            # Host sums may differ from the statement's in the last bits.
            ranks = [i + 1 for i, v in enumerate(vals) if math.isclose(v, row[col], rel_tol=1e-9)]
            target = math.ceil(q * n)
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1


def test_heavy_topics_bounds(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    got = {r["topic"]: r for r in rollup_jobs.approx_heavy_topics_job(spark, folder).collect()}
    exact = duck_rows(folder, """
        WITH c AS (SELECT CASE WHEN len(string_split(path, '.')) = 6 AND starts_with(path, 'servers.')
                                    AND split_part(path, '.', 3) = 'KafkaBrokerTopicMetrics'
                               THEN split_part(path, '.', 4) END AS topic, count(*) AS n
                   FROM metric_samples GROUP BY 1)
        SELECT topic, n, n / (SELECT sum(n) FROM c) FROM c WHERE topic IS NOT NULL""")
    total = sum(n for _, n, _ in exact) / sum(s for _, _, s in exact) if exact else 0
    for topic, n, share in exact:
        if share >= 0.01:
            assert topic in got
        if share < 0.005:
            assert topic not in got
        if topic in got:
            assert abs(got[topic]["approx_rows"] - n) <= 0.005 * total
    assert "app_in_clickstream_raw" in got


def test_percentile_report_total_is_exact(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    rows = rollup_jobs.ingestion_rate_percentile_report_job(spark, folder).collect()
    (exact,) = duck_rows(folder, "WITH" + merged_slots_sql(("MessagesInPerSec",), "app_in_.*",
                                                         1779062400 - 86400, 1779062400)
                         + " SELECT sum(value) FROM merged")
    assert rows[0]["position"] == 0 and math.isclose(rows[0]["value"], exact[0], rel_tol=1e-9)
    assert [r["position"] for r in rows] == list(range(len(rows))) and len(rows) <= 21
    assert all(a["value"] >= b["value"] for a, b in zip(rows[1:], rows[2:]))


def test_flagship_plan_shape(spark, data_root):
    df = ingestion_report_job(spark, os.path.join(data_root, "sf0.01"))
    plan = spark.sparkContext._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    assert "TakeOrderedAndProject" in plan
    assert "StringStartsWith(path,servers.)" in plan and "GreaterThanOrEqual(epoch," in plan
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    assert "partial_max" in plan and "collect_set" not in plan


def test_repeated_rows_collapse_before_the_shuffle(spark):
    import datetime as dt

    from brokerstat import schemas
    from brokerstat.plans.ingestion import ReportSpec, ingestion_report

    t = dt.datetime(2026, 5, 18)
    path = "servers.h{}.KafkaBrokerTopicMetrics.app_in_hot.MessagesInPerSec.OneMinuteRate"
    # One delivery repeated many times, as a stuck sender would.
    rows = [(path.format(1), 1779062400, 5.0, t)] * 5000 + [(path.format(2), 1779062400, 2.0, t)]
    df = spark.createDataFrame(rows, schemas.METRIC_SAMPLES).repartition(4)
    report = ingestion_report(df, ReportSpec(as_of=1779062400, lookback=60))
    assert [tuple(r) for r in report.collect()] == [("1779062400", "app_in_.*", 7.0),
                                                    ("1779062400", "app_in_hot", 7.0)]
    fresh = ingestion_report(df, ReportSpec(as_of=1779062400, lookback=60))
    lines = [line.strip(" :+-") for line in spark.sparkContext._jvm.PythonSQLUtils.explainString(
        fresh._jdf.queryExecution(), "simple").split("\n")]
    (at,) = [i for i, line in enumerate(lines)
             if re.match(r"Exchange hashpartitioning\(series#\d+, epoch#\d+L?, path#", line)][:1]
    assert "partial_max" in lines[at + 1]
