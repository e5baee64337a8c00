"""Running every settings row in one pass equals running each row on its own."""

import datetime as dt
import os

from pyspark.sql import functions as F

from brokerstat import schemas
from brokerstat.plans.ingestion import ReportSpec
from brokerstat.plans.settings import (ConfiguredJob, load_jobs, report_per_setting_job, run_configured_setting,
                                       settings_table, slots_for_settings)
from tests.conftest import assert_same_rows

NOW = 1779062400


def test_one_pass_equals_each_setting_alone(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    together = report_per_setting_job(spark, folder).cache()
    jobs = load_jobs(settings_table(spark, folder), NOW)
    assert jobs
    for job in jobs:
        alone = run_configured_setting(spark, folder, job.setting_id, NOW, dry_run=True).collect()
        mine = together.filter(F.col("setting_id") == job.setting_id).orderBy("position") \
            .select("at_timestamp", "target", "message_count").collect()
        assert_same_rows(alone, mine, ordered=True)
    together.unpersist()


def test_paths_are_matched_once_however_many_jobs_share_them(spark):
    """Jobs that differ in their times only: one match of the path, and each sample meets its own jobs."""
    path = "servers.h1.KafkaBrokerTopicMetrics.app_1.MessagesInPerSec.OneMinuteRate"
    samples = spark.createDataFrame([(path, 60 * i, 1.0, dt.datetime(2026, 5, 18)) for i in range(300)], schemas.METRIC_SAMPLES)
    spec = lambda end, lookback: ReportSpec(regex="app_", pattern="servers.*.KafkaBrokerTopicMetrics.*.MessagesInPerSec.OneMinuteRate",
                                            as_of=end, lookback=lookback)
    jobs = [ConfiguredJob(i, "job", spec(600 * i, 600), False, None) for i in range(1, 30)] + [
        ConfiguredJob(99, "all", spec(17940, 10 ** 17), False, None)]
    slots = slots_for_settings(samples, jobs)
    assert {r["setting_id"]: r["count"] for r in slots.groupBy("setting_id").count().collect()} == {i: 11 for i in range(1, 30)} | {99: 300}
    plan = lambda some: slots_for_settings(samples, some)._jdf.queryExecution().optimizedPlan().toString().count("RLIKE")
    assert plan(jobs) == plan(jobs[:2]) > 0


def test_a_path_is_matched_once_for_all_topic_regexes(spark):
    pattern = "servers.*.KafkaBrokerTopicMetrics.*.MessagesInPerSec.OneMinuteRate"
    at = dt.datetime(2026, 5, 18)
    samples = spark.createDataFrame([(pattern.replace("*", host, 1).replace("*", topic), 60, value, at) for host, topic, value in [
        ("h1", "app_1", 1.0), ("h2", "app_1", 2.0), ("h2", "app_1", 2.0), ("h1", "svc_1", 4.0)]], schemas.METRIC_SAMPLES)
    jobs = [ConfiguredJob(i, "job", ReportSpec(regex=regex, pattern=used, as_of=60, lookback=60, merge_node=merge, name_node=2), False, None)
            for i, (regex, used, merge) in enumerate([("app_", pattern, 1), ("svc_", pattern, 1), (None, pattern, 1), ("app_", pattern, 9),
                                                      (None, pattern.replace("*", "h1", 1), 1)])]
    slots = slots_for_settings(samples, jobs)
    assert sorted((r["setting_id"], r["target"], r["value"]) for r in slots.collect()) == [
        (0, "app_1", 3.0), (1, "svc_1", 4.0), (2, "app_1", 3.0), (2, "svc_1", 4.0),
        (3, "KafkaBrokerTopicMetrics", 1.0), (3, "KafkaBrokerTopicMetrics", 2.0), (4, "app_1", 1.0), (4, "svc_1", 4.0)]
    plan = slots_for_settings(samples, jobs[:4])._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("^servers") == 1
