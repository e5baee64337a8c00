"""Properties of the report: brute-force agreement, partitioning, k, and both input routes."""

from __future__ import annotations

import datetime as dt
import math
import os
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from brokerstat import schemas
from brokerstat.operators.samples import merged_slots
from brokerstat.plans.ingestion import DEFAULT_PATTERN, ReportSpec, ingestion_report
from brokerstat.plans.series_jobs import series_report
from brokerstat.sources.tables import samples as read_samples
from tests.conftest import assert_same_rows

AS_OF = 1779062400
PATH = "servers.{h}.KafkaBrokerTopicMetrics.{t}.{m}.OneMinuteRate"
TOPICS = ["app_in_a", "app_in_b", "old_app_in_a", "App_In_c", "app_in_d.x", "app_out_e"]


def brute_force_report(rows, spec: ReportSpec):
    """The report computed row by row in plain Python."""
    rx = re.compile(r"servers\.[^.]*\.KafkaBrokerTopicMetrics\.[^.]*\.MessagesInPerSec\.OneMinuteRate")
    latest = {}
    for path, epoch, value, received in rows:
        slot = epoch - epoch % 60
        if not rx.fullmatch(path) or not (AS_OF - spec.lookback <= slot <= AS_OF):
            continue
        topic = path.split(".")[3]
        if not re.match("(?:" + spec.regex + ")", topic):
            continue
        value = None if value is not None and math.isnan(value) else value
        key = (received, value is not None, value if value is not None else 0.0)
        if (path, slot) not in latest or key > latest[(path, slot)][0]:
            latest[(path, slot)] = (key, value)
    merged = {}
    for (path, slot), (_, value) in latest.items():
        cell = merged.setdefault((path.split(".")[3], slot), [])
        if value is not None:
            cell.append(value)
    records = {}
    for (topic, slot), vals in merged.items():
        rec = records.setdefault(topic, [None, []])
        rec[0] = max(rec[0] or slot, slot)
        if vals:
            rec[1].append(sum(vals))
    out = []
    for topic, (ts, sums) in records.items():
        value = sum(sums) if spec.agg == "sum" else (sum(sums) / len(sums) if sums else None)
        if value is not None:
            out.append((str(ts), topic, value))
    top = sorted(out, key=lambda r: (-r[2], r[1]))[:spec.k]
    return [(str(AS_OF), spec.regex, sum(r[2] for r in out))] + top


sample_row = st.tuples(
    st.sampled_from(["h1", "h2", "h3"]), st.sampled_from(TOPICS),
    st.sampled_from(["MessagesInPerSec", "MessagesInPerSec", "BytesInPerSec"]),
    st.integers(AS_OF - 420, AS_OF + 90),
    st.one_of(st.none(), st.just(float("nan")), st.floats(0, 1000, allow_nan=False).map(lambda v: round(v, 3))),
    st.integers(0, 5))


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(sample_row, max_size=40), st.sampled_from(["sum", "avg"]), st.integers(1, 4))
def test_report_matches_brute_force(spark, rows, agg, k):
    t0 = dt.datetime(2026, 5, 18)
    data = [(PATH.format(h=h, t=t, m=m), e, v, t0 + dt.timedelta(seconds=r)) for h, t, m, e, v, r in rows]
    # A repeated row and a re-send with the same arrival time, both odd on purpose.
    if data:
        data.append(data[0])
    spec = ReportSpec(as_of=AS_OF, lookback=300, agg=agg, k=k)
    got = ingestion_report(spark.createDataFrame(data, schemas.METRIC_SAMPLES), spec).collect()
    assert_same_rows(got, brute_force_report(data, spec), ordered=True)


def test_report_does_not_depend_on_partitioning_or_k(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    spec = ReportSpec(as_of=AS_OF, lookback=3600)
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = ingestion_report(read_samples(spark, folder), spec).collect()
        spark.conf.set("spark.sql.shuffle.partitions", "37")
        many = ingestion_report(read_samples(spark, folder), spec).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    assert_same_rows(one, many, ordered=True)
    small_k = ingestion_report(read_samples(spark, folder), ReportSpec(as_of=AS_OF, lookback=3600, k=3)).collect()
    assert math.isclose(small_k[0]["message_count"], one[0]["message_count"], rel_tol=1e-12)
    assert_same_rows(small_k[1:], one[1:4], ordered=True)


def test_samples_and_series_routes_agree(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    spec = ReportSpec(as_of=AS_OF, lookback=1800)
    from_samples = ingestion_report(read_samples(spark, folder), spec).collect()
    slots = merged_slots(read_samples(spark, folder), DEFAULT_PATTERN, spec.regex, AS_OF - 1800, AS_OF)
    series = slots.groupBy("series", "target").agg(F.array_sort(F.collect_list(
        F.array(F.col("value"), F.col("epoch").cast("double")))).alias("datapoints")) \
        .select("target", "datapoints", F.lit(None).cast(schemas.SERIES_TAGS).alias("tags"))
    from_series = series_report(series, spec.regex, AS_OF, spec.k).collect()
    assert_same_rows(from_samples, from_series, ordered=True)
