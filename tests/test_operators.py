"""Building blocks on small frames built here, odd rows included."""

from __future__ import annotations

import datetime as dt
import json
import re
import urllib.parse

import pytest
from pyspark.sql import functions as F

from brokerstat import schemas
from brokerstat.functions.paths import drop_node, glob_to_regex, node
from brokerstat.functions.timefmt import epoch_string, parse_lookback
from brokerstat.operators import report as rep
from brokerstat.operators import series as ser
from brokerstat.operators.samples import (clean_values, latest_per_slot, sum_across_nodes,
                                          topic_regex_filter)
from brokerstat.plans.ingestion import ReportSpec, ingestion_report
from brokerstat.plans.series_jobs import series_report
from brokerstat.plans.settings import validate_settings
from brokerstat.plans.store import partitioned_rows
from brokerstat.sinks import delivery
from brokerstat.sources.render import render_requests, topic_batches
from brokerstat.sources.series_files import series_source
from brokerstat.sources.tables import read_table

# The one series of the original job's tests: 21 points 15 s apart, every
# other value null, the last point null.
GOLDEN = [[38.88631905155365, 1528294230], [None, 1528294245], [23.585744748134786, 1528294260],
          [None, 1528294275], [4490.293497634195, 1528294290], [None, 1528294305],
          [8034.7691023577045, 1528294320], [None, 1528294335], [9710.930471058657, 1528294350],
          [None, 1528294365], [9398.345584760124, 1528294380], [None, 1528294395],
          [6815.876540085096, 1528294410], [None, 1528294425], [4469.037611843548, 1528294440],
          [None, 1528294455], [3271.2549398688293, 1528294470], [None, 1528294485],
          [2505.116751199644, 1528294500], [None, 1528294515], [None, 1528294530]]


def _series(spark, rows):
    data = [(t, [[None if v is None else float(v), float(e)] for v, e in pts], None) for t, pts in rows]
    return spark.createDataFrame(data, schemas.SAVED_SERIES)


def test_golden_series_records(spark):
    s = _series(spark, [("app_in_frontend_log", GOLDEN)])
    (summed,) = ser.series_record(s, "sum").collect()
    assert summed["at_timestamp"] == "1528294530" and summed["value"] == 48758.09656260748
    (avg,) = ser.series_record(s, "avg").collect()
    assert avg["value"] == 4875.809656260748
    report = series_report(s, "app_in_.*", 1700000000).collect()
    assert [tuple(r) for r in report] == [("1700000000", "app_in_.*", 48758.09656260748),
                                          ("1528294530", "app_in_frontend_log", 48758.09656260748)]


def test_series_edge_cases(spark):
    s = _series(spark, [("a", [[4, 30], [0, 10], [None, 20]]), ("nulls", [[None, 10], [None, 20]]),
                        ("empty", []), ("a", [[1, 5]])])
    sums = sorted(tuple(r) for r in ser.series_sum(s).collect())
    assert sums == [("a", 1.0), ("a", 4.0), ("nulls", 0.0)]
    counts = sorted(tuple(r) for r in ser.series_count(s).collect())
    assert counts == [("a", 1), ("a", 2), ("empty", 0), ("nulls", 0)]
    avgs = {r["target"]: r["value"] for r in ser.series_avg(s).filter(F.col("target") != "a").collect()}
    assert avgs == {"nulls": None}
    assert sorted(tuple(r) for r in ser.series_last_ts(s).collect()) == [("a", 5), ("a", 30), ("nulls", 20)]
    avg_report = series_report(s, None, 1, agg="avg").collect()
    assert [r["target"] for r in avg_report] == [".*", "a", "a"]
    assert avg_report[0]["message_count"] == 3.0  # 2.0 + 1.0; the all-null series is dropped
    unnested = ser.datapoints_unnest(s).collect()
    assert len(unnested) == 6 and len({r["series_id"] for r in unnested}) == 3
    long_sum = sorted(tuple(r)[1:] for r in ser.long_form_record(ser.datapoints_unnest(s)).collect())
    nested_sum = sorted(tuple(r)[1:] for r in ser.series_record(s).collect())
    assert long_sum == nested_sum


def test_empty_input_gives_one_zero_total(spark):
    report = series_report(_series(spark, []), "app_in_.*", 5).collect()
    assert [tuple(r) for r in report] == [("5", "app_in_.*", 0.0)]


def test_top_k_cut_and_ties(spark):
    s = _series(spark, [(f"t{i:02d}", [[i, 100]]) for i in range(1, 26)])
    report = series_report(s, "x", 1).collect()
    assert len(report) == 21 and report[0]["message_count"] == 325.0
    assert [r["message_count"] for r in report[1:]] == [float(v) for v in range(25, 5, -1)]
    tie = _series(spark, [("b", [[1, 1]]), ("a", [[1, 1]]), ("c", [[1, 2]])])
    top = rep.top_k(ser.series_record(tie), 2).collect()
    assert [r["target"] for r in top] == ["a", "b"]
    ranked = rep.sort_by_value(ser.series_record(s)).collect()
    assert sorted(r["position"] for r in ranked) == list(range(1, 26))
    assert {r["position"]: r["target"] for r in ranked}[1] == "t25"


def test_aggregation_is_checked_before_planning():
    with pytest.raises(ValueError):
        ReportSpec(agg="max")
    assert ReportSpec(agg=" AVG ").agg == "avg"


def test_regex_is_anchored_at_the_start_only(spark):
    topics = spark.createDataFrame([("app_in_a",), ("old_app_in_a",), ("App_In_x",), ("app_in_",)], "topic string")
    assert sorted(r[0] for r in topic_regex_filter(topics, "app_in_").collect()) == ["app_in_", "app_in_a"]
    assert sorted(r[0] for r in topic_regex_filter(topics, "old|app_in_a").collect()) == ["app_in_a", "old_app_in_a"]
    assert len(topic_regex_filter(topics, None).collect()) == 4


def test_glob_and_nodes(spark):
    rx = glob_to_regex("servers.*.K.{a,b*}.M")
    df = spark.createDataFrame([("servers.h1.K.a.M",), ("servers.h1.K.bx.M",), ("servers.h.1.K.a.M",),
                                ("servers..K.b.M",), ("servers.h1.K.c.M",)], "path string")
    kept = [r[0] for r in df.filter(F.col("path").rlike(rx)).collect()]
    assert kept == ["servers.h1.K.a.M", "servers.h1.K.bx.M", "servers..K.b.M"]
    out = df.select(node("path", 3).alias("n3"), drop_node("path", 1).alias("d1"),
                    drop_node("path", 4).alias("d4"), node("path", 9).alias("n9")).collect()
    assert out[0]["n3"] == "a" and out[0]["d1"] == "servers.K.a.M" and out[0]["d4"] == "servers.h1.K.a"
    assert out[3]["d1"] == "servers.K.b.M" and out[0]["n9"] is None


def test_latest_delivery_wins(spark):
    t = dt.datetime
    rows = [("p", 60, 1.0, t(2026, 5, 4, 0, 1)), ("p", 61, None, t(2026, 5, 4, 0, 3)),
            ("p", 119, 5.0, t(2026, 5, 4, 0, 3)), ("p", 90, 7.0, t(2026, 5, 4, 0, 3)),
            ("q", 60, float("nan"), t(2026, 5, 4, 0, 5)), ("q", 60, 2.0, t(2026, 5, 4, 0, 2)),
            ("p", 60, 1.0, t(2026, 5, 4, 0, 1))]
    raw = spark.createDataFrame(rows, schemas.METRIC_SAMPLES)
    got = {(r["path"], r["epoch"]): r["value"] for r in latest_per_slot(clean_values(raw)).collect()}
    # p: the latest arrival has a null and two values; non-null wins, then the larger.
    assert got == {("p", 60): 7.0, ("q", 60): None}


def test_sum_across_nodes_counts(spark):
    t = dt.datetime(2026, 5, 4)
    rows = [("s.h1.x", 60, 1.0, t), ("s.h2.x", 60, None, t), ("s.h3.x", 60, 2.0, t), ("s", 60, 9.0, t)]
    got = sum_across_nodes(spark.createDataFrame(rows, schemas.METRIC_SAMPLES)).collect()
    assert [tuple(r) for r in got] == [("s.x", 60, 3.0, 3, 2)]


def test_report_from_samples_uses_latest_and_merges_hosts(spark):
    t = dt.datetime(2026, 5, 4)
    base = "servers.{h}.KafkaBrokerTopicMetrics.{t}.MessagesInPerSec.OneMinuteRate"
    rows = [(base.format(h="h1", t="app_in_a"), 600, 1.0, t), (base.format(h="h2", t="app_in_a"), 600, 2.0, t),
            (base.format(h="h1", t="app_in_b"), 540, None, t),
            (base.format(h="h1", t="old_app_in_c"), 600, 50.0, t),
            (base.format(h="h1", t="app_in_d").replace("Messages", "Bytes"), 600, 70.0, t)]
    spec = ReportSpec(as_of=600, lookback=300)
    got = [tuple(r) for r in ingestion_report(spark.createDataFrame(rows, schemas.METRIC_SAMPLES), spec).collect()]
    assert got == [("600", "app_in_.*", 3.0), ("600", "app_in_a", 3.0), ("540", "app_in_b", 0.0)]


def test_batches_and_requests(spark):
    for n, expected in [(0, 0), (10, 1), (11, 2), (35, 4)]:
        topics = spark.createDataFrame([(f"app_in_{i:03d}",) for i in range(n)], "topic string")
        batches = topic_batches(topics).orderBy("batch_id").collect()
        assert len(batches) == expected
        if n:
            assert batches[0]["n_topics"] == min(n, 10)
            assert batches[0]["topics"].split(",") == [f"app_in_{i:03d}" for i in range(min(n, 10))]
    batch = spark.createDataFrame([(0, "a,b")], "batch_id long, topics string")
    (req,) = render_requests(batch, "host:8080", "-5minutes").collect()
    url = urllib.parse.urlsplit(req["url"])
    params = urllib.parse.parse_qs(url.query)
    assert (url.scheme, url.netloc, url.path) == ("http", "host:8080", "/render")
    assert params["target"] == ["aliasByNode(sumSeriesWithWildcards(servers.*.KafkaBrokerTopicMetrics."
                                "{a,b}.MessagesInPerSec.OneMinuteRate, 1), 2)"]
    assert params["from"] == ["-5minutes"] and params["format"] == ["json"] and params["tz"] == ["UTC"]


def test_json_messages_round_trip(spark):
    report = spark.createDataFrame([(0, "1", "app_in_.*", 12345678.5), (1, "2", 'a"b', 0.0)],
                                   "position int, at_timestamp string, target string, message_count double")
    messages = delivery.report_messages(report, "out").collect()
    decoded = [json.loads(m["value"]) for m in messages]
    assert decoded == [{"@timestamp": "1", "target": "app_in_.*", "message_count": 12345678.5},
                       {"@timestamp": "2", "target": 'a"b', "message_count": 0.0}]
    assert [m["topic"] for m in messages] == ["out", "out"]
    # Made-up connection settings, for the test only.
    env = {"KAFKA_BOOTSTRAP_SERVERS": "broker-1:9093", "KAFKA_SECURITY_PROTOCOL": "SASL_SSL"}
    assert delivery.kafka_options(env) == {"kafka.bootstrap.servers": "broker-1:9093",
                                           "kafka.security.protocol": "SASL_SSL"}
    assert delivery.kafka_options({}) is None


def test_console_prints_whole_values(spark, capsys):
    long_target = "app_in_" + "x" * 230
    report = spark.createDataFrame([("1", long_target, 1.5)], "at_timestamp string, target string, message_count double")
    back = delivery.console_sink(report).collect()
    assert back[0]["target"] == long_target
    printed = capsys.readouterr().out
    assert long_target in printed


def test_epoch_string_rounds_half_up(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 5, 4, 0, 0, 0, 500000),), (dt.datetime(2026, 5, 4, 0, 0, 0, 499999),)],
                               "ts timestamp")
    assert [r[0] for r in df.select(epoch_string("ts")).collect()] == ["1777852801", "1777852800"]


def test_lookbacks():
    assert parse_lookback("-5minutes") == 300 and parse_lookback("-1h") == 3600
    assert parse_lookback("-2days") == 172800
    for bad in ("5min", "-0min", "-5 min", "-5weeks", ""):
        with pytest.raises(ValueError):
            parse_lookback(bad)


def test_settings_validation_reasons(spark):
    target = "aliasByNode(sumSeriesWithWildcards(servers.*.K.{topics}.M.R, 1), 2)"
    rows = [(1, "ok", "app_in_.*", target, " Sum ", "-5min", None, None, None, None),
            (2, "bad agg", None, target, "max", "-5min", None, None, None, None),
            (3, "no agg", None, target, None, "-5min", None, None, None, None),
            (4, "bad lb", None, target, "avg", "-5 weeks", None, None, None, None),
            (5, "bad target", None, "sumSeries(x)", "avg", "-1h", None, None, None, None),
            (6, "no placeholder", None, target.replace("{topics}", "*"), "avg", "-1h", None, None, None, None),
            (7, "bad regex", "app_in_(", target, "avg", "-1h", None, None, None, None),
            (8, "bad k", None, target, "avg", "-1h", None, 0, None, None)]
    df = spark.createDataFrame(rows, schemas.REPORT_SETTINGS)
    got = {r["setting_id"]: (r["valid"], r["reason"]) for r in validate_settings(df).collect()}
    assert got == {1: (True, None), 2: (False, "aggregation"), 3: (False, "aggregation"),
                   4: (False, "lookback"), 5: (False, "target"), 6: (False, "target"),
                   7: (False, "topic_regex"), 8: (False, "top_k")}


def test_series_json_source_fails_on_bad_records(spark, tmp_path):
    good = tmp_path / "good.json"
    good.write_text(json.dumps([{"target": "a", "datapoints": [[1.0, 10], [None, 20]], "tags": None}]))
    assert series_source(spark, str(good), "json").collect()[0]["datapoints"] == [[1.0, 10.0], [None, 20.0]]
    bad = tmp_path / "bad.json"
    bad.write_text(json.dumps([{"target": "a", "datapoints": "not a list"}]))
    with pytest.raises(Exception):
        series_source(spark, str(bad), "json").collect()


def test_global_positions_spread_full_ties(spark):
    from brokerstat.operators.ranking import with_global_position

    # A third of the rows are identical on every ordering column.
    rows = [(0.0, "hot")] * 3000 + [(float(i), f"t{i}") for i in range(6000)]
    df = spark.createDataFrame(rows, "value double, target string").repartition(6)
    ranked = with_global_position(df, [F.col("value").desc(), F.col("target")])
    positions = sorted(r["position"] for r in ranked.collect())
    assert positions == list(range(1, 9001))
    top = ranked.filter(F.col("position") <= 2).orderBy("position").collect()
    assert [r["target"] for r in top] == ["t5999", "t5998"]
    # Values 5999..1 take places 1..5999, the tied rows 6000..8999, and t0 (also 0.0) comes last.
    assert {r["target"] for r in ranked.filter(F.col("position").between(6000, 8999)).collect()} == {"hot"}
    assert ranked.filter(F.col("position") == 9000).collect()[0]["target"] == "t0"


def test_latest_deliveries_are_sorted_without_derived_columns(spark, sf0001):
    """Columns that follow from the path are added after the sort of all raw rows, whose memory they would take."""
    raw = read_table(spark, sf0001, "metric_samples")
    plan = partitioned_rows(raw)._jdf.queryExecution().optimizedPlan().toString()
    first = re.findall(r"Aggregate \[([^\]]*)\]", plan)[-1]
    assert re.sub(r"#\d+L?", "", first) == "path, epoch"


@pytest.mark.parametrize("pattern, merge_node, key, series", [
    ("servers.*.Topics.*.In.Rate", 1, ("a", "h1"), "servers.Topics.a.In.Rate"),
    ("servers.*.Topics.*.{In,Out}.Rate", 1, ("a.In", "h1"), "servers.Topics.a.In.Rate"),
    ("servers.h1.Topics.a.In.*", 5, ("In", "Rate"), "servers.h1.Topics.a.In"),
    ("*.h1.Topics.a.In.Rate", 0, ("Rate", "servers"), "h1.Topics.a.In.Rate"),
    ("servers.*.Topics.a.In.Rate", 3, ("h1", "a"), "servers.h1.Topics.In.Rate"),
    ("servers.{h1.Topics,h2}.a.In.Rate", 1, ("servers.Topics.a.In.Rate", "servers.h1.Topics.a.In.Rate"), "servers.Topics.a.In.Rate"),
    ("servers.*.Topics.*.In.Rate", 9, ("servers.h1.Topics.a.In.Rate", "servers.h1.Topics.a.In.Rate"), "servers.h1.Topics.a.In.Rate")])
def test_merge_sorts_only_what_differs_between_paths(spark, monkeypatch, pattern, merge_node, key, series):
    """All selected rows are sorted by these keys, so their length decides the memory of a task."""
    from brokerstat.operators import samples as ops

    sorted_rows, merge = [], ops.merge_latest
    monkeypatch.setattr(ops, "merge_latest", lambda rows, keys: sorted_rows.append(rows) or merge(rows, keys))
    at = dt.datetime(2026, 5, 18)
    raw = spark.createDataFrame([("servers.h1.Topics.a.In.Rate", 60, 2.0, at)] * 2, "path string, epoch long, value double, received_at timestamp")
    merged = ops.merged_slots(raw, pattern, merge_node=merge_node)
    assert {(r["series"], r["path"]) for r in sorted_rows[0].collect()} == {key}
    assert [(r["series"], r["epoch"], r["value"]) for r in merged.collect()] == [(series, 60, 2.0)]


def test_hosts_are_merged_without_a_table_of_all_slots(spark):
    """A hash table of every slot of a task would take more memory than the sorted rows it is filled from."""
    at = dt.datetime(2026, 5, 18)
    raw = spark.createDataFrame([("servers.h1.a", 60, 2.0, at), ("servers.h2.a", 60, None, at), ("servers.h1.a", 120, None, at)],
                                "path string, epoch long, value double, received_at timestamp")
    merged = sum_across_nodes(raw)
    assert "HashAggregate" not in merged._jdf.queryExecution().executedPlan().toString()
    assert {(r["epoch"], r["value"], r["n_paths"], r["n_values"]) for r in merged.collect()} == {(60, 2.0, 2, 1), (120, None, 1, 0)}
