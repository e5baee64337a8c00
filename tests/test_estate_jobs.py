"""Jobs about brokers, branches and silences against plain replays in Python."""

from __future__ import annotations

import collections
import datetime as dt
import math
import os

import pytest

from brokerstat import schemas
from brokerstat.operators.catalog import live_catalog
from brokerstat.plans import change_effects, leader_jobs, reconciliation, series_growth
from brokerstat.sources.tables import read_table
from brokerstat.sources.tables import samples as read_samples
from brokerstat.streaming import silence
from brokerstat.streaming.store_stream import raw_sample_stream, run_to_end
from tests.conftest import assert_same_rows, duck_rows

PATH = "servers.{}.KafkaBrokerTopicMetrics.{}.MessagesInPerSec.OneMinuteRate"


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", [
    (leader_jobs.leader_moves_job, leader_jobs.LEADER_MOVES_SQL),
    (change_effects.catalog_change_effects_job, change_effects.CATALOG_CHANGE_EFFECTS_SQL),
    (reconciliation.endpoint_store_reconciliation_job, reconciliation.ENDPOINT_STORE_RECONCILIATION_SQL)])
def test_job_matches_statement(spark, data_root, scale, job, sql):
    folder = os.path.join(data_root, scale)
    rows = job(spark, folder).collect()
    assert rows
    assert_same_rows(rows, duck_rows(folder, sql))


def samples_of(spark, rows):
    at = dt.datetime(2026, 5, 4)
    return spark.createDataFrame([(p, e, v, at) for p, e, v in rows], schemas.METRIC_SAMPLES)


def test_a_move_needs_a_fall_and_a_rise(spark):
    hour = 1777852800
    rates = {"moves": ((90.0, 10.0), (20.0, 80.0)), "dips": ((90.0, 10.0), (20.0, 10.0)), "rises": ((9.0, 1.0), (90.0, 1.0)),
             "barely": ((100.0, 100.0), (81.0, 119.0))}
    rows = [(PATH.format(f"b{b}", topic), hour + 3600 * h + 60 * m, v)
            for topic, hours in rates.items() for h, values in enumerate(hours) for b, v in enumerate(values) for m in range(3)]
    got = leader_jobs.leader_moves(samples_of(spark, rows)).collect()
    assert [tuple(r) for r in got] == [("moves", hour + 3600, "b0", "b1", 70.0, 100.0)]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_planned_leaders_share_the_load(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    live = live_catalog(read_table(spark, folder, "broker_topics"), read_table(spark, folder, "topic_changes")).collect()
    plan = leader_jobs.leader_balance_plan_job(spark, folder).collect()
    assert sorted((r["topic_id"], r["partition"]) for r in plan) == sorted((t["topic_id"], p) for t in live for p in range(t["partitions"] or 0))
    hosts = {r[0].split(".")[1] for r in duck_rows(folder, r"""
        SELECT DISTINCT path FROM metric_samples WHERE epoch > 1779062400 - 86400 AND value IS NOT NULL AND NOT isnan(value)
        AND regexp_full_match(path, 'servers\.[^.]*\.KafkaBrokerTopicMetrics\..+\.MessagesInPerSec\.OneMinuteRate')""")}
    load = dict.fromkeys(hosts, 0.0)
    for r in plan:
        load[r["host"]] += r["partition_rate"]
    largest = max(r["partition_rate"] for r in plan)
    assert largest > 0 and max(load.values()) - min(load.values()) <= largest * (1 + 1e-9)


def branches_one_by_one(first_seen: dict[str, int], new_after: int) -> set[tuple]:
    branches = collections.defaultdict(set)
    for path in first_seen:
        nodes = path.split(".")
        nodes = nodes[:1] + nodes[2:]
        for n in range(1, len(nodes) + 1):
            branches[tuple(nodes[:n])].add(path)
    reported, taken = set(), []
    for depth in range(max(map(len, branches)), 0, -1):
        level = []
        for branch, paths in branches.items():
            own = {p for p in paths if not any(p in t for t in taken)}
            if len(branch) == depth and 100 * len(own) >= len(first_seen):
                level.append(paths)
                reported.add((".".join(branch), depth, len(paths), len(own), sum(first_seen[p] > new_after for p in paths),
                              len({p.split(".")[1] for p in paths if "." in p})))
        taken += level
    return reported


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_branches_of_the_samples(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    seen = dict(duck_rows(folder, "SELECT path, min(epoch) FROM metric_samples GROUP BY path"))
    got = {tuple(r) for r in series_growth.series_explosion_job(spark, folder).collect()}
    assert got == branches_one_by_one(seen, 1778976000) and got


def test_branches_of_a_lopsided_tree(spark):
    paths = [f"a.h{i % 3}.b.c{i % 40}.d{i}" for i in range(400)] + [f"a.h.x{i}" for i in range(5)] + ["alone", "a.h", "a.h.b.c1"]
    seen = {p: i for i, p in enumerate(paths)}
    got = series_growth.series_explosion(samples_of(spark, [(p, e, None) for p, e in seen.items()] * 2), 300).collect()
    assert {tuple(r) for r in got} == branches_one_by_one(seen, 300)
    assert series_growth.series_explosion(samples_of(spark, []), 0).count() == 0


def silences_one_by_one(rows: list[tuple]) -> list[tuple]:
    """Replay arrivals in order; times in microseconds."""
    end, arrivals = max(r[3] for r in rows), collections.defaultdict(lambda: collections.defaultdict(int))
    for path, epoch, value, at in rows:
        nodes = path.split(".")
        if len(nodes) == 6 and path == PATH.format(nodes[1], nodes[3]) and value is not None and not math.isnan(value):
            arrivals[nodes[3]][at] = max(arrivals[nodes[3]][at], epoch)
    alerts = []
    for topic, times in arrivals.items():
        top, alert = None, None
        for at in [*sorted(times), None]:
            old = None if top is None else (top + 600) * 1_000_000
            if alert is None and old is not None and (old < at if at is not None else old <= end):
                alert = [topic, old, top, None]
                alerts.append(alert)
            if at is None:
                break
            top = times[at] if top is None else max(top, times[at])
            if (top + 600) * 1_000_000 > at:
                if alert:
                    alert[3], alert = at, None
            elif alert is None:
                alert = [topic, at, top, None]
                alerts.append(alert)
    return sorted(map(tuple, alerts), key=str)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_silences_with_and_without_stops(spark, data_root, scale, tmp_path):
    folder = os.path.join(data_root, scale)
    rows = duck_rows(folder, "SELECT path, epoch, value, epoch_us(received_at) FROM metric_samples")
    expected = silences_one_by_one(rows)
    micros = lambda df: sorted(map(tuple, df.selectExpr("topic", "unix_micros(raised_at)", "last_epoch", "unix_micros(cleared_at)").collect()), key=str)
    assert micros(silence.silence_alerts_stream_job(spark, folder)) == expected and expected
    # The feed in four waves, the stream started anew for each.
    raw, times = read_samples(spark, folder), sorted(r[3] for r in rows)
    cuts = [-1, *(times[len(times) * i // 4] for i in (1, 2, 3)), times[-1]]
    for i, (low, high) in enumerate(zip(cuts, cuts[1:])):
        raw.where(f"unix_micros(received_at) > {low} and unix_micros(received_at) <= {high}").coalesce(1).write.parquet(str(tmp_path / "feed" / f"w{i}"))
        run_to_end(silence.start_silence_stream(spark, raw_sample_stream(spark, str(tmp_path / "feed" / "*")), str(tmp_path / "out")))
    assert micros(silence.silence_alerts(spark, str(tmp_path / "out"))) == expected


def test_a_backlog_of_files_is_put_in_order_of_arrival(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "sf0.001")
    read_samples(spark, folder).repartition(5).write.parquet(str(tmp_path / "feed" / "w"))
    run_to_end(silence.start_silence_stream(spark, raw_sample_stream(spark, str(tmp_path / "feed" / "*")), str(tmp_path / "out")))
    alerts = silence.silence_alerts(spark, str(tmp_path / "out")).selectExpr(
        "topic", "unix_micros(raised_at)", "last_epoch", "unix_micros(cleared_at)").collect()
    expected = silences_one_by_one(duck_rows(folder, "SELECT path, epoch, value, epoch_us(received_at) FROM metric_samples"))
    assert sorted(map(tuple, alerts), key=str) == expected


def test_silences_read_each_batch_once(spark, data_root, tmp_path):
    """Alerts and states come from one pass over a batch, which holds the feed's rows as they arrived."""
    raw = read_samples(spark, os.path.join(data_root, "sf0.001"))
    raw.coalesce(1).write.parquet(str(tmp_path / "feed" / "w"))
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for rows in batches:
            read.add(len(rows))
            yield rows

    feed = raw_sample_stream(spark, str(tmp_path / "feed" / "*"))
    run_to_end(silence.start_silence_stream(spark, feed.mapInPandas(counted, feed.schema), str(tmp_path / "out")))
    assert silence.silence_alerts(spark, str(tmp_path / "out")).count() and read.value == raw.count()
