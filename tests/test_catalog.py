"""The live catalog and its history against a sequential replay of the change log."""

from __future__ import annotations

import datetime as dt
import os

import pandas as pd
import pytest

from brokerstat import schemas
from brokerstat.operators.catalog import catalog_history, live_catalog
from brokerstat.plans.capacity_jobs import aged_samples
from brokerstat.plans.catalog_jobs import merge_catalog, samples_after_delete
from brokerstat.sources.tables import read_table
from tests.conftest import assert_same_rows


def replay(listing: pd.DataFrame, changes: pd.DataFrame):
    """Apply the log one change at a time, the obvious way."""
    live, versions, open_version = {}, [], {}

    def open_v(tid, at):
        row = live[tid]
        open_version[tid] = [tid, row["topic"], row["partitions"], row["retention_ms"], at, None]
        versions.append(open_version[tid])

    def close_v(tid, at):
        if tid in open_version:
            open_version.pop(tid)[5] = at

    for r in listing.to_dict("records"):
        live[r["topic_id"]] = dict(topic=r["topic"], partitions=r["partitions"],
                                   replication_factor=r["replication_factor"],
                                   cleanup_policy=r["cleanup_policy"], retention_ms=r["retention_ms"],
                                   is_internal=r["is_internal"], created_at=r["created_at"],
                                   updated_at=r["listed_at"])
        open_v(r["topic_id"], r["listed_at"])
    ch = changes.drop_duplicates("change_id").copy()
    ch["op"] = ch["op"].str.strip().str.upper()
    for r in ch.sort_values(["changed_at", "change_id"]).to_dict("records"):
        tid, op, at = r["topic_id"], r["op"], r["changed_at"]
        if op == "CREATE":
            close_v(tid, at)
            live[tid] = dict(topic=r["topic"], partitions=r["partitions"], replication_factor=None,
                             cleanup_policy=None, retention_ms=r["retention_ms"], is_internal=False,
                             created_at=at, updated_at=at)
            open_v(tid, at)
        elif tid not in live:
            continue
        elif op == "DELETE":
            del live[tid]
            close_v(tid, at)
        elif op in ("ALTER_PARTITIONS", "ALTER_CONFIG"):
            field = "partitions" if op == "ALTER_PARTITIONS" else "retention_ms"
            live[tid]["updated_at"] = at
            old, new = live[tid][field], r[field]
            live[tid][field] = new
            if not (old == new or (pd.isna(old) and pd.isna(new))):
                close_v(tid, at)
                open_v(tid, at)
    catalog = [(tid, v["topic"], v["partitions"], v["replication_factor"], v["cleanup_policy"],
                v["retention_ms"], v["is_internal"], v["created_at"], v["updated_at"])
               for tid, v in live.items()]
    return catalog, [tuple(v) for v in versions]


def _clean(rows):
    out = []
    for row in rows:
        out.append(tuple(None if (not isinstance(x, (str, bool)) and x is not None and pd.isna(x))
                         else (x.to_pydatetime() if isinstance(x, pd.Timestamp) else x)
                         for x in row))
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_catalog_matches_replay(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    listing = pd.read_parquet(os.path.join(folder, "broker_topics.parquet"))
    changes = pd.read_parquet(os.path.join(folder, "topic_changes.parquet"))
    expected_live, expected_versions = replay(listing, changes)
    lt, ch = read_table(spark, folder, "broker_topics"), read_table(spark, folder, "topic_changes")
    assert_same_rows(live_catalog(lt, ch).collect(), _clean(expected_live))
    assert_same_rows(catalog_history(lt, ch).collect(), _clean(expected_versions))


def test_small_log_edge_cases(spark):
    t = dt.datetime
    listing = spark.createDataFrame(
        [(1, "a", 3, 3, "delete", None, False, t(2025, 1, 1), t(2026, 5, 4)),
         (2, "b", 6, 2, "compact", 100, False, t(2025, 1, 1), t(2026, 5, 4))],
        "topic_id long, topic string, partitions int, replication_factor int, cleanup_policy string,"
        " retention_ms long, is_internal boolean, created_at timestamp, listed_at timestamp")
    changes = spark.createDataFrame(
        [(10, 1, "a", " alter_partitions\t", 6, None, t(2026, 5, 5), t(2026, 5, 5)),
         (10, 1, "a", " alter_partitions\t", 6, None, t(2026, 5, 5), t(2026, 5, 5)),
         (11, 1, "a", "ALTER_PARTITIONS", 6, None, t(2026, 5, 6), t(2026, 5, 6)),
         (12, 2, "b", "Delete", None, None, t(2026, 5, 7), t(2026, 5, 9)),
         (13, 2, "b", "ALTER_CONFIG", None, 5, t(2026, 5, 8), t(2026, 5, 8)),
         (14, 3, "c", "CREATE", 12, 7, t(2026, 5, 8), t(2026, 5, 8)),
         (15, 1, "a", "CREATE", 1, 9, t(2026, 5, 10), t(2026, 5, 10)),
         (16, 9, "z", "ALTER_CONFIG", None, 5, t(2026, 5, 10), t(2026, 5, 10))],
        "change_id long, topic_id long, topic string, op string, partitions int, retention_ms long,"
        " changed_at timestamp, logged_at timestamp")
    live = {r["topic_id"]: r for r in live_catalog(listing, changes).collect()}
    assert set(live) == {1, 3}
    assert live[1]["partitions"] == 1 and live[1]["retention_ms"] == 9
    assert live[1]["replication_factor"] is None and live[1]["updated_at"] == t(2026, 5, 10)
    assert live[3]["created_at"] == t(2026, 5, 8) and live[3]["is_internal"] is False
    hist = sorted((r["topic_id"], r["valid_from"], r["valid_to"], r["partitions"])
                  for r in catalog_history(listing, changes).collect())
    assert hist == [(1, t(2026, 5, 4), t(2026, 5, 5), 3), (1, t(2026, 5, 5), t(2026, 5, 10), 6),
                    (1, t(2026, 5, 10), None, 1), (2, t(2026, 5, 4), t(2026, 5, 7), 6),
                    (3, t(2026, 5, 8), None, 12)]


def test_partition_load_matches_composition(spark, data_root):
    import duckdb

    from brokerstat.plans.catalog_jobs import partition_load_report_job
    from brokerstat.plans.rollup_jobs import merged_slots_sql

    folder = os.path.join(data_root, "sf0.1")
    got = partition_load_report_job(spark, folder).collect()
    lt, ch = read_table(spark, folder, "broker_topics"), read_table(spark, folder, "topic_changes")
    live = live_catalog(lt, ch).toPandas()
    con = duckdb.connect()
    con.execute(f"CREATE VIEW metric_samples AS SELECT * FROM read_parquet('{folder}/metric_samples.parquet')")
    con.register("live", live)
    sql = "WITH" + merged_slots_sql(("MessagesInPerSec",), None, 1779062400 - 86400, 1779062400) + """,
        r AS (SELECT topic, avg(value) AS a, max(value) AS p FROM merged GROUP BY topic)
        SELECT topic_id, l.topic, partitions, a, p,
               CASE WHEN partitions > 0 THEN a / partitions END,
               CASE WHEN partitions > 0 THEN p / partitions END
        FROM live l LEFT JOIN r ON l.topic = r.topic WHERE NOT is_internal"""
    assert_same_rows(got, [tuple(r) for r in con.execute(sql).fetchall()])


def _replayed_live(folder):
    listing = pd.read_parquet(os.path.join(folder, "broker_topics.parquet"))
    changes = pd.read_parquet(os.path.join(folder, "topic_changes.parquet"))
    live, _ = replay(listing, changes)
    return pd.DataFrame(live, columns=["topic_id", "topic", "partitions", "replication_factor",
                                       "cleanup_policy", "retention_ms", "is_internal",
                                       "created_at", "updated_at"])


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_drift_and_silent_topics(spark, data_root, scale):
    import duckdb

    from brokerstat.plans.catalog_jobs import catalog_drift_job, silent_topics_job

    folder = os.path.join(data_root, scale)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW metric_samples AS SELECT * FROM read_parquet('{folder}/metric_samples.parquet')")
    con.register("live", _replayed_live(folder))
    drift = con.execute("""
        WITH s AS (
          SELECT split_part(path, '.', 4) AS topic, max(epoch) AS last_epoch FROM metric_samples
          WHERE len(string_split(path, '.')) = 6 AND starts_with(path, 'servers.')
            AND split_part(path, '.', 3) = 'KafkaBrokerTopicMetrics' GROUP BY 1),
        c AS (SELECT DISTINCT topic FROM live WHERE NOT is_internal)
        SELECT coalesce(s.topic, c.topic), s.topic IS NOT NULL, c.topic IS NOT NULL,
               CASE WHEN c.topic IS NULL THEN s.last_epoch END
        FROM s FULL OUTER JOIN c ON s.topic = c.topic
        WHERE (s.topic IS NULL) <> (c.topic IS NULL)""").fetchall()
    assert_same_rows(catalog_drift_job(spark, folder).collect(), drift)
    silent = con.execute(r"""
        WITH v AS (
          SELECT regexp_extract(path, '^servers\.[^.]*\.KafkaBrokerTopicMetrics\.(.+)\.MessagesInPerSec\.OneMinuteRate$', 1) AS topic,
                 epoch FROM metric_samples
          WHERE regexp_full_match(path, 'servers\.[^.]*\.KafkaBrokerTopicMetrics\..+\.MessagesInPerSec\.OneMinuteRate')
            AND value IS NOT NULL AND NOT isnan(value)),
        t AS (SELECT topic, max(epoch) AS last_value_epoch,
                     bool_or(epoch BETWEEN 1779062400 - 86400 AND 1779062400) AS recent
              FROM v GROUP BY topic)
        SELECT l.topic_id, l.topic, t.last_value_epoch FROM live l LEFT JOIN t ON l.topic = t.topic
        WHERE NOT l.is_internal AND NOT coalesce(t.recent, false)""").fetchall()
    assert_same_rows(silent_topics_job(spark, folder).collect(), silent)


def _change(i, topic_id, topic, op, partitions, hour):
    at = dt.datetime(2026, 5, 4, hour)
    return (i, topic_id, topic, op, partitions, None, at, at)


def test_catalog_table_merges_batches_of_the_log(spark, tmp_path):
    at = dt.datetime(2026, 5, 4)
    listing = spark.createDataFrame([(i, f"t{i}", 1, 2, "delete", None, False, at, at) for i in range(4)], schemas.TABLES["broker_topics"])
    frame = lambda rows: spark.createDataFrame(rows, schemas.TABLES["topic_changes"])
    first = [_change(1, 0, "t0", "ALTER_PARTITIONS", 8, 9), _change(2, 1, "t1", "DELETE", None, 3), _change(3, 7, "new", "CREATE", 5, 4)]
    late = [_change(4, 0, "t0", " alter_partitions", 4, 6), _change(5, 1, "t1", "ALTER_PARTITIONS", 9, 2), _change(6, 7, "new", "delete\t", None, 8)]
    path = str(tmp_path / "catalog")
    merge_catalog(spark, listing, frame(first), path)
    merged = merge_catalog(spark, listing, frame(late + first[:1]), path).collect()
    assert_same_rows(merged, live_catalog(listing, frame(first + late)).collect())
    assert {(r["topic"], r["partitions"]) for r in merged} == {("t0", 8), ("t2", 1), ("t3", 1)}
    versions = sorted(p.name for p in (tmp_path / "catalog" / "live").iterdir())
    assert_same_rows(merge_catalog(spark, listing, frame(late), path).collect(), merged)
    assert sorted(p.name for p in (tmp_path / "catalog" / "live").iterdir()) == versions


def test_deleted_topics_are_found_by_their_whole_name(spark):
    changes = spark.createDataFrame([_change(1, 1, "my.topic", "DELETE", None, 1), _change(2, 2, "MessagesInPerSec", "DELETE", None, 1)],
                                    schemas.TABLES["topic_changes"])
    paths = ["servers.h.KafkaBrokerTopicMetrics.my.topic.MessagesInPerSec.OneMinuteRate", "servers.h.KafkaBrokerTopicMetrics.MessagesInPerSec.OneMinuteRate"]
    samples = spark.createDataFrame([(p, 1777900000, 1.0, dt.datetime(2026, 5, 4, 2)) for p in paths], schemas.METRIC_SAMPLES)
    assert [(r["topic"], r["n_rows"]) for r in samples_after_delete(samples, changes).collect()] == [("my.topic", 1)]


def test_ageing_in_steps_equals_ageing_once(spark):
    hour = 1777852800
    rows = [("p", hour + 60 * i, None if i % 7 == 0 else float(i % 50)) for i in range(0, 20_000, 3)]
    store = spark.createDataFrame(rows, "path string, epoch long, value double")
    later = hour + 12 * 86400
    steps = aged_samples(aged_samples(aged_samples(store, hour + 4 * 86400), hour + 9 * 86400), later)
    assert_same_rows(steps.collect(), aged_samples(store, later).collect())
