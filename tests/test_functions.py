"""Column helpers: UTC days and hours from epochs, glob literals and lengths, slots."""

import datetime as dt

from brokerstat.functions import (glob_literal_prefix, glob_literal_suffix, glob_node_count, slot_of,
                                  slot_range_filter, utc_day, utc_hour)


def test_utc_day_and_hour_ignore_the_session_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        df = spark.createDataFrame([(1779062399,), (1779062400,), (-1,), (0,)], "epoch long")
        got = [tuple(r) for r in df.select(utc_day("epoch"), utc_hour("epoch"), slot_of("epoch")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert got == [(dt.date(2026, 5, 17), 23, 1779062340), (dt.date(2026, 5, 18), 0, 1779062400),
                   (dt.date(1969, 12, 31), 23, -60), (dt.date(1970, 1, 1), 0, 0)]


def test_slot_range_filter_is_exact_at_the_edges(spark):
    df = spark.createDataFrame([(e,) for e in (539, 540, 599, 600, 659, 660)], "epoch long")
    kept = [r[0] for r in df.filter(slot_range_filter(540, 600)).collect()]
    assert kept == [540, 599, 600, 659]


def test_glob_literals_and_length():
    glob = "servers.*.KafkaBrokerTopicMetrics.*.{MessagesInPerSec,BytesInPerSec}.OneMinuteRate"
    assert glob_literal_prefix(glob) == "servers."
    assert glob_literal_suffix(glob) == ".OneMinuteRate"
    assert glob_node_count(glob) == 6
    assert glob_node_count("a.{b.c,d}.e") is None
    assert glob_literal_prefix("a.b") == "a.b" and glob_literal_suffix("*") == ""
