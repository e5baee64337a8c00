"""Live reports against scripted endpoints: what they are asked, and what becomes of their replies."""

from __future__ import annotations

import datetime as dt
import http.client
import json
import urllib.parse
import urllib.request

import pytest

from brokerstat import schemas
from brokerstat.plans.ingestion import ReportSpec
from brokerstat.plans.live import report_from_requests, report_requests, run_configured_live
from brokerstat.sources.render import http_get, render_fetch

BYTES = ReportSpec(regex="app_.*", pattern="servers.*.KafkaBrokerTopicMetrics.*.BytesInPerSec.OneMinuteRate",
                   as_of=7200, lookback=600, k=3)


def series(url: str) -> str:
    """A made-up reply: each topic's rate is the number in its name."""
    target = urllib.parse.parse_qs(urllib.parse.urlparse(url).query)["target"][0]
    topics = target.split("{")[1].split("}")[0].split(",")
    return json.dumps([{"target": t, "datapoints": [[float(t.split("_")[1]), 6900], [None, 6960]]} for t in topics])


def cuts_off_first(request: dict, attempt: int):
    if attempt == 1:
        raise http.client.IncompleteRead(b"[{", 100)
    return 200, series(request["url"])


def test_a_byte_rate_report_asks_for_its_own_series_and_range(spark):
    topics = spark.createDataFrame([(f"app_{i}",) for i in range(12)] * 2 + [("other_1",)], "topic string")
    requests = report_requests(topics, BYTES, "render.example")
    asked = [urllib.parse.parse_qs(urllib.parse.urlparse(r["url"]).query) for r in requests.orderBy("batch_id").collect()]
    assert [(a["from"], a["until"]) for a in asked] == [(["6600"], ["7200"])] * 2
    assert asked[1]["target"] == ["aliasByNode(sumSeriesWithWildcards(servers.*.KafkaBrokerTopicMetrics.{app_8,app_9}.BytesInPerSec.OneMinuteRate, 1), 2)"]
    report = report_from_requests(requests, BYTES, cuts_off_first, backoff=0.0).collect()
    assert [tuple(r) for r in report] == [("7200", "app_.*", 66.0), ("6960", "app_11", 11.0), ("6960", "app_10", 10.0), ("6960", "app_9", 9.0)]


def test_a_reply_cut_off_halfway_is_asked_for_again(spark, monkeypatch):
    class Reply:
        status = 200

        def __enter__(self):
            return self

        def __exit__(self, *_):
            return None

        def read(self):
            raise http.client.IncompleteRead(b"[", 5)

    monkeypatch.setattr(urllib.request, "urlopen", lambda *_, **__: Reply())
    with pytest.raises(http.client.HTTPException):
        http_get({"url": "http://render.example"}, 1)
    requests = spark.createDataFrame([(1, "http://render.example/?target={app_4}")], "batch_id long, url string")
    attempts = render_fetch(requests, cuts_off_first, backoff=0.0).orderBy("attempt").collect()
    assert [(r["attempt"], r["status"]) for r in attempts] == [(1, None), (2, 200)]


def test_configured_jobs_run_live(spark, capsys):
    target = "aliasByNode(sumSeriesWithWildcards(servers.*.KafkaBrokerTopicMetrics.{topics}.MessagesInPerSec.OneMinuteRate, 1), 2)"
    at = dt.datetime(1970, 1, 1, 2)
    row = lambda i, regex, agg, sent: (i, f"job {i}", regex, target, agg, "-10min", at, 2, not sent, "out" if sent else None)
    rows = [row(5, "app_.*", "sum", True), row(9, "app_1.*", " AVG", False), row(11, "none_.*", "sum", False), row(12, "app_.*", "max", True)]
    names = [f.name for f in schemas.TABLES["report_settings"]]
    assert names == ["setting_id", "app_name", "topic_regex", "target", "aggregation", "lookback", "as_of", "top_k", "console_writer", "output_topic"]
    settings = spark.createDataFrame(rows, schemas.TABLES["report_settings"])
    topics = spark.createDataFrame([(f"app_{i}",) for i in range(25)], "topic string")
    reports = run_configured_live(settings, topics, "render.example", 0, cuts_off_first, backoff=0.0, dry_run=True)
    assert sorted(map(tuple, reports.collect())) == [
        (5, 0, "7200", "app_.*", 300.0), (5, 1, "6960", "app_24", 24.0), (5, 2, "6960", "app_23", 23.0),
        (9, 0, "7200", "app_1.*", 146.0), (9, 1, "6960", "app_19", 19.0), (9, 2, "6960", "app_18", 18.0), (11, 0, "7200", "none_.*", 0.0)]
    assert run_configured_live(settings.limit(0), topics, "render.example", 0, cuts_off_first).count() == 0
