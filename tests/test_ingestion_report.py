from brokerstat.plans.ingestion import (INGESTION_REPORT_AVG_SQL, INGESTION_REPORT_SQL,
                                        ingestion_report_avg_job, ingestion_report_job)
from tests.conftest import assert_same_rows, duck_rows


def test_sum_report_matches_sql(spark, sf001):
    got = ingestion_report_job(spark, sf001).collect()
    assert got[0]["target"] == "app_in_.*"
    values = [r["message_count"] for r in got[1:]]
    assert values == sorted(values, reverse=True)
    assert_same_rows(got, duck_rows(sf001, INGESTION_REPORT_SQL))


def test_avg_report_matches_sql(spark, sf001):
    got = ingestion_report_avg_job(spark, sf001).collect()
    assert_same_rows(got, duck_rows(sf001, INGESTION_REPORT_AVG_SQL))


def test_reports_on_odd_rows(spark, odd):
    assert_same_rows(ingestion_report_job(spark, odd).collect(), duck_rows(odd, INGESTION_REPORT_SQL))
    assert_same_rows(ingestion_report_avg_job(spark, odd).collect(),
                     duck_rows(odd, INGESTION_REPORT_AVG_SQL))
