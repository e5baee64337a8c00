"""Jobs over saved series: reducers, records, ranking and the report built from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brokerstat.operators import report as rep
from brokerstat.operators import series as ser
from brokerstat.plans.ingestion import DEFAULT_REGEX, SPAN_END
from brokerstat.sources.series_files import series_source
from brokerstat.sources.tables import table_path


def saved_series(spark: SparkSession, folder: str) -> DataFrame:
    return series_source(spark, table_path(folder, "saved_series"), "parquet")


def series_source_job(spark: SparkSession, folder: str) -> DataFrame:
    return saved_series(spark, folder)


def datapoints_unnest_job(spark: SparkSession, folder: str) -> DataFrame:
    return ser.datapoints_unnest(saved_series(spark, folder))


def series_sum_job(spark: SparkSession, folder: str) -> DataFrame:
    return ser.series_sum(saved_series(spark, folder))


def series_count_job(spark: SparkSession, folder: str) -> DataFrame:
    return ser.series_count(saved_series(spark, folder))


def series_avg_job(spark: SparkSession, folder: str) -> DataFrame:
    return ser.series_avg(saved_series(spark, folder))


def series_last_ts_job(spark: SparkSession, folder: str) -> DataFrame:
    return ser.series_last_ts(saved_series(spark, folder))


def series_record_job(spark: SparkSession, folder: str) -> DataFrame:
    return ser.series_record(saved_series(spark, folder), "sum")


def drop_null_values_job(spark: SparkSession, folder: str) -> DataFrame:
    return ser.drop_null_values(ser.series_record(saved_series(spark, folder), "avg"))


def grand_total_job(spark: SparkSession, folder: str) -> DataFrame:
    return rep.grand_total(ser.series_record(saved_series(spark, folder), "sum"))


def sort_by_value_job(spark: SparkSession, folder: str) -> DataFrame:
    return rep.sort_by_value(ser.series_record(saved_series(spark, folder), "sum"))


def top_k_job(spark: SparkSession, folder: str) -> DataFrame:
    return rep.top_k(ser.series_record(saved_series(spark, folder), "sum"), 20)


def total_row_job(spark: SparkSession, folder: str) -> DataFrame:
    return rep.total_row(ser.series_record(saved_series(spark, folder), "sum"), DEFAULT_REGEX,
                         SPAN_END)


def union_total_job(spark: SparkSession, folder: str) -> DataFrame:
    records = ser.series_record(saved_series(spark, folder), "sum")
    return rep.union_total(rep.total_row(records, DEFAULT_REGEX, SPAN_END), rep.top_k(records, 20))


def series_report(series: DataFrame, label: str | None, as_of: int, k: int = 20,
                  agg: str = "sum") -> DataFrame:
    """The ingestion report from ready-made series; the label filters nothing."""
    records = ser.series_record(series, agg)
    if ser.check_aggregation(agg) == "avg":
        records = ser.drop_null_values(records)
    return rep.assemble_report(records, label, as_of, k)


def ingestion_report_from_series_job(spark: SparkSession, folder: str) -> DataFrame:
    return series_report(saved_series(spark, folder), DEFAULT_REGEX, SPAN_END, 20, "sum")


def duplicate_target_series(series: DataFrame) -> DataFrame:
    """Targets held by several series, which reports keep as separate records."""
    return (series.groupBy("target")
            .agg(F.count(F.lit(1)).alias("n_series"),
                 F.sum(F.size("datapoints")).cast("long").alias("n_points"),
                 (F.min("datapoints") == F.max("datapoints")).alias("all_identical"))
            .filter(F.col("n_series") >= 2))


def duplicate_target_series_job(spark: SparkSession, folder: str) -> DataFrame:
    return duplicate_target_series(saved_series(spark, folder))


_POINTS = "datapoints"
_SUM = f"list_reduce(list_transform({_POINTS}, lambda p: coalesce(p[1], 0.0)), lambda a, b: a + b, 0.0)"
_CNT = f"len(list_filter({_POINTS}, lambda p: p[1] IS NOT NULL))"
_LAST = f"CAST(list_max(list_transform({_POINTS}, lambda p: p[2])) AS BIGINT)"

SERIES_SUM_SQL = f"SELECT target, {_SUM} AS value FROM saved_series WHERE len({_POINTS}) > 0"
SERIES_COUNT_SQL = f"SELECT target, CAST({_CNT} AS BIGINT) AS n FROM saved_series"
SERIES_AVG_SQL = (f"SELECT target, CASE WHEN {_CNT} > 0 THEN {_SUM} / {_CNT} END AS value "
                  f"FROM saved_series WHERE len({_POINTS}) > 0")
SERIES_LAST_TS_SQL = f"SELECT target, {_LAST} AS epoch FROM saved_series WHERE len({_POINTS}) > 0"
SERIES_RECORD_SQL = (f"SELECT CAST({_LAST} AS VARCHAR) AS at_timestamp, target, {_SUM} AS value "
                     f"FROM saved_series WHERE len({_POINTS}) > 0")
_AVG_RECORDS = (f"SELECT CAST({_LAST} AS VARCHAR) AS at_timestamp, target, "
                f"CASE WHEN {_CNT} > 0 THEN {_SUM} / {_CNT} END AS value "
                f"FROM saved_series WHERE len({_POINTS}) > 0")
DROP_NULL_VALUES_SQL = f"SELECT * FROM ({_AVG_RECORDS}) WHERE value IS NOT NULL"
GRAND_TOTAL_SQL = (f"SELECT coalesce(sum(value), 0.0) AS total, count(*) AS n_records "
                   f"FROM ({SERIES_RECORD_SQL})")
SORT_BY_VALUE_SQL = (f"SELECT CAST(row_number() OVER (ORDER BY value DESC, target, "
                     f"CAST(at_timestamp AS BIGINT)) AS INTEGER) AS position, at_timestamp, "
                     f"target, value FROM ({SERIES_RECORD_SQL})")
TOP_K_SQL = f"SELECT * FROM ({SORT_BY_VALUE_SQL}) WHERE position <= 20"
TOTAL_ROW_SQL = (f"SELECT '1779062400' AS at_timestamp, 'app_in_.*' AS target, "
                 f"coalesce(sum(value), 0.0) AS message_count FROM ({SERIES_RECORD_SQL})")
UNION_TOTAL_SQL = (f"SELECT 0 AS position, * FROM ({TOTAL_ROW_SQL}) UNION ALL "
                   f"SELECT position, at_timestamp, target, value FROM ({TOP_K_SQL})")
INGESTION_REPORT_FROM_SERIES_SQL = (f"SELECT at_timestamp, target, message_count "
                                    f"FROM ({UNION_TOTAL_SQL})")
DUPLICATE_TARGET_SERIES_SQL = f"""
SELECT target, count(*) AS n_series, CAST(sum(len({_POINTS})) AS BIGINT) AS n_points,
       count(DISTINCT {_POINTS}) = 1 AS all_identical
FROM saved_series GROUP BY target HAVING count(*) >= 2
"""
