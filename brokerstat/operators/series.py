"""Reducers over rendered series ``(target, datapoints, ...)``.

A datapoint is ``[value or null, epoch seconds]``, value first.  The nested
reducers run as higher-order functions on each row, so reducing a series costs
no shuffle; :func:`datapoints_unnest` gives the long form when one is needed.
Values are summed in point order, as the report always has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

AGGREGATIONS = ("sum", "avg")


def check_aggregation(agg: str | None) -> str:
    """Normalise an aggregation name; anything but sum or avg is an error."""
    norm = (agg or "").strip().lower()
    if norm not in AGGREGATIONS:
        raise ValueError(f"aggregation must be 'sum' or 'avg', got {agg!r}")
    return norm


def _points(datapoints="datapoints") -> Column:
    return F.col(datapoints) if isinstance(datapoints, str) else datapoints


def point_value(p: Column) -> Column:
    return F.get(p, 0)


def point_epoch(p: Column) -> Column:
    return F.get(p, 1)


def values_sum(datapoints="datapoints") -> Column:
    """Sum of the non-null values; 0.0 when every value is null."""
    return F.aggregate(_points(datapoints), F.lit(0.0).cast("double"),
                       lambda acc, p: acc + F.coalesce(point_value(p), F.lit(0.0)))


def values_count(datapoints="datapoints") -> Column:
    """Number of non-null values, zeros included; 0 for an empty series."""
    return F.size(F.filter(_points(datapoints), lambda p: point_value(p).isNotNull())).cast("long")


def values_avg(datapoints="datapoints") -> Column:
    """Mean of the non-null values (gaps are not zeros); null when there are none."""
    return F.try_divide(values_sum(datapoints), values_count(datapoints).cast("double"))


def last_epoch(datapoints="datapoints") -> Column:
    """Greatest timestamp over all points, null-valued points included."""
    return F.array_max(F.transform(_points(datapoints), point_epoch)).cast("long")


def has_points(datapoints="datapoints") -> Column:
    return F.size(_points(datapoints)) > 0


def series_sum(series: DataFrame) -> DataFrame:
    return series.filter(has_points()).select("target", values_sum().alias("value"))


def series_count(series: DataFrame) -> DataFrame:
    return series.select("target", F.coalesce(values_count(), F.lit(0).cast("long")).alias("n"))


def series_avg(series: DataFrame) -> DataFrame:
    return series.filter(has_points()).select("target", values_avg().alias("value"))


def series_last_ts(series: DataFrame) -> DataFrame:
    return series.filter(has_points()).select("target", last_epoch().alias("epoch"))


def series_record(series: DataFrame, agg: str = "sum") -> DataFrame:
    """One record per series with points: ``at_timestamp, target, value``.

    Sum mode gives 0.0 for an all-null series; avg mode gives null, which
    :func:`drop_null_values` removes before ranking.
    """
    agg = check_aggregation(agg)
    value = values_sum() if agg == "sum" else values_avg()
    return series.filter(has_points()).select(
        last_epoch().cast("string").alias("at_timestamp"), "target", value.alias("value"))


def drop_null_values(records: DataFrame) -> DataFrame:
    return records.filter(F.col("value").isNotNull())


def datapoints_unnest(series: DataFrame) -> DataFrame:
    """One row per point: ``series_id, target, point_index, epoch, value``.

    ``series_id`` is unique per input row, so series sharing a target stay
    apart; null values are kept and a series with no points yields no rows.
    """
    tagged = series.withColumn("series_id", F.monotonically_increasing_id().cast("string"))
    return tagged.select("series_id", "target", F.posexplode("datapoints").alias("pos", "p")) \
        .select("series_id", "target", F.col("pos").cast("int").alias("point_index"),
                point_epoch(F.col("p")).cast("long").alias("epoch"),
                point_value(F.col("p")).alias("value"))


def long_form_record(points: DataFrame, agg: str = "sum") -> DataFrame:
    """Series records computed from the long form (a grouped aggregate)."""
    agg = check_aggregation(agg)
    value = F.coalesce(F.sum("value"), F.lit(0.0)) if agg == "sum" else F.avg("value")
    return points.groupBy("series_id", "target").agg(
        F.max("epoch").cast("string").alias("at_timestamp"), value.alias("value")) \
        .select("at_timestamp", "target", "value")
