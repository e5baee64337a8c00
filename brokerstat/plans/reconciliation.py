"""Whether the render endpoint and the sample store give the same rates, run by run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brokerstat.functions.timefmt import slot_of
from brokerstat.operators.responses import series_decode
from brokerstat.operators.samples import topic_slots
from brokerstat.plans.response_jobs import SERIES_DECODE_SQL, responses_table
from brokerstat.plans.rollup_jobs import merged_slots_sql
from brokerstat.session import work_dir
from brokerstat.sources.tables import samples as read_samples

HOUR, SLOT = 3600, 60


def endpoint_store_reconciliation(series: DataFrame, samples: DataFrame) -> DataFrame:
    """Per run and target: the mean of the endpoint's points, and that of the store's merged slots in
    the minutes they cover.

    ``series`` are decoded replies.  Repeated series count as often as they appear.  Targets that
    the store doesn't know keep their row.
    """
    spark = series.sparkSession
    points = series.select("run_id", "target", F.explode("datapoints").alias("p")).select(
        "run_id", "target", F.get("p", F.lit(0)).alias("value"), F.get("p", F.lit(1)).cast("long").alias("epoch"))
    path = work_dir(spark, "reply_rates")
    points.groupBy("run_id", "target").agg(
        F.min("epoch").alias("first_epoch"), F.max("epoch").alias("last_epoch"), F.avg("value").alias("reply_rate")).write.parquet(path)
    replies = spark.read.parquet(path)
    slots = topic_slots(samples).where("value is not null").withColumn("hour", slot_of("epoch", HOUR))
    # A run's minutes meet the slots of the hours they lie in.  Ranges reach no further than the samples.
    span = samples.agg(F.min("epoch").alias("from"), F.max("epoch").alias("to"))
    start = slot_of(F.greatest(F.col("first_epoch") - SLOT, F.col("from") - HOUR), HOUR)
    end = slot_of(F.least("last_epoch", "to"), HOUR)
    hours = replies.join(F.broadcast(span)).where(start <= end).select(
        "run_id", "target", "first_epoch", "last_epoch", F.explode(F.sequence(start, end, F.lit(HOUR).cast("long"))).alias("hour"))
    inside = (F.col("epoch") > F.col("first_epoch") - SLOT) & (F.col("epoch") <= F.col("last_epoch"))
    stored = hours.join(slots.withColumnRenamed("topic", "target"), ["target", "hour"]).where(inside).groupBy("run_id", "target").agg(
        F.avg("value").alias("sample_rate"))
    same = F.col("s.run_id").eqNullSafe(F.col("r.run_id")) & (F.col("s.target") == F.col("r.target"))
    return replies.alias("r").join(stored.alias("s"), same, "left").select(
        "r.run_id", "r.target", "first_epoch", "last_epoch", "reply_rate", "sample_rate",
        F.when(F.col("sample_rate") != 0, F.col("reply_rate") / F.col("sample_rate")).alias("ratio"))


def endpoint_store_reconciliation_job(spark: SparkSession, folder: str) -> DataFrame:
    return endpoint_store_reconciliation(series_decode(responses_table(spark, folder)), read_samples(spark, folder))


ENDPOINT_STORE_RECONCILIATION_SQL = f"WITH d AS ({SERIES_DECODE_SQL})," + merged_slots_sql() + """,
p AS (SELECT run_id, target, unnest(datapoints) AS p FROM d),
r AS (SELECT run_id, target, CAST(min(p[2]) AS BIGINT) AS a, CAST(max(p[2]) AS BIGINT) AS b, avg(p[1]) AS reply FROM p GROUP BY ALL),
s AS (SELECT r.*, (SELECT avg(value) FROM merged m WHERE m.topic = r.target AND slot > a - 60 AND slot <= b) AS stored FROM r)
SELECT run_id, target, a AS first_epoch, b AS last_epoch, reply AS reply_rate, stored AS sample_rate,
       CASE WHEN stored <> 0 THEN reply / stored END AS ratio
FROM s
"""
