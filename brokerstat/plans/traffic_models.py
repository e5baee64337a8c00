"""Traffic models on hourly topic rates: level shifts, forecasts, anomalies, clusters.

All four start from the hourly roll-up (one row per topic and hour), so their
per-topic windows hold at most one row per hour of history however many raw
samples a hot topic sends.

* :func:`level_shifts` compares the day before each hour with the day from it
  on and keeps the strongest change in its neighbourhood.
* :func:`forecast` predicts the next day from the topic's median hour-of-day
  profile over the last week, scaled by the last day's median level.
* :func:`anomaly_scores` learns each topic's robust hour-of-day baseline
  (median and inter-quartile spread) and scores every hour against it.
* :func:`profile_clusters` groups topics by the shape of their daily profile
  with Spark ML's distributed k-means.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brokerstat.plans.rollup_jobs import hourly_rollup
from brokerstat.session import work_dir
from brokerstat.sources.tables import samples as read_samples

HOUR = 3600
DAY = 86400


def hourly_rates(samples: DataFrame) -> DataFrame:
    """``topic, hour_start, avg_rate`` for hours with a real merged message-in value."""
    return hourly_rollup(samples).filter(F.col("avg_rate").isNotNull()) \
        .select("topic", "hour_start", "avg_rate")


def stored_hourly_rates(samples: DataFrame) -> DataFrame:
    """:func:`hourly_rates` written once, for models that use them several times."""
    rates, path = hourly_rates(samples), work_dir(samples.sparkSession, "hourly_rates")
    rates.write.parquet(path)
    return samples.sparkSession.read.schema(rates.schema).parquet(path)


def level_shifts(hourly: DataFrame, window_hours: int = 24, min_hours: int = 12,
                 threshold: float = 3.0) -> DataFrame:
    """Hours where a topic's level changes lastingly.

    For each hour, the ``window_hours`` before it and the ``window_hours`` from
    it on are compared: ``score`` is the difference of their means over the
    pooled standard deviation.  Hours with ``|score| > threshold`` and enough
    data on both sides are candidates; only the strongest candidate within
    ``window_hours`` either side is reported.
    """
    span = window_hours * HOUR
    by_time = Window.partitionBy("topic").orderBy("hour_start")
    before = by_time.rangeBetween(-span, -HOUR)
    after = by_time.rangeBetween(0, span - HOUR)
    stats = hourly.select(
        "topic", "hour_start",
        F.count("avg_rate").over(before).alias("_nb"), F.avg("avg_rate").over(before).alias("level_before"),
        F.var_samp("avg_rate").over(before).alias("_vb"),
        F.count("avg_rate").over(after).alias("_na"), F.avg("avg_rate").over(after).alias("level_after"),
        F.var_samp("avg_rate").over(after).alias("_va"))
    pooled = F.sqrt((F.col("_vb") + F.col("_va")) / 2)
    scored = stats.filter((F.col("_nb") >= min_hours) & (F.col("_na") >= min_hours)) \
        .withColumn("score", F.when(pooled > 0, (F.col("level_after") - F.col("level_before")) / pooled)) \
        .filter(F.abs("score") > threshold)
    near = Window.partitionBy("topic").orderBy("hour_start").rangeBetween(-span, span)
    peaks = scored.withColumn("_best", F.max(F.abs("score")).over(near)) \
        .filter(F.abs("score") == F.col("_best"))
    ratio = F.when(F.col("level_before") != 0, F.col("level_after") / F.col("level_before") - 1)
    return peaks.select("topic", F.col("hour_start").alias("shift_at"), "level_before", "level_after",
                        ratio.alias("change_ratio"), "score")


def forecast(hourly: DataFrame, history_days: int = 7, horizon_hours: int = 24,
             spike_factor: float = 4.0) -> DataFrame:
    """Next ``horizon_hours`` of each topic's hourly rate after its last observed hour.

    ``forecast = profile(hour of day) * level``: the profile is the topic's
    median rate per hour of day over the last ``history_days``; the level is
    the median of its last day over the median of that whole history (1 when
    undefined).  Medians keep the rare spikes of the feed from leaking into
    the next day.  Hours of day without history use the overall median.
    Exact medians are cheap here: a group holds one value per hour.
    """
    last = hourly.groupBy("topic").agg(F.max("hour_start").alias("_last"),
                                       F.median("avg_rate").alias("_overall"))
    recent = hourly.join(last, "topic").filter(F.col("hour_start") > F.col("_last") - history_days * DAY)
    # Hours far above the topic's usual level are spikes of the feed, not
    # traffic to plan for; they are left out of profile and level.
    recent = recent.filter(~(F.col("avg_rate") > F.col("_overall") * spike_factor))
    stats = recent.groupBy("topic", "_last").agg(
        F.median("avg_rate").alias("_mid"), F.count(F.lit(1)).alias("n_history"),
        F.median(F.when(F.col("hour_start") > F.col("_last") - DAY, F.col("avg_rate"))).alias("_day_mid"))
    level = F.coalesce(F.when(F.col("_mid") != 0, F.col("_day_mid") / F.col("_mid")), F.lit(1.0))
    stats = stats.withColumn("_level", level)
    profile = recent.groupBy("topic", (F.pmod("hour_start", F.lit(DAY)) / HOUR).cast("int").alias("_hod")) \
        .agg(F.median("avg_rate").alias("_profile"))
    future = stats.withColumn("_step", F.explode(F.sequence(F.lit(1), F.lit(horizon_hours)))) \
        .withColumn("hour_start", F.col("_last") + F.col("_step") * HOUR) \
        .withColumn("_hod", (F.pmod("hour_start", F.lit(DAY)) / HOUR).cast("int"))
    out = future.join(profile, ["topic", "_hod"], "left")
    return out.select("topic", "hour_start",
                      (F.coalesce("_profile", "_mid") * F.col("_level")).alias("forecast"),
                      "n_history")


def anomaly_scores(hourly: DataFrame, threshold: float = 4.0, min_history: int = 5) -> DataFrame:
    """Each hour scored against its topic's robust hour-of-day baseline.

    Baseline per (topic, hour of day): the median and the inter-quartile range
    (scaled to a normal standard deviation) over the whole history, exact
    percentiles since a group holds one value per day.  ``is_anomaly`` when
    ``|score| > threshold`` and the baseline has ``min_history`` days.
    """
    hod = (F.pmod("hour_start", F.lit(DAY)) / HOUR).cast("int")
    rates = hourly.withColumn("_hod", hod)
    base = rates.groupBy("topic", "_hod").agg(
        F.percentile("avg_rate", [0.25, 0.5, 0.75]).alias("_q"), F.count(F.lit(1)).alias("n_history"))
    base = base.select("topic", "_hod", "n_history", F.col("_q")[1].alias("expected"),
                       ((F.col("_q")[2] - F.col("_q")[0]) / F.lit(1.349)).alias("spread"))
    scored = rates.join(base, ["topic", "_hod"])
    # A flat history has no spread; a hundredth of its level stands in, so that a jump shows.
    unit = F.when(F.col("spread") > 0, F.col("spread")).otherwise(F.greatest(0.01 * F.abs("expected"), F.lit(1e-6)))
    score = (F.col("avg_rate") - F.col("expected")) / unit
    return scored.select("topic", "hour_start", "avg_rate", "expected", "spread", score.alias("score"),
                         F.coalesce((F.abs(score) > threshold) & (F.col("n_history") >= min_history),
                                    F.lit(False)).alias("is_anomaly"))


def daily_profiles(hourly: DataFrame) -> DataFrame:
    """Per topic, the share of its traffic in each hour of the day (24 columns ``h00``..``h23``)."""
    hod = (F.pmod("hour_start", F.lit(DAY)) / HOUR).cast("int")
    per_hod = hourly.groupBy("topic", hod.alias("_hod")).agg(F.avg("avg_rate").alias("_r"))
    wide = per_hod.groupBy("topic").pivot("_hod", list(range(24))).agg(F.first("_r")).fillna(0.0)
    cols = [F.col(str(h)) for h in range(24)]
    total = sum(cols[1:], cols[0])
    return wide.select("topic", *[F.when(total != 0, F.col(str(h)) / total).otherwise(0.0)
                                  .alias(f"h{h:02d}") for h in range(24)])


def profile_clusters(hourly: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """``topic, cluster, peak_hour``: topics grouped by daily shape with k-means."""
    profiles = daily_profiles(hourly)
    features = VectorAssembler(inputCols=[f"h{h:02d}" for h in range(24)], outputCol="features") \
        .transform(profiles)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(features)
    clustered = model.transform(features)
    peak = F.array_position(F.array(*[F.col(f"h{h:02d}") for h in range(24)]),
                            F.array_max(F.array(*[F.col(f"h{h:02d}") for h in range(24)]))) - 1
    return clustered.select("topic", F.col("cluster").cast("int"), peak.cast("int").alias("peak_hour"))


def rate_level_shifts_job(spark: SparkSession, folder: str) -> DataFrame:
    return level_shifts(hourly_rates(read_samples(spark, folder)))


def rate_forecast_job(spark: SparkSession, folder: str) -> DataFrame:
    return forecast(stored_hourly_rates(read_samples(spark, folder)))


def rate_anomaly_model_job(spark: SparkSession, folder: str) -> DataFrame:
    return anomaly_scores(stored_hourly_rates(read_samples(spark, folder)))


def topic_profile_clusters_job(spark: SparkSession, folder: str) -> DataFrame:
    return profile_clusters(stored_hourly_rates(read_samples(spark, folder)))
