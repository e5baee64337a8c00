"""Traffic models: planted shifts, held-out forecast accuracy, brute-force baselines."""

from __future__ import annotations

import math
import os

import numpy as np
from pyspark.sql import functions as F

from brokerstat.plans.traffic_models import (anomaly_scores, forecast, hourly_rates,
                                             level_shifts, profile_clusters)
from brokerstat.sources.tables import samples as read_samples

T0 = 1777852800
SCHEMA = "topic string, hour_start long, avg_rate double"


def _hourly(spark, series: dict[str, list[float]]):
    rows = [(t, T0 + i * 3600, float(v)) for t, vals in series.items() for i, v in enumerate(vals)]
    return spark.createDataFrame(rows, SCHEMA)


def test_planted_level_shift_is_found_once(spark):
    rng = np.random.default_rng(3)
    # A made-up topic that steps from about 100 to about 300 at hour 60.
    vals = list(100 + rng.normal(0, 5, 60)) + list(300 + rng.normal(0, 5, 60))
    flat = list(50 + rng.normal(0, 5, 120))
    shifts = level_shifts(_hourly(spark, {"stepper": vals, "flat": flat})).collect()
    assert [(r["topic"], r["shift_at"]) for r in shifts] == [("stepper", T0 + 60 * 3600)]
    assert 1.5 < shifts[0]["change_ratio"] < 2.5


def test_forecast_beats_naive_baselines_on_held_out_day(spark, data_root):
    hourly = hourly_rates(read_samples(spark, os.path.join(data_root, "sf0.1"))).cache()
    cutoff = hourly.agg(F.max("hour_start")).collect()[0][0] - 86400
    train = hourly.filter(F.col("hour_start") <= cutoff)
    held = hourly.filter(F.col("hour_start") > cutoff).withColumnRenamed("avg_rate", "actual")
    pred = forecast(train).join(held, ["topic", "hour_start"])
    week = train.filter(F.col("hour_start") > cutoff - 7 * 86400).groupBy("topic").agg(
        F.avg("avg_rate").alias("week_mean"), F.median("avg_rate").alias("week_median"),
        F.max_by("avg_rate", "hour_start").alias("last_hour"))
    errors = pred.join(week, "topic").select(
        *[F.abs(F.col(c) - F.col("actual")).alias(c)
          for c in ("forecast", "week_mean", "week_median", "last_hour")]).toPandas()
    assert len(errors) > 100
    for baseline in ("week_mean", "week_median", "last_hour"):
        assert errors["forecast"].mean() < errors[baseline].mean()
        assert errors["forecast"].median() < errors[baseline].median()
    hourly.unpersist()


def test_anomaly_baseline_matches_pandas(spark, data_root):
    hourly = hourly_rates(read_samples(spark, os.path.join(data_root, "sf0.01")))
    got = anomaly_scores(hourly).toPandas().set_index(["topic", "hour_start"]).sort_index()
    pdf = hourly.toPandas()
    pdf["hod"] = (pdf["hour_start"] % 86400) // 3600
    g = pdf.groupby(["topic", "hod"])["avg_rate"]
    pdf["expected"] = g.transform(lambda s: s.quantile(0.5))
    pdf["spread"] = (g.transform(lambda s: s.quantile(0.75)) - g.transform(lambda s: s.quantile(0.25))) / 1.349
    want = pdf.set_index(["topic", "hour_start"]).sort_index()
    assert len(got) == len(want)
    assert np.allclose(got["expected"], want["expected"]) and np.allclose(got["spread"], want["spread"])
    flagged = got[got["is_anomaly"]]
    assert all(abs(s) > 4 for s in flagged["score"])


def test_profile_clusters_separate_planted_shapes(spark):
    def day(peak):
        return [100.0 if h == peak else 1.0 for h in range(24)] * 3

    series = {f"morning_{i}": day(8) for i in range(4)}
    series.update({f"night_{i}": day(22) for i in range(4)})
    got = {r["topic"]: (r["cluster"], r["peak_hour"]) for r in
           profile_clusters(_hourly(spark, series), k=2).collect()}
    assert len(got) == 8
    assert len({got[f"morning_{i}"][0] for i in range(4)}) == 1
    assert len({got[f"night_{i}"][0] for i in range(4)}) == 1
    assert got["morning_0"][0] != got["night_0"][0]
    assert got["morning_0"][1] == 8 and got["night_0"][1] == 22
    assert not any(math.isnan(c) for c, _ in got.values())
