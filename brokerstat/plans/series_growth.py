"""Branches of the metric tree that hold most series: where a metrics store is about to be flooded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brokerstat.plans.ingestion import SPAN_END
from brokerstat.session import work_dir
from brokerstat.sources.tables import samples as read_samples

PER_BRANCH = 100  # a branch is reported from one series in so many


def heavy_branches(series: DataFrame, total: int) -> dict[str, dict]:
    """Every branch with at least one in PER_BRANCH series, by name, with its counts.

    The tree is walked down, one level at a time, into heavy branches only.  A level has at most
    PER_BRANCH of them, so few rows reach the driver.
    """
    found, depth, inside = {}, 0, series
    while True:
        depth += 1
        branch = F.array_join(F.slice("nodes", 1, depth), ".")
        level = inside.where(F.size("nodes") >= depth).withColumn("branch", branch)
        rows = level.groupBy("branch").agg(
            F.count(F.lit(1)).alias("n_series"), F.count_if("is_new").alias("n_new"), F.count_distinct("host").alias("n_hosts"),
        ).where(F.col("n_series") * PER_BRANCH >= total).collect()
        if not rows:
            return found
        found |= {r["branch"]: r.asDict() | {"depth": depth} for r in rows}
        inside = series.where(branch.isin([r["branch"] for r in rows]))


def series_explosion(samples: DataFrame, new_after: int) -> DataFrame:
    """The branches, hosts aside, that hold at least a hundredth of all series by themselves.

    A series is a path.  Deeper branches come first: what lies in a reported branch doesn't count
    again for those above it (``n_own``).  ``n_new`` counts series first seen after ``new_after``.
    """
    spark = samples.sparkSession
    nodes = F.split("path", r"\.")
    path = work_dir(spark, "series")
    samples.groupBy("path").agg(F.min("epoch").alias("first")).select(
        F.get(nodes, F.lit(1)).alias("host"), F.concat(F.slice(nodes, 1, 1), F.slice(nodes, 3, 1 << 30)).alias("nodes"),
        (F.col("first") > new_after).alias("is_new")).write.parquet(path)
    series = spark.read.parquet(path)
    total = series.count()
    branches = heavy_branches(series, total) if total else {}
    covered, reported = dict.fromkeys(branches, 0), []  # series in reported branches below
    for name, branch in sorted(branches.items(), key=lambda b: -b[1]["depth"]):
        own = branch["n_series"] - covered[name]
        if own * PER_BRANCH >= total:
            reported.append((name, branch["depth"], branch["n_series"], own, branch["n_new"], branch["n_hosts"]))
            covered[name] = branch["n_series"]
        if branch["depth"] > 1:
            covered[name.rpartition(".")[0]] += covered[name]
    return spark.createDataFrame(reported, "branch string, depth int, n_series long, n_own long, n_new long, n_hosts long")


def series_explosion_job(spark: SparkSession, folder: str) -> DataFrame:
    """Branches of the whole span; series of its last day are new."""
    return series_explosion(read_samples(spark, folder), SPAN_END - 86400)
