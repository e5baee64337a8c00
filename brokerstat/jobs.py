"""The packaged jobs by name, for the command line and for schedulers.

Each job takes ``(spark, folder)``: the folder holds the input tables as
``<name>.parquet``.  Jobs that write tables put them under the shared folder
named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from brokerstat.plans import (capacity_jobs, catalog_jobs, change_effects, delivery_jobs, health_jobs, ingestion,
                              leader_jobs, rate_sketches, reconciliation, response_jobs, rollup_jobs, sample_jobs, series_growth,
                              series_jobs, settings, store, traffic_models)
from brokerstat.streaming import reports as stream_jobs
from brokerstat.streaming import silence

Job = Callable[[SparkSession, str], DataFrame]


def _collect(*modules) -> dict[str, Job]:
    jobs = {}
    for module in modules:
        for attr in dir(module):
            if attr.endswith("_job") and callable(getattr(module, attr)):
                jobs[attr[:-len("_job")]] = getattr(module, attr)
    return jobs


JOBS: dict[str, Job] = _collect(ingestion, sample_jobs, series_jobs, delivery_jobs, response_jobs,
                                settings, store, catalog_jobs, capacity_jobs, rollup_jobs, health_jobs,
                                traffic_models, leader_jobs, change_effects, series_growth, reconciliation, rate_sketches,
                                stream_jobs, silence)
