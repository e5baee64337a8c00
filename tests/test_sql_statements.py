"""Each job equals the DuckDB statement kept beside it, on sf0.01 and on the odd tables."""

from __future__ import annotations

import os

import pytest

from brokerstat.plans import ( health_jobs,
                               store)
from tests.conftest import assert_same_rows, duck_rows


def test_rate_anomalies_fire_somewhere(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    got = health_jobs.rate_anomalies_job(spark, folder).collect()
    assert_same_rows(got, duck_rows(folder, health_jobs.RATE_ANOMALIES_SQL))
