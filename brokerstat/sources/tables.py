"""Declared-schema scans of the Parquet tables in a data folder.

A table ``name`` lives at ``<folder>/<name>.parquet`` (a file or a folder of
part files).  Scans declare their schema, so column pruning and filter pushdown
work from the first operator and nothing is inferred at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from brokerstat import schemas
from brokerstat.session import small_tasks


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan one table with its declared schema."""
    schema = schemas.TABLES[name]
    return spark.read.schema(schema).parquet(table_path(folder, name))


def samples(spark: SparkSession, folder: str) -> DataFrame:
    """Scan the raw samples, the largest table, in tasks of bounded size."""
    small_tasks(spark)
    return read_table(spark, folder, "metric_samples")
