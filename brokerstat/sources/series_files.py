"""Series supplied as files instead of fetched from the render endpoint."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from brokerstat import schemas


def series_source(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Load saved series ``(target, datapoints, tags)`` with the declared schema.

    JSON is read in FAILFAST mode, so a record that does not fit the schema
    fails the job instead of becoming a row of nulls; a Parquet file must have
    the declared columns with their types.  Empty series, null tags
    and repeated targets are kept as they are.
    """
    reader = spark.read.schema(schemas.SAVED_SERIES)
    if fmt == "json":
        return reader.option("mode", "FAILFAST").option("multiLine", "true").json(path)
    if fmt == "parquet":
        found = {f.name: f.dataType.simpleString() for f in spark.read.parquet(path).schema}
        wrong = [f.name for f in schemas.SAVED_SERIES if found.get(f.name) != f.dataType.simpleString()]
        if wrong:
            raise ValueError(f"{path}: columns {wrong} are missing or have another type")
        return reader.parquet(path)
    raise ValueError(f"unsupported series format {fmt!r}")
