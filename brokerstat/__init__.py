"""brokerstat: Kafka broker metric roll-ups and ingestion-rate reports on Spark.

The library turns raw broker metric samples (dotted Graphite-style paths, one
value per minute slot) into ranked ingestion reports, hourly and daily
roll-ups, data-quality audits and catalog views.  Every job is a composition of
DataFrame functions so Catalyst plans the whole pipeline: filters reach the
Parquet scan, de-duplication and host merges share one shuffle, and top-k cuts
are planned as bounded per-partition limits.

Packages:

* ``functions``  column expressions: path nodes, globs, slots, epoch strings.
* ``sources``    declared-schema readers for the tables, saved series and
                 render replies, plus the render-endpoint fetcher.
* ``operators``  DataFrame -> DataFrame building blocks.
* ``plans``      whole jobs that take ``(spark, folder)`` and return a frame.
* ``sinks``      console, Kafka and table writers.
* ``streaming``  Structured Streaming versions of the ingest and reports.
"""

__all__ = ["functions", "sources", "operators", "plans", "sinks", "streaming"]
