"""Jobs that deliver the ingestion report: JSON messages, Kafka, console."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from brokerstat.functions.timefmt import epoch_string
from brokerstat.operators.report import assemble_report
from brokerstat.plans.ingestion import ReportSpec, SPAN_END, records_from_samples
from brokerstat.sinks import delivery
from brokerstat.sources.tables import read_table
from brokerstat.sources.tables import samples as read_samples

OUTPUT_TOPIC = "ops_ingestion_rates"


def positioned_report(spark: SparkSession, folder: str) -> DataFrame:
    spec = ReportSpec(as_of=SPAN_END)
    return assemble_report(records_from_samples(read_samples(spark, folder), spec), spec.label,
                           spec.end, spec.k, with_position=True)


def json_encode_job(spark: SparkSession, folder: str) -> DataFrame:
    return delivery.json_encode(positioned_report(spark, folder).drop("position"))


def kafka_sink_job(spark: SparkSession, folder: str) -> DataFrame:
    """The report's messages; sent if the environment names a broker, else only built."""
    return ingestion_report_to_kafka_job(spark, folder).select("topic", "value")


def ingestion_report_to_kafka_job(spark: SparkSession, folder: str) -> DataFrame:
    return delivery.deliver_to_kafka(positioned_report(spark, folder), OUTPUT_TOPIC,
                                     dry_run=delivery.kafka_options() is None)


def console_sink_job(spark: SparkSession, folder: str) -> DataFrame:
    return delivery.console_sink(positioned_report(spark, folder).drop("position"))


def epoch_string_job(spark: SparkSession, folder: str) -> DataFrame:
    responses = read_table(spark, folder, "render_responses")
    return responses.select("response_id", "requested_at",
                            epoch_string("requested_at").alias("epoch_string"))


EPOCH_STRING_SQL = """
SELECT response_id, requested_at,
       CAST((epoch_us(requested_at) + 500000) // 1000000 AS VARCHAR) AS epoch_string
FROM render_responses
"""
