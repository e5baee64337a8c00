"""Report delivery: JSON messages to Kafka, or an untruncated console print.

Kafka connection settings and credentials come from the environment, never
from job settings:

* ``KAFKA_BOOTSTRAP_SERVERS`` (required to send)
* ``KAFKA_SECURITY_PROTOCOL``, ``KAFKA_SASL_MECHANISM``, ``KAFKA_SASL_JAAS_CONFIG``

Spark's Kafka writer is at-least-once: after a retry a consumer may see a
message twice.  A report is small, so it is written from one partition to
keep the total row ahead of the ranked rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CONSOLE_ROWS = 347

KAFKA_ENV = {
    "kafka.bootstrap.servers": "KAFKA_BOOTSTRAP_SERVERS",
    "kafka.security.protocol": "KAFKA_SECURITY_PROTOCOL",
    "kafka.sasl.mechanism": "KAFKA_SASL_MECHANISM",
    "kafka.sasl.jaas.config": "KAFKA_SASL_JAAS_CONFIG",
}


def json_encode(report: DataFrame) -> DataFrame:
    """``value``: each report row as a JSON object keyed ``@timestamp``, ``target``, ``message_count``."""
    obj = F.struct(F.col("at_timestamp").alias("@timestamp"), F.col("target"),
                   F.col("message_count"))
    return report.select(F.to_json(obj, {"ignoreNullFields": "false"}).alias("value"))


def report_messages(report: DataFrame, topic: str) -> DataFrame:
    """``topic, position, value``: one keyless message per row, total row at position 0."""
    if "position" not in report.columns:
        raise ValueError("report needs its position column to keep delivery order")
    obj = F.struct(F.col("at_timestamp").alias("@timestamp"), F.col("target"),
                   F.col("message_count"))
    return report.select(F.lit(topic).alias("topic"), F.col("position").cast("int"),
                         F.to_json(obj, {"ignoreNullFields": "false"}).alias("value"))


def kafka_options(environ=None) -> dict | None:
    """Writer options from the environment; ``None`` when no broker is configured."""
    environ = os.environ if environ is None else environ
    options = {key: environ[var] for key, var in KAFKA_ENV.items() if environ.get(var)}
    return options if "kafka.bootstrap.servers" in options else None


def send_to_kafka(messages: DataFrame, topic: str, options: dict, writer: str = "kafka") -> None:
    """Write keyless messages (``value`` column) to ``topic`` with Spark's Kafka writer.

    Messages with a position leave from one task, in order; any others from as many as they have.
    ``writer`` names another Spark format with the same column, such as ``text`` to keep the messages in files.
    """
    if "position" in messages.columns:
        messages = messages.coalesce(1).sortWithinPartitions("position")
    messages.select("value").write.format(writer).options(**options).option("topic", topic).save()


def deliver_to_kafka(report: DataFrame, topic: str, environ=None, dry_run: bool = False) -> DataFrame:
    """Send the report and return the messages handed over; ``dry_run`` only builds them."""
    return _deliver(report_messages(report, topic), topic, environ, dry_run)


def deliver_rows(rows: DataFrame, topic: str, environ=None, dry_run: bool = False) -> DataFrame:
    """Send any rows as JSON objects of their columns and return the messages handed over."""
    messages = rows.select(F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias("value"))
    return _deliver(messages, topic, environ, dry_run)


def _deliver(messages: DataFrame, topic: str, environ, dry_run: bool) -> DataFrame:
    options = kafka_options(environ)
    if options is None and not dry_run:
        raise RuntimeError("KAFKA_BOOTSTRAP_SERVERS is not set: the report was not sent")
    if not dry_run:
        send_to_kafka(messages, topic, options)
    return messages


def console_sink(report: DataFrame, rows: int = CONSOLE_ROWS) -> DataFrame:
    """Print up to ``rows`` rows with no value truncated; return the report unchanged."""
    report.show(rows, truncate=False)
    return report
