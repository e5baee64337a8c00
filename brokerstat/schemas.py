"""Declared schemas of every table the library reads or writes.

Nothing is inferred from data: readers pass these schemas so a file that does
not fit fails loudly instead of silently changing types.
"""

from pyspark.sql import types as T

METRIC_SAMPLES = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("epoch", T.LongType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("received_at", T.TimestampType()),
])

BROKER_TOPICS = T.StructType([
    T.StructField("topic_id", T.LongType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partitions", T.IntegerType()),
    T.StructField("replication_factor", T.IntegerType()),
    T.StructField("cleanup_policy", T.StringType()),
    T.StructField("retention_ms", T.LongType()),
    T.StructField("is_internal", T.BooleanType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("listed_at", T.TimestampType()),
])

TOPIC_CHANGES = T.StructType([
    T.StructField("change_id", T.LongType()),
    T.StructField("topic_id", T.LongType()),
    T.StructField("topic", T.StringType()),
    T.StructField("op", T.StringType()),
    T.StructField("partitions", T.IntegerType()),
    T.StructField("retention_ms", T.LongType()),
    T.StructField("changed_at", T.TimestampType()),
    T.StructField("logged_at", T.TimestampType()),
])

RENDER_RESPONSES = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("url", T.StringType()),
    T.StructField("body", T.StringType()),
])

SERIES_TAGS = T.StructType([
    T.StructField("aggregatedBy", T.StringType()),
    T.StructField("name", T.StringType()),
])

DATAPOINTS = T.ArrayType(T.ArrayType(T.DoubleType()))

SAVED_SERIES = T.StructType([
    T.StructField("target", T.StringType()),
    T.StructField("datapoints", DATAPOINTS),
    T.StructField("tags", SERIES_TAGS),
])

REPORT_SETTINGS = T.StructType([
    T.StructField("setting_id", T.LongType()),
    T.StructField("app_name", T.StringType()),
    T.StructField("topic_regex", T.StringType()),
    T.StructField("target", T.StringType()),
    T.StructField("aggregation", T.StringType()),
    T.StructField("lookback", T.StringType()),
    T.StructField("as_of", T.TimestampType()),
    T.StructField("top_k", T.IntegerType()),
    T.StructField("console_writer", T.BooleanType()),
    T.StructField("output_topic", T.StringType()),
])

EVENTS = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("props", T.StringType()),
])

# A rendered series as it appears in a render reply (tags dropped).
RENDERED_SERIES = T.ArrayType(T.StructType([
    T.StructField("target", T.StringType()),
    T.StructField("datapoints", DATAPOINTS),
]))

# The report every ingestion job produces.
REPORT = T.StructType([
    T.StructField("at_timestamp", T.StringType()),
    T.StructField("target", T.StringType()),
    T.StructField("message_count", T.DoubleType()),
])

TABLES = {
    "metric_samples": METRIC_SAMPLES,
    "broker_topics": BROKER_TOPICS,
    "topic_changes": TOPIC_CHANGES,
    "render_responses": RENDER_RESPONSES,
    "saved_series": SAVED_SERIES,
    "report_settings": REPORT_SETTINGS,
    "events": EVENTS,
}
