"""Live reports: ask the render endpoint for the listed topics and report on its replies.

Topics are requested ten at a time.  Every attempt is sent once and stored, failed ones included;
retries, totals and ranking are then read from the stored replies, so they all see the same ones.

:func:`live_ingestion_report` runs one report, :func:`run_configured_live` every job of a settings table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brokerstat.functions.patterns import start_anchored
from brokerstat.operators.responses import fetched_series
from brokerstat.operators.samples import topic_regex_filter
from brokerstat.operators.series import drop_null_values, series_record
from brokerstat.plans.ingestion import ReportSpec
from brokerstat.plans.series_jobs import series_report
from brokerstat.plans.settings import ConfiguredJob, load_jobs, ranked_reports
from brokerstat.session import work_dir
from brokerstat.sinks import delivery
from brokerstat.sources.render import Transport, render_fetch, render_requests, render_url, topic_batches

TOPICS_PER_REQUEST = 10


def render_target(spec: ReportSpec) -> str:
    """The render expression of a report: its path pattern with ``{topics}`` for the topic node."""
    nodes = spec.pattern.split(".")
    nodes[spec.topic_node] = "{topics}"
    return f"aliasByNode(sumSeriesWithWildcards({'.'.join(nodes)}, {spec.merge_node}), {spec.name_node})"


def report_requests(topics: DataFrame, spec: ReportSpec, endpoint: str) -> DataFrame:
    """``batch_id, url``: the requests for the distinct ``topics`` that the report's regex matches,
    over the range of the report."""
    wanted = topic_regex_filter(topics.select("topic").distinct(), spec.regex)
    return render_requests(topic_batches(wanted, TOPICS_PER_REQUEST), endpoint, start=str(spec.end - spec.lookback),
                           target=render_target(spec), until=str(spec.end))


def stored_replies(requests: DataFrame, transport: Transport | None, attempts: int, backoff: float) -> DataFrame:
    """Send the requests once and keep all their replies."""
    path = work_dir(requests.sparkSession, "render_replies")
    # The request's batch and attempt name a reply; all replies belong to one run.
    render_fetch(requests, transport, attempts, backoff).withColumns({
        "run_id": F.lit(0).cast("long"),
        "response_id": F.col("batch_id") * attempts + F.col("attempt")}).write.parquet(path)
    return requests.sparkSession.read.parquet(path)


def report_from_requests(requests: DataFrame, spec: ReportSpec, transport: Transport | None = None,
                         attempts: int = 3, backoff: float = 0.5) -> DataFrame:
    """Send the requests, store every reply and report on them.

    Raises :class:`brokerstat.operators.responses.FetchFailed` when a batch has no usable reply:
    its topics would be missing from the total.
    """
    series = fetched_series(stored_replies(requests, transport, attempts, backoff))
    return series_report(series, spec.label, spec.end, spec.k, spec.agg)


def live_ingestion_report(topics: DataFrame, spec: ReportSpec, endpoint: str) -> DataFrame:
    """The ingestion report over ``topics`` (such as the live catalog) from the endpoint's own series."""
    if spec.as_of is None:  # one end for requests and label
        spec = ReportSpec(**{**vars(spec), "as_of": spec.end})
    return report_from_requests(report_requests(topics, spec, endpoint), spec)


def job_requests(topics: DataFrame, jobs: list[ConfiguredJob], endpoint: str) -> DataFrame:
    """``setting_id, batch_id, request_id, topics, url``: every job's requests, with its own target and range.

    Batches are numbered within each job, in the order of their topics; ``request_id`` is unique.
    """
    spark = topics.sparkSession
    params = spark.createDataFrame(
        [(i, j.setting_id, j.target or render_target(j.spec), str(j.spec.end - j.spec.lookback), str(j.spec.end))
         for i, j in enumerate(jobs)], "job int, setting_id long, target string, start string, until string")
    names = topics.select("topic").distinct()
    matches = F.array_compact(F.array(*[
        F.when(F.lit(True) if j.spec.regex is None else F.col("topic").rlike(start_anchored(j.spec.regex)), F.lit(i))
        for i, j in enumerate(jobs)]).cast("array<int>"))
    # One row per topic of the catalog and job: far fewer than samples, sorted job by job.
    place = F.row_number().over(Window.partitionBy("job").orderBy("topic")) - 1
    batches = names.select("topic", F.explode(matches).alias("job")).withColumn(
        "batch_id", F.floor(place / TOPICS_PER_REQUEST).cast("long")).groupBy("job", "batch_id").agg(
        F.array_join(F.array_sort(F.collect_list("topic")), ",").alias("topics"))
    asked = batches.join(F.broadcast(params), "job").withColumn("request_id", F.shiftleft(F.col("job").cast("long"), 32) + F.col("batch_id"))
    return asked.select("setting_id", "batch_id", "request_id", "topics",
                        render_url(endpoint, F.col("start"), F.col("target"), F.col("until")).alias("url"))


def reports_from_requests(requests: DataFrame, jobs: list[ConfiguredJob], transport: Transport | None = None,
                          attempts: int = 3, backoff: float = 0.5) -> DataFrame:
    """All jobs' reports from the replies to :func:`job_requests`:
    ``setting_id, position, at_timestamp, target, message_count``."""
    numbered = requests.withColumn("batch_id", F.col("request_id"))
    series = fetched_series(stored_replies(numbered, transport, attempts, backoff))
    ids = F.array(*[F.lit(j.setting_id) for j in jobs])
    setting = F.get(ids, F.shiftright("batch_id", 32).cast("int"))
    records = None
    for agg in ("sum", "avg"):
        own = [j.setting_id for j in jobs if j.spec.agg == agg]
        # The record keeps the target column only, so the job's id rides along in it.
        named = series.withColumn("target", F.struct(setting.alias("setting_id"), "target")).where(F.col("target.setting_id").isin(own))
        part = drop_null_values(series_record(named, agg)).select("target.setting_id", "at_timestamp", "target.target", "value")
        records = part if records is None else records.unionByName(part)
    return ranked_reports(requests.sparkSession, records, jobs)


def run_configured_live(settings: DataFrame, topics: DataFrame, endpoint: str, now: int, transport: Transport | None = None,
                        backoff: float = 0.5, dry_run: bool = False, prepare=lambda requests, jobs: requests) -> DataFrame:
    """Run every valid job of a settings table against the endpoint and deliver its report.

    Settings are checked before anything is requested.  Jobs with ``console_writer`` print their
    report, the others send it to their output topic (``dry_run`` builds the messages only).
    ``prepare`` may add columns to the requests that ``transport`` needs.  Returns all reports.
    """
    jobs = load_jobs(settings, now)
    if not jobs:
        return ranked_reports(settings.sparkSession, None, [])
    path = work_dir(settings.sparkSession, "configured_live")
    reports_from_requests(prepare(job_requests(topics, jobs, endpoint), jobs), jobs, transport, backoff=backoff).write.parquet(path)
    reports = settings.sparkSession.read.parquet(path)  # what is delivered is what is returned
    for job in jobs:
        report = reports.filter(F.col("setting_id") == job.setting_id)
        if job.console_writer:
            delivery.console_sink(report.orderBy("position").drop("setting_id", "position"), job.spec.k + 1)
        elif job.output_topic:
            delivery.deliver_to_kafka(report, job.output_topic, dry_run=dry_run)
    return reports
