"""Configured report jobs: validate settings rows and run them.

A settings row describes one report job: topic regex (also the total row's
label), a render target ``aliasByNode(sumSeriesWithWildcards(PATTERN, M), K)``
with a ``{topics}`` placeholder, aggregation, lookback, as-of time, k, and
where to deliver.  Validation runs as column expressions over the settings
table; only rows that pass become jobs.

:func:`reports_for_settings` runs any number of jobs in **one pass** over the
samples: each sample row is tagged with the jobs whose path pattern, time range
and topic regex it satisfies (every distinct pattern and regex is tested once, and
the range of all jobs reaches the Parquet scan), then dedup, host
merge, records and per-job top-k all group by the job id as well.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brokerstat.functions.paths import drop_node, nodes, path_matches_glob
from brokerstat.functions.patterns import start_anchored
from brokerstat.functions.timefmt import lookback_seconds, slot_of, slot_range_filter
from brokerstat.operators.ranking import top_k_per_group
from brokerstat.operators.report import record_order
from brokerstat.operators.samples import clean_values, merge_latest
from brokerstat.plans.ingestion import ReportSpec, SPAN_END
from brokerstat.session import checkpoint_root, work_dir
from brokerstat.sinks import delivery
from brokerstat.sources.tables import read_table
from brokerstat.sources.tables import samples as read_samples

TARGET_PATTERN = (r"^aliasByNode\(\s*sumSeriesWithWildcards\(\s*(.+?)\s*,\s*(-?[0-9]+)\s*\)"
                  r"\s*,\s*(-?[0-9]+)\s*\)$")

MOST_SECONDS = 2 ** 60  # longer ranges take in all samples
JOBS_PER_PLAN = 32


def _valid_regex(column: Column) -> Column:
    # Compile with java.util.regex.Pattern, the dialect rlike uses; null on error.
    return F.try_reflect(F.lit("java.util.regex.Pattern"), F.lit("compile"), column).isNotNull()


def validate_settings(settings: DataFrame) -> DataFrame:
    """Every settings row with ``valid``, the first failing check as ``reason``,
    and the parsed parameters of the job."""
    agg = F.lower(F.regexp_replace("aggregation", r"^\s+|\s+$", ""))
    pattern = F.regexp_extract("target", TARGET_PATTERN, 1)
    target_ok = F.col("target").rlike(TARGET_PATTERN) & pattern.contains("{topics}")
    regex_ok = F.col("topic_regex").isNull() | _valid_regex(F.col("topic_regex"))
    checks = [
        ("aggregation", F.coalesce(agg.isin("sum", "avg"), F.lit(False))),
        ("lookback", F.coalesce(lookback_seconds("lookback").isNotNull(), F.lit(False))),
        ("target", F.coalesce(target_ok, F.lit(False))),
        ("topic_regex", F.coalesce(regex_ok, F.lit(False))),
        ("top_k", F.coalesce(F.col("top_k").isNull() | (F.col("top_k") > 0), F.lit(False))),
    ]
    reason = reduce(lambda acc, chk: acc.when(~chk[1], F.lit(chk[0])),
                    checks[1:], F.when(~checks[0][1], F.lit(checks[0][0])))
    topic_node = F.size(F.split(F.substring_index(pattern, "{topics}", 1), "\\.", -1)) - 1
    return settings.select(
        "*", reason.isNull().alias("valid"), reason.alias("reason"),
        agg.alias("agg"), lookback_seconds("lookback").alias("lookback_s"),
        F.replace(pattern, F.lit("{topics}"), F.lit("*")).alias("pattern"),
        F.regexp_extract("target", TARGET_PATTERN, 2).try_cast("int").alias("merge_node"),
        F.regexp_extract("target", TARGET_PATTERN, 3).try_cast("int").alias("name_node"),
        topic_node.alias("topic_node"))


@dataclass(frozen=True)
class ConfiguredJob:
    setting_id: int
    app_name: str
    spec: ReportSpec
    console_writer: bool
    output_topic: str | None
    target: str | None = None  # the render expression as written in the settings


def load_jobs(settings: DataFrame, now: int, setting_id: int | None = None) -> list[ConfiguredJob]:
    """Validated jobs, read to the driver: a settings table is written by hand, a few dozen rows.

    With ``setting_id``, that one row must be valid or a ``ValueError`` says why.
    """
    checked = validate_settings(settings)
    if setting_id is not None:
        checked = checked.filter(F.col("setting_id") == setting_id)
    rows = checked.select(
        "setting_id", "app_name", "topic_regex", "agg", "lookback_s", "pattern", "merge_node",
        "name_node", "topic_node", F.floor(F.unix_micros("as_of") / 1000000).alias("as_of_s"),
        "top_k", "console_writer", "output_topic", "target", "valid", "reason").collect()
    if setting_id is not None:
        if not rows:
            raise ValueError(f"no settings row {setting_id}")
        if not rows[0]["valid"]:
            raise ValueError(f"settings row {setting_id} is invalid: {rows[0]['reason']}")
    jobs = []
    for r in rows:
        if not r["valid"]:
            continue
        # Negative nodes count from the end, the naming node after the merge has removed one.
        count = r["pattern"].count(".") + 1
        merge_node, name_node = r["merge_node"], r["name_node"]
        merge_node += count if merge_node < 0 else 0
        name_node += count - 1 if name_node < 0 else 0
        spec = ReportSpec(regex=r["topic_regex"], pattern=r["pattern"],
                          as_of=r["as_of_s"] if r["as_of_s"] is not None else now,
                          lookback=r["lookback_s"], agg=r["agg"],
                          k=r["top_k"] if r["top_k"] is not None else 20,
                          topic_node=r["topic_node"], merge_node=merge_node,
                          name_node=name_node)
        jobs.append(ConfiguredJob(r["setting_id"], r["app_name"], spec,
                                  bool(r["console_writer"]), r["output_topic"], r["target"]))
    return jobs


def _selector(spec: ReportSpec) -> tuple:
    """What picks a job's paths.  Jobs of one table share a few selectors and differ in their times."""
    return spec.pattern, spec.topic_node, spec.regex


def _numbers_where(conditions: list[Column]) -> Column:
    """The numbers of the conditions that hold, one row each."""
    # Unlike a filter with a lambda, array_remove leaves the conditions in compiled code.
    return F.explode(F.array_remove(F.array(*[F.when(c, F.lit(i)).otherwise(F.lit(-1)) for i, c in enumerate(conditions)]), -1))


def _width(lookback: int) -> int:
    """Seconds of the time blocks a job is looked up by: it reaches into two of them at most."""
    width = 3600
    while width < min(lookback, MOST_SECONDS):
        width *= 8
    return width


def tagged_samples(samples: DataFrame, jobs: list[ConfiguredJob]) -> DataFrame:
    """Each sample once for every job it feeds: its columns, ``setting_id, merge_node, name_node``.

    A path is matched once per pattern, its topic once per regex used with that pattern, and a sample then
    meets only the jobs that reach into its block of time, so the cost doesn't grow with samples times jobs.
    """
    selectors = list(dict.fromkeys(_selector(j.spec) for j in jobs))
    start = lambda spec: max(spec.end - spec.lookback, -MOST_SECONDS)
    params = samples.sparkSession.createDataFrame(
        [(selectors.index(_selector(j.spec)), _width(j.spec.lookback), block, j.setting_id, j.spec.merge_node, j.spec.name_node,
          start(j.spec), j.spec.end) for j in jobs
         for block in range(start(j.spec) // _width(j.spec.lookback), j.spec.end // _width(j.spec.lookback) + 1)],
        "_selector int, _width long, _block long, setting_id long, merge_node int, name_node int, _start long, _end long")
    patterns = list(dict.fromkeys(s[:2] for s in selectors))
    topic_node = F.get(F.array(*[F.lit(n) for _, n in patterns]), F.col("_pattern"))
    selected = [(F.col("_pattern") == patterns.index((pattern, n))) & (
        F.lit(True) if regex is None else F.col("_topic").rlike(start_anchored(regex))) for pattern, n, regex in selectors]
    widths = F.array(*[F.lit(w).cast("long") for w in sorted({_width(j.spec.lookback) for j in jobs})])
    # Parquet can skip by the range of all jobs; each job's own range is tested on the slot.
    rows = samples.filter(slot_range_filter(min(start(j.spec) for j in jobs), max(j.spec.end for j in jobs))).withColumn(
        "_pattern", _numbers_where([path_matches_glob(pattern) for pattern, _ in patterns])).withColumn(
        "_topic", F.get(nodes("path"), topic_node)).withColumn(
        "_selector", _numbers_where(selected)).withColumn("_width", F.explode(widths))
    slot = slot_of("epoch")
    return rows.withColumn("_block", (slot - F.pmod(slot, "_width")) / F.col("_width")).withColumn("_block", F.col("_block").cast("long")).join(
        F.broadcast(params), ["_selector", "_width", "_block"]).where(slot.between(F.col("_start"), F.col("_end"))).select(
        *samples.columns, "setting_id", "merge_node", "name_node")


def slots_for_settings(samples: DataFrame, jobs: list[ConfiguredJob]) -> DataFrame:
    """All jobs' merged slots from one scan: ``setting_id, series, target, epoch, value``."""
    series = reduce(lambda c, m: c.when(F.col("merge_node") == m, drop_node("path", m)),
                    sorted({j.spec.merge_node for j in jobs}), F)
    # Beside the series, the removed node tells its paths apart.
    rows = clean_values(tagged_samples(samples, jobs)).withColumns({"series": series, "path": F.get(nodes("path"), F.col("merge_node"))})
    merged = merge_latest(rows, ("setting_id", "name_node", "series", "epoch"))
    return merged.select("setting_id", "series", F.get(nodes("series"), F.col("name_node")).alias("target"), "epoch", "value")


def records_for_settings(spark: SparkSession, samples: DataFrame, jobs: list[ConfiguredJob]) -> DataFrame:
    """All jobs' records from one scan, uncut: ``setting_id, at_timestamp, target, value``."""
    if not jobs:
        return spark.createDataFrame([], "setting_id long, at_timestamp string, target string, value double")
    sum_ids = [j.setting_id for j in jobs if j.spec.agg == "sum"]
    records = slots_for_settings(samples, jobs).groupBy("setting_id", "series", "target").agg(
        F.max("epoch").cast("string").alias("at_timestamp"),
        F.coalesce(F.sum("value"), F.lit(0.0)).alias("_sum"), F.avg("value").alias("_avg"))
    is_sum = F.col("setting_id").isin(sum_ids)
    return records.select(
        "setting_id", "at_timestamp", "target",
        F.when(is_sum, F.col("_sum")).otherwise(F.col("_avg")).alias("value")
    ).filter(F.col("value").isNotNull())


def reports_for_settings(spark: SparkSession, samples: DataFrame,
                         jobs: list[ConfiguredJob]) -> DataFrame:
    """All jobs' reports from one scan: ``setting_id, position, at_timestamp, target, message_count``."""
    return ranked_reports(spark, records_for_settings(spark, samples, jobs), jobs)


def ranked_reports(spark: SparkSession, records: DataFrame | None, jobs: list[ConfiguredJob]) -> DataFrame:
    """Each job's total row and its top records, from ``setting_id, at_timestamp, target, value``."""
    if not jobs:
        empty = "setting_id long, position int, at_timestamp string, target string, message_count double"
        return spark.createDataFrame([], empty)
    params = spark.createDataFrame([(j.setting_id, j.spec.label, j.spec.end, j.spec.k) for j in jobs],
                                   "setting_id long, label string, as_of long, k int")
    totals = records.groupBy("setting_id").agg(F.sum("value").alias("_total"))
    total_rows = F.broadcast(params).join(totals, "setting_id", "left").select(
        "setting_id", F.lit(0).cast("int").alias("position"),
        F.col("as_of").cast("string").alias("at_timestamp"), F.col("label").alias("target"),
        F.coalesce("_total", F.lit(0.0)).alias("message_count"))
    max_k = max(j.spec.k for j in jobs)
    top = top_k_per_group(records, ["setting_id"], record_order(), max_k) \
        .join(F.broadcast(params.select("setting_id", "k")), "setting_id") \
        .filter(F.col("position") <= F.col("k")) \
        .select("setting_id", "position", "at_timestamp", "target",
                F.col("value").alias("message_count"))
    return total_rows.unionByName(top)


def settings_table(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "report_settings")


def settings_validation_job(spark: SparkSession, folder: str) -> DataFrame:
    return validate_settings(settings_table(spark, folder)).select("setting_id", "valid", "reason")


def report_per_setting_job(spark: SparkSession, folder: str) -> DataFrame:
    jobs = load_jobs(settings_table(spark, folder), SPAN_END)
    return reports_for_settings(spark, read_samples(spark, folder), jobs)


def run_configured_setting(spark: SparkSession, folder: str, setting_id: int, now: int,
                           transform: Callable[[DataFrame], DataFrame] | None = None,
                           dry_run: bool = False) -> DataFrame:
    """Validate one settings row, build its report, and deliver it as configured.

    Console jobs print every row untruncated; the others send keyless JSON
    messages to their output topic (connection from the environment; without one
    this raises, unless ``dry_run`` asks for the report only).  ``transform``
    changes the report before it is delivered and returned.
    """
    checkpoint_root(spark)
    (job,) = load_jobs(settings_table(spark, folder), now, setting_id)
    report = reports_for_settings(spark, read_samples(spark, folder), [job]) \
        .coalesce(1).sortWithinPartitions("position")
    if transform:
        report = transform(report)
    report = report.checkpoint()  # what is delivered is what is returned
    if job.console_writer:
        delivery.console_sink(report.drop("setting_id", "position"), report.count())
    elif job.output_topic:
        delivery.deliver_to_kafka(report, job.output_topic, dry_run=dry_run)
    return report.select("at_timestamp", "target", "message_count")


def run_configured_transform(spark: SparkSession, folder: str, now: int,
                             transform: Callable[[DataFrame], DataFrame], dry_run: bool = False) -> DataFrame:
    """Deliver what ``transform`` makes of each valid job's records, in place of the report.

    The samples are read once for all jobs.  ``transform`` gets one job's ``at_timestamp, target,
    value``, one row per topic and uncut.  Its rows are printed or sent, as the job's settings say,
    and returned with their ``setting_id``.
    """
    jobs = load_jobs(settings_table(spark, folder), now)
    path = work_dir(spark, "configured_records")
    # A job's records are gathered in a task or a few, which write one file each.
    (records_for_settings(spark, read_samples(spark, folder), jobs).hint("rebalance", "setting_id")
     .write.partitionBy("setting_id").parquet(path))
    records = spark.read.schema("at_timestamp string, target string, value double, setting_id long").parquet(path)
    if not jobs:
        return transform(records.drop("setting_id")).select(F.lit(0).cast("long").alias("setting_id"), "*")
    checkpoint_root(spark)
    groups = []
    for i in range(0, len(jobs), JOBS_PER_PLAN):  # a plan's cost grows faster than its number of jobs
        group = jobs[i:i + JOBS_PER_PLAN]
        made = [transform(records.filter(F.col("setting_id") == j.setting_id).drop("setting_id"))
                .select(F.lit(j.setting_id).cast("long").alias("setting_id"), "*") for j in group]
        groups.append((group, reduce(DataFrame.unionByName, made).checkpoint()))  # what is delivered is what is returned
    for group, rows in groups:
        counts = dict(map(tuple, rows.groupBy("setting_id").count().collect()))
        for job in group:
            part = rows.filter(F.col("setting_id") == job.setting_id).drop("setting_id")
            if job.console_writer:
                delivery.console_sink(part.coalesce(1), counts.get(job.setting_id, 0))
            elif job.output_topic:
                delivery.deliver_rows(part, job.output_topic, dry_run=dry_run)
    return reduce(DataFrame.unionByName, [rows for _, rows in groups])


def share_of_total(records: DataFrame) -> DataFrame:
    """Each record with its share of the sum of all (null when that is 0)."""
    total = records.select(F.sum("value")).scalar()
    return records.withColumn("share", F.when(total != 0, F.col("value") / total))


def configured_transform_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every configured job delivers its topics' shares of the total instead of the top k."""
    return run_configured_transform(spark, folder, SPAN_END, share_of_total,
                                    dry_run=delivery.kafka_options() is None)


def configured_job_job(spark: SparkSession, folder: str) -> DataFrame:
    """The first configured job (smallest setting id) as of the end of the span."""
    first = settings_table(spark, folder).agg(F.min("setting_id")).collect()[0][0]
    return run_configured_setting(spark, folder, first, SPAN_END, dry_run=delivery.kafka_options() is None)


_LOOKBACK_RE = "'^-([0-9]+)(min|minutes|h|hours|d|days)$'"
_TARGET_RE = (r"'^aliasByNode\(\s*sumSeriesWithWildcards\(\s*(.+?)\s*,\s*(-?[0-9]+)\s*\)"
              r"\s*,\s*(-?[0-9]+)\s*\)$'")

# DuckDB statement of the checks (the regex check needs Java's dialect and is
# covered by the unit tests instead).
SETTINGS_VALIDATION_SQL = f"""
WITH c AS (
  SELECT setting_id,
         coalesce(lower(trim(aggregation)) IN ('sum', 'avg'), false) AS agg_ok,
         coalesce(regexp_full_match(lookback, {_LOOKBACK_RE})
                  AND TRY_CAST(regexp_extract(lookback, {_LOOKBACK_RE}, 1) AS BIGINT) > 0, false)
           AS lookback_ok,
         coalesce(regexp_full_match(target, {_TARGET_RE})
                  AND contains(regexp_extract(target, {_TARGET_RE}, 1), '{{topics}}'), false)
           AS target_ok,
         coalesce(top_k IS NULL OR top_k > 0, false) AS top_k_ok
  FROM report_settings)
SELECT setting_id, agg_ok AND lookback_ok AND target_ok AND top_k_ok AS valid,
       CASE WHEN NOT agg_ok THEN 'aggregation' WHEN NOT lookback_ok THEN 'lookback'
            WHEN NOT target_ok THEN 'target' WHEN NOT top_k_ok THEN 'top_k' END AS reason
FROM c
"""

REPORT_PER_SETTING_SQL = f"""
WITH v AS ({SETTINGS_VALIDATION_SQL}),
s AS (
  SELECT r.setting_id, coalesce(topic_regex, '.*') AS label, topic_regex,
         lower(trim(aggregation)) AS agg,
         CAST(regexp_extract(lookback, {_LOOKBACK_RE}, 1) AS BIGINT) *
           CASE regexp_extract(lookback, {_LOOKBACK_RE}, 2)
             WHEN 'min' THEN 60 WHEN 'minutes' THEN 60 WHEN 'h' THEN 3600 WHEN 'hours' THEN 3600
             ELSE 86400 END AS lb,
         coalesce(CAST(floor(epoch_us(as_of) / 1000000) AS BIGINT), 1779062400) AS a,
         coalesce(top_k, 20) AS k,
         '^' || replace(replace(replace(regexp_extract(target, {_TARGET_RE}, 1), '.', '\\.'),
                                '*', '[^.]*'), '{{topics}}', '[^.]*') || '$' AS rx
  FROM report_settings r JOIN v ON r.setting_id = v.setting_id WHERE v.valid),
picked AS (
  SELECT s.setting_id, m.path, m.epoch - m.epoch % 60 AS slot,
         CASE WHEN isnan(m.value) THEN NULL ELSE m.value END AS value, m.received_at
  FROM metric_samples m JOIN s
    ON regexp_matches(m.path, s.rx)
   AND m.epoch - m.epoch % 60 BETWEEN s.a - s.lb AND s.a
   AND (s.topic_regex IS NULL
        OR regexp_matches(split_part(m.path, '.', 4), '^(?:' || s.topic_regex || ')'))),
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY setting_id, path, slot
                                 ORDER BY received_at DESC, value IS NULL, value DESC) AS rn
    FROM picked) WHERE rn = 1),
merged AS (
  SELECT setting_id, split_part(path, '.', 4) AS topic, slot, sum(value) AS value
  FROM latest GROUP BY ALL),
records AS (
  SELECT m.setting_id, topic, CAST(max(slot) AS VARCHAR) AS ts,
         CASE WHEN any_value(s.agg) = 'sum' THEN coalesce(sum(value), 0) ELSE avg(value) END AS v
  FROM merged m JOIN s ON m.setting_id = s.setting_id GROUP BY m.setting_id, topic),
kept AS (SELECT * FROM records WHERE v IS NOT NULL),
ranked AS (
  SELECT kept.*, row_number() OVER (PARTITION BY kept.setting_id ORDER BY v DESC, topic) AS pos
  FROM kept)
SELECT s.setting_id, 0 AS position, CAST(s.a AS VARCHAR) AS at_timestamp, s.label AS target,
       coalesce((SELECT sum(v) FROM kept WHERE kept.setting_id = s.setting_id), 0) AS message_count
FROM s
UNION ALL
SELECT r.setting_id, CAST(pos AS INTEGER), ts, topic, v
FROM ranked r JOIN s ON r.setting_id = s.setting_id WHERE pos <= s.k
"""

CONFIGURED_JOB_SQL = ("SELECT at_timestamp, target, message_count FROM (" + REPORT_PER_SETTING_SQL +
                      ") WHERE setting_id = (SELECT min(setting_id) FROM report_settings)")

CONFIGURED_TRANSFORM_SQL = REPORT_PER_SETTING_SQL.split(",\nranked AS")[0] + """
SELECT setting_id, ts AS at_timestamp, topic AS target, v AS value,
       CASE WHEN sum(v) OVER (PARTITION BY setting_id) <> 0
            THEN v / sum(v) OVER (PARTITION BY setting_id) END AS share
FROM kept
"""
