"""Operators over raw metric samples ``(path, epoch, value, received_at)``.

A metrics store receives the same ``(path, minute slot)`` more than once
(exact repeats, re-sends with a new value, late deliveries), and every report
counts only the latest delivery.  :func:`latest_per_slot` keeps the maximum of
``(arrival rank, value)`` per key, an aggregate with a fixed-size buffer that
Spark combines map-side before the shuffle, so repeated rows and re-sends of
one key collapse where they are read (even if one key held a third of the
feed).  :func:`merge_latest` then sums the paths' latest values per merge key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brokerstat.functions.paths import (drop_node, glob_node_count, literal_ends, node, node_count,
                                        path_matches_glob)
from brokerstat.functions.patterns import starts_with_regex
from brokerstat.functions.timefmt import slot_of, slot_range_filter

TOPIC_METRICS = "KafkaBrokerTopicMetrics"


def path_glob_filter(samples: DataFrame, pattern: str) -> DataFrame:
    """Rows whose whole path matches the glob; rows otherwise unchanged."""
    return samples.filter(path_matches_glob(pattern))


def lookback_filter(samples: DataFrame, as_of: int, lookback: int) -> DataFrame:
    """Rows whose minute slot lies in ``[as_of - lookback, as_of]``."""
    return samples.filter(slot_range_filter(as_of - lookback, as_of))


def alias_by_node(samples: DataFrame, n: int = 3) -> DataFrame:
    """Every row with ``target`` = node ``n`` of its path (null if too short)."""
    return samples.select("path", "epoch", "value", node("path", n).alias("target"))


def is_topic_metric(path="path") -> Column:
    """Six-node ``servers.<host>.KafkaBrokerTopicMetrics.<topic>.<measure>.<rate>`` paths."""
    return (F.col(path).startswith("servers.") & (node_count(path) == 6)
            & (node(path, 2) == F.lit(TOPIC_METRICS)))


def topic_catalog(samples: DataFrame) -> DataFrame:
    """Distinct topics (node 3) of topic-metric paths, null values included."""
    return (samples.filter(is_topic_metric())
            .select(node("path", 3).alias("topic"))
            .distinct())


def topic_regex_filter(topics: DataFrame, regex: str | None) -> DataFrame:
    """Topics the regex matches from the first character; the end is open."""
    return topics.filter(starts_with_regex(regex, "topic"))


def topic_semi_join(samples: DataFrame, topics: DataFrame) -> DataFrame:
    """Sample rows of six-node paths whose node 3 is one of ``topics``.

    A left-semi join never multiplies rows.  The topic set is small next to the
    samples; adaptive execution broadcasts it once its measured size is under
    the broadcast threshold and keeps a shuffle join beyond it.
    """
    keyed = samples.withColumn("_topic", F.when(node_count("path") == 6, node("path", 3)))
    return (keyed.join(topics.select(F.col("topic").alias("_topic")), "_topic", "left_semi")
            .drop("_topic"))


def clean_values(samples: DataFrame) -> DataFrame:
    """``epoch`` becomes the minute slot and NaN becomes a gap (null)."""
    return samples.withColumn("epoch", slot_of("epoch")).withColumn(
        "value", F.when(~F.isnan("value"), F.col("value")))


def delivery_rank() -> Column:
    """Later arrival wins; at the same arrival a non-null value wins.  Both fit one long."""
    return F.unix_micros("received_at") * 2 + F.col("value").isNotNull().cast("long")


def latest_per_slot(samples: DataFrame, keys=("path", "epoch"), carry=(),
                    keep_received: bool = False) -> DataFrame:
    """One row per ``keys``: the value of the latest delivery.

    Ties on arrival time prefer a non-null value, then the larger value: the
    maximum of ``(rank, value)``.  The maximum has a fixed-size buffer and is
    combined map-side, so however many rows one key receives (copies or
    re-sends), each map task ships one row for it.  ``samples`` must already
    hold slots (see :func:`clean_values`).  ``carry`` names columns that depend
    only on the keys; they ride along as extra grouping keys.
    """
    keys, carry = list(keys), list(carry)
    ranked = samples.withColumn("_rank", delivery_rank())
    latest = ranked.groupBy(*keys, *carry).agg(F.max(F.struct("_rank", "value")).alias("_best"))
    out = latest.select(*keys, *carry, F.col("_best.value").alias("value"),
                        F.col("_best._rank").alias("_rank"))
    if keep_received:
        out = out.withColumn("received_at", F.timestamp_micros(F.floor(F.col("_rank") / 2)))
    return out.drop("_rank")


def merge_latest(rows: DataFrame, keys) -> DataFrame:
    """Per ``keys`` (a merge key such as ``(series, slot)``): latest value per path, merged.

    ``rows`` hold ``path``, ``value`` and ``received_at``; where the merge key names the rest of the
    path, ``path`` need only hold the node that was removed.  Output adds
    ``value`` (sum of the paths' latest non-null values, null when none),
    ``n_paths`` and ``n_values``.  Each path's latest delivery is a bounded,
    map-side combined aggregate; the merge over paths is a second one.

    The latest deliveries come out sorted by ``keys``.  A struct among the
    merge's aggregates makes Spark merge them in that order, slot by slot; it
    would otherwise keep a hash table of all slots of a task beside its rows.
    """
    keys = list(keys)
    latest = latest_per_slot(rows, keys=[*keys, "path"])
    has_value = F.max(F.struct(F.col("value").isNotNull().alias("any")))["any"]
    return latest.groupBy(*keys).agg(F.when(has_value, F.sum("value")).alias("value"),
                                     F.count(F.lit(1)).cast("int").alias("n_paths"),
                                     F.count("value").cast("int").alias("n_values"))


def clean_samples(samples: DataFrame, keep_received: bool = True) -> DataFrame:
    """Raw samples reduced to one latest delivery per ``(path, slot)``."""
    return latest_per_slot(clean_values(samples), keep_received=keep_received)


def sum_across_nodes(samples: DataFrame, m: int = 1) -> DataFrame:
    """``sumSeriesWithWildcards``: drop node ``m`` and sum the series that then share a path.

    Per ``(merged_path, slot)``: the sum of non-null values (null when all are
    null), how many paths have a row there, and how many of those are non-null.
    """
    rows = clean_values(samples.filter(node_count("path") > m)) \
        .withColumns({"merged_path": drop_node("path", m), "path": node("path", m)})
    return merge_latest(rows, ("merged_path", "epoch"))


def merged_slots(samples: DataFrame, pattern: str, regex: str | None = None,
                 start: int | None = None, end: int | None = None,
                 topic_node: int = 3, merge_node: int = 1, name_node: int = 2,
                 extra_filter: Column | None = None, few_repeats: bool = False) -> DataFrame:
    """Per series and slot, the sum over hosts of the latest values.

    Selects paths matching ``pattern`` in full, slots in ``[start, end]`` and
    topics (node ``topic_node``) the regex matches from the start; keeps the
    latest delivery per ``(path, slot)``; removes node ``merge_node`` and sums
    the non-null values of paths that then coincide (null when none is
    non-null).  Output: ``series`` (merged path), ``target`` (node
    ``name_node`` of the merged path), ``epoch`` (slot), ``value``.

    Dedup per ``(series, slot, path)`` and the merge per ``(series, slot)`` are
    both combined map-side (see :func:`merge_latest`); one hot topic still
    spreads across its slots.  These steps sort every selected row, so the rows
    hold only what differs between paths: the removed node stands for the path,
    and text that the pattern fixes at either end of the series is added last.

    ``few_repeats`` is for samples that were reduced before and hold few deliveries
    of a path and slot: they are shuffled once, by series and slot, for both steps.
    """
    rows = samples.filter(path_matches_glob(pattern))
    if start is not None or end is not None:
        lo = start if start is not None else -(2 ** 62)
        hi = end if end is not None else 2 ** 62
        rows = rows.filter(slot_range_filter(lo, hi))
    if regex is not None:
        rows = rows.filter(starts_with_regex(regex, node("path", topic_node)))
    if extra_filter is not None:
        rows = rows.filter(extra_filter)
    count = glob_node_count(pattern)
    series, path, head, tail = drop_node("path", merge_node, count), F.col("path"), "", ""
    if count is not None and merge_node < count:
        head, tail = literal_ends(pattern, merge_node)
        series = F.substring(series, F.lit(len(head) + 1), F.length(series) - len(head) - len(tail))
        path = node("path", merge_node)
    rows = clean_values(rows).withColumns({"series": series, "path": path})
    if few_repeats:
        rows = rows.repartition("series", "epoch")
    merged = merge_latest(rows, ("series", "epoch")).withColumn("series", F.concat(F.lit(head), "series", F.lit(tail)))
    return merged.withColumn("target", node("series", name_node)).select(
        "series", "target", "epoch", "value")


def topic_measure_pattern(measure: str = "MessagesInPerSec", rate: str = "OneMinuteRate") -> str:
    return f"servers.*.{TOPIC_METRICS}.*.{measure}.{rate}"


def topic_slots(samples: DataFrame, measure: str = "MessagesInPerSec", rate: str = "OneMinuteRate",
                regex: str | None = None, start: int | None = None,
                end: int | None = None) -> DataFrame:
    """Merged per-topic slots of one measure: ``topic, epoch, value``."""
    merged = merged_slots(samples, topic_measure_pattern(measure, rate), regex, start, end)
    return merged.select(F.col("target").alias("topic"), "epoch", "value")
