"""The topic catalog: the broker listing plus its change log.

The log is applied per ``topic_id`` with window functions rather than a
sequential loop: events of one topic id (the listing row first, then changes in
``changed_at`` order, ties by ``change_id``) are ordered inside their window,
and the state a sequential replay would reach is read off that order.

* A ``CREATE`` inserts or replaces the topic id; ``DELETE`` removes it; the
  ``ALTER_*`` changes update one field.  A change for an id that is not live
  at that point is ignored.
* The live catalog is decided by the last lifecycle event (listing, create or
  delete) of each id; fields come from that event and the alters after it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LIFECYCLE = ("LIST", "CREATE", "DELETE")
OPENING = ("LIST", "CREATE")


def clean_changes(changes: DataFrame) -> DataFrame:
    """Replays removed (one row per change id) and ``op`` trimmed and upper-cased."""
    op = F.upper(F.regexp_replace("op", r"^\s+|\s+$", ""))
    return changes.withColumn("op", op).dropDuplicates(["change_id"])


def catalog_events(listing: DataFrame, changes: DataFrame) -> DataFrame:
    """Listing rows and cleaned changes as one ordered event stream per topic id."""
    listed = listing.select(
        "topic_id", "topic", F.lit("LIST").alias("op"), "partitions", "replication_factor",
        "cleanup_policy", "retention_ms", "is_internal", "created_at",
        F.col("listed_at").alias("at"), F.lit(0).alias("phase"),
        F.lit(None).cast("long").alias("change_id"))
    changed = clean_changes(changes).select(
        "topic_id", "topic", "op", "partitions",
        F.lit(None).cast("int").alias("replication_factor"),
        F.lit(None).cast("string").alias("cleanup_policy"), "retention_ms",
        F.lit(False).alias("is_internal"), F.col("changed_at").alias("created_at"),
        F.col("changed_at").alias("at"), F.lit(1).alias("phase"), "change_id")
    return listed.unionByName(changed).withColumn(
        "_key", F.struct("phase", "at", F.coalesce("change_id", F.lit(-1)).alias("cid")))


def live_catalog(listing: DataFrame, changes: DataFrame) -> DataFrame:
    """The catalog at the end of the log: one row per live topic id."""
    events = catalog_events(listing, changes)
    whole = Window.partitionBy("topic_id")
    life = F.col("op").isin(*LIFECYCLE)
    events = events.withColumn("_start", F.max(F.when(life, F.col("_key"))).over(whole))
    current = events.filter(F.col("_start").isNotNull() & (F.col("_key") >= F.col("_start")))
    is_start = F.col("_key") == F.col("_start")
    state = current.groupBy("topic_id").agg(
        F.max(F.when(is_start, F.struct("op", "topic", "partitions", "replication_factor",
                                         "cleanup_policy", "retention_ms", "is_internal",
                                         "created_at"))).alias("s"),
        F.max_by("partitions", F.when(is_start | (F.col("op") == "ALTER_PARTITIONS"),
                                      F.col("_key"))).alias("partitions"),
        F.max_by("retention_ms", F.when(is_start | (F.col("op") == "ALTER_CONFIG"),
                                        F.col("_key"))).alias("retention_ms"),
        F.max_by("at", "_key").alias("updated_at"))
    return state.filter(F.col("s.op") != "DELETE").select(
        "topic_id", F.col("s.topic").alias("topic"), "partitions",
        F.col("s.replication_factor").alias("replication_factor"),
        F.col("s.cleanup_policy").alias("cleanup_policy"), "retention_ms",
        F.col("s.is_internal").alias("is_internal"), F.col("s.created_at").alias("created_at"),
        "updated_at")


def catalog_history(listing: DataFrame, changes: DataFrame) -> DataFrame:
    """Versions of each topic id's partitions and retention with validity intervals.

    A version opens at a listing row or a ``CREATE`` and at every alter that
    actually changes a value of a live id; it closes when the next version of
    the id opens or a ``DELETE`` removes the id.  ``valid_to`` is null while open.
    """
    events = catalog_events(listing, changes)
    ordered = Window.partitionBy("topic_id").orderBy("_key")
    upto = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    life = F.col("op").isin(*LIFECYCLE)
    events = events.withColumn("_inc", F.sum(F.when(life, 1).otherwise(0)).over(upto))
    incarnation = Window.partitionBy("topic_id", "_inc").orderBy("_key")
    inc_upto = incarnation.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    first_op = F.first("op").over(incarnation.rowsBetween(Window.unboundedPreceding,
                                                          Window.unboundedFollowing))
    live = first_op.isin(*OPENING) & (F.col("_inc") > 0)
    part_set = F.col("op").isin("LIST", "CREATE", "ALTER_PARTITIONS")
    ret_set = F.col("op").isin("LIST", "CREATE", "ALTER_CONFIG")
    events = (events.withColumn("_live", live)
              .withColumn("_p", F.last(F.when(part_set, F.struct(F.col("partitions").alias("v"))),
                                       ignorenulls=True).over(inc_upto))
              .withColumn("_r", F.last(F.when(ret_set, F.struct(F.col("retention_ms").alias("v"))),
                                       ignorenulls=True).over(inc_upto))
              .withColumn("_topic", F.first("topic").over(incarnation.rowsBetween(
                  Window.unboundedPreceding, Window.unboundedFollowing))))
    prev_p = F.lag("_p").over(incarnation)
    prev_r = F.lag("_r").over(incarnation)
    prev_live = F.lag("_live").over(ordered)
    opens = F.col("op").isin(*OPENING) | (
        F.col("_live") & (((F.col("op") == "ALTER_PARTITIONS") & ~prev_p.eqNullSafe(F.col("_p")))
                          | ((F.col("op") == "ALTER_CONFIG") & ~prev_r.eqNullSafe(F.col("_r")))))
    closes = (F.col("op") == "DELETE") & F.coalesce(prev_live, F.lit(False))
    marked = events.withColumn("_opens", opens).withColumn("_closes", closes)
    bounds = marked.filter(F.col("_opens") | F.col("_closes"))
    nxt = Window.partitionBy("topic_id").orderBy("_key")
    versions = bounds.withColumn("valid_to", F.lead("at").over(nxt)).filter("_opens")
    # A change from before the listing leaves the listed version no time in which it held.
    versions = versions.filter(F.col("valid_to").isNull() | (F.col("valid_to") >= F.col("at")))
    return versions.select("topic_id", F.col("_topic").alias("topic"),
                           F.col("_p.v").alias("partitions"), F.col("_r.v").alias("retention_ms"),
                           F.col("at").alias("valid_from"), "valid_to")


def deleted_topics(changes: DataFrame) -> DataFrame:
    """``topic, deleted_at``: names whose last DELETE is not followed by a CREATE."""
    cleaned = clean_changes(changes)
    per_name = cleaned.groupBy("topic").agg(
        F.max(F.when(F.col("op") == "DELETE", F.col("changed_at"))).alias("deleted_at"),
        F.max(F.when(F.col("op") == "CREATE", F.col("changed_at"))).alias("_created"))
    return per_name.filter(F.col("deleted_at").isNotNull() & (
        F.col("_created").isNull() | (F.col("_created") <= F.col("deleted_at")))) \
        .select("topic", "deleted_at")
