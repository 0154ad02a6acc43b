"""Health of the scoring stream: stored rows, freshness, backlog and lag.

Lag is computed from the message log itself (end offsets are the greatest
offset + 1 of messages received by ``as_of``) and from committed offsets, so
the checks run as Spark jobs over the whole history instead of polling a
broker. ``as_of`` is always explicit; the clock is never read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskstream.functions.decode import seconds_between

MAX_LAG_MESSAGES = 40000
MAX_GAP_SECONDS = 300.0
DEFAULT_GROUP = "risk-scorer"
ISSUE_LAG = "lag too high"
ISSUE_FRESHNESS = "freshness gap invalid"


def latest_message_time(messages: DataFrame) -> Column:
    """Scalar subquery: the greatest message time of the log."""
    return messages.select(F.max("timestamp")).scalar()


def as_of_column(messages: DataFrame, as_of=None) -> Column:
    if as_of is None:
        return latest_message_time(messages)
    return F.lit(as_of).cast("timestamp")


def row_count_check(stored: DataFrame) -> DataFrame:
    """One row: the stored row count and whether it is above zero."""
    return (stored.agg(F.count(F.lit(1)).alias("row_count"))
            .withColumn("ok", F.col("row_count") > 0))


def freshness_gap(stored: DataFrame, as_of: Column,
                  max_gap: float = MAX_GAP_SECONDS) -> DataFrame:
    """Seconds from the newest stored event time to ``as_of``, and its verdict."""
    gap = seconds_between(F.col("as_of"), F.col("newest_event"))
    return (stored.agg(F.max("timestamp").alias("newest_event"))
            .select(as_of.alias("as_of"), "newest_event")
            .withColumn("gap_sec", gap)
            .withColumn("ok", F.coalesce((F.col("gap_sec") >= 0) & (F.col("gap_sec") <= max_gap),
                                         F.lit(False))))


def partition_ends(messages: DataFrame, as_of: Column) -> DataFrame:
    """Per partition with messages received by ``as_of``: its end offset."""
    return (messages.where(F.col("timestamp") <= as_of)
            .groupBy("partition").agg((F.max("offset") + 1).alias("end_offset")))


def latest_commits(commits: DataFrame, as_of: Column) -> DataFrame:
    """Per group and partition: the latest commit at or before ``as_of``
    (ties on time: the greatest offset)."""
    return (commits.where(F.col("commit_time") <= as_of)
            .groupBy("group_id", "partition")
            .agg(F.max_by(F.struct("committed_offset", "commit_time"),
                          F.struct("commit_time", "committed_offset")).alias("c"))
            .select("group_id", "partition", F.col("c.committed_offset").alias("committed"),
                    F.col("c.commit_time").alias("last_commit")))


def consumer_partition_lag(messages: DataFrame, commits: DataFrame, as_of: Column) -> DataFrame:
    """Lag of every consumer group on every partition with messages.

    Groups are those with any commit row. The group list is one small scalar
    array exploded per partition row, so no join multiplies the log.
    """
    groups = commits.select(F.array_sort(F.collect_set("group_id"))).scalar()
    ends = partition_ends(messages, as_of)
    grid = ends.select(F.explode(groups).alias("group_id"), "partition", "end_offset")
    return (grid.join(latest_commits(commits, as_of), ["group_id", "partition"], "left")
            .withColumn("lag", F.col("end_offset") - F.coalesce(F.col("committed"), F.lit(0)))
            .select("group_id", "partition", "end_offset", "committed", "last_commit", "lag"))


def consumer_lag(messages: DataFrame, commits: DataFrame, group_id: str,
                 as_of: Column) -> DataFrame:
    """One row: total messages ``group_id`` still has to read at ``as_of``.

    A partition without a commit counts from offset 0. A log with no
    partition raises an error when the result is computed.
    """
    group_commits = latest_commits(commits.where(F.col("group_id") == F.lit(group_id)), as_of)
    per_partition = (partition_ends(messages, as_of)
                     .join(group_commits.drop("group_id"), "partition", "left")
                     .withColumn("lag", F.col("end_offset")
                                 - F.coalesce(F.col("committed"), F.lit(0))))
    totals = per_partition.agg(F.count(F.lit(1)).alias("partitions"),
                               F.sum("lag").alias("lag"))
    return totals.select(
        F.lit(group_id).alias("group_id"), as_of.alias("as_of"),
        F.when(F.col("partitions") == 0,
               F.raise_error(F.lit("no partitions in the message log")).cast("long"))
        .otherwise(F.col("partitions")).alias("partitions"),
        F.col("lag").cast("long").alias("lag"))


def consumer_lag_history(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """Hourly lag of every group, from the first whole hour after the first
    message to the last whole hour at or before the last message.

    End offsets and commits are reduced to one row per partition and hour,
    then carried forward hour by hour with per-partition windows (one window
    partition per group and partition, one row per hour).
    """
    bounds = messages.agg(F.min("timestamp").alias("lo"), F.max("timestamp").alias("hi"))
    first_hour = F.date_trunc("hour", F.col("lo")) + F.expr("INTERVAL 1 HOUR")
    last_hour = F.date_trunc("hour", F.col("hi"))
    hours = (bounds.where(first_hour <= last_hour)
             .select(F.explode(F.sequence(first_hour, last_hour, F.expr("INTERVAL 1 HOUR")))
                     .alias("as_of")))
    hour_list = hours.select(F.collect_list("as_of")).scalar()

    def ceil_hour(ts: Column) -> Column:
        trunc = F.date_trunc("hour", ts)
        return F.when(trunc == ts, ts).otherwise(trunc + F.expr("INTERVAL 1 HOUR"))

    msg_hourly = (messages.groupBy("partition", ceil_hour(F.col("timestamp")).alias("h"))
                  .agg(F.max("offset").alias("max_offset")))
    commit_hourly = (commits.groupBy("group_id", "partition",
                                     ceil_hour(F.col("commit_time")).alias("h"))
                     .agg(F.max_by("committed_offset",
                                   F.struct("commit_time", "committed_offset")).alias("committed")))
    groups = commits.select(F.array_sort(F.collect_set("group_id"))).scalar()
    partitions = messages.select("partition").distinct()
    grid = partitions.select("partition", F.explode(hour_list).alias("h"))
    upto = Window.partitionBy("partition").orderBy("h").rowsBetween(Window.unboundedPreceding, 0)
    # Hours before the first hour of the grid still carry offsets forward.
    ends = (grid.join(msg_hourly, ["partition", "h"], "full_outer")
            .withColumn("end_offset", F.max("max_offset").over(upto) + 1))
    ends = ends.join(grid, ["partition", "h"], "left_semi").drop("max_offset")
    group_grid = ends.select(F.explode(groups).alias("group_id"), "partition", "h", "end_offset")
    gupto = (Window.partitionBy("group_id", "partition").orderBy("h")
             .rowsBetween(Window.unboundedPreceding, 0))
    committed = (group_grid.join(commit_hourly, ["group_id", "partition", "h"], "full_outer")
                 .withColumn("committed_asof", F.last("committed", ignorenulls=True).over(gupto))
                 .where(F.col("end_offset").isNotNull()))
    return (committed.groupBy("group_id", F.col("h").alias("as_of"))
            .agg(F.count(F.lit(1)).alias("partitions"),
                 F.sum(F.when(F.col("committed_asof").isNull(), 1).otherwise(0))
                 .cast("long").alias("uncommitted"),
                 F.sum(F.col("end_offset") - F.coalesce(F.col("committed_asof"), F.lit(0)))
                 .cast("long").alias("lag")))


def stream_health(lag: DataFrame, freshness: DataFrame, max_lag: int = MAX_LAG_MESSAGES) -> DataFrame:
    """Combine a one-row lag and a one-row freshness result into a verdict."""
    gap_ok = F.col("ok")
    lag_high = F.col("lag") > F.lit(max_lag)
    issues = F.concat_ws(" | ", F.when(lag_high, F.lit(ISSUE_LAG)),
                         F.when(~gap_ok, F.lit(ISSUE_FRESHNESS)))
    # Both inputs are single-row aggregates; the join on a constant pairs them.
    both = (lag.select("as_of", "lag", F.lit(1).alias("__k"))
            .join(freshness.select("gap_sec", "ok", F.lit(1).alias("__k")), "__k"))
    return both.select("as_of", "lag", "gap_sec",
                       (~lag_high & gap_ok).alias("healthy"), issues.alias("issues"))


def progress_lag(messages: DataFrame, micro_batches: DataFrame, batches: DataFrame) -> DataFrame:
    """Per partition: messages not yet read according to the stream's own
    latest batch (greatest ``batch_seq``)."""
    latest = batches.select(F.max_by(F.struct("checkpoint_id", "batch_id"),
                                     F.col("batch_seq"))).scalar()
    consumed = (micro_batches.where(F.struct("checkpoint_id", "batch_id") == latest)
                .groupBy("partition").agg(F.max("end_offset").alias("consumed_offset")))
    ends = messages.groupBy("partition").agg((F.max("offset") + 1).alias("end_offset"))
    with_consumed = messages.select("partition", "offset").join(consumed, "partition", "left")
    unread = (with_consumed.groupBy("partition")
              .agg(F.sum(F.when(F.col("consumed_offset").isNull()
                                | (F.col("offset") >= F.col("consumed_offset")), 1)
                         .otherwise(0)).cast("long").alias("unread")))
    return (ends.join(consumed, "partition", "left").join(unread, "partition")
            .select("partition", "end_offset", "consumed_offset", "unread"))


def unread_messages_report(messages: DataFrame, membership_left: DataFrame,
                           micro_batches: DataFrame) -> DataFrame:
    """Messages no batch read, split into skipped ones and the waiting backlog.

    ``membership_left`` is the message log left-joined to its batches.
    """
    high_water = micro_batches.groupBy("partition").agg(F.max("end_offset").alias("__hw"))
    unread = membership_left.where(F.col("batch_id").isNull()).join(high_water, "partition", "left")
    reason = F.when(F.col("__hw").isNull() | (F.col("offset") >= F.col("__hw")),
                    F.lit("BACKLOG")).otherwise(F.lit("SKIPPED"))
    return (unread.groupBy("partition", reason.alias("reason"))
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.min("msg_time").alias("first_msg_time"),
                 F.max("msg_time").alias("last_msg_time")))
