"""Micro-batches of the scoring stream and the messages each one read.

``micro_batches`` records, per batch and partition, the offset range
``[start_offset, end_offset)`` the batch read. Assigning messages to batches
is a range join. A join on ``partition`` alone with a range filter would pair
every message of a partition with every batch row of that partition. Instead
offsets are cut into buckets of a width close to a typical range length, each
range is expanded to the buckets it touches, and the join runs on
``(partition, bucket)`` with the range test as a residual filter: each message
meets only the few ranges that overlap its bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskstream.functions.ordinal import ordinal

BATCH_KEYS = ["checkpoint_id", "batch_id"]
# Ranges longer than this many buckets are expanded in two steps so no single
# row materialises a huge array (catch-up batches after outages are long).
_CHUNK = 4096


def batch_rows(micro_batches: DataFrame) -> DataFrame:
    """One row per batch and partition; replayed copies collapse."""
    return micro_batches.dropDuplicates(["checkpoint_id", "batch_id", "partition"])


def distinct_batches(micro_batches: DataFrame) -> DataFrame:
    """One row per batch with ``batch_seq`` numbering batches by trigger time.

    Ties on trigger time are broken by checkpoint id, then batch id.
    """
    batches = (batch_rows(micro_batches).groupBy(*BATCH_KEYS)
               .agg(F.max("trigger_time").alias("trigger_time")))
    return ordinal(batches,
                   [F.col("trigger_time"), F.col("checkpoint_id"), F.col("batch_id")],
                   F.date_trunc("day", F.col("trigger_time")), "batch_seq")


def batch_ranges(micro_batches: DataFrame) -> DataFrame:
    """Batch offset ranges with the batch's sequence number and trigger time."""
    seqs = distinct_batches(micro_batches)
    return (batch_rows(micro_batches).drop("trigger_time")
            .join(seqs, BATCH_KEYS)
            .select("checkpoint_id", "batch_id", "batch_seq", "trigger_time", "partition",
                    "start_offset", "end_offset"))


def bucket_width(ranges: DataFrame) -> int:
    """Offset bucket width: the lower quartile of non-empty range lengths.

    One small aggregate over the control table of recorded ranges (one row
    per batch and partition), read once so the join keys are plain literals.
    """
    width = (ranges.where(F.col("end_offset") > F.col("start_offset"))
             .select(F.greatest(F.lit(1),
                                F.coalesce(F.percentile_approx(
                                    F.col("end_offset") - F.col("start_offset"), 0.25, 1000),
                                    F.lit(1))).cast("long"))).first()[0]
    return int(width)


def assign_batches(rows: DataFrame, ranges: DataFrame, how: str = "inner") -> DataFrame:
    """Attach ``checkpoint_id, batch_id, batch_seq, trigger_time`` to rows.

    ``rows`` needs ``partition`` and ``offset``. With ``how="left"`` rows read
    by no batch are kept with null batch columns.
    """
    width = F.lit(bucket_width(ranges))
    first = F.floor(F.col("start_offset") / width)
    last = F.floor((F.col("end_offset") - 1) / width)
    chunk_start = F.explode(F.sequence(first, last, F.lit(_CHUNK).cast("long")))
    expanded = (ranges.where(F.col("end_offset") > F.col("start_offset"))
                .select("*", last.alias("__last"), chunk_start.alias("__chunk"))
                .select(F.col("partition").alias("__rp"),
                        F.explode(F.sequence(F.col("__chunk"),
                                             F.least(F.col("__chunk") + (_CHUNK - 1),
                                                     F.col("__last")))).alias("__rb"),
                        "start_offset", "end_offset", "checkpoint_id", "batch_id",
                        "batch_seq", "trigger_time"))
    keyed = rows.withColumn("__b", F.floor(F.col("offset") / width))
    cond = ((keyed["partition"] == expanded["__rp"]) & (keyed["__b"] == expanded["__rb"])
            & (keyed["offset"] >= expanded["start_offset"])
            & (keyed["offset"] < expanded["end_offset"]))
    return (keyed.join(expanded, cond, how)
            .drop("__b", "__rp", "__rb", "start_offset", "end_offset"))


def batch_membership(messages: DataFrame, micro_batches: DataFrame) -> DataFrame:
    """Each message read by a batch, with that batch's identity and order."""
    return (assign_batches(messages.select("partition", "offset"), batch_ranges(micro_batches))
            .select("partition", "offset", "checkpoint_id", "batch_id", "batch_seq",
                    "trigger_time"))
