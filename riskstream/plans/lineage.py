"""Shared lineage from the raw tables to scored transactions.

``RiskData`` builds, lazily and once per instance, the DataFrames most jobs
start from: decoded messages, valid transactions, batch ranges, scored rows
and alerts. Query functions compose operators on top of it, and Catalyst
prunes whatever columns a query does not use.
"""

from __future__ import annotations

from contextlib import AbstractContextManager
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskstream.operators import batches, decode, scoring
from riskstream.session import ROWS_PER_PARTITION, shuffle_partitions
from riskstream.sources.tables import Tables


def _materialise(df: DataFrame) -> DataFrame:
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() or df.sparkSession.conf.get("spark.checkpoint.dir", None):
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(df.sparkSession.conf.get("spark.checkpoint.dir"))
        return df.checkpoint(eager=True)
    return df.persist()


class RiskData:
    """``after_batch`` leaves out the batches up to that number."""

    def __init__(self, tables: Tables, after_batch: int = 0):
        self.tables = tables
        self.after_batch = after_batch
        self.spark = tables.spark

    @classmethod
    def open(cls, spark: SparkSession, data_dir: str, after_batch: int = 0) -> "RiskData":
        return cls(Tables(spark, data_dir), after_batch)

    def spread(self) -> AbstractContextManager[None]:
        """Meanwhile, shuffles have so many partitions that none gets too many of all messages."""
        usual = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        return shuffle_partitions(max(usual, self.tables.messages.count() // ROWS_PER_PARTITION), self.spark)

    @cached_property
    def decoded(self) -> DataFrame:
        """Every message, decoded (no payload text)."""
        return decode.decode_messages(self.tables.messages)

    @cached_property
    def decoded_raw(self) -> DataFrame:
        """Every message, decoded, with the payload text and bytes."""
        return decode.decode_messages(self.tables.messages, keep_raw=True)

    @cached_property
    def valid(self) -> DataFrame:
        return decode.valid_transactions(self.decoded)

    @cached_property
    def ranges(self) -> DataFrame:
        """Batch offset ranges, materialised once.

        They derive from the small control table of recorded batches but feed
        several subqueries and join sides; a reliable checkpoint in the shared
        folder cuts that lineage (and survives executor loss).
        """
        ranges = batches.batch_ranges(self.tables.micro_batches)
        return _materialise(ranges.where(F.col("batch_seq") > self.after_batch))

    @cached_property
    def batches(self) -> DataFrame:
        return _materialise(batches.distinct_batches(self.tables.micro_batches))

    @cached_property
    def membership(self) -> DataFrame:
        return (batches.assign_batches(self.tables.messages.select("partition", "offset"),
                                       self.ranges)
                .select("partition", "offset", "checkpoint_id", "batch_id", "batch_seq",
                        "trigger_time"))

    @cached_property
    def batched(self) -> DataFrame:
        """Valid rows read by a batch, with the batch columns."""
        return batches.assign_batches(self.valid, self.ranges, "inner")

    @cached_property
    def scored(self) -> DataFrame:
        """Scored rows with every internal column (batch_seq, event_time, ...)."""
        return scoring.score_transactions(self.batched)

    @cached_property
    def alerts(self) -> DataFrame:
        return scoring.alerts(self.scored)
