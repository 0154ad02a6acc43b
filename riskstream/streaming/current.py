"""One current row per transaction id, kept up to date by a stream of messages.

A corrected transaction is sent again under its id. Each micro-batch adds what
it knows of its ids: their latest and first message and how many there were.
Such parts can be merged in any order, so the table doesn't depend on how the
log was cut.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskstream.functions import rules
from riskstream.operators import decode
from riskstream.schemas import MESSAGE_SCHEMA
from riskstream.sources.committed import CommittedTables

TABLE = "transactions"
RECORD = ["user_id", "merchant_id", "amount", "currency", "country", "city", "device_type",
          "ip_address", "payment_method", "event_time"]


def transaction_parts(valid: DataFrame) -> DataFrame:
    """Per transaction id: the latest message, the first message's amount and the number of messages."""
    place = F.struct("msg_time", "partition", "offset")
    return valid.groupBy("transaction_id").agg(
        F.max(place).alias("latest"), F.max_by(F.struct(*RECORD), place).alias("record"),
        F.min(place).alias("first"), F.min_by("amount", place).alias("first_amount"),
        F.count(F.lit(1)).alias("messages"))


def merged_transactions(parts: DataFrame) -> DataFrame:
    """The current row of each transaction id, from the parts of any number of batches."""
    merged = parts.groupBy("transaction_id").agg(
        F.max("latest").alias("latest"), F.max_by("record", "latest").alias("record"),
        F.min_by("first_amount", "first").alias("first_amount"), F.sum("messages").alias("messages"))
    return merged.select(
        "transaction_id", "latest.partition", "latest.offset", "latest.msg_time", "record.*",
        "messages", "first_amount").withColumn(
            "fraud_high_amount", rules.high_amount_flag(F.col("amount")))


class CurrentTransactions:
    """The per-batch callback of a message stream; a repeated batch changes nothing."""

    def __init__(self, tables: CommittedTables):
        self.tables = tables
        self.schema = transaction_parts(decode.valid_transactions(decode.decode_messages(
            tables.spark.createDataFrame([], MESSAGE_SCHEMA)))).schema

    def process_batch(self, messages: DataFrame, batch_id: int) -> None:
        if batch_id > self.tables.info.get("batch_id", -1):
            valid = decode.valid_transactions(decode.decode_messages(messages))
            self.tables.commit({TABLE: transaction_parts(valid)}, {"batch_id": batch_id})

    def results(self) -> DataFrame:
        return merged_transactions(self.tables.read(TABLE, self.schema))
