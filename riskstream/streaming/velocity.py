"""Bursts of a user's transactions on a stream, also across the borders of micro-batches.

A row counts the user's rows of the five minutes up to its own event time. Rows
may come up to an hour apart from their event time; later or earlier ones don't
count. So a count is final once every partition was read to an hour beyond it,
and only then is the row delivered. Until then it waits in a stored table, with
those rows that a waiting one may still have to count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskstream.operators import decode, history
from riskstream.schemas import schema_of
from riskstream.session import spread_batch
from riskstream.sources.committed import CommittedTables

ON_TIME_SECONDS = 3600
ROW = ["partition", "offset", "transaction_id", "user_id", "event_time"]
COUNTED, WAITING = "velocity", "waiting"
RESULT_SCHEMA = schema_of(ROW).add("txn_count", "long").add("velocity_flag", "integer")
WAITING_SCHEMA = schema_of(ROW).add("is_sent", "boolean")


def on_time(valid: DataFrame, seconds: int = ON_TIME_SECONDS) -> DataFrame:
    """Rows whose event time lies within ``seconds`` of the time they were received."""
    apart = F.abs(F.unix_micros("msg_time") - F.unix_micros("event_time"))
    return valid.where(apart <= seconds * 1_000_000).select(*ROW)


class VelocityJob:
    """The per-batch callback of a message stream.

    Each partition must arrive in the order of its message times. ``finish``
    delivers the rows that still wait when the log has ended.
    """

    def __init__(self, tables: CommittedTables, interval: int = history.VELOCITY_INTERVAL_SECONDS,
                 limit: int = history.VELOCITY_LIMIT, seconds: int = ON_TIME_SECONDS):
        self.tables, self.interval, self.limit, self.seconds = tables, interval, limit, seconds

    def process_batch(self, messages: DataFrame, batch_id: int) -> None:
        if batch_id <= self.tables.info.get("batch_id", -1):
            return
        with spread_batch(messages, self.tables.spark) as rows:
            self._process(rows, batch_id)

    def _process(self, messages: DataFrame, batch_id: int) -> None:
        messages = messages.persist()
        try:
            read = dict(self.tables.info.get("read_to", {}))
            read |= {str(partition): time for partition, time in messages.groupBy("partition").agg(
                F.unix_micros(F.max("timestamp"))).collect()}
            if read:
                rows = on_time(decode.valid_transactions(decode.decode_messages(messages)), self.seconds)
                self._deliver(rows, min(read.values()) - self.seconds * 1_000_000,
                              {"batch_id": batch_id, "read_to": read})
        finally:
            messages.unpersist()

    def finish(self) -> None:
        if self.tables.last and not self.tables.info.get("is_finished"):
            rows = self.tables.spark.createDataFrame([], schema_of(ROW))
            self._deliver(rows, 1 << 62, self.tables.info | {"is_finished": True})

    def _deliver(self, new: DataFrame, final_to: int, info: dict) -> None:
        """Count new and waiting rows; deliver those before ``final_to``, keep what is still needed."""
        waiting = self.tables.read(WAITING, WAITING_SCHEMA, max(1, self.tables.last))
        rows = waiting.select(*WAITING_SCHEMA.names).union(new.withColumn("is_sent", F.lit(False)))
        counted = history.event_time_velocity(rows, self.interval, self.limit).persist()
        time = F.unix_micros("event_time")
        try:
            self.tables.commit({
                COUNTED: counted.where(~F.col("is_sent") & (time < final_to)).select(*RESULT_SCHEMA.names),
                WAITING: counted.where(time >= final_to - self.interval * 1_000_000)
                .withColumn("is_sent", time < final_to).select(*WAITING_SCHEMA.names)}, info)
        finally:
            counted.unpersist()

    def results(self) -> DataFrame:
        return self.tables.read(COUNTED, RESULT_SCHEMA).select(*RESULT_SCHEMA.names)
