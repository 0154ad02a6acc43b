"""Decoding of raw messages and separation of rows that cannot be stored."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskstream.functions.decode import (
    decode_payload, decoded_amount, parse_event_time, payload_text, utc_date,
)
from riskstream.schemas import (
    DECODED_COLUMNS, ID_FIELDS, LANDED_COLUMNS, QUARANTINE_COLUMNS, TRANSACTION_FIELDS,
)

REASON_UNDECODABLE = "UNDECODABLE"
REASON_MISSING_ID = "MISSING_ID"


def decode_messages(messages: DataFrame, keep_raw: bool = False, keep: Sequence[str] = ()) -> DataFrame:
    """Every message with its eleven decoded fields and parsed event time.

    Input has the message-log columns (``value`` binary, ``partition``,
    ``offset``, ``timestamp``). Nothing is dropped: undecodable payloads give
    null fields. ``keep_raw`` also keeps the payload text as ``raw`` and the
    bytes as ``value`` for operators that compare or quarantine payloads; ``keep``
    names further columns to pass on.
    """
    text = payload_text(F.col("value"))
    extra = [text.alias("raw"), F.col("value")] if keep_raw else []
    # A generator stands between the decoding and later filters, so that a
    # filter on a decoded field can't be pushed down and decode once more.
    decoded = messages.select(
        F.col("partition"), F.col("offset"), F.col("timestamp").alias("msg_time"),
        F.explode_outer(decode_payload(text)).alias("payload"), *extra, *keep)
    fields = [(decoded_amount(F.col("payload.amount")) if name == "amount"
               else F.col(f"payload.{name}")).alias(name)
              for name in TRANSACTION_FIELDS if name != "timestamp"]
    raw_cols = ["raw", "value"] if keep_raw else []
    return decoded.select(
        "partition", "offset", "msg_time", *fields,
        F.col("payload.timestamp").alias("timestamp_text"),
        parse_event_time(F.col("payload.timestamp")).alias("event_time"),
        *raw_cols, *keep)


def decoded_columns(df: DataFrame) -> DataFrame:
    return df.select(*DECODED_COLUMNS)


def is_valid():
    """Rows that can be stored: all three ids present (empty text counts)."""
    return (F.col("transaction_id").isNotNull() & F.col("user_id").isNotNull()
            & F.col("merchant_id").isNotNull())


def all_fields_null():
    fields = [F.col(n) for n in TRANSACTION_FIELDS if n != "timestamp"] + [F.col("timestamp_text")]
    cond = fields[0].isNull()
    for c in fields[1:]:
        cond = cond & c.isNull()
    return cond


def valid_transactions(decoded: DataFrame) -> DataFrame:
    return decoded.where(is_valid())


def quarantine(decoded_with_raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row per message that cannot be stored, with the reason and the columns ``keep``."""
    missing = F.filter(
        F.array(*[F.when(F.col(n).isNull(), F.lit(n)) for n in ID_FIELDS]),
        lambda x: x.isNotNull())
    return (decoded_with_raw.where(~is_valid())
            .select("partition", "offset", "msg_time",
                    F.when(all_fields_null(), F.lit(REASON_UNDECODABLE))
                    .otherwise(F.lit(REASON_MISSING_ID)).alias("reason"),
                    missing.alias("missing"),
                    F.col("raw"), *keep)
            .select(*QUARANTINE_COLUMNS, *keep))


def landed(valid: DataFrame) -> DataFrame:
    """Valid rows in the landed-table layout, with the UTC event date."""
    return valid.withColumn("event_date", utc_date(F.col("event_time"))).select(*LANDED_COLUMNS)
