"""Column expressions for reading the wire format."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from riskstream.schemas import TRANSACTION_SCHEMA

# Wire form of the event time: ISO date and time with exactly 3 or 6 fraction
# digits and no zone; the value is read as UTC.
EVENT_TIME_REGEX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.([0-9]{3}|[0-9]{6})\z"
EVENT_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def payload_text(value: Column) -> Column:
    """Message bytes as UTF-8 text; invalid byte sequences become U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))


def decode_payload(text: Column) -> Column:
    """Permissive JSON decode against the fixed transaction schema.

    The result is an array with the decoded object, or an empty one if the
    text is anything but a single object: broken, empty, or an object with
    text after it. Unknown fields are ignored. Reading the text as the content
    of an array is what shows whether something follows the object.
    """
    listed = F.from_json(F.concat(F.lit("["), text, F.lit("]")),
                         ArrayType(TRANSACTION_SCHEMA), {"mode": "PERMISSIVE"})
    return F.flatten(F.filter(F.array(listed), lambda found: F.size(found) == 1))


def decoded_amount(amount: Column) -> Column:
    """A decoded amount; quoted text other than 'NaN' is no number."""
    return F.when(F.abs(amount) != F.lit(float("inf")), amount)


def parse_event_time(text: Column) -> Column:
    """Event-time text to a timestamp, or null for any other form."""
    return F.when(text.rlike(EVENT_TIME_REGEX),
                  F.try_to_timestamp(text, F.lit(EVENT_TIME_FORMAT)))


def format_event_time(ts: Column) -> Column:
    """Timestamp back to the wire form with six fraction digits."""
    return F.date_format(ts, EVENT_TIME_FORMAT)


def utc_date(ts: Column) -> Column:
    return F.to_date(ts)


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds with microsecond precision."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)
