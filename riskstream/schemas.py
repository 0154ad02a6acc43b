"""Schemas and column orders of the engine's inputs and outputs."""

from pyspark.sql.types import (
    ArrayType, BinaryType, DoubleType, IntegerType, LongType, StringType, StructField,
    StructType, TimestampType,
)

# The eleven fields of a transaction message, in wire order. All are text
# except the amount; the event time travels as text and is parsed separately.
TRANSACTION_SCHEMA = StructType([
    StructField("transaction_id", StringType()),
    StructField("user_id", StringType()),
    StructField("merchant_id", StringType()),
    StructField("amount", DoubleType()),
    StructField("currency", StringType()),
    StructField("country", StringType()),
    StructField("city", StringType()),
    StructField("device_type", StringType()),
    StructField("ip_address", StringType()),
    StructField("payment_method", StringType()),
    StructField("timestamp", StringType()),
])

TRANSACTION_FIELDS = [f.name for f in TRANSACTION_SCHEMA.fields]

# The message log as a stream source (Kafka or its file stand-in) delivers it.
MESSAGE_SCHEMA = StructType([
    StructField("key", BinaryType()),
    StructField("value", BinaryType()),
    StructField("topic", StringType()),
    StructField("partition", IntegerType()),
    StructField("offset", LongType()),
    StructField("timestamp", TimestampType()),
    StructField("timestampType", IntegerType()),
])

ID_FIELDS = ["transaction_id", "user_id", "merchant_id"]

DECODED_COLUMNS = [
    "partition", "offset", "msg_time", "transaction_id", "user_id", "merchant_id",
    "amount", "currency", "country", "city", "device_type", "ip_address",
    "payment_method", "timestamp_text", "event_time",
]

QUARANTINE_COLUMNS = ["partition", "offset", "msg_time", "reason", "missing", "raw"]

MEMBERSHIP_COLUMNS = ["partition", "offset", "checkpoint_id", "batch_id", "batch_seq",
                      "trigger_time"]

SCORED_COLUMNS = [
    "partition", "offset", "checkpoint_id", "batch_id", "transaction_id", "user_id",
    "amount", "currency", "merchant", "location", "is_fraud", "timestamp",
    "fraud_high_amount", "fraud_rapid_txn", "merchant_id", "country", "city",
    "device_type", "ip_address", "payment_method",
]

ALERT_COLUMNS = [
    "partition", "offset", "checkpoint_id", "batch_id", "transaction_id", "user_id",
    "merchant_id", "fraud_type", "severity", "amount", "created_at", "country", "city",
    "device_type", "model_score", "payment_method",
]

USER_PROFILE_COLUMNS = ["user_id", "home_country", "avg_amount", "std_amount",
                        "normal_devices", "last_transaction", "risk_score"]

MERCHANT_PROFILE_COLUMNS = ["merchant_id", "avg_amount", "txn_count", "category",
                            "risk_score"]

LANDED_COLUMNS = [
    "partition", "offset", "msg_time", "transaction_id", "user_id", "merchant_id",
    "amount", "currency", "country", "city", "device_type", "ip_address",
    "payment_method", "event_time", "event_date",
]

#: Types of all columns above that aren't text.
_TYPES = {
    "partition": IntegerType(), "offset": LongType(), "batch_id": LongType(),
    "batch_seq": LongType(), "amount": DoubleType(), "is_fraud": IntegerType(),
    "fraud_high_amount": IntegerType(), "fraud_rapid_txn": IntegerType(),
    "timestamp": TimestampType(), "msg_time": TimestampType(), "event_time": TimestampType(),
    "trigger_time": TimestampType(), "created_at": TimestampType(),
    "last_transaction": TimestampType(), "model_score": DoubleType(), "avg_amount": DoubleType(),
    "std_amount": DoubleType(), "risk_score": DoubleType(), "txn_count": LongType(),
    "normal_devices": ArrayType(StringType()), "missing": ArrayType(StringType()),
    "prior_count": LongType(), "prior_avg_amount": DoubleType(), "prior_alert_rate": DoubleType(),
    "secs_since_prev": DoubleType(),
}


def schema_of(columns: list[str]) -> StructType:
    """The schema of a stored table with some of the columns above."""
    return StructType([StructField(name, _TYPES.get(name, StringType())) for name in columns])
