"""The two fraud rules of the scoring job, applied per micro-batch."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskstream.functions import rules
from riskstream.functions.skew import attach_group_count
from riskstream.schemas import ALERT_COLUMNS, SCORED_COLUMNS

BATCH_USER = ["checkpoint_id", "batch_id", "user_id"]


def score_transactions(batched: DataFrame, amount_limit: float = rules.HIGH_AMOUNT_LIMIT,
                       rapid_limit: int = rules.RAPID_TXN_LIMIT) -> DataFrame:
    """Apply the large-amount and rapid-activity rules to batched valid rows.

    ``batched`` holds decoded valid rows with their batch columns. The rapid
    rule fires on every row of a user with more than ``rapid_limit`` rows in
    the same batch, whatever their times; repeated messages each count. The
    per-batch user counts are aggregated map-side and joined back with hot
    users split, so a user with a large share of traffic stays spread out.
    """
    counted = attach_group_count(batched, BATCH_USER, "__batch_user_rows",
                                 [F.col("partition"), F.col("offset")])
    high = rules.high_amount_flag(F.col("amount"), amount_limit)
    rapid = rules.rapid_flag(F.col("__batch_user_rows"), rapid_limit)
    return (counted
            .withColumn("fraud_high_amount", high)
            .withColumn("fraud_rapid_txn", rapid)
            .withColumn("is_fraud", rules.fraud_flag(F.col("fraud_high_amount"),
                                                     F.col("fraud_rapid_txn")))
            .withColumn("merchant", F.col("merchant_id"))
            .withColumn("location", rules.location(F.col("country"), F.col("city")))
            .withColumn("timestamp", F.col("event_time"))
            .drop("__batch_user_rows"))


def scored_record(scored: DataFrame) -> DataFrame:
    """The stored scored-transaction record."""
    return scored.select(*SCORED_COLUMNS)


def alerts(scored: DataFrame) -> DataFrame:
    """One classified alert per scored row that either rule flags.

    Alerts carry the learned ``model_score`` of rows that have one, else 0.
    """
    high, rapid = F.col("fraud_high_amount"), F.col("fraud_rapid_txn")
    score = F.col("model_score") if "model_score" in scored.columns else F.lit(0.0)
    return (scored.where(F.col("is_fraud") == 1)
            .withColumn("fraud_type", rules.alert_type(high, rapid))
            .withColumn("severity", rules.alert_severity(rapid))
            .withColumn("created_at", F.col("timestamp"))
            .withColumn("model_score", score))


def alert_record(alert_rows: DataFrame) -> DataFrame:
    return alert_rows.select(*ALERT_COLUMNS)
