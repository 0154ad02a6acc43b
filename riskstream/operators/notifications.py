"""One notification for each burst of a user's high-severity alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskstream.functions.rules import SEVERITY_HIGH, finite_amount

GAP_SECONDS = 30 * 60


def alert_notifications(alerts: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """Group each user's high-severity alerts that follow each other within the gap.

    Time is cut into slots as long as the gap, so alerts of one slot always
    belong together and only first and last times per slot are put in order.
    Their number depends on the period, not on how many alerts a user has.
    Alerts without a time form one notification per user, with null times.
    """
    gap = gap_seconds * 1_000_000
    micros = F.unix_micros("created_at")
    totals = (alerts.where(F.col("severity") == SEVERITY_HIGH)
              .groupBy("user_id", F.floor(micros / gap).alias("slot"), "transaction_id")
              .agg(F.min("created_at").alias("first_at"), F.max("created_at").alias("last_at"),
                   F.count(F.lit(1)).alias("alerts"),
                   F.sum(finite_amount(F.col("amount"))).alias("amount")))
    slots = (totals.where("slot is not null").groupBy("user_id", "slot")
             .agg(F.min("first_at").alias("slot_first"), F.max("last_at").alias("slot_last")))
    in_order = Window.partitionBy("user_id").orderBy("slot")
    pause = F.unix_micros("slot_first") - F.unix_micros(F.lag("slot_last").over(in_order))
    opened = F.when(pause.isNull() | (pause > gap), F.col("slot_first"))
    starts = (slots.withColumn("opened", opened)
              .select("user_id", "slot",
                      F.last("opened", ignorenulls=True).over(in_order).alias("first_alert_at")))
    return (totals.join(starts, ["user_id", "slot"], "left")
            .groupBy("user_id", "first_alert_at", "transaction_id")
            .agg(F.max("last_at").alias("last_at"), F.sum("alerts").alias("alerts"),
                 F.sum("amount").alias("amount"))
            .groupBy("user_id", "first_alert_at")
            .agg(F.max("last_at").alias("last_alert_at"), F.sum("alerts").alias("alerts"),
                 F.count(F.lit(1)).alias("transactions"),
                 F.coalesce(F.sum("amount"), F.lit(0.0)).alias("amount_sum")))
