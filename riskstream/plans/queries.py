"""Query entry points: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is a folder holding the tables as ``<name>.parquet``. The
functions are lazy: nothing runs until the caller acts on the result (a few
read a small scalar, such as a bucket width or a total, as a subquery).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskstream.operators import (
    batches, decode, health, linked_accounts,
    notifications, profiles, scoring, validation,
)
from riskstream.plans.lineage import RiskData
from riskstream.schemas import DECODED_COLUMNS, MERCHANT_PROFILE_COLUMNS, USER_PROFILE_COLUMNS
from riskstream.session import new_run_dir
from riskstream.sources import sinks
from riskstream.sources.committed import CommittedTables

KEY = ["partition", "offset"]

# ---------------------------------------------------------------- decoding


def decode_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw message decoded into the transaction record and event time."""
    return RiskData.open(spark, data_dir).decoded.select(*DECODED_COLUMNS)


def quarantine_invalid_transactions(spark: SparkSession, data_dir: str,
                                    path: str | None = None) -> DataFrame:
    """Messages that lack an id, with the reason, from the quarantine table that this job replaces."""
    path = path or f"{new_run_dir(spark, 'rejected')}/quarantine"
    rejected = decode.quarantine(RiskData.open(spark, data_dir).decoded_raw)
    sinks.overwrite_table(rejected, path)
    return spark.read.schema(rejected.schema).parquet(path)


def land_valid_transactions(spark: SparkSession, data_dir: str,
                            root: str | None = None) -> DataFrame:
    """Valid transactions, from the table by event date that this job writes.

    Messages without an id go to a quarantine table beside it. Both tables below
    ``root`` (by default a folder of their own) are replaced by a re-run.
    """
    root = root or new_run_dir(spark, "landed-batch")
    data = RiskData.open(spark, data_dir)
    landed = decode.landed(data.valid)
    sinks.overwrite_table(landed, f"{root}/landed", ["event_date"])
    sinks.overwrite_table(decode.quarantine(data.decoded_raw), f"{root}/quarantine")
    return sinks.read_batches(spark, f"{root}/landed", landed.schema)


# ---------------------------------------------------------------- scoring


def batch_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    """The micro-batch that read each message."""
    return RiskData.open(spark, data_dir).membership


# ---------------------------------------------------------------- profiles


def _merge_one_batch(data: RiskData, name: str, seeds: DataFrame, update: Callable, merge: Callable,
                     checkpoint_id: str | None, batch_id: int | None, root: str | None) -> DataFrame:
    """Merge one batch into a stored profile table, by default the first batch into the seeds.

    The merged table replaces the stored one in one commit. Batches come in
    order; one that was merged before changes nothing.
    """
    tables = CommittedTables(data.spark, root or new_run_dir(data.spark, name.replace("_", "-")))
    chosen = data.ranges.where(F.col("batch_seq") == 1 if checkpoint_id is None else
                               (F.col("checkpoint_id") == checkpoint_id)
                               & (F.col("batch_id") == batch_id))
    stored = seeds if not tables.last else tables.read(name, seeds.schema, tables.last)
    number = chosen.agg(F.max("batch_seq")).first()[0] or 0
    if not tables.last or number > tables.info["batch_seq"]:
        rows = batches.assign_batches(data.valid, chosen, "inner")
        tables.commit({name: merge(stored.select(*seeds.columns), update(rows))},
                      {"batch_seq": number})
    return tables.read(name, seeds.schema, tables.last).select(*seeds.columns)


def upsert_user_profiles(spark: SparkSession, data_dir: str, checkpoint_id: str | None = None,
                         batch_id: int | None = None, root: str | None = None) -> DataFrame:
    """The stored user profiles after merging one batch."""
    data = RiskData.open(spark, data_dir)
    return _merge_one_batch(data, "user_profiles", data.tables.user_profiles.select(*USER_PROFILE_COLUMNS),
                            profiles.user_batch_profile, profiles.upsert_user_profiles,
                            checkpoint_id, batch_id, root)


def upsert_merchant_profiles(spark: SparkSession, data_dir: str, checkpoint_id: str | None = None,
                             batch_id: int | None = None, root: str | None = None) -> DataFrame:
    """The stored merchant profiles after merging one batch."""
    data = RiskData.open(spark, data_dir)
    return _merge_one_batch(data, "merchant_profiles",
                            data.tables.merchant_profiles.select(*MERCHANT_PROFILE_COLUMNS),
                            profiles.merchant_batch_profile, profiles.upsert_merchant_profiles,
                            checkpoint_id, batch_id, root)


def final_user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """User profiles after every batch merged in order."""
    data = RiskData.open(spark, data_dir)
    return profiles.final_user_profiles(data.tables.user_profiles,
                                        profiles.user_batch_profile(data.batched))


def final_merchant_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merchant profiles after every batch merged in order."""
    data = RiskData.open(spark, data_dir)
    return profiles.final_merchant_profiles(data.tables.merchant_profiles,
                                            profiles.merchant_batch_profile(data.batched))


# ---------------------------------------------------------------- behaviour


def scored_valid_rows(data: RiskData) -> DataFrame:
    """All valid rows, scored where a batch read them.

    Unread rows keep null batch columns and ``is_fraud`` 0. Scoring the
    left-assigned rows in place avoids joining the scored table back to the
    valid rows.
    """
    rows = batches.assign_batches(data.valid, data.ranges, "left")
    read = F.col("batch_id").isNotNull()
    staged = (rows.withColumn("__read", read)
              .withColumn("checkpoint_id", F.coalesce(F.col("checkpoint_id"), F.lit("")))
              .withColumn("batch_id", F.coalesce(F.col("batch_id"), F.lit(-1).cast("long"))))
    scored = scoring.score_transactions(staged)
    for c in ["fraud_high_amount", "fraud_rapid_txn", "is_fraud"]:
        scored = scored.withColumn(c, F.when(F.col("__read"), F.col(c)).otherwise(F.lit(0)))
    return scored


def linked_account_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts that share IP addresses within an hour, by group, with confirmed fraud."""
    data = RiskData.open(spark, data_dir)
    valid = sinks.stored(data.valid.select("transaction_id", "user_id", "ip_address", "event_time"),
                         "account-sightings")
    return linked_accounts.linked_account_groups(valid, data.tables.chargebacks)


# ---------------------------------------------------------------- history


# ---------------------------------------------------------------- health


def row_count_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored-transaction count, and whether it is above zero.

    ``backfill.require_rows`` turns a count of zero into an error for the scheduler.
    """
    return health.row_count_check(RiskData.open(spark, data_dir).batched)


def freshness_gap(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Seconds from the newest stored event to ``as_of`` and its verdict."""
    data = RiskData.open(spark, data_dir)
    return health.freshness_gap(data.scored, health.as_of_column(data.tables.messages, as_of))


def consumer_lag(spark: SparkSession, data_dir: str, group_id: str = health.DEFAULT_GROUP,
                 as_of=None) -> DataFrame:
    """Messages a consumer group still has to read, over all partitions."""
    t = RiskData.open(spark, data_dir).tables
    return health.consumer_lag(t.messages, t.offset_commits, group_id,
                               health.as_of_column(t.messages, as_of))


def consumer_partition_lag(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Lag of every group on every partition."""
    t = RiskData.open(spark, data_dir).tables
    return health.consumer_partition_lag(t.messages, t.offset_commits,
                                         health.as_of_column(t.messages, as_of))


def consumer_lag_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly lag of every consumer group over the whole period."""
    t = RiskData.open(spark, data_dir).tables
    return health.consumer_lag_history(t.messages, t.offset_commits)


def stream_health_check(spark: SparkSession, data_dir: str, as_of=None,
                        group_id: str = health.DEFAULT_GROUP) -> DataFrame:
    """Healthy unless lag is too high or the freshness gap is invalid."""
    data = RiskData.open(spark, data_dir)
    t = data.tables
    at = health.as_of_column(t.messages, as_of)
    lag = health.consumer_lag(t.messages, t.offset_commits, group_id, at)
    fresh = health.freshness_gap(data.scored, at)
    return health.stream_health(lag, fresh)


def progress_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per partition, messages the stream's latest batch has not reached."""
    data = RiskData.open(spark, data_dir)
    return health.progress_lag(data.tables.messages, batches.batch_rows(data.tables.micro_batches),
                               data.batches)


def unread_messages_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages no batch read: skipped by a checkpoint reset, or backlog."""
    data = RiskData.open(spark, data_dir)
    msgs = data.tables.messages.select(*KEY, F.col("timestamp").alias("msg_time"))
    left = batches.assign_batches(msgs, data.ranges, "left")
    return health.unread_messages_report(msgs, left, data.tables.micro_batches)


# ---------------------------------------------------------------- delivery


# ---------------------------------------------------------------- reports


def alert_notifications(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """One notification per burst of high-severity alerts, from the table to send from.

    The table at ``path`` (by default in a folder of its own) is replaced, so a
    re-run adds no notification twice.
    """
    path = path or f"{new_run_dir(spark, 'notifications')}/notifications"
    found = notifications.alert_notifications(RiskData.open(spark, data_dir).alerts)
    sinks.overwrite_table(found, path)
    return spark.read.schema(found.schema).parquet(path)


def profile_seed_validation(spark: SparkSession, data_dir: str,
                            path: str | None = None) -> DataFrame:
    """Seeded profiles with a problem, from the quarantine table that this job replaces."""
    path = path or f"{new_run_dir(spark, 'seed-validation')}/quarantine"
    t = RiskData.open(spark, data_dir).tables
    found = validation.profile_seed_validation(t.user_profiles, t.merchant_profiles)
    sinks.overwrite_table(found, path)
    return spark.read.schema(found.schema).parquet(path)


# ---------------------------------------------------------------- labels


# ---------------------------------------------------------------- approximate


# ---------------------------------------------------------------- learned score
