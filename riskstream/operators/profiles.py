"""Per-batch profile updates and their merge into the profile tables.

The scoring job stages, per micro-batch, one update per user and per merchant
and merges them into the stored profiles: a user's profile is replaced by its
latest update, a merchant's attributes are replaced while its transaction
count accumulates. Because no merge reads an earlier profile (apart from the
additive count), any number of batches reduces to one aggregation: the latest
update per key by batch order, plus the sum of merchant counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskstream.functions import rules
from riskstream.schemas import MERCHANT_PROFILE_COLUMNS, USER_PROFILE_COLUMNS

BATCH = ["checkpoint_id", "batch_id"]
USER_ATTRS = USER_PROFILE_COLUMNS[1:]
MERCHANT_ATTRS = MERCHANT_PROFILE_COLUMNS[1:]


def _earliest_order() -> Column:
    """Row order for 'first row of the batch': event time with nulls first,
    then transaction id, partition and offset."""
    return F.struct(F.col("event_time").isNotNull(), F.col("event_time"),
                    F.col("transaction_id"), F.col("partition"), F.col("offset"))


def user_batch_profile(scored: DataFrame) -> DataFrame:
    """One staged update per batch and user.

    Keeps ``batch_seq`` when the input carries it, for ordering merges.
    """
    keys = BATCH + (["batch_seq"] if "batch_seq" in scored.columns else [])
    return (scored.groupBy(*keys, "user_id").agg(
        F.min_by(F.col("country"), _earliest_order()).alias("home_country"),
        F.avg("amount").alias("avg_amount"),
        F.stddev_samp("amount").alias("std_amount"),
        F.array_sort(F.collect_set("device_type")).alias("normal_devices"),
        F.max("event_time").alias("last_transaction"),
        F.lit(rules.MERGED_RISK_SCORE).alias("risk_score")))


def merchant_batch_profile(scored: DataFrame) -> DataFrame:
    """One staged update per batch and merchant."""
    keys = BATCH + (["batch_seq"] if "batch_seq" in scored.columns else [])
    return (scored.groupBy(*keys, "merchant_id").agg(
        F.avg("amount").alias("avg_amount"),
        F.count(F.lit(1)).alias("txn_count"),
        F.lit(rules.UPDATE_CATEGORY).alias("category"),
        F.lit(rules.MERGED_RISK_SCORE).alias("risk_score")))


def mergeable_user_updates(updates: DataFrame) -> DataFrame:
    """Updates that the merge applies: users with at least one device seen.

    The merge unnests the device set, so a user whose batch rows carry no
    device at all is never merged.
    """
    return updates.where(F.size("normal_devices") > 0)


def _replace_or_keep(seeds: DataFrame, updates: DataFrame, key: str, attrs: list[str],
                     combine: dict[str, Column] | None = None) -> DataFrame:
    """Full outer merge: updated keys take the update's values (nulls
    included), other seed rows stay, new keys are inserted."""
    s = seeds.select(key, *[F.col(a).alias(f"s__{a}") for a in attrs],
                     F.lit(True).alias("s__present"))
    u = updates.select(key, *[F.col(a).alias(f"u__{a}") for a in attrs],
                       F.lit(True).alias("u__present"))
    merged = s.join(u, key, "full_outer")
    has_update = F.col("u__present").isNotNull()
    out = []
    for a in attrs:
        if combine and a in combine:
            out.append(combine[a].alias(a))
        else:
            out.append(F.when(has_update, F.col(f"u__{a}")).otherwise(F.col(f"s__{a}")).alias(a))
    return merged.select(key, *out)


def upsert_user_profiles(seeds: DataFrame, batch_updates: DataFrame) -> DataFrame:
    """Merge one batch's user updates into a user profile table."""
    updates = mergeable_user_updates(batch_updates)
    return _replace_or_keep(seeds, updates, "user_id", USER_ATTRS).select(*USER_PROFILE_COLUMNS)


def _merchant_count_merge() -> Column:
    has_update = F.col("u__present").isNotNull()
    has_seed = F.col("s__present").isNotNull()
    return (F.when(has_update & has_seed, F.col("s__txn_count") + F.col("u__txn_count"))
            .when(has_update, F.col("u__txn_count"))
            .otherwise(F.col("s__txn_count")))


def upsert_merchant_profiles(seeds: DataFrame, batch_updates: DataFrame) -> DataFrame:
    """Merge one batch's merchant updates; the count adds to the stored count."""
    return (_replace_or_keep(seeds, batch_updates, "merchant_id", MERCHANT_ATTRS,
                             {"txn_count": _merchant_count_merge()})
            .select(*MERCHANT_PROFILE_COLUMNS))


def latest_user_updates(user_updates: DataFrame) -> DataFrame:
    """Per user, the mergeable update of the latest batch (by ``batch_seq``)."""
    attrs = F.struct(*[F.col(a) for a in USER_ATTRS])
    return (mergeable_user_updates(user_updates).groupBy("user_id")
            .agg(F.max_by(attrs, F.col("batch_seq")).alias("u"))
            .select("user_id", *[F.col(f"u.{a}").alias(a) for a in USER_ATTRS]))


def accumulated_merchant_updates(merchant_updates: DataFrame) -> DataFrame:
    """Per merchant, the latest batch's attributes and the sum of all counts."""
    attrs = F.struct(*[F.col(a) for a in ["avg_amount", "category", "risk_score"]])
    return (merchant_updates.groupBy("merchant_id")
            .agg(F.max_by(attrs, F.col("batch_seq")).alias("u"),
                 F.sum("txn_count").alias("txn_count"))
            .select("merchant_id", F.col("u.avg_amount").alias("avg_amount"),
                    F.col("txn_count").cast("long").alias("txn_count"),
                    F.col("u.category").alias("category"),
                    F.col("u.risk_score").alias("risk_score")))


def final_user_profiles(seeds: DataFrame, user_updates: DataFrame) -> DataFrame:
    """User profiles after merging every batch in order, from the seeds."""
    latest = latest_user_updates(user_updates)
    return _replace_or_keep(seeds, latest, "user_id", USER_ATTRS).select(*USER_PROFILE_COLUMNS)


def final_merchant_profiles(seeds: DataFrame, merchant_updates: DataFrame) -> DataFrame:
    """Merchant profiles after merging every batch in order, from the seeds."""
    acc = accumulated_merchant_updates(merchant_updates)
    return (_replace_or_keep(seeds, acc, "merchant_id", MERCHANT_ATTRS,
                             {"txn_count": _merchant_count_merge()})
            .select(*MERCHANT_PROFILE_COLUMNS))


def first_merge_seq(user_updates: DataFrame, merchant_updates: DataFrame):
    """The first batch (by ``batch_seq``) that merged each user and merchant."""
    users = (mergeable_user_updates(user_updates).groupBy("user_id")
             .agg(F.min("batch_seq").alias("first_merge_seq")))
    merchants = (merchant_updates.groupBy("merchant_id")
                 .agg(F.min("batch_seq").alias("first_merge_seq")))
    return users, merchants


def profile_history(user_seeds: DataFrame, merchant_seeds: DataFrame, user_updates: DataFrame,
                    merchant_updates: DataFrame) -> DataFrame:
    """Every version of each profile, and from which to which batch it was valid.

    Seeds are version 0. Each update makes a version, numbered by its
    ``batch_seq``; the current one has no ``to_seq``. One row per key and batch
    is ordered per key, so the largest group has as many rows as there are batches.
    """
    def versions(kind: str, seeds: DataFrame, updates: DataFrame) -> DataFrame:
        key = f"{kind.lower()}_id"
        rows = seeds.withColumn("batch_seq", F.lit(0).cast("long")).unionByName(
            updates.select(*seeds.columns, "batch_seq"))
        return rows.withColumn("kind", F.lit(kind)).withColumnsRenamed(
            {key: "id", "batch_seq": "from_seq"})

    upto = Window.partitionBy("id").orderBy("from_seq")
    merchants = versions("MERCHANT", merchant_seeds.select(*MERCHANT_PROFILE_COLUMNS), merchant_updates)
    # A seed without a count never gets one, as adding to nothing gives nothing.
    counted = F.count("txn_count").over(upto) == F.count(F.lit(1)).over(upto)
    merchants = merchants.withColumn("txn_count", F.when(counted, F.sum("txn_count").over(upto)))
    users = versions("USER", user_seeds.select(*USER_PROFILE_COLUMNS),
                     mergeable_user_updates(user_updates))
    return (users.unionByName(merchants, allowMissingColumns=True)
            .withColumn("to_seq", F.lead("from_seq").over(
                Window.partitionBy("kind", "id").orderBy("from_seq")))
            .select("kind", "id", "from_seq", "to_seq", "home_country", "avg_amount", "std_amount",
                    "normal_devices", "last_transaction", "txn_count", "category", "risk_score"))
