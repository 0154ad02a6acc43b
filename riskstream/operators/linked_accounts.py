"""Groups of accounts that share IP addresses within a short time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskstream.functions.components import connected_components
from riskstream.operators.labels import chargeback_labels

LINK_SECONDS = 3600


def account_links(valid: DataFrame, seconds: int = LINK_SECONDS) -> DataFrame:
    """Links whose components are the accounts seen at one address within ``seconds``.

    Nodes are accounts (``u`` and the id) and spells (``s``): an address during
    one interval of that length, all of whose rows are close enough. Two spells
    in a row are linked if the last row of one is close to the first of the
    next. So nobody is paired with everybody else at a busy address.
    """
    seen = valid.where("ip_address <> '' and event_time is not null").select(
        "ip_address", "user_id", F.unix_micros("event_time").alias("t"))
    shared = (seen.groupBy("ip_address").agg(F.min("user_id").alias("low"), F.max("user_id").alias("high"))
              .where("low <> high").select("ip_address"))
    width = seconds * 1_000_000
    spells = (seen.join(shared, "ip_address", "left_semi").withColumn("spell", F.floor(F.col("t") / width))
              .groupBy("ip_address", "spell", "user_id").agg(F.min("t").alias("first"), F.max("t").alias("last")))
    node = F.concat(F.lit("s"), F.col("spell").cast("string"), F.lit(" "), F.col("ip_address"))
    members = spells.select(F.concat(F.lit("u"), "user_id").alias("a"), node.alias("b"))
    before = Window.partitionBy("ip_address").orderBy("spell")
    next_to = (spells.groupBy("ip_address", "spell").agg(F.min("first").alias("first"), F.max("last").alias("last"))
               .select(node.alias("a"), F.lag(node).over(before).alias("b"),
                       (F.col("first") - F.lag("last").over(before)).alias("apart"))
               .where(F.col("apart") <= width).drop("apart"))
    return members.union(next_to)


def linked_account_groups(valid: DataFrame, chargebacks: DataFrame, seconds: int = LINK_SECONDS
                          ) -> DataFrame:
    """Accounts linked with others, directly or not, and the confirmed fraud in their group."""
    found = connected_components(account_links(valid, seconds)).where("node like 'u%'").select(
        F.substring("node", 2, 1 << 30).alias("user_id"), "component")
    fraud = chargeback_labels(chargebacks).where("confirmed_label = 1").select("transaction_id")
    confirmed = (valid.join(fraud, "transaction_id", "left_semi").select("user_id").distinct()
                 .withColumn("is_confirmed", F.lit(1)))
    members = found.join(confirmed, "user_id", "left")
    groups = members.groupBy("component").agg(
        F.min("user_id").alias("group_id"), F.count(F.lit(1)).alias("group_users"),
        F.count("is_confirmed").alias("confirmed_users")).where("group_users > 1")
    return found.join(groups, "component").select("user_id", "group_id", "group_users", "confirmed_users")
