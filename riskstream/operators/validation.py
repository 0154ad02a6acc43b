"""Checks of the seeded profile tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _issues(checks: list[tuple[str, Column]]) -> Column:
    return F.filter(F.array(*[F.when(cond, F.lit(code)) for code, cond in checks]),
                    lambda x: x.isNotNull())


def _bad_risk(col: Column) -> Column:
    return col.isNotNull() & (F.isnan(col) | (col < 0) | (col > 1))


def user_profile_issues(users: DataFrame) -> DataFrame:
    country, devices = F.col("home_country"), F.col("normal_devices")
    checks = [
        ("NULL_COUNTRY", country.isNull()),
        ("BAD_COUNTRY", country.isNotNull() & ~country.rlike(r"^[A-Z]{2}\z")),
        ("NULL_AVG", F.col("avg_amount").isNull()),
        ("BAD_STD", F.col("std_amount").isNull() | (F.col("std_amount") <= 0)),
        ("NO_DEVICES", devices.isNull() | ~F.exists(devices, lambda d: d.isNotNull())),
        ("NULL_RISK", F.col("risk_score").isNull()),
        ("BAD_RISK", _bad_risk(F.col("risk_score"))),
    ]
    return users.select(F.lit("user").alias("source"), F.col("user_id").alias("id"),
                        _issues(checks).alias("issues"))


def merchant_profile_issues(merchants: DataFrame) -> DataFrame:
    category = F.col("category")
    checks = [
        ("NULL_AVG", F.col("avg_amount").isNull()),
        ("NULL_COUNT", F.col("txn_count").isNull()),
        ("NULL_CATEGORY", category.isNull()),
        ("BAD_CATEGORY", category.isNotNull() & ~category.rlike(r"^[A-Z_]+\z")),
        ("NULL_RISK", F.col("risk_score").isNull()),
        ("BAD_RISK", _bad_risk(F.col("risk_score"))),
    ]
    return merchants.select(F.lit("merchant").alias("source"), F.col("merchant_id").alias("id"),
                            _issues(checks).alias("issues"))


def profile_seed_validation(users: DataFrame, merchants: DataFrame) -> DataFrame:
    """Every profile row with at least one issue, issue codes in fixed order."""
    return (user_profile_issues(users).unionByName(merchant_profile_issues(merchants))
            .where(F.size("issues") > 0))
