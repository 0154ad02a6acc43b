"""Column expressions for the fraud rules and alert classification."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Rule thresholds. Both comparisons are strict.
HIGH_AMOUNT_LIMIT = 1200.0
RAPID_TXN_LIMIT = 3
DEFAULT_RISK_SCORE = 0.1
MERGED_RISK_SCORE = 0.5
UPDATE_CATEGORY = "UNKNOWN"

# Alert type labels and severities.
BOTH_RULES = "HIGH_AMOUNT + RAPID_TXN"
RAPID_ONLY = "RAPID_TXN"
AMOUNT_ONLY = "HIGH_AMOUNT"
SEVERITY_HIGH = "HIGH"
SEVERITY_MEDIUM = "MEDIUM"


def flag(condition: Column) -> Column:
    """1 when the condition holds, 0 when it is false or null."""
    return F.when(condition, F.lit(1)).otherwise(F.lit(0))


def high_amount_flag(amount: Column, limit: float = HIGH_AMOUNT_LIMIT) -> Column:
    # Spark orders NaN above every number, so a NaN amount fires the rule.
    return flag(amount > F.lit(limit))


def rapid_flag(rows_in_batch: Column, limit: int = RAPID_TXN_LIMIT) -> Column:
    return flag(rows_in_batch > F.lit(limit))


def fraud_flag(high: Column, rapid: Column) -> Column:
    return ((high == 1) | (rapid == 1)).cast("int")


def alert_type(high: Column, rapid: Column) -> Column:
    return (F.when((high == 1) & (rapid == 1), F.lit(BOTH_RULES))
            .when(rapid == 1, F.lit(RAPID_ONLY))
            .otherwise(F.lit(AMOUNT_ONLY)))


def alert_severity(rapid: Column) -> Column:
    return F.when(rapid == 1, F.lit(SEVERITY_HIGH)).otherwise(F.lit(SEVERITY_MEDIUM))


def location(country: Column, city: Column) -> Column:
    """Country and city joined by a comma, nulls skipped, empty when both null."""
    return F.concat_ws(",", country, city)


def score_or_default(score: Column, default: float = DEFAULT_RISK_SCORE) -> Column:
    """A stored risk score, or the default when it is null or NaN."""
    return F.when(score.isNull() | F.isnan(score), F.lit(default)).otherwise(score)


def finite_amount(amount: Column) -> Column:
    """The amount when it is neither null nor NaN, else null."""
    return F.when(~F.isnan(amount), amount)
