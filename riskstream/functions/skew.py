"""Skew-safe joins of per-key statistics back onto rows.

A single user, merchant or partition may carry a large share of all rows. A
plain shuffle join of per-key statistics back onto the rows sends every row of
such a key to one task. Here the hot keys are found from the statistics
themselves (the count is already aggregated map-side), and the rows of each
are spread over as many tasks as their number asks for, with its statistic
replicated to each. Null keys are keys like any other.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rows of one key from which on they are split over several tasks. The number
#: of such keys is at most that of all rows divided by this.
ROWS_PER_TASK = 1_000_000
_SALT, _SALTS = "__salt", "__salts"


def hot_keys(stats: DataFrame, keys: Sequence[str], count_col: str,
             rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Keys with more than ``rows_per_task`` rows, and over how many tasks to spread them."""
    salts = F.ceil(F.col(count_col) / F.lit(rows_per_task)).cast("int")
    return stats.where(F.col(count_col) > rows_per_task).select(*keys, salts.alias(_SALTS))


def _join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str) -> DataFrame:
    """Join on equal keys, where null equals null; the keys of ``left`` stay."""
    named = right.withColumnsRenamed({k: f"__right_{k}" for k in keys})
    same = reduce(and_, [F.col(k).eqNullSafe(F.col(f"__right_{k}")) for k in keys])
    return left.join(named, same, how).drop(*[f"__right_{k}" for k in keys])


def salted_join(rows: DataFrame, stats: DataFrame, keys: Sequence[str],
                hot: DataFrame, salt_source: Sequence[Column], how: str = "inner") -> DataFrame:
    """Join ``stats`` (one row per key) onto ``rows``, splitting hot keys.

    ``salt_source`` are row columns that spread one key's rows
    deterministically (for example partition and offset), so a recomputed
    task after an executor loss sends every row to the same bucket again.
    """
    hot, salts = F.broadcast(hot), F.coalesce(F.col(_SALTS), F.lit(1))
    salted_rows = (_join_null_safe(rows, hot, keys, "left")
                   .withColumn(_SALT, F.pmod(F.xxhash64(*salt_source), salts).cast("int"))
                   .drop(_SALTS))
    salted_stats = (_join_null_safe(stats, hot, keys, "left")
                    .withColumn(_SALT, F.explode(F.sequence(F.lit(0), salts - 1)))
                    .drop(_SALTS))
    return _join_null_safe(salted_rows, salted_stats, [*keys, _SALT], how).drop(_SALT)


def attach_group_count(rows: DataFrame, keys: Sequence[str], name: str,
                       salt_source: Sequence[Column],
                       rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Add the number of rows sharing ``keys`` to every row, skew-safely.

    Equivalent to ``count("*").over(Window.partitionBy(*keys))`` but the count
    is a partial (map-side) aggregate and hot groups are split on the way back.
    Rows with a null key form groups of their own.
    """
    keys = list(keys)
    counts = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))
    hot = hot_keys(counts, keys, name, rows_per_task)
    return salted_join(rows, counts, keys, hot, salt_source, "inner")
