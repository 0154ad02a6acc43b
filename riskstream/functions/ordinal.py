"""Consecutive numbering of rows in a global order without a one-task window.

``row_number()`` over an unpartitioned window moves every row into a single
task. Instead rows are grouped into coarse buckets that follow the order (for
example the day of a timestamp), numbered inside each bucket, and shifted by
the sizes of all earlier buckets. Only the bucket-size table, one row per
bucket, is ordered globally.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BUCKET = "__ord_bucket"
_LOCAL = "__ord_local"
_BASE = "__ord_base"


def ordinal(df: DataFrame, order: Sequence[Column], bucket: Column, name: str,
            partition_by: Sequence[str] = ()) -> DataFrame:
    """Number the rows of ``df`` 1, 2, ... by ``order`` (within each group of
    ``partition_by`` when given).

    ``bucket`` must be monotone in ``order`` (rows of an earlier bucket come
    first). Ties in ``order`` are broken arbitrarily; pass a unique order for a
    deterministic result.
    """
    groups = list(partition_by)
    with_bucket = df.withColumn(_BUCKET, bucket)
    sizes = with_bucket.groupBy(*groups, _BUCKET).agg(F.count(F.lit(1)).alias("__n"))
    earlier = (Window.partitionBy(*groups).orderBy(_BUCKET) if groups
               else Window.orderBy(_BUCKET)).rowsBetween(Window.unboundedPreceding, -1)
    bases = sizes.select(*groups, _BUCKET, F.sum("__n").over(earlier).alias(_BASE))
    local = with_bucket.withColumn(
        _LOCAL, F.row_number().over(Window.partitionBy(*groups, _BUCKET).orderBy(*order)))
    # Null-safe keys: a null group (such as an undated row) is a group too.
    renamed = bases.select(*[F.col(c).alias(f"__b_{c}") for c in [*groups, _BUCKET]], _BASE)
    cond = None
    for c in [*groups, _BUCKET]:
        term = local[c].eqNullSafe(renamed[f"__b_{c}"])
        cond = term if cond is None else cond & term
    return (local.join(renamed, cond)
            .withColumn(name, (F.coalesce(F.col(_BASE), F.lit(0)) + F.col(_LOCAL)).cast("long"))
            .drop(_BUCKET, _LOCAL, _BASE, *[f"__b_{c}" for c in [*groups, _BUCKET]]))
