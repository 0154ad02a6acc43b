"""Idempotent table writes for per-batch outputs.

Fact tables are Parquet partitioned by ``checkpoint_id`` and ``batch_id``
and written with dynamic partition overwrite: re-running a batch replaces
exactly that batch's partition and touches nothing else, so a replay after a
failure never duplicates rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from riskstream.session import new_run_dir


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Replace the partitions present in ``df`` and keep all others."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))


def overwrite_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Replace the whole table, with all its partitions."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy(*partition_by).parquet(path))


def read_batches(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a table of batches back with its own column types, also if no batch had rows."""
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below ``spark.checkpoint.dir`` and read it from there.

    Later steps then start from files that every executor can reach, instead
    of computing the table again or losing it with an executor.
    """
    path = f"{new_run_dir(df.sparkSession, name)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
