"""Batch readers for the engine's tables.

Each table is one Parquet dataset below a data folder, named after the table.
Reading through ``spark.read.parquet`` keeps column pruning and predicate
pushdown in Catalyst's hands.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from riskstream.session import apply_engine_conf


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


class Tables:
    """Lazy handles on the tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        apply_engine_conf(spark)
        self.spark = spark
        self.data_dir = data_dir.rstrip("/")

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def path(self, name: str) -> str:
        return f"{self.data_dir}/{name}.parquet"

    @cached_property
    def messages(self) -> DataFrame:
        return self.table("txn_messages")

    @cached_property
    def micro_batches(self) -> DataFrame:
        return self.table("micro_batches")

    @cached_property
    def user_profiles(self) -> DataFrame:
        return self.table("user_profiles")

    @cached_property
    def merchant_profiles(self) -> DataFrame:
        return self.table("merchant_profiles")

    @cached_property
    def offset_commits(self) -> DataFrame:
        return self.table("offset_commits")

    @cached_property
    def chargebacks(self) -> DataFrame:
        return self.table("chargebacks")
