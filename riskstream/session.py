"""Spark session settings and the shared working folder."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC for all time arithmetic, AQE for runtime
# re-planning (partition coalescing, skew splitting, join conversion).
ENGINE_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str | None = None, app_name: str = "riskstream",
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the engine's settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {"spark.ui.enabled": "false", "spark.ui.showConsoleProgress": "false", **ENGINE_CONF, **(extra_conf or {})}
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_engine_conf(spark)
    return spark


def apply_engine_conf(spark: SparkSession) -> None:
    """Apply the runtime SQL settings the operators depend on to a session."""
    for key, value in ENGINE_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)


#: Rows of a micro-batch for one more partition.
ROWS_PER_PARTITION = 100_000


@contextmanager
def shuffle_partitions(number: int, *sessions: SparkSession) -> Iterator[None]:
    """Set the number of shuffle partitions of these sessions for a while."""
    name = "spark.sql.shuffle.partitions"
    usual = [session.conf.get(name) for session in sessions]
    for session in sessions:
        session.conf.set(name, str(number))
    try:
        yield
    finally:
        for session, value in zip(sessions, usual):
            session.conf.set(name, value)


@contextmanager
def spread_batch(batch: DataFrame, spark: SparkSession) -> Iterator[DataFrame]:
    """A micro-batch in partitions of bounded size, as all its shuffles have them meanwhile.

    Spark plans a micro-batch without adapting the number of partitions to its
    size. A catch-up batch would get few huge ones, and a small batch many
    empty ones. ``spark`` is the session of the tables that it is joined with.
    Rows have the columns ``partition`` and ``offset``.
    """
    number = max(spark.sparkContext.defaultParallelism, -(-batch.count() // ROWS_PER_PARTITION))
    with shuffle_partitions(number, batch.sparkSession, spark):
        yield batch.repartition(number, "partition", "offset")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that persist tables, stream checkpoints or lineage cuts write below
    it. It must be a folder every executor can reach, never a machine-local
    temporary folder, so it is read from the session and never invented here.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for job output")
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder below the checkpoint root for one run of ``job``."""
    return f"{checkpoint_root(spark)}/{job}-{uuid.uuid4().hex[:12]}"
