"""Tables that a job writes to the shared folder and reads back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskstream.session import apply_engine_conf
from riskstream.sources.sinks import stored
from riskstream.sources.tables import read_table

#: Rows handed to a Python worker at once. Texts may be long, so this is well
#: below Spark's default.
ROWS_PER_BATCH = 1000


def read_corpus(spark: SparkSession, data_dir: str, name: str = "documents") -> DataFrame:
    """A corpus table, with the session set up for batches of long texts."""
    prepare(spark)
    return read_table(spark, data_dir, name)


def prepare(spark: SparkSession) -> None:
    apply_engine_conf(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(ROWS_PER_BATCH))
    # Jobs store the result of every step, so its shuffle files can go as soon as it ends.
    spark.conf.set("spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true")


def texts(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` of a document table, null texts as empty ones."""
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))


#: Rows of one or two numbers that a join may broadcast (some 30 MB).
BROADCAST_ROWS = 500_000


def sized(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` with a broadcast hint if it is a small stored table, else as it is.

    Only for tables of a few numeric columns; counting a stored one reads
    nothing but file footers. A larger one is joined by a shuffle.
    """
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df


#: Most tasks that a list of files is spread over.
FILE_TASKS = 10_000


def spread_files(files: DataFrame, path: str = "path") -> DataFrame:
    """A stored list of files with about one file to a task.

    The list itself is tiny, so that Spark would otherwise give one task all
    files to read.
    """
    return files.repartitionByRange(max(1, min(FILE_TASKS, files.count())), path)
