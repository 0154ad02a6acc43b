"""Tables whose new rows become visible together, in one atomic commit.

Every commit has a number of its own. Its rows go to a folder of that number
in each table; then one small file, put in place by a rename, makes all of them
count at once. Readers skip the folders of commits that never got that far, so
a crash between two writes leaves the last complete version readable, and
nothing that was written is ever replaced.
"""

from __future__ import annotations

import json
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

COMMIT = "commit"


class CommittedTables:
    """The tables below ``root``, as of the last commit.

    ``info`` is what the last commit recorded beside its rows. One writer at a
    time is expected; a second one fails instead of mixing with the first.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self._path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._log = self._path(f"{self.root}/_commits")
        self._fs = self._log.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self.refresh()

    def refresh(self) -> None:
        """Find the commits that were made, also by others."""
        self._fs.mkdirs(self._log)
        names = {status.getPath().getName() for status in self._fs.listStatus(self._log)}
        self._started = {int(name) for name in names if name.isdigit()}
        made = {int(name[:-5]) for name in names if name.endswith(".json")}
        self.last = max(made, default=0)
        self._failed = {number for number in self._started - made if number < self.last}
        self.info = json.loads(self._read(f"{self.last}.json")) if self.last else {}

    def _read(self, name: str) -> str:
        stream = self._fs.open(self._path(self._log, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def begin(self) -> int:
        """Take the next number; the rows written under it don't count yet."""
        number = max(self._started, default=0) + 1
        if not self._fs.createNewFile(self._path(self._log, str(number))):
            raise RuntimeError(f"another writer is at work on {self.root}")
        self._started.add(number)
        return number

    def write(self, number: int, rows: dict[str, DataFrame], within: dict[str, str] | None = None,
              partition_by: dict[str, list[str]] | None = None) -> None:
        """Write rows of several tables at once.

        For tables that are divided further, ``within`` names the subfolder of
        all rows, or ``partition_by`` the columns to divide them by.
        """
        def one(name: str) -> None:
            rows[name].write.partitionBy(*(partition_by or {}).get(name, [])).parquet(
                f"{self.root}/{name}/{COMMIT}={number}/{(within or {}).get(name, '')}")

        with ThreadPoolExecutor(max(1, len(rows))) as pool:
            for done in [pool.submit(one, name) for name in rows]:
                done.result()

    def finish(self, number: int, info: dict[str, Any]) -> None:
        """Make the rows of commit ``number`` visible in all tables."""
        draft = self._path(self._log, f"{number}.draft")
        stream = self._fs.create(draft, False)
        try:
            stream.write(bytearray(json.dumps(info).encode()))
        finally:
            stream.close()
        if not self._fs.rename(draft, self._path(self._log, f"{number}.json")):
            raise RuntimeError(f"commit {number} of {self.root} could not be made")
        self._failed |= {n for n in self._started if self.last < n < number}
        self.last, self.info = number, info

    def commit(self, rows: dict[str, DataFrame], info: dict[str, Any] | None = None,
               partition_by: dict[str, list[str]] | None = None) -> int:
        """Add rows to several tables in one step."""
        number = self.begin()
        self.write(number, rows, partition_by=partition_by)
        self.finish(number, self.info if info is None else info)
        return number

    def read(self, name: str, schema: StructType, first: int = 1, last: int | None = None
             ) -> DataFrame:
        """Rows of the commits ``first`` to ``last``, with their number as column ``commit``.

        A table that nothing was written to yet has no rows.
        """
        fields = StructType([*schema.fields, StructField(COMMIT, LongType())])
        if not self._fs.exists(self._path(f"{self.root}/{name}")):
            return self.spark.createDataFrame([], fields)
        made = F.col(COMMIT).between(first, self.last if last is None else min(last, self.last))
        if self._failed:
            made &= ~F.col(COMMIT).isin(sorted(self._failed))
        return self.spark.read.schema(fields).parquet(f"{self.root}/{name}").where(made)

    def stream(self, name: str, schema: StructType) -> DataFrame:
        """The rows of a table as a stream, up to the last commit known here."""
        folder = f"{self.root}/{name}"
        self._fs.mkdirs(self._path(folder))
        fields = StructType([*schema.fields, StructField(COMMIT, LongType())])
        made = F.col(COMMIT) <= self.last
        if self._failed:
            made &= ~F.col(COMMIT).isin(sorted(self._failed))
        return self.spark.readStream.schema(fields).parquet(folder).where(made)

    def pending(self, number: int, name: str, schema: StructType) -> DataFrame:
        """Rows already written under ``number``, to derive others of the same commit from."""
        return self.spark.read.schema(schema).parquet(f"{self.root}/{name}/{COMMIT}={number}")

    def records(self) -> DataFrame:
        """What every commit recorded, one row each, as ``commit`` and JSON ``info``."""
        files = self.spark.read.schema("value string").option("wholetext", True).option(
            "pathGlobFilter", "*.json").text(f"{self.root}/_commits")
        number = F.regexp_extract(F.input_file_name(), r"([0-9]+)\.json$", 1).cast("long")
        return files.select(number.alias(COMMIT), F.col("value").alias("info"))
