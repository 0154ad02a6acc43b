"""Exact de-duplication of new documents against an immutable snapshot.

Texts count as equal if they are the same without white space. A snapshot
keeps one row per distinct text in buckets by digest, and one static binary
fuse filter per bucket. Digests of a new batch are screened by these filters:
only the few that may be known are joined with the exact buckets, where their
whole digests and byte lengths are compared. All others are new and need
comparing only among themselves.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskstream.llm.fuse_filter import build_filter, may_contain
from riskstream.llm.storage import prepare, read_corpus, sized, stored, texts

#: White space that doesn't tell two texts apart.
IGNORED = " \t\n\x0b\f\r"
#: Distinct texts per filter, about; digests spread evenly over the buckets.
KEYS_PER_FILTER = 200_000

FILTER = "bucket bigint, seed bigint, length bigint, segments bigint, fingerprints binary"


@dataclass
class Snapshot:
    """Distinct texts of the documents so far, and their filters."""

    groups: DataFrame
    filters: DataFrame
    buckets: int


def text_digests(docs: DataFrame) -> DataFrame:
    """``doc_id``, original length in characters, digest and byte length of each row's text."""
    plain = F.translate("text", IGNORED, "")
    return texts(docs).select("doc_id", F.length("text").cast("bigint").alias("n_chars"),
                              F.sha2(plain, 256).alias("text_sha256"),
                              F.octet_length(plain).cast("bigint").alias("n_bytes"))


def text_groups(rows: DataFrame) -> DataFrame:
    """One row per distinct text: the best row so far, and the number of rows.

    The row with the most characters in its original text stays, then that of
    the smallest id. Counts add up, so groups can be grouped again.
    """
    if "group_size" not in rows.columns:
        rows = rows.withColumn("group_size", F.lit(1).cast("bigint"))
    best = F.max(F.struct("n_chars", (-F.col("doc_id")).alias("least")))
    return rows.groupBy("text_sha256", "n_bytes").agg(best.alias("best"), F.sum("group_size")
                                                      .alias("group_size")).select(
        "text_sha256", "n_bytes", (-F.col("best.least")).alias("doc_id"),
        F.col("best.n_chars").alias("n_chars"), "group_size")


def _keyed(groups: DataFrame, buckets: int) -> DataFrame:
    return groups.withColumns({"bucket": F.pmod(F.xxhash64("text_sha256"), F.lit(buckets)),
                               "key": F.xxhash64(F.lit("filter"), "text_sha256")})


def _filter_of(group: pd.DataFrame) -> pd.DataFrame:
    seed, length, segments, table = build_filter(group["key"].to_numpy(np.int64).view(np.uint64))
    return pd.DataFrame([(group["bucket"].iloc[0], seed, length, segments, table)],
                        columns=["bucket", "seed", "length", "segments", "fingerprints"])


def build_snapshot(rows: DataFrame) -> Snapshot:
    """Store the distinct texts of ``rows`` (see ``text_digests``) with their filters."""
    groups = stored(text_groups(rows), "snapshot")
    buckets = max(1, math.ceil(groups.count() / KEYS_PER_FILTER))
    filters = _keyed(groups, buckets).select("bucket", "key").groupBy("bucket").applyInPandas(
        _filter_of, FILTER)
    return Snapshot(groups, stored(filters, "snapshot-filters"), buckets)


def _screen(new: pd.DataFrame, own: pd.DataFrame) -> pd.DataFrame:
    known = np.zeros(len(new), dtype=bool)
    if len(own) and len(new):
        known = may_contain(new["key"].to_numpy(np.int64).view(np.uint64),
                            *own[["seed", "length", "segments", "fingerprints"]].iloc[0])
    return new.drop(columns=["bucket", "key"]).assign(may_be_known=known)


def add_batch(snapshot: Snapshot, rows: DataFrame) -> DataFrame:
    """Groups of equal texts over the snapshot and a new batch of rows.

    The new batch's own copies are grouped first, so that a text with many
    copies is screened once.
    """
    new = _keyed(text_groups(rows), snapshot.buckets)
    schema = ("text_sha256 string, n_bytes bigint, doc_id bigint, n_chars bigint, "
              "group_size bigint, may_be_known boolean")
    screened = stored(new.groupBy("bucket").cogroup(snapshot.filters.groupBy("bucket"))
                      .applyInPandas(_screen, schema), "screened")
    maybe = screened.where("may_be_known").drop("may_be_known")
    keys = ["text_sha256", "n_bytes"]
    wanted = maybe.select(*keys)
    known = snapshot.groups.join(wanted, keys, "left_semi")
    untouched = snapshot.groups.join(wanted, keys, "left_anti")
    return (text_groups(known.unionByName(maybe)).unionByName(untouched)
            .unionByName(screened.where("not may_be_known").drop("may_be_known")))


def equal_text_groups(rows: DataFrame) -> DataFrame:
    """Groups of equal texts in a table that is loaded as two deliveries.

    A hash of the id decides which rows make the snapshot and which the batch,
    so that both are of about the same size however the ids are spread.
    """
    older = F.pmod(F.xxhash64("doc_id"), F.lit(2)) == 0
    return add_batch(build_snapshot(rows.where(older)), rows.where(~older))


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, which document of the same text stays and how many share the text."""
    rows = stored(text_digests(read_corpus(spark, data_dir)), "digests")
    groups = equal_text_groups(rows).select("text_sha256", "n_bytes", F.col("doc_id").alias(
        "keep_id"), "group_size")
    return rows.join(groups, ["text_sha256", "n_bytes"]).select(
        "doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"),
        "text_sha256")


def drop_copies(docs: DataFrame) -> DataFrame:
    """One row of ``docs`` for each distinct text, with its columns unchanged.

    Rows without an id are compared by text alone; if a kept row is itself
    repeated, one of the repeats stays.
    """
    prepare(docs.sparkSession)
    own = "_digest"
    while own in docs.columns:
        own += "_"
    rows = stored(text_digests(docs), "digests")
    groups = equal_text_groups(rows).select("text_sha256", F.col("doc_id").alias("keep_id"),
                                            "group_size")
    groups = stored(groups, "text-groups")
    dropped = stored(rows.select("doc_id", "text_sha256").join(
        groups.where("group_size > 1"), "text_sha256").where("not doc_id <=> keep_id")
        .select("doc_id", "text_sha256").distinct(), "copies")
    repeated = stored(rows.groupBy("doc_id", "text_sha256").agg(F.count(F.lit(1)).alias("n"))
                      .where("n > 1").select("doc_id").distinct(), "repeats")
    single = dropped.join(repeated, "doc_id", "left_anti").select("doc_id").distinct()
    plain = (docs.where("doc_id is not null").join(sized(single), "doc_id", "left_anti")
             .join(sized(repeated), "doc_id", "left_anti"))
    kept = plain.select(docs.columns)
    digest = F.sha2(F.translate(F.coalesce("text", F.lit("")), IGNORED, ""), 256).alias(own)
    if not repeated.isEmpty():
        again = (docs.join(repeated, "doc_id", "left_semi").select("*", digest)
                 .dropDuplicates(["doc_id", own]))
        gone = dropped.select("doc_id", F.col("text_sha256").alias(own))
        kept = kept.unionByName(again.join(gone, ["doc_id", own], "left_anti").select(docs.columns))
    nameless = docs.where("doc_id is null")
    if not nameless.isEmpty():
        # Of a text that only rows without an id have, one row stays.
        texts = groups.where("keep_id is null").select(F.col("text_sha256").alias(own))
        kept = kept.unionByName(nameless.select("*", digest).join(texts, own, "left_semi")
                                .dropDuplicates([own]).select(docs.columns))
    return kept
