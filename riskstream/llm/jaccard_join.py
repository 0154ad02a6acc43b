"""Find all documents that share most of their word shingles.

The join is exact. It runs in three steps:

1. Every distinct shingle set is split into parts by a hash of its members.
   Sets that reach the threshold differ in so few members that some parts are
   wholly equal, so only sets with an equal part are candidates.
2. Candidates are put into groups of similar documents, of bounded size. Two
   groups meet if they have a part in common.
3. Where two groups meet, those documents that have a part in common with the
   other group are compared: a token-group matrix bounds the overlap of each
   with the union of a few similar ones, and only the members of unions that
   qualify are looked at.

Every link counts for the two documents that it joins. Only links that connect
something new are kept themselves, so a large group of copies yields about as
many of them as it has members.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache, partial
from hashlib import blake2b
from itertools import combinations, groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskstream.functions.components import connected_components
from riskstream.llm.storage import prepare, read_corpus, sized, stored, texts
from riskstream.llm.word_hashes import mix, shingle_sets

#: Most frequent equal parts that a document may leave out of the search.
SPARE_PARTS = 3
#: Equal parts that two similar documents have at least, less one in case two of them get one number.
NEEDED_PARTS = SPARE_PARTS
#: Documents with an equal part from which on it counts as frequent.
FREQUENT = 32
#: Shingles of all members of a group, about; it bounds what a task holds.
GROUP_SHINGLES = 100_000
#: Shingles of all documents whose parts share a bucket, and parts that a task packs at once.
BUCKET_SHINGLES, PACKED_PARTS = 500_000, 250_000
#: Members of one column of the token-group matrix.
COLUMN_MEMBERS = 16


@lru_cache(maxsize=4)
def size_classes(numerator: int, denominator: int) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """Size classes, and for each the number of parts and of spare empty ones.

    Sets that reach the threshold are of the same or of neighbouring classes,
    and meet in the class of the larger one. A class of which only equal sets
    reach the threshold has no parts.
    """
    edges = [1]
    while edges[-1] < 1 << 40:
        edges.append(max(edges[-1] + 1, -(-edges[-1] * denominator // numerator)))
    parts = []
    for least, low, high in zip([1, *edges], edges, edges[1:]):
        differing = 2 * (high - 1) * (denominator - numerator) // (denominator + numerator)
        wanted = differing + 1 + SPARE_PARTS
        spare = _spare(wanted, least)
        parts.append((wanted + spare if differing else 0, spare))
    return np.array(edges), parts


def _spare(wanted: int, least: int) -> int:
    """Parts to add to ``wanted`` so that as many may be empty in a set of ``least`` members.

    Added parts may be empty too. So what has to stay small is the number of
    choices of one more empty part than were spared, as expected over all
    parts; the larger the sets, the smaller.
    """
    empty = wanted * math.exp(-least / wanted)
    spare = int(empty + max(2, min(6, 1 + empty)) * math.sqrt(empty))

    def choices() -> float:
        parts = wanted + spare
        return (math.lgamma(parts + 1) - math.lgamma(spare + 2) - math.lgamma(wanted)
                + least * math.log((wanted - 1) / parts))

    while choices() > math.log(64 / wanted) and spare < 2 * wanted:
        spare += 1 + spare // 100
    return spare


def part_signatures(shingles: np.ndarray, numerator: int, denominator: int) -> np.ndarray:
    """One number per part of a set; equal numbers stand for equal parts.

    The low byte is the size class. A set with more empty parts than were
    spared also has a number for each choice of empty parts that another such
    set could share.
    """
    edges, classes = size_classes(numerator, denominator)
    own, found = int(np.searchsorted(edges, len(shingles), "right")) - 1, []
    for size_class in (own, own + 1) if len(shingles) else ():
        count, spare = classes[size_class]
        if not count:
            continue
        part = (shingles % np.uint64(count)).astype(np.int64)
        order = np.argsort(part, kind="stable")
        part, members = part[order], mix(shingles[order])
        starts = np.flatnonzero(np.r_[True, part[1:] != part[:-1]])
        numbers = [mix(np.add.reduceat(members, starts) + part[starts].astype(np.uint64))]
        if count - len(starts) > spare:
            empty = np.setdiff1d(np.arange(count), part)
            numbers.append(np.array([
                int.from_bytes(blake2b(repr(c).encode(), digest_size=8).digest(), "little")
                for c in combinations(empty.tolist(), spare + 1)], dtype=np.uint64))
        found.append(np.unique(np.concatenate(numbers) & ~np.uint64(255)) | np.uint64(size_class))
    return np.concatenate(found) if found else np.empty(0, np.uint64)


def _digest(shingles: np.ndarray) -> bytes:
    return blake2b(shingles.tobytes(), digest_size=16).digest()


def _sets(batches: Iterator[pd.DataFrame], words: int) -> Iterator[pd.DataFrame]:
    for batch in batches:
        sets = [(len(shingles), _digest(shingles)) for shingles in
                shingle_sets([t.encode() for t in batch["text"]], words)]
        sizes, digests = zip(*sets) if sets else ((), ())
        yield pd.DataFrame({"doc_id": batch["doc_id"], "n_shingles": sizes, "digest": digests})


def _by_bucket(batches: Iterator[pa.RecordBatch], buckets: int, words: int, numerator: int,
               denominator: int) -> Iterator[pa.RecordBatch]:
    """Parts of many documents at once, packed by bucket.

    In its bucket a part is told from others by four bytes of its hash and its
    size class, and a document by its place among ``ids``, which come once for
    all buckets. Parts that are taken for equal by mistake only cost a comparison.

    Of a part that several of these documents have, two go to its bucket, where
    it meets those of other tasks. The others need no more partners; they go to
    a bucket below zero, so that a part of very many documents never piles up.
    """
    schema = pa.schema([("bucket", pa.int64()), ("pack", pa.int64()), ("hashes", pa.binary()),
                        ("classes", pa.binary()), ("places", pa.binary()), ("ids", pa.binary())])
    pack = TaskContext.get().partitionId() << 32

    def packed(lists: list[np.ndarray], ids: list[int]) -> pa.RecordBatch:
        parts = np.concatenate(lists)
        place = np.repeat(np.arange(len(lists), dtype=np.uint16), [len(own) for own in lists])
        mixed = mix(parts)
        bucket = ((mixed >> np.uint64(32)) % np.uint64(buckets)).astype(np.int64)
        order = np.lexsort((parts, bucket))
        same, bucket = parts[order], bucket[order]
        bucket[2:][same[2:] == same[:-2]] = -1 - (pack & 0xFFFFFFFF) % buckets
        again = np.lexsort((place[order], bucket))
        order, bucket = order[again], bucket[again]
        columns = mixed[order].astype(np.uint32), parts[order].astype(np.uint8), place[order]
        starts = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]])
        rows = [{"bucket": int(bucket[low]), "pack": pack,
                 **dict(zip(("hashes", "classes", "places"), (c[low:high].tobytes() for c in columns)))}
                for low, high in zip(starts, [*starts[1:], len(bucket)])]
        return pa.RecordBatch.from_pylist([*rows, {"pack": pack, "ids": np.array(ids, np.int64).tobytes()}],
                                          schema)

    lists, ids, held = [], [], 0
    for batch in batches:
        texts = [text.encode() for text in batch["text"].to_pylist()]
        for doc_id, shingles in zip(batch["doc_id"].to_pylist(), shingle_sets(texts, words)):
            parts = part_signatures(shingles, numerator, denominator)
            if len(parts):
                lists.append(parts)
                ids.append(doc_id)
                held += len(parts)
            if held >= PACKED_PARTS or len(ids) == 1 << 16:
                yield packed(lists, ids)
                lists, ids, held, pack = [], [], 0, pack + 1
    if held:
        yield packed(lists, ids)


def _repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parts that occur more than once in their bucket, with the places of their documents."""
    def columns(row: dict) -> list[np.ndarray]:
        hashes, classes, places = (np.frombuffer(row[name], kind) for name, kind in (
            ("hashes", np.uint32), ("classes", np.uint8), ("places", np.uint16)))
        # Buckets below zero hold parts of all buckets, whose hashes tell them apart as well.
        return [hashes.astype(np.int64) << 8 | classes, np.full(len(hashes), row["pack"]), places]

    rows = (row for batch in batches for row in batch.to_pylist())
    for bucket, own in groupby(rows, itemgetter("bucket")):
        found = map(columns, own)
        if bucket >= 0:
            parts, packs, places = map(np.concatenate, zip(*found))
            order = np.argsort(parts, kind="stable")
            same = parts[order][1:] == parts[order][:-1]
            kept = order[np.r_[False, same] | np.r_[same, False]]
            found = [(parts[kept], packs[kept], places[kept])]
        for parts, packs, places in found:
            yield pa.record_batch([parts, packs, places.astype(np.int32)], ["part", "pack", "place"])


def _named(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for pack, ids in zip(batch["pack"].to_pylist(), batch["ids"].to_pylist()):
            ids = np.frombuffer(ids, np.int64)
            yield pa.record_batch([np.full(len(ids), pack), np.arange(len(ids), dtype=np.int32), ids],
                                  ["pack", "place", "doc_id"])


def shared_parts(rows: DataFrame, shingles: int, words: int, numerator: int, denominator: int
                 ) -> DataFrame:
    """``part`` and ``doc_id`` of every part that several documents have.

    Most parts belong to one document. They are found as packed numbers, which
    take a fraction of the memory and shuffle of a row each. The number of
    buckets grows with the number of ``shingles`` in all texts, so that one
    always fits a task.
    """
    packed = stored(rows.mapInArrow(
        partial(_by_bucket, buckets=1 + shingles // BUCKET_SHINGLES, words=words, numerator=numerator,
                denominator=denominator),
        "bucket bigint, pack bigint, hashes binary, classes binary, places binary, ids binary"),
        "packed-parts")
    found = (packed.where("bucket is not null").drop("ids").repartition("bucket")
             .sortWithinPartitions("bucket").mapInArrow(_repeated, "part bigint, pack bigint, place int"))
    names = packed.where("bucket is null").select("pack", "ids").mapInArrow(
        _named, "pack bigint, place int, doc_id bigint")
    return found.join(names, ["pack", "place"]).select("part", "doc_id").distinct()


def similar_groups(members: DataFrame, sizes: DataFrame) -> DataFrame:
    """Put each candidate of ``sizes`` into a ``group`` of about ``GROUP_SHINGLES`` shingles.

    A document goes with the smallest id that it meets in any of its parts.
    What these ids meet in turn joins small groups of one large cluster, so
    that few groups have to be compared with each other. Grouping only decides
    where documents are compared, not which.
    """
    labels = members.withColumn("label", F.col("doc_id"))
    for turn in range(3):
        least = labels.groupBy("part").agg(F.min("label").alias("least"))
        found = stored(members.join(least, "part").groupBy("doc_id").agg(
            F.min("least").alias("label")), "hubs")
        labels = members.join(found, "doc_id")
        if not turn:
            hubs = found.withColumnRenamed("label", "hub")
    placed = stored(hubs.join(found, "doc_id").join(sizes, "doc_id"), "placed")
    pieces = lambda total: F.ceil(total / GROUP_SHINGLES)
    per_hub = placed.groupBy("hub").agg(F.sum("n_shingles").alias("size"),
                                        F.min("label").alias("cluster"))
    clusters = per_hub.groupBy("cluster").agg(pieces(F.sum("size")).alias("bins"))
    per_hub = per_hub.join(clusters, "cluster").withColumn("pieces", pieces(F.col("size")))
    large = F.xxhash64("hub", F.pmod(F.xxhash64("doc_id"), "pieces"))
    small = F.xxhash64(F.lit("cluster"), "cluster", F.pmod(F.xxhash64("hub"), "bins"))
    return placed.join(per_hub.drop("size"), "hub").select(
        "doc_id", "digests", "copies",
        F.when(F.col("pieces") > 1, large).otherwise(small).alias("group"))


def candidate_groups(parts: DataFrame, sizes: DataFrame, least: int = 1
                     ) -> tuple[DataFrame, DataFrame]:
    """Groups of candidates, and for each document the pairs of groups in which it is compared.

    That is its ``own`` group with itself and with every group that has one of
    the document's parts; its text goes nowhere else.

    ``parts`` has one row per document and shared part. Parts of two documents are
    settled by their count. For more frequent ones, each document leaves out
    the few most frequent of its parts, since any partner shares more parts
    than these; passages found in many documents then bring none together.
    Similar documents share many parts at once. Of the less frequent parts with
    the very same documents, which a hash of their ids tells, one is enough.

    Partners have at least ``least`` parts in common, so a document without
    frequent parts is only compared with groups that share as many with it. In a
    large corpus, most documents have a part in common with some other by chance.
    """
    counted = stored(parts.groupBy("part").agg(
        F.count(F.lit(1)).alias("n"), F.min("doc_id").alias("low"), F.max("doc_id").alias("high"),
        F.bit_xor(F.xxhash64("doc_id")).alias("owners"))
        .where("n > 1").groupBy("n", "low", "high", "owners", F.when(F.col("n") > FREQUENT, F.col("part")))
        .agg(F.min("part").alias("part"), F.count(F.lit(1)).alias("same"))
        .select("part", "n", "same", "low", "high"), "equal-parts")
    pairs = counted.where("n = 2").select(
        "part", F.explode(F.array_distinct(F.array("low", "high"))).alias("doc_id"), "n", "same")
    several = parts.join(sized(counted.where("n > 2").select("part", "n", "same")), "part")
    own = Window.partitionBy("doc_id")
    shared = stored(pairs.unionByName(several)
                    .withColumn("needed", F.when(F.max("n").over(own) > FREQUENT, 1).otherwise(least))
                    .withColumn("all", F.sum("same").over(own)).where("all >= needed").drop("all"),
                    "frequent-parts")
    most = Window.partitionBy("doc_id", F.col("part").bitwiseAND(255)).orderBy(
        F.desc("n"), F.desc("part"))
    left = (shared.where(F.col("n") > FREQUENT).withColumn("place", F.row_number().over(most))
            .where(F.col("place") > SPARE_PARTS).drop("place"))
    members = stored(shared.where(F.col("n") <= FREQUENT).union(left).drop("n"), "candidates")
    groups = stored(similar_groups(members.select("part", "doc_id"), sizes), "groups")
    held = members.join(groups.select("doc_id", "group"), "doc_id")
    met = held.groupBy("part", F.col("group").alias("met")).agg(F.count(F.lit(1)).alias("holders"))
    return groups, held.join(met, "part").where("group <> met or holders >= least(needed, 2)").groupBy(
        "doc_id", F.col("group").alias("own"), F.least("group", "met").alias("group"),
        F.greatest("group", "met").alias("other"), "needed").agg(F.sum("same").alias("common")).where(
        "common >= needed").drop("common", "needed")


class TokenGroupMatrix:
    """Which of a few similar documents' unions hold which shingle."""

    def __init__(self, sets: list[np.ndarray]):
        self.order = sorted(range(len(sets)), key=lambda i: int(sets[i][0]) if len(sets[i]) else 0)
        self.columns = [self.order[i:i + COLUMN_MEMBERS]
                        for i in range(0, len(self.order), COLUMN_MEMBERS)]
        self.sets = sets
        self.tokens, at = np.unique(np.concatenate([sets[i] for i in self.order]),
                                    return_inverse=True)
        owner = np.repeat(np.arange(len(self.order)), [len(sets[i]) for i in self.order])
        self.unions = np.zeros((len(self.tokens), len(self.columns)), dtype=bool)
        self.unions[at, owner // COLUMN_MEMBERS] = True
        self.opened: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def open(self, column: int) -> tuple[np.ndarray, np.ndarray]:
        """The tokens of one union and which member holds each."""
        if column not in self.opened:
            own = [self.sets[i] for i in self.columns[column]]
            tokens, at = np.unique(np.concatenate(own), return_inverse=True)
            held = np.zeros((len(tokens), len(own)), dtype=bool)
            held[at, np.repeat(np.arange(len(own)), [len(s) for s in own])] = True
            self.opened[column] = tokens, held
        return self.opened[column]

    def partners(self, query: np.ndarray, numerator: int, denominator: int) -> Iterator[int]:
        """Members whose Jaccard similarity with ``query`` reaches the threshold."""
        bound = self.unions[_places(self.tokens, query)].sum(axis=0)
        for column in np.flatnonzero(bound * denominator >= numerator * len(query)):
            tokens, held = self.open(column)
            shared = held[_places(tokens, query)].sum(axis=0)
            for member, common in zip(self.columns[column], shared.tolist()):
                union = len(query) + len(self.sets[member]) - common
                if common * denominator >= numerator * union:
                    yield member


def _places(tokens: np.ndarray, query: np.ndarray) -> np.ndarray:
    at = np.minimum(np.searchsorted(tokens, query), len(tokens) - 1)
    return at[tokens[at] == query]


class Side(NamedTuple):
    """The distinct texts of one group: id, digest, number of copies and shingles of each."""

    ids: list[int]
    digests: list[bytes]
    copies: list[int]
    sets: list[np.ndarray]


def links_between(one: Side, other: Side, numerator: int, denominator: int
                  ) -> tuple[list[tuple[int, int]], Counter[bytes]]:
    """Links of one group with another (or itself).

    Returns enough of them to connect what is similar, and for each text the
    number of all, where a text counts as often as it has copies.
    """
    root = {i: i for i in [*one.ids, *other.ids]}

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = i = root[root[i]]
        return i

    links, counts = [], Counter()
    if not one.sets or not other.sets:
        return links, counts
    matrix = TokenGroupMatrix(other.sets)
    for own, digest, copies, query in zip(*one):
        for member in matrix.partners(query, numerator, denominator):
            if digest == other.digests[member]:
                continue
            counts[digest] += other.copies[member]
            if one is not other:
                counts[other.digests[member]] += copies
            a, b = find(own), find(other.ids[member])
            if a != b:
                root[max(a, b)] = min(a, b)
                links.append((own, other.ids[member]))
    return links, counts


def _compare(batches: Iterator[pd.DataFrame], words: int, numerator: int, denominator: int
             ) -> Iterator[pd.DataFrame]:
    """Rows come sorted by pair of groups; each pair is compared once it is complete.

    Yields links ``a``, ``b`` without a digest, and digests with ``n`` links.
    """
    rows = (row for batch in batches for row in batch.itertuples(index=False, name=None))
    for (group, other), met in groupby(rows, key=itemgetter(0, 1)):
        found = {True: [], False: []}
        for _, _, own, *row in met:
            found[own == group].append(row)
        one = _side(found[True], words)
        links, counts = links_between(one, _side(found[False], words) if group != other else one,
                                      numerator, denominator)
        yield pd.DataFrame(links, columns=["a", "b"], dtype="int64").assign(digest=None, n=0)
        yield pd.DataFrame({"a": 0, "b": 0, "digest": list(counts), "n": list(counts.values())})


def _side(rows: list[list], words: int) -> Side:
    """The texts of ``rows`` that their id stands for, each once."""
    side, seen = Side([], [], [], []), set()
    sets = shingle_sets([text.encode() for _, text, _, _ in rows], words)
    for (doc_id, _, digests, copies), shingles in zip(rows, sets):
        digest = _digest(shingles)
        number = dict(zip(digests, copies)).get(digest)
        if number and digest not in seen:
            seen.add(digest)
            for column, value in zip(side, (doc_id, digest, int(number), shingles)):
                column.append(value)
    return side


def similar_documents(docs: DataFrame, words: int = 5, numerator: int = 4, denominator: int = 5
                      ) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` of every row with an id.

    Two documents are linked if their sets of ``words``-word shingles have a
    Jaccard similarity of at least ``numerator / denominator``; the component
    is the smallest id reachable by links, and ``n_links`` the number of other
    rows that a row is linked with. A text of fewer words is one
    shingle; a null or empty text has none and no links. Rows that repeat an
    id belong to one component, and each has a row in the result.
    """
    prepare(docs.sparkSession)
    setting = {"words": words, "numerator": numerator, "denominator": denominator}
    rows = texts(docs).where("doc_id is not null")
    sets = stored(rows.mapInPandas(partial(_sets, words=words), "doc_id bigint, n_shingles bigint, "
                                   "digest binary"), "shingle-sets")
    full = sets.where("n_shingles > 0")
    firsts = stored(full.groupBy("digest").agg(F.min("doc_id").alias("first_id"),
                                               F.count(F.lit(1)).alias("n")), "distinct-sets")
    repeated = firsts.where("n > 1")
    copies = stored(full.select("doc_id", "digest").join(sized(repeated.drop("n")), "digest")
                    .where("doc_id <> first_id").distinct(), "copies")
    distinct = full.join(sized(copies.select("doc_id", "digest")), ["doc_id", "digest"], "left_anti")
    # A text whose set another document stands for needs no search of its own.
    several = full.groupBy("doc_id").count().where("count > 1").select("doc_id")
    gone = stored(copies.select("doc_id").distinct().join(several, "doc_id", "left_anti"), "copy-ids")
    shingles = distinct.agg(F.coalesce(F.sum("n_shingles"), F.lit(0))).first()[0]
    parts = stored(shared_parts(rows.join(sized(gone), "doc_id", "left_anti"), shingles, **setting),
                   "shared-parts")
    kept = (distinct.select("doc_id", "digest", "n_shingles")
            .join(sized(repeated.select("digest", "n")), "digest", "left").groupBy("doc_id").agg(
                F.max("n_shingles").alias("n_shingles"),
                F.collect_set(F.struct("digest", F.coalesce("n", F.lit(1)).alias("n"))).alias("own")))
    groups, met = candidate_groups(parts, kept.select(
        "doc_id", "n_shingles", F.col("own.digest").alias("digests"), F.col("own.n").alias("copies")),
        NEEDED_PARTS)
    met = stored(met, "group-pairs")
    groups = groups.join(met.select("doc_id").distinct(), "doc_id", "left_semi")
    near = stored(rows.join(sized(stored(groups.drop("group"), "compared-documents")), "doc_id"),
                  "candidate-texts")
    work = (near.join(sized(met), "doc_id")
            .select("group", "other", "own", "doc_id", "text", "digests", "copies")
            .repartition("group", "other").sortWithinPartitions("group", "other"))
    found = stored(work.mapInPandas(partial(_compare, **setting),
                                    "a bigint, b bigint, digest binary, n bigint"), "compared")
    components = stored(connected_components(found.where("digest is null").select("a", "b").union(
        copies.select("doc_id", "first_id"))), "components")
    counts = stored(found.where("digest is not null").select("digest", "n").union(
        repeated.select("digest", F.col("n") - 1)).groupBy("digest").agg(
            F.sum("n").alias("n_links")), "link-counts")
    return (sets.join(sized(counts), "digest", "left")
            .join(sized(components), F.col("doc_id") == F.col("node"), "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"),
                    F.coalesce("n_links", F.lit(0)).alias("n_links")))


def shingle_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of documents that share nine tenths of their three-word shingles."""
    return similar_documents(read_corpus(spark, data_dir), words=3, numerator=9, denominator=10)


def drop_near_copies(docs: DataFrame, words: int = 5, numerator: int = 4, denominator: int = 5
                     ) -> DataFrame:
    """The rows of ``docs`` with one document of each component, that of the smallest id.

    Rows without an id take no part in the join and stay.
    """
    found = similar_documents(docs, words, numerator, denominator)
    dropped = stored(found.where("doc_id <> component_id").select("doc_id").distinct(),
                     "near-copies")
    return docs.join(sized(dropped), "doc_id", "left_anti").select(docs.columns)
