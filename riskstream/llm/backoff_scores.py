"""Stupid-backoff language-model scores (Brants et al., 2007) from the corpus itself.

Each word is scored by the longest sequence ending with it that another
document has too: the count of the sequence over that of its context, at a
discount for each order that was left out. A document's own words don't count
as evidence for it, or else every sequence would be known.

Counts are a table partitioned by a hash of the n-gram. To keep the shuffles
small, documents are dealt into packs, and a pack sends each of its distinct
n-grams once, packed with others for the same part of the table. So an n-gram
of most documents is no more work for its part than one row for each pack. The
totals return to the pack in the same order, and become a score per document.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskstream.llm.storage import read_corpus, texts
from riskstream.llm.word_hashes import hash_words, mix

ORDER = 3
DISCOUNT = 0.4
#: Bytes of text in a pack, about. It bounds the memory of a task, as does the
#: part of the count table for as many bytes.
PACK_BYTES = 4 << 20
#: Most tasks of a shuffle; each takes several packs of a larger corpus.
MOST_TASKS = 10_000
#: Bytes of a hash that tell n-grams of one part of the table apart; the others choose the part.
HASH_BYTES = 5

_ODD = np.uint64(0x9E3779B97F4A7C15)
PACKED = "pack bigint, part bigint, grams binary, counts binary"
OTHERS = "pack bigint, part bigint, others binary"
SCORES = "doc_id bigint, n_words bigint, score double"


class Grams(NamedTuple):
    """The distinct n-grams of one pack, in the order of the parts of the count table.

    ``starts`` holds the first of each part. ``places`` has a row for every
    order from 1: where among ``hashes`` the n-gram is that ends with each
    word, or -1 if the text has too few words before. ``empty`` is the place of
    the n-gram without words, which counts all words. ``lengths`` are the
    documents' numbers of words.
    """

    hashes: np.ndarray
    counts: np.ndarray
    parts: np.ndarray
    starts: np.ndarray
    places: np.ndarray
    empty: int
    lengths: np.ndarray


def pack_grams(texts: list[bytes], order: int, parts: int) -> Grams:
    """Find the n-grams of up to ``order`` words in a pack."""
    found = list(hash_words(texts))
    words = np.concatenate([hashes[:, 0] for hashes, _ in found] or [np.empty(0, np.uint64)])
    lengths = np.concatenate([np.diff(bounds) for _, bounds in found] or [np.empty(0, np.int64)])
    within = np.arange(len(words)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    rolled, valid, hashes = np.zeros(len(words), np.uint64), [], []
    for k in range(order):
        # The hash of the k words before, moved on by one word, with that word.
        rolled = np.r_[np.zeros(1, np.uint64), rolled[:-1]][:len(words)] if k else rolled
        rolled = mix(rolled * _ODD + words + np.uint64(k + 1))
        valid.append(within >= k)
        hashes.append(rolled[valid[-1]])
    every = np.concatenate([*hashes, np.zeros(1, np.uint64)])
    distinct, at, counts = np.unique(every, return_inverse=True, return_counts=True)
    counts[at[-1]] = len(words)
    # The low bits choose the part; the high ones, which are sorted, tell its n-grams apart.
    part = distinct % np.uint64(1 << 64 - 8 * HASH_BYTES) % np.uint64(parts)
    part = part.astype(np.min_scalar_type(parts))
    by_part = np.argsort(part, kind="stable")
    moved = np.empty(len(by_part), np.int64)
    moved[by_part] = np.arange(len(by_part))
    at, part = moved[at], part[by_part].astype(np.int64)
    places = np.full((order, len(words)), -1)
    places[np.array(valid, bool).reshape(places.shape)] = at[:-1]
    return Grams(distinct[by_part] >> np.uint64(64 - 8 * HASH_BYTES), counts[by_part], part,
                 np.flatnonzero(np.r_[True, part[1:] != part[:-1]]), places, int(at[-1]), lengths)


def _by_byte(values: np.ndarray, width: int = 8) -> bytes:
    """The lowest ``width`` bytes of whole numbers, all first bytes first, and so on.

    Sorted hashes and small counts have long runs of one byte then, which a shuffle compresses.
    """
    return values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()


def _from_bytes(columns: list[bytes], width: int = 8) -> np.ndarray:
    """The numbers of several ``_by_byte`` results, one after the other."""
    parts = [np.frombuffer(column, np.uint8).reshape(width, -1) for column in columns]
    values = np.zeros((sum(part.shape[1] for part in parts), 8), np.uint8)
    np.concatenate([part.T for part in parts], out=values[:, :width])
    return values.view("<i8").ravel()


def _texts(table: pa.Table) -> list[bytes]:
    return [text.encode() for text in table["text"].to_pylist()]


def _send(table: pa.Table, order: int, parts: int) -> pa.Table:
    """The n-grams of a pack and their counts, a row for each part of the count table."""
    grams = pack_grams(_texts(table), order, parts)
    ends = [*grams.starts[1:], len(grams.hashes)]
    cut = lambda values, width: pa.array(
        [_by_byte(values[a:b], width) for a, b in zip(grams.starts, ends)], pa.binary())
    return pa.table({"pack": [table["pack"][0].as_py()] * len(ends), "part": grams.parts[grams.starts],
                     "grams": cut(grams.hashes, HASH_BYTES), "counts": cut(grams.counts, 8)})


def _add_up(table: pa.Table) -> pa.Table:
    """One part of the count table: how often all other packs have every n-gram that was sent."""
    hashes = _from_bytes(table["grams"].to_pylist(), HASH_BYTES)
    sent = [_from_bytes([own]) for own in table["counts"].to_pylist()]
    counts, order = np.concatenate(sent), np.argsort(hashes)
    starts = np.flatnonzero(np.r_[True, np.diff(hashes[order]) != 0])
    others = np.empty(len(counts), np.int64)
    others[order] = np.repeat(np.add.reduceat(counts[order], starts), np.diff(np.r_[starts, len(counts)]))
    others -= counts
    ends = np.cumsum([len(own) for own in sent])
    return pa.table({"pack": table["pack"], "part": table["part"], "others": pa.array(
        [_by_byte(own) for own in np.split(others, ends[:-1])], pa.binary())})


def _others(grams: Grams, totals: np.ndarray) -> Iterator[np.ndarray]:
    """For each order from 0, how often other documents have the n-gram ending with each word."""
    document = np.repeat(np.arange(len(grams.lengths)), grams.lengths)
    yield totals[grams.empty] - grams.lengths[document]
    for places in grams.places:
        _, at, own = np.unique(document * (len(totals) + 1) + places, return_inverse=True,
                               return_counts=True)
        yield np.where(places < 0, 0, totals[places] - own[at])


def word_scores(grams: Grams, totals: np.ndarray) -> np.ndarray:
    """The log score of every word of a pack, given the corpus totals of its n-grams.

    A word that no other document has counts as one of all words, at a further discount.
    """
    others = _others(grams, totals)
    before = np.maximum(next(others), 1)
    scores, left_out = math.log(DISCOUNT) - np.log(before), np.zeros(len(before), np.int64)
    for k, count in enumerate(others):
        seen, possible = count > 0, grams.places[k] >= 0
        left_out = np.where(seen, 0, left_out + (possible & (k > 0)))
        scores[seen] = np.log(count[seen] / before[seen])
        before = np.r_[1, count[:-1]][:len(count)]
    return scores + left_out * math.log(DISCOUNT)


def _score(table: pa.Table, others: pa.Table, order: int, parts: int) -> pa.Table:
    grams = pack_grams(_texts(table), order, parts)
    others = [_from_bytes([own]) for own in others.sort_by("part")["others"].to_pylist()]
    scores = word_scores(grams, grams.counts + np.concatenate(others))
    sums = np.diff(np.r_[0.0, np.cumsum(scores)][np.r_[0, np.cumsum(grams.lengths)]])
    return pa.table({"doc_id": table["doc_id"], "n_words": grams.lengths, "score": sums})


def score_documents(docs: DataFrame, order: int = ORDER, pack_bytes: int = PACK_BYTES) -> DataFrame:
    """``doc_id``, number of words and their summed log score, for every row of ``docs``.

    Words are separated by ASCII white space, and ``A-Z`` count as lower case.
    The first words of a text are scored by as many words as there are. Null
    and empty texts score 0 over 0 words. Rows that repeat an id, or have none,
    are documents of their own; a copy is evidence for the other.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    packs = 1 + size // pack_bytes
    tasks = min(packs, MOST_TASKS)
    placed = texts(docs).withColumn("pack", F.pmod(F.xxhash64("doc_id", "text"), F.lit(packs))
                                    ).repartition(tasks, "pack")
    sent = placed.groupBy("pack").applyInArrow(
        lambda table: _send(table, order, packs), PACKED)
    others = sent.repartition(tasks, "part").groupBy("part").applyInArrow(_add_up, OTHERS)
    return placed.groupBy("pack").cogroup(others.repartition(tasks, "pack").groupBy("pack")).applyInArrow(
        lambda table, others: _score(table, others, order, packs), SCORES)


def backoff_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how likely the rest of the corpus makes its words."""
    scores = score_documents(read_corpus(spark, data_dir))
    return scores.withColumn("mean_score", F.try_divide("score", "n_words"))
