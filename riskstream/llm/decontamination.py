"""Find benchmark passages in documents with one Aho-Corasick automaton.

Benchmark items and documents are normalised alike: ``A-Z`` in lower case,
words of letters, digits and non-ASCII characters, single spaces between them.
Every run of ``window`` words of an item is a key of the automaton, so one
scan of a document finds all of them; hits are mapped back to word numbers
and to character positions of the original text.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from hashlib import sha256

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskstream.llm.storage import read_corpus, stored, texts
from riskstream.llm.word_hashes import ASCII_LOWER, PUNCTUATION

WINDOW = 10
#: Characters of benchmark text that one automaton holds (some 100 bytes of
#: memory each); a larger benchmark is searched for in several scans.
BLOCK_CHARS = 2_000_000

_NORMAL = bytes(np.where(PUNCTUATION[ASCII_LOWER], 32, ASCII_LOWER).astype(np.uint8))

HITS = ("array<struct<first_word: bigint, last_word: bigint, start: bigint, end: bigint, "
        "item_id: string>>")


def normal_text(text: str) -> str:
    """The words joined by single spaces, with one character per UTF-8 byte."""
    return b" ".join(text.encode().translate(_NORMAL).split()).decode("latin-1")


def build_automaton(items: list[tuple[str, str]], window: int = WINDOW):
    """Automaton over all windows of ``(item id, text)`` pairs.

    Each key's value is its number of words and the ids of its items. An item
    of fewer words is one window; an item without words has none.
    """
    owners = defaultdict(set)
    for item_id, text in items:
        words = normal_text(text).split(" ")
        for i in range(max(1, len(words) - window + 1) if words[0] else 0):
            owners[tuple(words[i:i + window])].add(item_id)
    automaton = ahocorasick.Automaton()
    for words, ids in owners.items():
        automaton.add_word(f" {' '.join(words)} ", (len(words), sorted(ids)))
    if owners:
        automaton.make_automaton()
    return automaton


def find_windows(automaton, text: str, normal: str) -> list[dict]:
    """Every benchmark window in a text, by words and by original characters."""
    enclosed = f" {normal} "
    found = list(automaton.iter(enclosed)) if len(automaton) else []
    if not found:
        return []
    spaces = np.cumsum(np.frombuffer(enclosed.encode("latin-1"), np.uint8) == 32)
    raw = np.frombuffer(text.encode(), np.uint8)
    inside = np.r_[False, ~PUNCTUATION[raw], False].astype(np.int8)
    starts, ends = np.flatnonzero(np.diff(inside) == 1), np.flatnonzero(np.diff(inside) == -1)
    characters = np.r_[0, np.cumsum((raw & 0xC0) != 0x80)]
    hits = []
    for position, (count, items) in found:
        last = int(spaces[position]) - 2
        first = last - count + 1
        hits += [{"first_word": first, "last_word": last, "start": int(characters[starts[first]]),
                  "end": int(characters[ends[last]]), "item_id": item} for item in items]
    return hits


def _scan(batches: Iterator[pd.DataFrame], items: Broadcast, window: int,
          columns: list[str]) -> Iterator[pd.DataFrame]:
    automaton = build_automaton(items.value, window)
    for batch in batches:
        normal = [normal_text(t) for t in batch["text"]]
        found = [find_windows(automaton, t, n) for t, n in zip(batch["text"], normal)]
        if "hits" in batch:
            found = [[*known, *new] for known, new in zip(batch["hits"], found)]
        counts = [n.count(" ") + 1 if n else 0 for n in normal]
        yield batch.assign(n_words=counts, hits=found)[columns]


def _keep_clean(batches: Iterator[pa.RecordBatch], items: Broadcast, window: int,
                ) -> Iterator[pa.RecordBatch]:
    automaton = build_automaton(items.value, window)
    for batch in batches:
        clean = [not len(automaton) or next(automaton.iter(f" {normal_text(t or '')} "), None)
                 is None for t in batch["text"].to_pylist()]
        yield batch.filter(pa.array(clean, pa.bool_()))


def item_blocks(benchmark: DataFrame, block_chars: int = BLOCK_CHARS) -> Iterator[Broadcast]:
    """Send the benchmark to the executors in blocks of about ``block_chars``.

    Rows without text or id are left out and repeated rows count once.
    """
    items = (benchmark.where("text is not null and item_id is not null")
             .select(F.col("item_id").cast("string").alias("item_id"), "text").distinct())
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(total / block_chars))
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        yield benchmark.sparkSession.sparkContext.broadcast([tuple(r) for r in own.collect()])


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                   block_chars: int = BLOCK_CHARS) -> DataFrame:
    """``doc_id``, ``n_words`` and ``hits`` of every document row.

    A null or empty text has no words and no hits; a document with repeated
    rows has as many result rows. Each block of the benchmark after the first
    is one more scan, over the stored result of the one before.
    """
    found, blocks = texts(docs), list(item_blocks(benchmark, block_chars))
    for number, items in enumerate(blocks, 1):
        columns = {"doc_id": "bigint", "n_words": "bigint", "hits": HITS}
        if number < len(blocks):
            columns["text"] = "string"
        found = found.mapInPandas(partial(_scan, items=items, window=window, columns=[*columns]),
                                  ", ".join(f"{k} {v}" for k, v in columns.items()))
        if number < len(blocks):
            found = stored(found, "benchmark-hits")
    return found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                      block_chars: int = BLOCK_CHARS) -> DataFrame:
    """The rows of ``docs``, unchanged, in whose text no benchmark window occurs."""
    for items in item_blocks(benchmark, block_chars):
        docs = docs.mapInArrow(partial(_keep_clean, items=items, window=window), docs.schema)
    return docs


def _summary(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for doc_id, n_words, hits in zip(batch["doc_id"], batch["n_words"], batch["hits"]):
            steps = np.zeros(n_words + 1, dtype=np.int64)
            for hit in hits:
                steps[hit["first_word"]] += 1
                steps[hit["last_word"] + 1] -= 1
            items = sorted({hit["item_id"] for hit in hits})
            n_hit = int((np.cumsum(steps) > 0).sum())
            rows.append((doc_id, n_words, n_hit, len(items),
                         sha256(",".join(items).encode()).hexdigest(), n_hit > 0))
        yield pd.DataFrame(rows, columns=["doc_id", "n_words", "n_hit", "n_items",
                                          "items_sha256", "contaminated"])


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many of its words lie in benchmark passages, and of which items."""
    hits = benchmark_hits(read_corpus(spark, data_dir), read_corpus(spark, data_dir, "benchmark"))
    return hits.mapInPandas(_summary, "doc_id bigint, n_words bigint, n_hit bigint, "
                                      "n_items bigint, items_sha256 string, contaminated boolean")
