"""A convolutional text classifier for toxic documents.

Words are hashed into an embedding table, as a whole and by their first bytes,
so that inflected or compounded forms of a word share what was learnt. Filters
of several widths slide over the word vectors, each keeps its strongest
response in the text, and a logistic layer turns these into one number.
Training reads every labelled document. They are dealt into shards of bounded
size; each task trains the common model on its shards for one turn, and the
changes are averaged before the next. Scores are then shifted per language, so
that the threshold chosen for each language becomes the same score; the language
is guessed from the text's own words.
"""

from __future__ import annotations

import copy
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskstream.llm.storage import prepare, read_corpus, sized, stored, texts
from riskstream.llm.word_hashes import PUNCTUATION, hash_words

#: Labelled documents, and characters in them, that one shard holds about.
SHARD_ROWS, SHARD_CHARS = 8000, 30_000_000
#: Parts of the model whose changes are added up by a task each.
SLICES = 16
THRESHOLD = 0.7
PREFIXES = (4, 6)
BUCKETS, SIZE, WIDTHS, FILTERS = 1 << 15, 8, (1, 2, 3), 8
EPOCHS, BATCH, RATE = 5, 64, 0.1
#: Gradient steps at least, however small the sample is.
LEAST_STEPS = 300
#: Training documents in which a hashed word must occur to get a vector. Rarer
#: ones would only let the filters remember single documents.
LEAST_DOCUMENTS = 4

#: Common words by which a text's language is told, none of them shared.
COMMON_WORDS = {
    "en": ["the", "of", "and", "that", "with", "this", "for", "was"],
    "fr": ["le", "et", "les", "des", "dans", "du", "une", "sur"],
    "de": ["der", "die", "und", "das", "von", "ist", "nicht", "mit"],
    "es": ["el", "los", "las", "por", "con", "una", "del", "y"],
}
LANGUAGES = [*COMMON_WORDS]


def _hash(word: str) -> int:
    return int(next(iter(hash_words([word.encode()], PUNCTUATION))).hashes[0, 0])


_COMMON = np.array([_hash(w) for own in COMMON_WORDS.values() for w in own], dtype=np.uint64)
_ORDER = np.argsort(_COMMON)
_LANGUAGE_OF = np.repeat(np.arange(len(LANGUAGES)), [len(w) for w in COMMON_WORDS.values()])[_ORDER]
_COMMON = _COMMON[_ORDER]


def guess_languages(words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Index of the language whose common words each text uses most."""
    at = np.minimum(np.searchsorted(_COMMON, words), len(_COMMON) - 1)
    hits = np.flatnonzero(_COMMON[at] == words)
    counts = np.zeros((len(bounds) - 1, len(LANGUAGES)), dtype=np.int64)
    np.add.at(counts, (np.searchsorted(bounds, hits, "right") - 1, _LANGUAGE_OF[at[hits]]), 1)
    return counts.argmax(axis=1)


class ConvolutionalClassifier:
    """Embedding, convolutions with max pooling, and a logistic layer."""

    def __init__(self, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.embedding = rng.normal(0, 0.1, (BUCKETS, SIZE)).astype(np.float32)
        self.kernels = [rng.normal(0, 0.5, (w, SIZE, FILTERS)).astype(np.float32) for w in WIDTHS]
        self.bias = np.zeros(len(WIDTHS) * FILTERS, np.float32)
        self.out = rng.normal(0, 0.3, len(WIDTHS) * FILTERS).astype(np.float32)
        self.offset = np.zeros(1, np.float32)
        self.shifts = np.zeros(len(LANGUAGES), np.float32)
        self.squares = [np.full_like(p, 1e-3) for p in self.parameters()]

    def parameters(self) -> list[np.ndarray]:
        return [self.embedding, *self.kernels, self.bias, self.out, self.offset]

    def state(self) -> np.ndarray:
        """All that training changes, as one vector."""
        return np.concatenate([p.ravel() for p in [*self.parameters(), *self.squares]])

    def add(self, change: np.ndarray) -> None:
        """Change the state by a vector."""
        parts = [*self.parameters(), *self.squares]
        for part, own in zip(parts, np.split(change, np.cumsum([p.size for p in parts])[:-1])):
            part += own.reshape(part.shape).astype(np.float32)

    @staticmethod
    def buckets(hashes: np.ndarray) -> np.ndarray:
        salts = np.arange(hashes.shape[1], dtype=np.uint64) * np.uint64(0x9E3779B9)
        return ((hashes + salts) % np.uint64(BUCKETS)).astype(np.uint16)

    def responses(self, parts: list[np.ndarray], bounds: np.ndarray) -> np.ndarray:
        """Filter responses at every word; windows that leave their text give none."""
        n, columns = len(parts[0]), []
        left = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(n)
        for i, width in enumerate(WIDTHS):
            total = np.zeros((n, FILTERS), np.float32)
            for k in range(width):
                total[:n - k] += parts[sum(WIDTHS[:i]) + k][k:]
            total += self.bias[i * FILTERS:(i + 1) * FILTERS]
            total[left < width] = 0
            columns.append(total)
        return np.maximum(np.concatenate(columns, axis=1), 0)

    @staticmethod
    def pool(responses: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Strongest response of each filter in each text, 0 for a text without words."""
        pooled = np.zeros((len(bounds) - 1, responses.shape[1]), np.float32)
        full = np.flatnonzero(np.diff(bounds))
        if len(full):
            pooled[full] = np.maximum.reduceat(responses, bounds[:-1][full], axis=0)
        return pooled

    def tables(self) -> np.ndarray:
        """Every bucket's part in the response of every filter at every offset."""
        return np.concatenate([self.embedding @ k for kernel in self.kernels for k in kernel],
                              axis=1)

    def logits(self, rows: np.ndarray, bounds: np.ndarray, tables: np.ndarray) -> np.ndarray:
        """One number per text, from the buckets of its words."""
        summed = tables[rows[:, 0]]
        for column in range(1, rows.shape[1]):
            summed += tables[rows[:, column]]
        parts = [summed[:, i:i + FILTERS] for i in range(0, summed.shape[1], FILTERS)]
        return self.pool(self.responses(parts, bounds), bounds) @ self.out + self.offset

    def fit(self, rows: list[np.ndarray], labels: np.ndarray, known: np.ndarray, turns: int,
            seed: int = 7) -> None:
        """Adagrad over shuffled batches; ``rows`` hold the buckets of each text's words.

        Only buckets that are ``known`` have a vector.
        """
        rng = np.random.default_rng(seed)
        known = known[:, None].astype(np.float32)
        self.embedding *= known
        parameters, squares = self.parameters(), self.squares
        for _ in range(turns):
            order = rng.permutation(len(rows))
            for start in range(0, len(order), BATCH):
                chosen = order[start:start + BATCH]
                own = np.concatenate([rows[i] for i in chosen])
                bounds = np.r_[0, np.cumsum([len(rows[i]) for i in chosen])]
                vectors = self.embedding[own].sum(axis=1)
                responses = self.responses(
                    [vectors @ k for kernel in self.kernels for k in kernel], bounds)
                pooled = self.pool(responses, bounds)
                error = 1 / (1 + np.exp(-(pooled @ self.out + self.offset))) - labels[chosen]
                error = (error / len(chosen)).astype(np.float32)
                gradients = [np.zeros_like(p) for p in parameters]
                gradients[-1] += error.sum()
                gradients[-2] += error @ pooled
                back = error[:, None] * self.out * (pooled > 0)
                gradients[-3] += back.sum(axis=0)
                strongest = np.repeat(pooled, np.diff(bounds), axis=0)
                at, filters = np.nonzero((responses == strongest) & (responses > 0))
                peak = np.zeros(pooled.shape, np.int64)
                peak[np.searchsorted(bounds, at, "right") - 1, filters] = at
                for i, (kernel, gradient) in enumerate(zip(self.kernels, gradients[1:])):
                    span = slice(i * FILTERS, (i + 1) * FILTERS)
                    text, column = np.nonzero(back[:, span])
                    for k in range(len(kernel)):
                        words = peak[:, span][text, column] + k
                        flow = back[:, span][text, column][:, None]
                        np.add.at(gradient[k].T, column, flow * vectors[words])
                        np.add.at(gradients[0], own[words],
                                  (flow * kernel[k].T[column])[:, None])
                gradients[0] *= known
                for parameter, gradient, square in zip(parameters, gradients, squares):
                    square += gradient ** 2
                    parameter -= RATE * gradient / np.sqrt(square)

    def calibrate(self, logits: np.ndarray, harmless: np.ndarray, toxic: np.ndarray,
                  languages: np.ndarray) -> None:
        """For each language, choose the threshold with the fewest errors, in mid-gap.

        ``harmless`` and ``toxic`` count the documents of a language with a logit.
        Languages with too few examples of a class take the common threshold.
        """
        common = best_threshold(logits, harmless, toxic)
        for i in range(len(LANGUAGES)):
            own = languages == i
            enough = min(toxic[own].sum(), harmless[own].sum()) >= 20
            self.shifts[i] = (best_threshold(logits[own], harmless[own], toxic[own]) if enough
                              else common)

    def scores(self, logits: np.ndarray, languages: np.ndarray) -> np.ndarray:
        """Probabilities in which each language's threshold lies at ``THRESHOLD``."""
        margin = logits - self.shifts[languages] + np.log(THRESHOLD / (1 - THRESHOLD))
        return 1 / (1 + np.exp(-np.clip(margin, -40, 40).astype(np.float64)))


def best_threshold(logits: np.ndarray, harmless: np.ndarray, toxic: np.ndarray) -> float:
    """The cut between two logits with the fewest errors; of equal ones the middle."""
    if not len(logits):
        return 0.0
    ranked, at = np.unique(logits, return_inverse=True)
    missed, spared = (np.r_[0, np.cumsum(np.bincount(at, n))] for n in (toxic, harmless))
    errors = missed + spared[-1] - spared
    cuts = np.r_[ranked[0] - 1, (ranked[1:] + ranked[:-1]) / 2, ranked[-1] + 1]
    best = np.flatnonzero(errors == errors.min())
    return float(cuts[best[len(best) // 2]])


def held_out() -> F.Column:
    """Whether a document is kept for testing: a third of all, by its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


class Shard(NamedTuple):
    """Labelled documents that are trained on together; ``rows`` are the buckets of their words."""

    number: int
    toxic: np.ndarray
    languages: np.ndarray
    rows: list[np.ndarray]

    def training(self) -> np.ndarray:
        """Four fifths of the documents; the others only serve to choose thresholds."""
        return np.flatnonzero(np.arange(len(self.rows)) % 5)


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words, languages = [], []
        for hashes, bounds in hash_words([t.encode() for t in batch["text"].to_pylist()],
                                         PUNCTUATION, PREFIXES):
            rows = ConvolutionalClassifier.buckets(hashes)
            words += [own.tobytes() for own in np.split(rows, bounds[1:-1])]
            languages += guess_languages(hashes[:, 0], bounds).tolist()
        yield pa.record_batch([batch["shard"], batch["doc_id"], batch["toxic"],
                               pa.array(languages, pa.int32()), pa.array(words, pa.binary())],
                              ["shard", "doc_id", "toxic", "language", "words"])


def labelled_shards(docs: DataFrame, labels: DataFrame) -> tuple[DataFrame, int, int]:
    """All labelled documents outside the held-out third, in the order of their shard.

    Returns the number of shards and of documents as well.
    """
    usable = stored(labels.where("doc_id is not null and toxic in (0, 1)").where(~held_out())
                    .select("doc_id", F.col("toxic").cast("int").alias("toxic")).distinct(), "labels")
    found = texts(docs).join(sized(usable), "doc_id")
    rows, chars = found.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.length("text")), F.lit(0))).first()
    count = 1 + max(rows // SHARD_ROWS, chars // SHARD_CHARS)
    shard = F.pmod(F.xxhash64("doc_id", F.lit(17)), F.lit(count)).cast("int")
    hashed = found.select(shard.alias("shard"), "doc_id", "toxic", "text").mapInArrow(
        _hashed, "shard int, doc_id bigint, toxic int, language int, words binary")
    # More partitions than shards, so that few tasks get two of them.
    dealt = hashed.repartition(4 * count, "shard").sortWithinPartitions(
        "shard", "doc_id", "toxic", "words")
    return stored(dealt, "labelled-shards"), count, rows


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Shard]:
    rows = (row for batch in batches for row in zip(*(
        batch[name].to_pylist() for name in ("shard", "toxic", "language", "words"))))
    for number, own in groupby(rows, itemgetter(0)):
        _, toxic, languages, words = zip(*own)
        yield Shard(number, np.array(toxic, np.int32), np.array(languages, np.int32),
                    [np.frombuffer(w, np.uint16).reshape(-1, 1 + len(PREFIXES)) for w in words])


def _added(rows: pa.Table) -> pa.Table:
    total = np.sum([np.frombuffer(own) for own in rows["sums"].to_pylist()], axis=0)
    return pa.table({"slice": rows["slice"][:1], "sums": pa.array([total.tobytes()], pa.binary())})


def _slices(batches: Iterator[pa.RecordBatch], vector: Callable[[Shard], np.ndarray]
            ) -> Iterator[pa.RecordBatch]:
    total = None
    for shard in _shards(batches):
        own = vector(shard).astype(np.float64)
        total = own if total is None else total + own
    if total is not None:
        yield pa.record_batch([pa.array(range(SLICES), pa.int32()), pa.array(
            [own.tobytes() for own in np.array_split(total, SLICES)], pa.binary())], ["slice", "sums"])


def summed(shards: DataFrame, vector: Callable[[Shard], np.ndarray]) -> np.ndarray:
    """The sum of a vector that is computed from each shard, added up slice by slice."""
    schema = "slice int, sums binary"
    totals = (shards.mapInArrow(partial(_slices, vector=vector), schema)
              .groupBy("slice").applyInArrow(_added, schema).collect())
    return np.concatenate([np.frombuffer(r.sums) for r in sorted(totals)])


def _occurrences(shard: Shard) -> np.ndarray:
    """Number of training documents with each bucket."""
    seen = np.zeros(BUCKETS, np.int64)
    for i in shard.training():
        seen[np.unique(shard.rows[i])] += 1
    return seen


def _changes(shard: Shard, sent: Broadcast, turns: int, seed: int) -> np.ndarray:
    """How training on one shard changes the model, and which parts of it."""
    model, known = sent.value
    model, before, chosen = copy.deepcopy(model), model.state(), shard.training()
    model.fit([shard.rows[i] for i in chosen], shard.toxic[chosen], known, turns,
              seed + shard.number * EPOCHS)
    change = model.state() - before
    return np.concatenate([change, change != 0])


def _levels(batches: Iterator[pa.RecordBatch], sent: Broadcast) -> Iterator[pa.RecordBatch]:
    """Logits of the labelled documents, in thousandths."""
    tables = sent.value.tables()
    for shard in _shards(batches):
        logits = np.array([sent.value.logits(own, np.array([0, len(own)]), tables)[0]
                           for own in shard.rows])
        yield pa.record_batch([np.rint(np.clip(logits, -40, 40) * 1000).astype(np.int32),
                               shard.languages, shard.toxic], ["level", "language", "toxic"])


def train_classifier(docs: DataFrame, labels: DataFrame) -> ConvolutionalClassifier:
    """Fit on four fifths of all labelled documents, and choose thresholds by all of them.

    Each turn, every shard changes a copy of the common model. A part of the
    model then moves by the mean change of those shards that changed it, so that
    words of few shards are learnt as fast as others.
    """
    prepare(docs.sparkSession)
    context, model = docs.sparkSession.sparkContext, ConvolutionalClassifier()
    shards, count, rows = labelled_shards(docs, labels)
    if not rows:
        return model
    known = summed(shards, _occurrences) >= LEAST_DOCUMENTS
    # A single shard needs no averaging between its turns.
    rounds, turns = (EPOCHS, 1) if count > 1 else (1, max(EPOCHS, LEAST_STEPS * BATCH // rows))
    for seed in range(rounds):
        change, changed = np.split(summed(shards, partial(
            _changes, sent=context.broadcast((model, known)), turns=turns, seed=seed)), 2)
        model.add(change / np.maximum(changed, 1))
    levels = shards.mapInArrow(partial(_levels, sent=context.broadcast(model)),
                               "level int, language int, toxic int")
    found = levels.groupBy("level", "language").agg(
        F.sum(1 - F.col("toxic")).alias("harmless"), F.sum("toxic").alias("toxic")).toPandas()
    model.calibrate(found["level"].to_numpy() / 1000, found["harmless"].to_numpy(),
                    found["toxic"].to_numpy(), found["language"].to_numpy())
    return model


def _scores(texts: Iterable[str | None], model: ConvolutionalClassifier, tables: np.ndarray
            ) -> np.ndarray:
    found = [np.empty(0)]
    for hashes, bounds in hash_words([(t or "").encode() for t in texts], PUNCTUATION, PREFIXES):
        found.append(model.scores(model.logits(model.buckets(hashes), bounds, tables),
                                  guess_languages(hashes[:, 0], bounds)))
    return np.concatenate(found)


def _score(batches: Iterator[pd.DataFrame], model: Broadcast) -> Iterator[pd.DataFrame]:
    tables = model.value.tables()
    for batch in batches:
        yield pd.DataFrame({"doc_id": batch["doc_id"],
                            "score": _scores(batch["text"], model.value, tables)})


def _keep_harmless(batches: Iterator[pa.RecordBatch], model: Broadcast) -> Iterator[pa.RecordBatch]:
    tables = model.value.tables()
    for batch in batches:
        scores = _scores(batch["text"].to_pylist(), model.value, tables)
        yield batch.filter(pa.array(scores < THRESHOLD))


def score_documents(docs: DataFrame, model: ConvolutionalClassifier) -> DataFrame:
    """``doc_id`` and ``score`` of every row; a null text counts as an empty one."""
    prepare(docs.sparkSession)
    sent = docs.sparkSession.sparkContext.broadcast(model)
    return texts(docs).mapInPandas(partial(_score, model=sent),
                                   "doc_id bigint, score double")


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs``, unchanged, whose score stays below ``THRESHOLD``."""
    prepare(docs.sparkSession)
    sent = docs.sparkSession.sparkContext.broadcast(train_classifier(docs, labels))
    return docs.mapInArrow(partial(_keep_harmless, model=sent), docs.schema)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity, learnt from the labels of two thirds of them."""
    docs = read_corpus(spark, data_dir)
    model = train_classifier(docs, read_corpus(spark, data_dir, "labels"))
    return score_documents(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
