"""Find personal data, with labels kept consistent across each document.

Patterns find e-mail and network addresses, card and phone numbers. A
conditional random field then labels the other tokens that might be one of
these: neighbours in the text form a chain, and tokens with the same digits or
letters, however far apart, are tied by skip links. Loopy message passing over
both lets a number that is plainly a phone number once be found again where it
lacks its prefix. The weights of shapes and transitions are learnt from what
the patterns find in a sample.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from functools import partial
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskstream.llm.storage import prepare, read_corpus, texts

#: An e-mail address is a run of the first before an at sign and the second behind it.
MAILBOX = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(\.[A-Za-z0-9-]++)+")
#: A match can only start with a run of digits, so that long runs are read once.
ADDRESS = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]++)(\.[0-9]++)(\.[0-9]++)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
KINDS = ["email", "ip", "card", "phone"]

#: Tokens that the field labels: with an at sign, or with seven digits or more.
CANDIDATE = re.compile(r"(?<!\S)[^\s@]*+@\S*|\+?[(]?[0-9](?:[\x20().-]{0,2}[0-9]){6,}")
#: Documents from which the weights are learnt, about.
SAMPLE_ROWS = 2000
#: Log-odds by which tokens of the same content favour the same label.
SKIP_WEIGHT = 8.0
ROUNDS, LEAST_BELIEF = 10, 0.9


def passes_luhn(digits: str) -> bool:
    """The check digit of card numbers."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def mail_spans(text: str) -> Iterator[tuple[int, int]]:
    """E-mail addresses, found from their at signs."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in MAILBOX:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """``(kind, start, end)`` of all plain matches, by kind and start."""
    spans = [(0, *span) for span in mail_spans(text)]
    for m in ADDRESS.finditer(text):
        parts = [part.lstrip("0") for part in m.group().split(".")]
        if all(len(part) <= 3 and int(part or 0) <= 255 for part in parts):
            spans.append((1, *m.span()))
    for m in CARD.finditer(text):
        digits = m.group().replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and passes_luhn(digits):
            spans.append((2, *m.span()))
    if "+" in text:
        spans += [(3, *m.span()) for m in PHONE.finditer(text)
                  if 8 <= sum(c.isdigit() for c in m.group()) <= 15]
    return spans


def shape(token: str) -> str:
    """What a token looks like: its number of digits and the marks in it."""
    digits = sum(c.isdigit() for c in token)
    return f"{min(digits, 20)}{''.join(sorted(set(token) & set('@+(.- ')))}"


def content(token: str) -> str:
    """What makes two tokens the same: the last nine digits, or else the letters."""
    digits = re.sub("[^0-9]", "", token)
    return digits[-9:] if len(digits) >= 7 else token.lower().strip(".,;:")


def tokens_of(text: str, spans: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Candidates ``(label, start, end)`` in order; label 0 where no pattern matched.

    Found spans are tokens themselves; other candidates don't overlap them.
    """
    taken = sorted((start, end, kind + 1) for kind, start, end in spans)
    rest, at = [], 0
    for m in CANDIDATE.finditer(text):
        while at < len(taken) and taken[at][1] <= m.start():
            at += 1
        if at == len(taken) or taken[at][0] >= m.end():
            rest.append((*m.span(), 0))
    return [(label, start, end) for start, end, label in sorted(taken + rest)]


def observations(texts: Iterable[str]) -> Counter[tuple[str | None, int, int]]:
    """How often each shape has each label, and each label follows another (without a shape)."""
    seen = Counter()
    for text in texts:
        found = tokens_of(text, pattern_spans(text))
        seen.update((shape(text[start:end]), label, 0) for label, start, end in found)
        seen.update((None, one[0], other[0]) for one, other in zip(found, found[1:]))
    return seen


class SkipChainField:
    """Log weights of shapes and of neighbouring labels, learnt from ``observations``."""

    def __init__(self, seen: dict[tuple[str | None, int, int], int]):
        labels = len(KINDS) + 1
        shapes, pairs = defaultdict(Counter), np.ones((labels, labels))
        for (own, label, following), count in seen.items():
            if own is None:
                pairs[label, following] += count
            else:
                shapes[own][label] += count
        self.shapes = {s: np.log([(c[k] + 0.5) / (c.total() + labels / 2) for k in range(labels)])
                       for s, c in shapes.items()}
        self.unseen = np.log(np.array([0.8, *[0.2 / len(KINDS)] * len(KINDS)]))
        self.chain = np.log(pairs * pairs.sum() / np.outer(pairs.sum(axis=1), pairs.sum(axis=0)))

    def beliefs(self, text: str, found: list[tuple[int, int, int]]) -> np.ndarray:
        """Probability of each label for each token, after loopy message passing.

        A token's copies are tied in the order of the text, each to the next,
        so the number of links grows with the number of tokens.
        """
        labels = len(KINDS) + 1
        own = np.array([self.shapes.get(shape(text[s:e]), self.unseen) for _, s, e in found])
        for i, (label, _, _) in enumerate(found):
            if label:
                own[i] = np.where(np.arange(labels) == label, 0, -30)
        links = [(i, i + 1, self.chain) for i in range(len(found) - 1)]
        last: dict[str, int] = {}
        for i, (_, start, end) in enumerate(found):
            same = content(text[start:end])
            if same in last:
                links.append((last[same], i, SKIP_WEIGHT * np.eye(labels)))
            last[same] = i
        if not links:
            return np.exp(own - np.logaddexp.reduce(own, axis=1, keepdims=True))
        left, right = np.array([x[:2] for x in links]).T
        weights = np.array([x[2] for x in links])
        forward = np.zeros((len(links), labels))
        backward = np.zeros_like(forward)
        for _ in range(ROUNDS):
            total = own.copy()
            np.add.at(total, right, forward)
            np.add.at(total, left, backward)
            forward, backward = (
                np.logaddexp.reduce((total[left] - backward)[:, :, None] + weights, axis=1),
                np.logaddexp.reduce((total[right] - forward)[:, None, :] + weights, axis=2))
            forward -= forward.max(axis=1, keepdims=True)
            backward -= backward.max(axis=1, keepdims=True)
        total = own.copy()
        np.add.at(total, right, forward)
        np.add.at(total, left, backward)
        return np.exp(total - np.logaddexp.reduce(total, axis=1, keepdims=True))

    def spans(self, text: str, base: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
        """Further ``(kind, start, end)`` that the field is sure of.

        Without any plain match there is nothing to be consistent with.
        """
        found = tokens_of(text, base) if base else []
        if len(found) == len(base):
            return []
        beliefs = self.beliefs(text, found)
        return [(int(belief.argmax()) - 1, start, end)
                for (label, start, end), belief in zip(found, beliefs)
                if not label and belief.argmax() and belief.max() >= LEAST_BELIEF]


def _joined(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for kind, start, end in sorted(spans))


def _observe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen = observations(text for batch in batches for text in batch["text"].to_pylist())
    rows = [(*key, count) for key, count in seen.items()]
    columns = zip(*rows) if rows else [[]] * 4
    kinds = (pa.string(), pa.int32(), pa.int32(), pa.int64())
    yield pa.record_batch([pa.array(values, kind) for values, kind in zip(columns, kinds)],
                          ["shape", "label", "following", "n"])


def _find(batches: Iterator[pa.RecordBatch], field: SkipChainField) -> Iterator[pa.RecordBatch]:
    names = [*(f"n_{k}" for k in KINDS), "base_sha256", "spans"]
    for batch in batches:
        rows = []
        for text in batch["text"].to_pylist():
            base = pattern_spans(text)
            counts = Counter(kind for kind, _, _ in base)
            rows.append((*(counts[k] for k in range(len(KINDS))),
                         sha256(_joined(base).encode()).hexdigest(),
                         _joined(base + field.spans(text, base))))
        columns = zip(*rows) if rows else [[]] * len(names)
        kinds = [pa.int64()] * len(KINDS) + [pa.string()] * 2
        yield pa.record_batch([batch["doc_id"], *map(pa.array, columns, kinds)], ["doc_id", *names])


def find_personal_data(docs: DataFrame, rows: int = SAMPLE_ROWS) -> DataFrame:
    """Per row, counts of plain matches by kind, their digest, and all spans found.

    Null and empty texts have none; repeated and null ids keep their rows. The
    weights come from about ``rows`` documents that hold an at sign or a long
    number, chosen by a hash; only counts of their tokens reach the driver.
    """
    prepare(docs.sparkSession)
    place = F.xxhash64("doc_id", "text")
    told = texts(docs).where(F.col("text").rlike("@|[0-9]{7}"))
    last = told.select(place.alias("place")).orderBy("place").limit(rows).agg(F.max("place")).first()[0]
    seen = (told.where(place <= F.lit(last).cast("long")).mapInArrow(
        _observe, "shape string, label int, following int, n bigint")
        .groupBy("shape", "label", "following").agg(F.sum("n")).collect())
    field = SkipChainField({(own, label, following): n for own, label, following, n in seen})
    return texts(docs).mapInArrow(
        partial(_find, field=field), "doc_id bigint, n_email bigint, n_ip bigint, n_card bigint, "
                                     "n_phone bigint, base_sha256 string, spans string")


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document."""
    return find_personal_data(read_corpus(spark, data_dir))
