"""Vectorised word hashing over a batch of texts.

A batch of texts is laid out as one byte array, in which numpy finds the word
borders and hashes every word at once, so no Python code runs per word.
``A-Z`` count as lower case.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from hashlib import blake2b
from typing import NamedTuple

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_U64 = np.uint64
#: Bytes of text that are hashed at once. Each takes some 100 bytes of memory meanwhile, and
#: more in what callers derive from it, in every worker of an executor.
_BLOCK = 1 << 18

BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)

ASCII_LOWER = np.arange(256, dtype=np.uint8)
ASCII_LOWER[65:91] += 32


def byte_class(*spans: tuple[int, int]) -> np.ndarray:
    """A 256-entry mask that is true inside the given inclusive byte spans."""
    mask = np.zeros(256, dtype=bool)
    for low, high in spans:
        mask[low:high + 1] = True
    return mask


#: Space, tab, line feed, vertical tab, form feed and carriage return.
WHITE_SPACE = byte_class((0x20, 0x20), (0x09, 0x0D))
#: Every ASCII byte but letters and digits.
PUNCTUATION = byte_class((0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F))


class Words(NamedTuple):
    """Word hashes of consecutive texts; text ``i`` owns ``bounds[i]:bounds[i+1]``.

    ``hashes`` has one column for the whole word and one per prefix length.
    """

    hashes: np.ndarray
    bounds: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Finalise 64-bit values so that close inputs give unrelated outputs."""
    x = (x ^ (x >> _U64(30))) * _U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U64(27))) * _U64(0x94D049BB133111EB)
    return x ^ (x >> _U64(31))


def _powers(factor: int) -> np.ndarray:
    out = np.ones(_BLOCK, dtype=np.uint64)
    size = 1
    while size < _BLOCK:
        out[size:2 * size] = out[:size] * _U64(pow(factor, size, 1 << 64))
        size *= 2
    return out


_UP, _DOWN = _powers(_BASE), _powers(pow(_BASE, -1, 1 << 64))


def hash_words(texts: Sequence[bytes], separators: np.ndarray = WHITE_SPACE,
               prefixes: Sequence[int] = ()) -> Iterator[Words]:
    """Word hashes of ``texts`` in order, about a quarter of a megabyte at a time.

    A longer text comes alone and is hashed in pieces cut between words.
    """
    start = 0
    while start < len(texts):
        end, size = start, 0
        while end < len(texts) and (end == start or size + len(texts[end]) < _BLOCK - 1):
            size += len(texts[end]) + 1
            end += 1
        if size >= _BLOCK:
            parts = [_hash_block(piece, separators, prefixes)[0]
                     for piece in _pieces(texts[start], separators)]
            hashes = np.concatenate(parts)
            yield Words(hashes, np.array([0, len(hashes)]))
        else:
            hashes, starts = _hash_block(b" ".join(texts[start:end]), separators, prefixes)
            lengths = np.fromiter((len(t) + 1 for t in texts[start:end]), np.int64, end - start)
            yield Words(hashes, np.searchsorted(starts, np.r_[0, np.cumsum(lengths)]))
        start = end


def _pieces(text: bytes, separators: np.ndarray) -> Iterator[bytes]:
    """Cut a long text at separators; a word above the block size is digested."""
    limit, at = _BLOCK - 2, 0
    is_break = separators[np.frombuffer(text, np.uint8)]
    while at < len(text):
        end = min(at + limit, len(text))
        if end < len(text):
            breaks = np.flatnonzero(is_break[at:end])
            if len(breaks):
                end = at + int(breaks[-1]) + 1
            else:
                rest = np.flatnonzero(is_break[end:])
                end = end + int(rest[0]) if len(rest) else len(text)
                yield blake2b(text[at:end].lower()).hexdigest().encode()
                at = end
                continue
        yield text[at:end]
        at = end


def _hash_block(text: bytes, separators: np.ndarray,
                prefixes: Sequence[int]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and start positions of the words of one short byte string."""
    data = ASCII_LOWER[np.frombuffer(text, np.uint8)]
    inside = np.zeros(len(data) + 2, dtype=np.int8)
    inside[1:-1] = ~separators[data]
    steps = np.diff(inside)
    starts, ends = np.flatnonzero(steps == 1), np.flatnonzero(steps == -1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(BYTE_VALUES[data] * _UP[:len(data)], out=sums[1:])
    columns = []
    for length in (None, *prefixes):
        stops = ends if length is None else np.minimum(starts + length, ends)
        columns.append(mix((sums[stops] - sums[starts]) * _DOWN[starts]
                           + (stops - starts).astype(np.uint64)))
    return np.stack(columns, axis=1), starts


def shingle_sets(texts: Sequence[bytes], words: int,
                 separators: np.ndarray = WHITE_SPACE) -> Iterator[np.ndarray]:
    """The sorted distinct ``words``-word shingle hashes of each text.

    A text of fewer words has its whole word sequence as one shingle, a text
    without words has none.
    """
    factors = [_U64(pow(_BASE, i + 2, 1 << 64)) for i in range(words)]
    for hashes, bounds in hash_words(texts, separators):
        column = hashes[:, 0]
        rolled = np.zeros(max(0, len(column) - words + 1), dtype=np.uint64)
        for i, factor in enumerate(factors):
            rolled += column[i:i + len(rolled)] * factor
        rolled = mix(rolled)
        for low, high in zip(bounds[:-1], bounds[1:]):
            if high - low >= words:
                yield np.unique(rolled[low:high - words + 1])
            elif high > low:
                own = column[low:high]
                yield mix(np.array([(own * factors[:high - low]).sum() + _U64(high - low)],
                                   dtype=np.uint64))
            else:
                yield np.empty(0, np.uint64)
