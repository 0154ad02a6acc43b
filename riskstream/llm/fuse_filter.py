"""Static binary fuse filters (Graf and Lemire, 2022) in numpy.

A filter holds one byte for each of about 1.13 slots per key. It says "absent"
for all but one in 256 keys that it doesn't hold, and never for one it holds.
"""

from __future__ import annotations

import math

import numpy as np

from riskstream.llm.word_hashes import mix

_U64 = np.uint64


def _layout(keys: int) -> tuple[int, int]:
    """Segment length and number of start segments for so many keys."""
    length = min(1 << 18, 1 << int(math.log(max(keys, 2)) / math.log(3.33) + 2.25))
    factor = max(1.125, 0.875 + 0.25 * math.log(1e6) / math.log(max(keys, 2)))
    return length, max(1, math.ceil(keys * factor / length) - 2)


def _slots(keys: np.ndarray, seed: int, length: int, segments: int
           ) -> tuple[np.ndarray, np.ndarray]:
    """The three slots of every key, in successive segments, and its fingerprint."""
    hashes = mix(keys ^ _U64(seed))
    first = ((hashes >> _U64(32)) * _U64(segments * length) >> _U64(32)).astype(np.int64)
    inner = length - 1
    second = (first + length) ^ ((hashes >> _U64(18)) & _U64(inner)).astype(np.int64)
    third = (first + 2 * length) ^ (hashes & _U64(inner)).astype(np.int64)
    return np.stack([first, second, third], axis=1), ((hashes ^ (hashes >> _U64(32)))
                                                      & _U64(255)).astype(np.uint8)


def build_filter(keys: np.ndarray) -> tuple[int, int, int, bytes]:
    """``(seed, segment length, start segments, fingerprints)`` for distinct 64-bit keys.

    Keys that alone use some slot are peeled off, layer by layer; filling the
    slots in reverse order then leaves each key one slot to settle.
    """
    keys = np.unique(keys)
    length, segments = _layout(len(keys))
    for seed in range(1, 100):
        slots, prints = _slots(keys, seed, length, segments)
        left, layers = np.arange(len(keys)), []
        while len(left):
            counts = np.bincount(slots[left].ravel(), minlength=(segments + 2) * length)
            alone = counts[slots[left]] == 1
            free = alone.any(axis=1)
            if not free.any():
                break
            layers.append((left[free], slots[left[free], alone[free].argmax(axis=1)]))
            left = left[~free]
        if not len(left):
            table = np.zeros((segments + 2) * length, np.uint8)
            for own, slot in reversed(layers):
                table[slot] = 0
                table[slot] = prints[own] ^ np.bitwise_xor.reduce(table[slots[own]], axis=1)
            return seed, length, segments, table.tobytes()
    raise ValueError("no seed gives a filter for these keys")


def may_contain(keys: np.ndarray, seed: int, length: int, segments: int, table: bytes
                ) -> np.ndarray:
    """False for keys that are surely not in the filter."""
    slots, prints = _slots(keys, seed, length, segments)
    return np.bitwise_xor.reduce(np.frombuffer(table, np.uint8)[slots], axis=1) == prints
