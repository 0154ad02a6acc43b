"""Byte-pair encoding by a depth-first walk over a trie of distinct words.

A word's encoding is fixed by the last token of each of its prefixes: the
encoding of a prefix is that of a shorter prefix plus one token. Words that
begin alike therefore share this work. New words of a batch are inserted into
a trie, and one walk passes the last-token states down, so that a shared
prefix is encoded once; a worker keeps the finished words for later batches.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache, partial
from hashlib import sha256

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from riskstream.llm.storage import read_corpus, texts

TOKENIZER_FILE = "word_bpe_49k.json"
#: Finished words that a worker keeps; beyond it, only those that the next texts have again stay.
#: A word takes about 200 bytes, and an executor has several workers.
MAX_WORDS = 200_000
#: Pairs of tokens of which a worker remembers whether they can meet.
MAX_PAIRS = 200_000
#: Characters of text that are encoded at once, about.
BLOCK_CHARS = 500_000

#: The tokenizer's split pattern, for text in which every space is U+0020.
PATTERN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^ \p{L}\p{N}]+")
#: The same for lower-case Latin-1 text, with its spaces, letters and numbers spelt out.
LATIN = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-zªµºß-öø-ÿ]+|[0-9²³¹¼½¾]"
                   "|[^\t-\r \x85\xa0a-zªµºß-öø-ÿ0-9²³¹¼½¾]+")
CONTROL = re.compile(r"[\x00-\x08\x0E-\x1F\x7F]")
END = "</w>"


def byte_characters() -> dict[int, str]:
    """The character that stands for each byte in a byte-level vocabulary:
    printable Latin-1 ones stand for themselves, the others follow U+0100."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {**{b: chr(b) for b in shown}, **{b: chr(256 + i) for i, b in enumerate(hidden)}}


class WordTrieEncoder:
    """Encodes texts as the given tokenizer file does, without special tokens added."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        self.ids = spec["model"]["vocab"]
        self.ranks = {tuple(pair): i for i, pair in enumerate(spec["model"]["merges"])}
        self.tokens = {i: t for t, i in self.ids.items()}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens.update({i: t for t, i in self.special.items()})
        self.packed = {t: i.to_bytes(4, "little") for t, i in self.ids.items()}
        self.special_pattern = regex.compile(
            "(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.to_characters = str.maketrans(byte_characters())
        self.parts = {left + right: (left, right) for left, right in self.ranks}
        self.made = {left + right: rank for (left, right), rank in self.ranks.items()}
        self.fits: dict[tuple[str, str], bool] = {}
        self.whole: dict[str, bool] = {}
        self.words: dict[str, bytes] = {}

    def merge(self, symbols: list[str]) -> list[str]:
        """Apply the merges to a short symbol sequence, lowest rank and leftmost first."""
        symbols = list(symbols)
        while len(symbols) > 1:
            rank, at = min((self.ranks.get(pair, 1 << 60), i)
                           for i, pair in enumerate(zip(symbols, symbols[1:])))
            if rank == 1 << 60:
                break
            symbols[at:at + 2] = [symbols[at] + symbols[at + 1]]
        return symbols

    @staticmethod
    def symbols(token: str) -> list[str]:
        """The characters of a token, the last one with its word-end mark."""
        if token.endswith(END) and len(token) > len(END):
            plain = token.removesuffix(END)
            return [*plain[:-1], plain[-1] + END]
        return [*token]

    def is_whole(self, token: str) -> bool:
        """Whether a token's own characters are merged into just this token."""
        if token not in self.whole:
            self.whole[token] = token in self.ids and self.merge(self.symbols(token)) == [token]
        return self.whole[token]

    def follows(self, left: str, right: str) -> bool:
        """Whether ``right`` can stand after ``left`` in an encoding.

        Going back through the merges that made the two tokens, latest first,
        shows each pair of pieces that met at their border. If such a pair had
        a merge that came before the next one undone, it would have been taken.
        """
        pair, limit = (left, right), len(self.ranks)
        if (known := self.fits.get(pair)) is not None:
            return known
        fits = None
        while fits is None:
            rank_left, rank_right = self.made.get(left, -1), self.made.get(right, -1)
            if self.ranks.get((left, right), limit) < limit:
                fits = False
            elif rank_left < 0 and rank_right < 0:
                fits = True
            elif rank_left > rank_right:
                left, limit = self.parts[left][1], rank_left
            else:
                right, limit = self.parts[right][0], rank_right + 1
        self.fits[pair] = fits
        return fits

    def last_token(self, path: str, states: list[str], end: str) -> str:
        """Last token of the encoding of ``path``, given those of its prefixes.

        Only one token fits there, so the order of trial is free.
        """
        ids, fits = self.ids, self.fits
        for start in range(len(path) - 1, -1, -1):
            token = path[start:] + end
            if token in ids:
                if start:
                    fit = fits.get((states[start], token))
                    if fit or fit is None and self.follows(states[start], token):
                        return token
                elif self.is_whole(token):
                    return token
        raise ValueError(f"no token for the end of {path!r}")

    def add_words(self, words: Iterable[str]) -> None:
        """Encode new words in one depth-first walk of their trie.

        Sorted order is the order of that walk: each word keeps the states of
        the prefix that it shares with the word before.
        """
        to_characters, packed, last_token = self.to_characters, self.packed, self.last_token
        spelt = sorted((w if w.isascii() and w.isprintable() else
                        w.encode().decode("latin-1").translate(to_characters), w) for w in words)
        before, states = "", [""]
        for word, original in spelt:
            size, shared = len(word), 0
            for one, other in zip(before, word):
                if one != other:
                    break
                shared += 1
            shared = min(shared, size - 1)
            del states[shared + 1:]
            for end in range(shared + 1, size):
                states.append(last_token(word[:end], states, ""))
            token = last_token(word, states, END)
            out, at = [packed[token]], size - len(token) + len(END)
            while at:
                token = states[at]
                out.append(packed[token])
                at -= len(token)
            self.words[original] = b"".join(out[::-1])
            before = word[:-1]

    def split(self, text: str) -> list[str]:
        """Normalised words of a text without special tokens."""
        try:
            text.encode("latin-1")
            if not CONTROL.search(text):
                return LATIN.findall(text.lower())
        except UnicodeEncodeError:
            pass
        return PATTERN.findall(self.tokenizer.normalizer.normalize_str(text))

    def encode(self, batch: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        out, start, held = [], 0, 0
        for end, text in enumerate(batch, 1):
            held += len(text)
            if held >= BLOCK_CHARS or end == len(batch):
                out += self._encode_block(batch[start:end])
                start, held = end, 0
        return out

    def _encode_block(self, batch: list[str]) -> list[bytes]:
        parts = []
        for text in batch:
            pieces = self.special_pattern.split(text) if "<|" in text else [text]
            parts.append([[piece] if i % 2 else self.split(piece)
                          for i, piece in enumerate(pieces)])
        wanted = set().union(*(words for part in parts for words in part[::2]))
        if len(self.words) > MAX_WORDS:
            self.words = {word: self.words[word] for word in wanted & self.words.keys()}
        if len(self.fits) > MAX_PAIRS:
            self.fits.clear()
        self.add_words(wanted.difference(self.words))
        known, out = self.words.__getitem__, []
        for part in parts:
            out.append(b"".join(
                self.special[words[0]].to_bytes(4, "little") if i % 2 else b"".join(map(known, words))
                for i, words in enumerate(part)))
        return out

    def decode(self, ids: np.ndarray) -> str:
        """Token texts joined by spaces, as the tokenizer does without a decoder."""
        return " ".join(map(self.tokens.__getitem__, ids.tolist()))


@lru_cache(maxsize=1)
def encoder(path: str) -> WordTrieEncoder:
    """The encoder of this worker; its words serve all tasks that it runs."""
    return WordTrieEncoder(path)


def _encode(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = encoder(path).encode(batch["text"].to_pylist())
        lists = pa.array([np.frombuffer(i, "<i4") for i in ids], pa.list_(pa.int32()))
        yield pa.record_batch([batch["doc_id"], lists], ["doc_id", "token_ids"])


def _digests(batches: Iterator[pd.DataFrame], path: str) -> Iterator[pd.DataFrame]:
    coder = encoder(path)
    for batch in batches:
        ids = coder.encode(batch["text"].tolist())
        yield pd.DataFrame({
            "doc_id": batch["doc_id"], "n_tokens": [len(i) // 4 for i in ids],
            "ids_sha256": [sha256(i).hexdigest() for i in ids],
            "decoded_sha256": [sha256(coder.decode(np.frombuffer(i, "<u4")).encode()).hexdigest()
                               for i in ids]})


def tokenizer_path(folder: str | None = None) -> str:
    """The tokenizer file in ``folder``, by default that of ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def encode_documents(docs: DataFrame, path: str | None = None) -> DataFrame:
    """``doc_id`` and ``token_ids`` of every row; null and empty texts have no ids."""
    return texts(docs).mapInArrow(partial(_encode, path=path or tokenizer_path()),
                                   "doc_id bigint, token_ids array<int>")


def encoding_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, its token count and digests of its ids and of the text decoded from them."""
    return texts(read_corpus(spark, data_dir)).mapInPandas(
        partial(_digests, path=tokenizer_path()),
        "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string")
