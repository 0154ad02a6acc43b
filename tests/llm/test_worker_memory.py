"""What a worker holds in memory stays small, however much text it reads.

All texts here are made up for the test.
"""

import os
import random
import tracemalloc

import numpy as np
import pytest
from tokenizers import Tokenizer

from riskstream.llm import word_trie_bpe
from riskstream.llm.word_hashes import hash_words


def test_hashing_takes_little_memory():
    texts = [b"some plain words " * 600] * 100
    tracemalloc.start()
    words = sum(len(found.hashes) for found in hash_words(texts))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert words == 180_000 and peak < 20_000_000


def test_encoder_forgets_rare_words(monkeypatch):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    monkeypatch.setattr(word_trie_bpe, "MAX_WORDS", 100)
    monkeypatch.setattr(word_trie_bpe, "BLOCK_CHARS", 500, raising=False)
    pick = random.Random(4)
    texts = ["common " + " ".join("".join(pick.choices("abcdefgh", k=9)) for _ in range(60))
             for _ in range(50)]
    coder = word_trie_bpe.WordTrieEncoder(word_trie_bpe.tokenizer_path())
    plain = Tokenizer.from_file(word_trie_bpe.tokenizer_path())
    found = [np.frombuffer(ids, "<u4").tolist() for ids in coder.encode(texts)]
    assert found == [plain.encode(text, add_special_tokens=False).ids for text in texts]
    assert "common" in coder.words and len(coder.words) < 250
