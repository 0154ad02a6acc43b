"""Long runs of characters, and ids that are null, repeated or very large.

All personal data here is made up for the test.
"""

import random
import re
import time

import pytest

from riskstream.llm import personal_data, token_files
from tests.llm.test_corpus_operators import tokenizer_file

MAIL = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"
ADDRESS = r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"
IDS = [None, 9007199254740993, 9007199254740993, -5, 2**62 + 1]


def test_spans_equal_the_plain_patterns():
    pick = random.Random(6)
    for _ in range(20_000):
        text = "".join(pick.choices(["a", "@", ".", "_", "-", " ", "1", "25", "é", "300", "00", "b.c"], k=14))
        wanted = [(0, *m.span()) for m in re.finditer(MAIL, text)]
        wanted += [(1, *m.span()) for m in re.finditer(ADDRESS, text)
                   if all(int(p) <= 255 for p in m.group().split("."))]
        assert [s for s in personal_data.pattern_spans(text) if s[0] < 2] == wanted


@pytest.mark.parametrize("text", ["x" * 10**6, "1" * 10**6, "a@b.c " + "x" * 10**6, "a@" * 10**5 + "b.c",
                                  "+1" + "(" * 10**6, "1." * 10**5, "0" * 5000 + "1.2.3.4"])
def test_long_runs_take_linear_time(text):
    start, field = time.process_time(), personal_data.SkipChainField({})
    base = personal_data.pattern_spans(text)
    field.spans(text, base)
    assert time.process_time() - start < 5
    if text.startswith("0"):
        assert base == [(1, 0, len(text))]


def test_ids_stay_as_they_are(spark, scratch):
    docs = spark.createDataFrame([(i, f"mail a{n}@b.example") for n, i in enumerate(IDS)],
                                 "doc_id long, text string").coalesce(1)
    found = personal_data.find_personal_data(docs).collect()
    assert [(r.doc_id, r.n_email) for r in found] == [(i, 1) for i in IDS]
    files = token_files.write_token_files(docs, scratch, tokenizer_file(token_files.TOKENIZER_FILE))
    read = token_files.spread_files(files.select("path", "before")).mapInArrow(
        token_files._read, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint").collect()
    ordered = sorted(read, key=lambda r: r.start)
    assert [r.doc_id for r in ordered] == sorted(IDS, key=lambda i: (i is not None, i or 0))
