"""The whole preparation of a small corpus, stage by stage.

All documents here are made up for the test.
"""

import os
import random

import pytest

from riskstream.llm.word_trie_bpe import TOKENIZER_FILE, encoder

pipeline = pytest.importorskip("corpus_pipeline")
LARGE = 2**62 + 1


def test_each_stage_drops_what_it_should(spark, scratch):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    pick = random.Random(9)
    text = lambda n: " ".join(f"w{pick.randrange(5000)}" for _ in range(n))
    harmless = {i: text(60) for i in range(0, 400, 2)}
    toxic = {i: text(40) + " vile scum" * 6 for i in range(1, 400, 2)}
    passage, one, near = text(25), text(80), text(90)
    extra = [(1000, one), (1001, one + " \n"), (LARGE, near), (LARGE + 1, near + " end"),
             (1004, f"{text(30)} {passage} {text(30)}"), (None, one), (None, "alone"), (None, "alone "),
             (1005, None), (1006, ""), (1007, "again"), (1007, "again")]
    rows = [(i, t, "en", "web", 7, None) for i, t in [*harmless.items(), *toxic.items(), *extra]]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, "
                                "_digest string").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i in toxic)) for i in [*harmless, *toxic]],
                          "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([("q1", passage)], "item_id string, text string").write.parquet(
        f"{scratch}/benchmark.parquet")
    found = pipeline.run(spark, scratch).collect()
    ids = [r.doc_id for r in found]
    assert len(set(ids) & set(harmless)) > 190 and len(set(ids) & set(toxic)) < 10
    assert sorted(map(str, (i for i in ids if i is None or i >= 400))) == sorted(
        map(str, [None, 1001, LARGE, 1005, 1007]))
    tokens = {r.doc_id: r.token_ids for r in found}
    words = encoder(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    assert words.encode([near])[0] == b"".join(t.to_bytes(4, "little") for t in tokens[LARGE])
