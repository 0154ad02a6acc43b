"""Each operator on small odd tables, against a plain computation of the same.

All texts, secrets and personal data here are made up for the tests.
"""

import math
import os
import random
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from riskstream.llm import (
    backoff_scores, decontamination, exact_dedup, jaccard_join, personal_data, secrets,
    token_files, toxicity, word_trie_bpe)
from riskstream.llm.fuse_filter import build_filter, may_contain
from riskstream.llm.word_hashes import shingle_sets

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, hits string"


def documents(spark, texts):
    """A document table with a column whose name the operators use themselves."""
    return spark.createDataFrame([(i, t, None, f"src{i % 5}", None, "own") for i, t in
                                  (texts.items() if isinstance(texts, dict) else enumerate(texts))],
                                 SCHEMA)


def tokenizer_file(name):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, name)


ODD = ["", None, " \n\t ", "a", "<|endoftext|> x", "It's  I'LL don't", "İstanbul ΣΑΣ ǅ ſ",
       "日本語のテキスト 🙂🙂", "\x00\x1c b\x7f", "½² 12345 ---===", "word " * 3000, "x" * 3000, "a"]


def test_word_encoding_equals_the_tokenizer(spark):
    path = tokenizer_file("word_bpe_49k.json")
    library, coder = Tokenizer.from_file(path), word_trie_bpe.WordTrieEncoder(path)
    found = {r.doc_id: r.token_ids for r in
             word_trie_bpe.encode_documents(documents(spark, ODD), path).collect()}
    for i, text in enumerate(ODD):
        wanted = library.encode(text or "", add_special_tokens=False).ids
        assert found[i] == wanted
        assert coder.decode(np.array(wanted, int)) == library.decode(wanted,
                                                                     skip_special_tokens=False)


def test_token_files_give_back_every_document(spark, scratch):
    path = tokenizer_file("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    files = token_files.write_token_files(documents(spark, ODD), f"file://{scratch}", path)
    start = 0
    for row in files.orderBy("before").collect():
        file = token_files.TokenFile(row.path)
        assert row.before == start
        for doc_id, at, count in zip(*(c.to_pylist() for c in file.index.columns)):
            ids = [*library.encode(ODD[doc_id] or "", add_special_tokens=False).ids, 2]
            assert file.tokens(at, count).tolist() == ids
        ids, mask = file.sequence(0)
        assert len(ids) == len(mask) == token_files.SEQUENCE
        start += row.n_tokens
    assert start == sum(len(library.encode(t or "", add_special_tokens=False).ids) + 1 for t in ODD)


def test_fuse_filter_holds_all_its_keys():
    rng = np.random.default_rng(1)
    for size in (1, 2, 10, 5000):
        keys = rng.integers(0, 1 << 63, size, dtype=np.uint64)
        own = build_filter(keys)
        assert may_contain(keys, *own).all()
        assert may_contain(rng.integers(0, 1 << 63, 10_000, dtype=np.uint64), *own).mean() < 0.02


def test_exact_copies(spark):
    texts = {1: "a b", 2: "ab", 3: "a  b", 4: None, 5: "", 6: "A b", 9: "a\tb ", 10: "other"}
    rows = documents(spark, texts)
    found = {r.doc_id: (r.n_chars, r.group_size) for r in
             exact_dedup.equal_text_groups(exact_dedup.text_digests(rows)).collect()}
    assert found == {3: (4, 4), 4: (0, 2), 6: (3, 1), 10: (5, 1)} or found[9] == (4, 4)
    kept = exact_dedup.drop_copies(rows.union(rows.where("doc_id in (3, 10)")))
    assert kept.columns == rows.columns
    assert sorted(r.doc_id for r in kept.collect()) == [3, 4, 6, 10]
    assert exact_dedup.drop_copies(rows.limit(0)).count() == 0


def test_similar_documents_equal_brute_force(spark):
    rng = random.Random(3)
    common = "this passage stands in very many of the documents".split()
    texts = ["", None, "one", "one", "one two"]
    for _ in range(40):
        base = [f"w{rng.randrange(3000)}" for _ in range(rng.choice([8, 30, 120]))]
        for _ in range(rng.choice([1, 2, 12])):
            own = list(base)
            for _ in range(rng.randrange(4)):
                own[rng.randrange(len(own))] = f"x{rng.randrange(10 ** 6)}"
            texts.append(" ".join(own + (common if rng.random() < 0.5 else [])))
    for words, numerator, denominator in ((3, 9, 10), (5, 4, 5)):
        sets = [set(s.tolist()) for s in shingle_sets([(t or "").encode() for t in texts], words)]
        root, links = list(range(len(sets))), Counter()

        def find(i):
            while root[i] != i:
                i = root[i]
            return i

        for i, one in enumerate(sets):
            for j, other in enumerate(sets[:i]):
                if one and len(one & other) * denominator >= numerator * len(one | other):
                    a, b = find(i), find(j)
                    root[max(a, b)] = min(a, b)
                    links.update((i, j))
        found = jaccard_join.similar_documents(documents(spark, texts), words, numerator, denominator)
        assert sorted((r.doc_id, r.n_shingles, r.component_id, r.n_links)
                      for r in found.collect()) == [
            (i, len(s), find(i), links[i]) for i, s in enumerate(sets)]


def test_an_id_of_two_texts_keeps_the_links_of_both(spark):
    copied, near = (" ".join(f"{k}{i}" for i in range(60)) for k in "ab")
    rows = [(1, copied), (5, copied), (5, near), (7, near + " more"), (8, near + " other")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = jaccard_join.similar_documents(docs, 3, 9, 10).collect()
    assert sorted((r.doc_id, r.component_id, r.n_links) for r in found) == [
        (1, 1, 1), (5, 1, 1), (5, 1, 2), (7, 1, 2), (8, 1, 2)]


def test_parts_of_long_documents_have_few_signatures():
    rng = np.random.default_rng(4)
    edges, classes = jaccard_join.size_classes(4, 5)
    for least in (700, 5_000, 25_000, 31_000, 50_000, 1_000_000):
        own = int(np.searchsorted(edges, least))
        shingles = np.unique(rng.integers(0, 1 << 63, edges[own], dtype=np.uint64))
        for count, spare in classes[own:own + 2]:
            empty = count - len(np.unique(shingles % np.uint64(count)))
            assert math.comb(empty, spare + 1) < 1000
        found = jaccard_join.part_signatures(shingles, 4, 5)
        assert len(found) < sum(count for count, _ in classes[own:own + 2]) + 2000


def test_benchmark_windows(spark):
    item = "One two, three four five six seven eight nine ten eleven"
    benchmark = spark.createDataFrame([(1, item), (1, item), (2, "Short-item!"), (3, None),
                                       (None, "x"), (4, "...")], "item_id long, text string")
    text = f"Début: {item.upper()} and a short  item"
    docs = documents(spark, [text, item[4:40], None, "", "shorts item"])
    for block in (2_000_000, 20):
        rows = {r.doc_id: r for r in
                decontamination.benchmark_hits(docs, benchmark, block_chars=block).collect()}
        hits = sorted({(h.first_word, h.last_word, h.item_id) for h in rows[0].hits})
        assert hits == [(1, 10, "1"), (2, 11, "1"), (14, 15, "2")] and rows[0].n_words == 16
        assert {text[h.start:h.end] for h in rows[0].hits if h.item_id == "2"} == {"short  item"}
        assert not any(rows[i].hits for i in (1, 2, 3, 4))
    kept = decontamination.drop_contaminated(docs, benchmark)
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2, 3, 4] and kept.columns == docs.columns


def test_toxicity_is_learnt_and_generalises(spark):
    rng = random.Random(5)
    texts, toxic = {}, []
    for i in range(900):
        words = [f"the{rng.randrange(300)}" for _ in range(30)]
        bad = i % 4 == 0
        if bad:
            words[rng.randrange(30)] = f"grunk{rng.choice('abcdefgh')}"
        texts[i] = " ".join(words)
        toxic.append((i, int(bad)))
    labels = spark.createDataFrame([*toxic, (None, 1), (5000, None)], "doc_id long, toxic int")
    docs = documents(spark, texts | {2000: None, 2001: ""})
    model = toxicity.train_classifier(docs, labels)
    scores = {r.doc_id: r.score for r in toxicity.score_documents(docs, model).collect()}
    held = [i for i in range(900) if crc32(str(i).encode()) % 3 == 1]
    right = sum((scores[i] >= toxicity.THRESHOLD) == (i % 4 == 0) for i in held)
    assert right / len(held) > 0.95 and len(scores) == 902
    assert all(0 <= s <= 1 for s in scores.values()) and scores[2000] == scores[2001]


def test_toxicity_is_learnt_from_every_label(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "SHARD_ROWS", 2000)
    pick = random.Random(6)
    texts = [" ".join(f"the{pick.randrange(300)}" for _ in range(8)) + " grunk" * (i % 4 == 0)
             for i in range(10_000)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(10_000)], "doc_id long, toxic int")
    docs = documents(spark, texts)
    used = [i for i in range(10_000) if crc32(str(i).encode()) % 3 != 1]
    shards, count, rows = toxicity.labelled_shards(docs, labels)
    assert count > 2 and rows == len(used)
    assert sorted(r.doc_id for r in shards.select("doc_id").collect()) == used
    scores = toxicity.score_documents(docs, toxicity.train_classifier(docs, labels)).collect()
    assert sum((r.score >= toxicity.THRESHOLD) == (r.doc_id % 4 == 0) for r in scores) > 9900


def test_near_copies_are_compared_only_where_they_share_a_part(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "GROUP_SHINGLES", 1)
    owners = {256: [1, 2, 3], 512: [3, 4], 768: [4, 5, 6]}
    parts = spark.createDataFrame([(p, d) for p, own in owners.items() for d in own], "part long, doc_id long")
    sizes = spark.createDataFrame([(d, 5, [b"x"], [1]) for d in range(1, 7)],
                                  "doc_id long, n_shingles long, digests array<binary>, copies array<long>")
    groups, met = jaccard_join.candidate_groups(parts, sizes)
    group = {r.doc_id: r.group for r in groups.collect()}
    wanted = {(d, group[d], *sorted((group[d], group[e])))
              for own in owners.values() for d in own for e in own}
    assert len(set(group.values())) > 2
    assert {(r.doc_id, r.own, r.group, r.other) for r in met.collect()} == wanted


def test_documents_with_one_part_in_common_by_chance_are_not_compared(spark):
    owners = {256: [1, 2], 512: [2, 3], **{256 * p: [4, 5] for p in range(3, 7)},
              **{256 * p: [6, 7, 8] for p in range(7, 11)}}
    parts = spark.createDataFrame([(p, d) for p, own in owners.items() for d in own], "part long, doc_id long")
    sizes = spark.createDataFrame([(d, 5, [b"x"], [1]) for d in range(1, 9)],
                                  "doc_id long, n_shingles long, digests array<binary>, copies array<long>")
    met = jaccard_join.candidate_groups(parts, sizes, jaccard_join.NEEDED_PARTS)[1]
    assert {r.doc_id for r in met.collect()} == {4, 5, 6, 7, 8}


def test_secrets_by_owner(spark):
    live, example = "deadbeef" * 4, "Example0Example0"
    texts = [f'Token = "{live}" and', f"password: {example}", f"PASSWD={example}", None,
             f"é secret:{example} AKIA{'A1' * 8}", "token: token: abcdefghijklmnop", ""]
    rows = {r.doc_id: r for r in secrets.find_secrets(documents(spark, texts)).collect()}
    assert [(s.kind, s.start, s.end) for s in rows[0].spans] == [(0, 0, 41), (2, 9, 41)]
    assert rows[0].live_values == [live]
    assert rows[1].spans and not rows[1].live_values and not rows[5].spans
    assert [(s.kind, s.start) for s in rows[4].spans] == [(0, 2), (1, 26)]


def test_personal_data_is_found_again_without_its_prefix(spark):
    number = "+1 (301) 555-0346"
    sample = [f"call {number} or 4952935900253052 now", "mail a.b@mail.example.com"] * 20
    field = personal_data.SkipChainField(personal_data.observations(sample))
    text = f"call {number} now. Later only (301) 555-0346 stood there; 10.0.0.1, 300.1.1.1"
    base = personal_data.pattern_spans(text)
    assert [text[a:b] for _, a, b in base] == ["10.0.0.1", number]
    assert [(k, text[a:b]) for k, a, b in field.spans(text, base)] == [(3, "(301) 555-0346")]
    found = personal_data.find_personal_data(documents(spark, [text, None, ""])).collect()
    assert [(r.n_ip, r.n_phone) for r in sorted(found)] == [(1, 1), (0, 0), (0, 0)]


@pytest.mark.parametrize("order, pack_bytes", [(2, 1 << 20), (3, 1 << 20), (3, 300)])
def test_backoff_scores_equal_plain_counts_of_the_other_documents(spark, order, pack_bytes):
    pick = random.Random(3)
    texts = ["a b a b c", "a b d", None, "", "e", "e", "only here", "A  b\tc", " ".join("ab" * 400)]
    texts += [" ".join(pick.choices("abcdefgh", [8, 4, 3, 2, 1, 1, 1, 1], k=9)) for _ in range(60)]
    words = [(t or "").lower().split() for t in texts]

    def grams(own):
        return Counter(tuple(own[i:i + k]) for k in range(1, order + 1) for i in range(len(own) - k + 1)
                       ) + Counter({(): len(own)})

    corpus = sum(map(grams, words), Counter())

    def score(gram, others):
        if not gram:
            return -math.log(others[()])
        if others[gram]:
            return math.log(others[gram] / others[gram[:-1]])
        return math.log(0.4) + score(gram[1:], others)

    rows = documents(spark, texts)
    found = {r.doc_id: r for r in backoff_scores.score_documents(rows, order, pack_bytes).collect()}
    assert len(found) == len(texts)
    for i, own in enumerate(words):
        others = corpus - grams(own)
        assert found[i].n_words == len(own)
        assert found[i].score == pytest.approx(sum(
            score(tuple(own[max(0, j - order + 1):j + 1]), others) for j in range(len(own))))


def test_backoff_scores_of_odd_rows(spark):
    """Rows without an id or with a repeated one are scored each; a lone text has no evidence."""
    rows = spark.createDataFrame([(None, "a b"), (None, "a b"), (1 << 60, "a c"), (1 << 60, None)],
                                 "doc_id long, text string")
    found = sorted((r.doc_id or 0, r.n_words) for r in backoff_scores.score_documents(rows).collect())
    assert found == [(0, 2), (0, 2), (1 << 60, 0), (1 << 60, 2)]
    assert backoff_scores.score_documents(rows.limit(0)).collect() == []
    assert backoff_scores.score_documents(rows.limit(1)).first().score == pytest.approx(2 * math.log(0.4) + math.log(0.4))


def test_shared_parts_equal_a_plain_count(spark, monkeypatch):
    """Every part of several documents is found, also one that all of them have."""
    pick = np.random.default_rng(8)
    texts = {i: " ".join(f"w{w}" for w in pick.integers(0, 12, 7)) + " end" for i in range(400)}
    texts |= {900: "", 901: "the very same end", 902: "the very same end"}
    parts = {i: jaccard_join.part_signatures(s, 4, 5).tolist() for i, s in
             zip(texts, shingle_sets([t.encode() for t in texts.values()], 2))}
    counts = Counter(part for own in parts.values() for part in own)
    wanted = sorted((i, part & 255) for i, own in parts.items() for part in own if counts[part] > 1)
    monkeypatch.setattr(jaccard_join, "PACKED_PARTS", 300)
    rows = documents(spark, texts).select("doc_id", "text").repartition(5)
    found = jaccard_join.shared_parts(rows, 9_000_000, 2, 4, 5).collect()
    assert len(wanted) > 500 and sorted((r.doc_id, r.part & 255) for r in found) == wanted
    assert len({r.part for r in found}) == sum(n > 1 for n in counts.values())
