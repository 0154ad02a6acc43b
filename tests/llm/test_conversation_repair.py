"""Conversation repair against a plain search for the cheapest edits."""

import random

import pytest

from riskstream.llm import conversation_repair as cr
from tests.llm.plain_conversations import repaired

SCHEMA = "conv_id long, turn long, role string, text string, first string, is_left boolean"


def made_up_rows(conv_id, count, seed):
    """Chat turns made up for the test, with faults of every kind."""
    pick = random.Random(seed)
    texts = ["Yes.", "No!", "cut off", "", " \t", "Why?  ", "é…", "Fine. \x85", "A\nb."]
    roles = ["user", "assistant", "user", "assistant", "system", "tool", ""]
    return [(conv_id, pick.choice([None, i // 2, i]), pick.choice(roles), pick.choice(texts)
             + str(pick.randrange(30)) * pick.randrange(2) + pick.choice(["", "."]), "x", True)
            for i in range(count)]


@pytest.mark.parametrize("chunk_rows", [4096, 5])
def test_equals_plain_search(spark, chunk_rows):
    table = [row for i in range(40) for row in made_up_rows(i, 1 + i % 13, i)]
    # One conversation of many turns, in chunks that lie in several tasks.
    table += made_up_rows(2**60 + 1, 400, 99)
    table += [(None, 1, "user", "Hi.", None, True), (None, 2, "assistant", "Hello.", None, True)]
    df = spark.createDataFrame(table, SCHEMA).repartition(7)
    found = {r[0]: tuple(r)[1:] for r in cr.repair_conversations(df, chunk_rows).collect()}
    assert found == {conv_id: repaired([row[1:4] for row in table if row[0] == conv_id])
                     for conv_id in {row[0] for row in table}}


def test_nulls_lost_turns_and_empty_tables(spark):
    rows = [(1, 0, None, None, "x", True), (2, 0, "user", "Hi.", "x", False)]
    found = {r.conv_id: r for r in cr.repair_conversations(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert (found[1].blank, found[1].audit, found[1].cost) == (1, "D", 4)
    assert tuple(found[2])[1:-1] == (0, 0, 0, 0, 0, 0, "")
    assert found[1].repaired_sha256 == found[2].repaired_sha256 == cr.sha256().hexdigest()
    assert cr.repair_conversations(spark.createDataFrame([], SCHEMA)).collect() == []


def test_fix_up_equals_a_whole_pass():
    pick = random.Random(3)
    for _ in range(300):
        symbols = bytes(pick.randrange(16) for _ in range(pick.randrange(12)))
        after = cr.speculate(bytes(pick.randrange(16) for _ in range(4)))
        fixed = cr.fix_up(symbols, cr.speculate(symbols), cr.FINAL, after)
        assert fixed == cr.speculate(symbols, after)


def test_few_turns_settle_the_costs(monkeypatch):
    """A correction ends long before the start of its chunk."""
    symbols = bytes(random.Random(4).choices(range(12), k=5000))
    costs, steps, one_step = cr.speculate(symbols), [], cr.costs_before
    monkeypatch.setattr(cr, "costs_before", lambda *a: steps.append(1) or one_step(*a))
    cr.fix_up(symbols, costs, cr.FINAL, cr.speculate(b"\x08"))
    assert len(steps) < 100
