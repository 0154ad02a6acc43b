"""Repair of damaged conversations with the cheapest edits.

A repaired conversation may begin with a system turn, and then user and
assistant take turns, the assistant last. The least total cost of edits is a
shortest path (Viterbi) over the turns, which a long conversation would force
through one task turn by turn. So conversations are cut into chunks:

1. Every chunk works out its backward costs at once, on the speculation that
   the conversation ends with it.
2. Where another chunk follows, that one's costs replace the speculation, and
   the costs are worked out again, but only until they differ from the earlier
   ones by no more than a constant, since only differences decide. Passes go on
   until no chunk changes, which takes few, as a turn or two mostly suffice.
3. With the costs of all chunks stitched together, the edits are read off from
   the first turn to the last.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache, partial
from hashlib import sha256
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskstream.functions.skew import hot_keys, salted_join
from riskstream.llm.storage import prepare, stored

#: Rows and characters that end a chunk.
CHUNK_ROWS, CHUNK_CHARACTERS = 4096, 4 << 20
#: Rows with one text in one conversation from which on a join spreads them.
COPIES_PER_TASK = 100_000

WHITE_SPACE = " \t\n\v\f\r"
START, SYSTEM, USER, ASSISTANT = range(4)
#: Where an added turn, or one with a new role, leads from each state, and what it is called.
NEXT = (USER, USER, ASSISTANT, USER)
NAMES = {USER: "user", ASSISTANT: "assistant"}
#: Where a turn that keeps its role leads, by state and initial.
KEPT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT,
        (ASSISTANT, "u"): USER}
#: Cost of each edit: delete, insert, keep, rerole. A truncated turn that stays costs more.
COST, TRUNCATED_COST = {"D": 4, "I": 3, "K": 0, "R": 3}, 3

SOUND, TRUNCATED, DUPLICATE, BLANK = range(4)
INITIALS = "sua?"
#: Remaining cost by state at the end of a conversation: what has to be inserted.
ENDING = {START: "", SYSTEM: "II", USER: "I", ASSISTANT: ""}
FINAL = tuple(len(ENDING[state]) * COST["I"] for state in range(4))

CHUNK = pa.schema([
    ("conv_id", pa.int64()), ("part", pa.int32()), ("number", pa.int32()), ("open", pa.bool_()),
    ("symbols", pa.binary()), ("costs", pa.list_(pa.int32())), ("turns", pa.list_(pa.int64())),
    ("roles", pa.list_(pa.string())), ("texts", pa.list_(pa.string()))])
CHUNK_TYPE = ("conv_id bigint, part int, number int, open boolean, symbols binary, "
              "costs array<int>, turns array<bigint>, roles array<string>, texts array<string>")
RESULT = pa.schema([
    ("conv_id", pa.int64()), ("gaps", pa.int64()), ("blank", pa.int64()), ("duplicate", pa.int64()),
    ("truncated", pa.int64()), ("illegal", pa.int64()), ("cost", pa.int64()),
    ("audit", pa.string()), ("repaired_sha256", pa.string())])
RESULT_TYPE = ("conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, "
               "illegal bigint, cost bigint, audit string, repaired_sha256 string")

Costs = tuple[int, ...]


def symbol_of(role: str, text: str, repeated: bool) -> int:
    """What the costs depend on: the role's initial and the first fault of the turn."""
    words = text.rstrip(WHITE_SPACE)
    fault = (BLANK if not words else DUPLICATE if repeated
             else SOUND if words[-1] in ".!?" else TRUNCATED)
    initial = role[:1] if role[:1] in ("s", "u", "a") else "?"
    return INITIALS.index(initial) * 4 + fault


@lru_cache(maxsize=None)
def _moves(symbol: int, state: int, after: Costs) -> list[tuple[int, str, int]]:
    """Edits of one turn: cost to the end, letter and next state."""
    initial, fault = INITIALS[symbol // 4], symbol % 4
    moves = [(COST["D"] + after[state], "D", state)]
    if fault < DUPLICATE:
        kept, extra = KEPT.get((state, initial)), TRUNCATED_COST * (fault == TRUNCATED)
        if kept is not None:
            moves.append((COST["K"] + extra + after[kept], "K", kept))
        moves.append((COST["R"] + extra + after[NEXT[state]], "R", NEXT[state]))
    return moves


@lru_cache(maxsize=None)
def _before(symbol: int, after: Costs) -> Costs:
    """Cost to the end from each state before a turn; ``after`` holds those behind it."""
    costs = [min(_moves(symbol, state, after))[0] for state in range(4)]
    for _ in range(3):
        costs = [min(cost, COST["I"] + costs[NEXT[state]]) for state, cost in enumerate(costs)]
    return tuple(costs)


@lru_cache(maxsize=None)
def costs_before(symbol: int, after: Costs) -> Costs:
    """As ``_before``, less the smallest, so that costs apart by a constant are equal."""
    costs = _before(symbol, after)
    return tuple(cost - min(costs) for cost in costs)


@lru_cache(maxsize=None)
def edits_of(symbol: int, state: int, after: Costs) -> tuple[str, int]:
    """The cheapest edits up to and with one turn, the first in the alphabet, and the next state."""
    costs, inserted = _before(symbol, after), ""
    while True:
        moves = [move for move in _moves(symbol, state, after) if move[0] == costs[state]]
        if COST["I"] + costs[NEXT[state]] == costs[state]:
            moves.append((costs[state], "I", NEXT[state]))
        _, letter, state = min(moves)
        inserted += letter
        if letter != "I":
            return inserted, state


def speculate(symbols: bytes, after: Costs = FINAL) -> Costs:
    """Costs before a chunk, given those behind it."""
    for symbol in reversed(symbols):
        after = costs_before(symbol, after)
    return after


def fix_up(symbols: bytes, costs: Costs, assumed: Costs, after: Costs) -> Costs:
    """Costs before a chunk for ``after``, from its ``costs`` for what was ``assumed``.

    Stops as soon as both differ by a constant only, since then so do the rest.
    """
    for symbol in reversed(symbols):
        if assumed == after:
            return costs
        assumed, after = costs_before(symbol, assumed), costs_before(symbol, after)
    return after


class Repair:
    """One conversation, chunk by chunk: faults, edits, and a digest of the repaired text."""

    def __init__(self):
        self.state, self.last, self.newest = START, None, None
        self.faults = [0] * 4
        self.turns = self.gaps = self.illegal = self.cost = 0
        self.audit: list[str] = []
        self.digest, self.separator = sha256(), ""

    def _put(self, line: str) -> None:
        self.digest.update(f"{self.separator}{line}".encode())
        self.separator = "\n"

    def _edit(self, edits: str, role: str = "", text: str = "") -> None:
        for letter in edits:
            self.cost += COST[letter]
            if letter == "K":
                self._put(f"{role}:{text}")
            elif letter != "D":
                self.state = NEXT[self.state]
                self._put(f"{NAMES[self.state]}:{text if letter == 'R' else ''}")
        self.audit.append(edits)

    def add(self, symbols: bytes, after: Costs, turns: list[int | None], roles: list[str],
            texts: list[str]) -> None:
        """The next chunk, with the costs behind it."""
        behind = [after]
        for symbol in symbols[:0:-1]:
            behind.append(costs_before(symbol, behind[-1]))
        for symbol, role, text, turn in zip(symbols, roles, texts, turns):
            initial, fault = INITIALS[symbol // 4], symbol % 4
            self.faults[fault] += 1
            self.illegal += self.last is not None and self.last + initial not in ("su", "ua", "au")
            self.last = initial
            if turn is not None and turn != self.newest:
                self.gaps += 0 if self.newest is None else turn - self.newest - 1
                self.newest = turn
            edits, state = edits_of(symbol, self.state, behind.pop())
            self._edit(edits, role, text)
            self.state = state
            self.cost += TRUNCATED_COST * (fault == TRUNCATED and edits[-1] != "D")

    def result(self) -> tuple:
        self._edit(ENDING[self.state])
        return (self.gaps, self.faults[BLANK], self.faults[DUPLICATE], self.faults[TRUNCATED],
                self.illegal, self.cost, "".join(self.audit), self.digest.hexdigest())


def _batched(rows: Iterable[dict], schema: pa.Schema, size: Callable[[dict], int] = lambda row: 1
             ) -> Iterator[pa.RecordBatch]:
    """Rows in batches of a thousand, or fewer if ``size`` counts some as several."""
    held, total = [], 0
    for row in rows:
        held.append(row)
        total += size(row)
        if total >= 1000:
            yield pa.RecordBatch.from_pylist(held, schema)
            held, total = [], 0
    yield pa.RecordBatch.from_pylist(held, schema)


def _chunks(batches: Iterator[pa.RecordBatch], chunk_rows: int) -> Iterator[pa.RecordBatch]:
    """Cut sorted rows into chunks of one conversation.

    A chunk is open if the conversation has or may have others: those at the
    borders of a task, and those of long conversations.
    """
    part, number = TaskContext.get().partitionId(), 0

    def chunk(conv_id: int | None, rows: list[tuple], is_open: bool) -> dict:
        nonlocal number
        number += 1
        symbols, turns, roles, texts = zip(*rows) if rows else ((), (), (), ())
        return {"conv_id": conv_id, "part": part, "number": number, "open": is_open,
                "symbols": bytes(symbols), "costs": speculate(bytes(symbols)), "turns": turns,
                "roles": roles, "texts": texts}

    def found() -> Iterator[dict]:
        rows = (tuple(row.values()) for batch in batches for row in batch.to_pylist())
        border, waiting = True, None
        for conv_id, own in groupby(rows, itemgetter(0)):
            if waiting:
                yield chunk(*waiting, border)
                border = False
            held, size, before = [], 0, None
            for _, turn, role, text, is_left, is_repeated in own:
                if not is_left:
                    continue
                if len(held) == chunk_rows or size > CHUNK_CHARACTERS:
                    yield chunk(conv_id, held, True)
                    held, size, border = [], 0, True
                same = (turn, role, text) == before
                before = turn, role, text
                held.append((symbol_of(role, text, is_repeated or same), turn, role, text))
                size += len(text)
            waiting = conv_id, held
        if waiting:
            yield chunk(*waiting, True)

    yield from _batched(found(), CHUNK, lambda row: 1 + sum(map(len, row["texts"])) // 8192)


def cut_into_chunks(rows: DataFrame, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Chunks of the conversations in ``rows``, in order of ``part`` and ``number``.

    Rows are ``conv_id``, ``turn``, ``role``, ``text`` and ``is_left``; the
    last is false for a row that only stands for its conversation.
    """
    told = rows.withColumn("digest", F.md5("text"))
    place = F.struct(F.col("turn").isNotNull().alias("has_turn"), "turn")
    keys = ["conv_id", "role", "digest"]
    repeated = stored(told.where("is_left").groupBy(*keys).agg(
        F.min(place).alias("first"), F.max(place).alias("last"), F.count(F.lit(1)).alias("copies"))
        .where("first < last").drop("last"), "repeated-turns")
    marked = salted_join(told, repeated, keys, hot_keys(repeated, keys, "copies", COPIES_PER_TASK),
                         [F.col("turn")], "left")
    # Copies within one turn are next to each other once sorted.
    ordered = marked.select("conv_id", "turn", "role", "text", "is_left",
                            F.coalesce(place > F.col("first"), F.lit(False)).alias("is_repeated"))
    ordered = (ordered.repartitionByRange("conv_id", "turn", "role")
               .sortWithinPartitions("conv_id", "turn", "role", "text"))
    return stored(ordered.mapInArrow(partial(_chunks, chunk_rows=chunk_rows), CHUNK_TYPE),
                  "conversation-chunks")


def _fix_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = batch.to_pylist()
        for row in rows:
            after = tuple(row.pop("following"))
            row["costs"] = fix_up(row["symbols"], tuple(row["costs"]), tuple(row["after"]), after)
            row["is_new"], row["after"] = tuple(row["after"]) != after, after
        yield pa.RecordBatch.from_pylist(rows, pa.schema([
            *(CHUNK.field(name) for name in ("conv_id", "part", "number", "symbols", "costs")),
            ("after", pa.list_(pa.int32())), ("is_new", pa.bool_())]))


def stitched_costs(chunks: DataFrame) -> DataFrame:
    """``part``, ``number`` and the costs ``after`` each chunk, true up to a constant."""
    final = F.array(*map(F.lit, FINAL))
    order = Window.partitionBy("conv_id").orderBy("part", "number")
    known = chunks.select("conv_id", "part", "number", "symbols", "costs", final.alias("after"))
    while True:
        following = known.select("part", "number", F.coalesce(
            F.lead("costs").over(order), final).alias("following"))
        known = stored(known.join(following, ["part", "number"])
                       .select("conv_id", "part", "number", "symbols", "costs", "after", "following")
                       .mapInArrow(_fix_up, "conv_id bigint, part int, number int, symbols binary, "
                                   "costs array<int>, after array<int>, is_new boolean"),
                       "stitched-costs")
        if known.where("is_new").isEmpty():
            return known.select("part", "number", "after")


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edit conversations, whose chunks come one after the other."""
    def results() -> Iterator[dict]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for conv_id, chunks in groupby(rows, itemgetter("conv_id")):
            repair = Repair()
            for c in chunks:
                repair.add(c["symbols"], tuple(c["after"]), c["turns"], c["roles"], c["texts"])
            yield dict(zip(RESULT.names, (conv_id, *repair.result())))

    yield from _batched(results(), RESULT)


def repair_conversations(rows: DataFrame, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Faults and cheapest repair of each conversation, one row per ``conv_id``.

    ``rows`` are turns (``conv_id``, ``turn``, ``role``, ``text``); a false
    ``is_left``, if there is such a column, marks one that only stands for its
    conversation. Turns are taken by number, nulls first, then role and text.
    A null role or text counts as one space, and rows with a null ``conv_id`` as
    one conversation. A turn with a role of another initial than s, u or a
    never keeps it.
    """
    prepare(rows.sparkSession)
    is_left = F.col("is_left") if "is_left" in rows.columns else F.lit(True)
    chunks = cut_into_chunks(rows.select(
        "conv_id", "turn", *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")],
        is_left.alias("is_left")), chunk_rows)
    columns = ["conv_id", "symbols", "after", "turns", "roles", "texts"]
    alone = chunks.where("not open").withColumn("after", F.array(*map(F.lit, FINAL)))
    others = chunks.where("open")
    stitched = (others.join(stitched_costs(others), ["part", "number"]).repartition("conv_id")
                .sortWithinPartitions("conv_id", "part", "number"))
    return alone.select(*columns).mapInArrow(_repair, RESULT_TYPE).union(
        stitched.select(*columns).mapInArrow(_repair, RESULT_TYPE))
