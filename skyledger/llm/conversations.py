"""Repair the turn structure of conversations at the least cost.

A sound conversation is an optional system turn followed by user and assistant turns in
strict alternation, assistant last.  Turns may be kept, given another role, deleted, or
inserted empty, each at its cost, and the cheapest sequence of edits is sought.

The search is the Four-Russians method.  For every turn, the costs of finishing from each of
the four states (nothing yet, after system, after user, after assistant) differ by little, so
only a few dozen cost vectors exist once their least entry is taken off.  One table holds, for each
such vector and each block of BLOCK turns, the vector before the block and the cost added.
A conversation is walked backward one lookup per block; then each block is expanded backward
from its stored vector, and the edits are chosen forward, so that of equally cheap repairs the
first in alphabetical order of its edits is found.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

DELETE, REROLE, INSERT, TRUNCATED = 4, 3, 3, 3
BLOCK = 4
NEVER = 1 << 20
SPACE = " \t\n\x0b\f\r"

#: State after the next turn by its role's initial: (nothing yet, after system, after user, after assistant).
AFTER = {"s": (1, None, None, None), "u": (2, 2, None, 2), "a": (None, None, 3, None)}
#: The only role that may be given or inserted in each state, and the state that it leads to.
NEXT = (("user", 2), ("user", 2), ("assistant", 3), ("user", 2))
#: Kinds of turns: those that must go, then the roles' initials, each whole and truncated.
KINDS = [None, *[(role, cut) for role in ("s", "u", "a", "") for cut in (False, True)]]
KIND = {kind: k for k, kind in enumerate(KINDS)}

BATCH_BYTES = 4 << 20


def edit_costs(kind: int, state: int) -> Iterator[tuple[str, int, int]]:
    """The edits of a turn in a state, in alphabetical order: (edit, cost, state after it)."""
    yield "D", DELETE, state
    if KINDS[kind] is None:
        return
    role, cut = KINDS[kind]
    kept = AFTER.get(role, (None,) * 4)[state]
    if kept is not None:
        yield "K", TRUNCATED * cut, kept
    yield "R", REROLE + TRUNCATED * cut, NEXT[state][1]


def _with_inserts(costs: list[int]) -> tuple[tuple[int, ...], int]:
    """Let inserted turns come first; returns the costs above their least one, and that one."""
    for _ in range(3):
        costs = [min(c, INSERT + costs[NEXT[state][1]]) for state, c in enumerate(costs)]
    return tuple(c - min(costs) for c in costs), min(costs)


@dataclass
class Tables:
    """Cost vectors, and what precedes them by one turn and by a block of turns."""

    vectors: list[tuple[int, ...]]
    turn: np.ndarray
    turn_cost: np.ndarray
    block: np.ndarray
    block_cost: np.ndarray


@lru_cache(maxsize=1)
def tables() -> Tables:
    """All cost vectors that any conversation can reach, beginning with the one at its end."""
    vectors = [_with_inserts([0, NEVER, NEVER, 0])[0]]
    place, rows = {vectors[0]: 0}, []
    for after in vectors:
        row = []
        for kind in range(len(KINDS)):
            before, cost = _with_inserts([min(c + after[to] for _, c, to in edit_costs(kind, state)) for state in range(4)])
            if before not in place:
                place[before] = len(vectors)
                vectors.append(before)
            row.append((place[before], cost))
        rows.append(row)
    turn, turn_cost = np.array(rows).transpose(2, 0, 1)
    block, cost = turn, turn_cost
    for _ in range(BLOCK - 1):
        last = turn[:, None, :]
        cost = (cost[last, np.arange(cost.shape[1])[:, None]] + turn_cost[:, None, :]).reshape(len(turn), -1)
        block = block[last, np.arange(block.shape[1])[:, None]].reshape(len(turn), -1)
    return Tables(vectors, turn, turn_cost, block, cost)


def cheapest_edits(kinds: list[int]) -> tuple[int, str]:
    """The least cost of repairing turns of these kinds, and the first such edits in alphabetical order."""
    known, turns = tables(), np.array(kinds, np.int64)
    whole = len(turns) // BLOCK * BLOCK
    weights = len(KINDS) ** np.arange(BLOCK - 1, -1, -1)
    codes = turns[:whole].reshape(-1, BLOCK) @ weights
    vector, cost = 0, 0
    for kind in turns[:whole - 1 if whole else None:-1]:
        cost += known.turn_cost[vector, kind]
        vector = known.turn[vector, kind]
    after_block = np.zeros(len(codes), np.int64)
    for k in range(len(codes) - 1, -1, -1):
        after_block[k] = vector
        cost += known.block_cost[vector, codes[k]]
        vector = known.block[vector, codes[k]]
    edits, state = [], 0
    total = int(cost) + known.vectors[vector][0]
    for start in range(0, len(turns), BLOCK):
        part = kinds[start : start + BLOCK]
        after = [int(after_block[start // BLOCK]) if start < whole else 0]
        for kind in reversed(part):
            after.append(int(known.turn[after[-1], kind]))
        for kind, before, then in zip(part, after[:0:-1], after[-2::-1]):
            state = _choose(known, kind, before, then, state, edits)
    while state in (1, 2):
        edits.append("I")
        state = NEXT[state][1]
    return total, "".join(edits)


def _choose(known: Tables, kind: int, before: int, then: int, state: int, edits: list[str]) -> int:
    """Append the inserts before one turn and its edit; returns the state after them."""
    wanted, follows, added = known.vectors[before], known.vectors[then], known.turn_cost[then, kind]
    while True:
        options = [(edit, to) for edit, cost, to in edit_costs(kind, state) if cost + follows[to] == wanted[state] + added]
        ahead = NEXT[state][1]
        if INSERT + wanted[ahead] == wanted[state] and (not options or options[0][0] > "I"):
            edits.append("I")
            state = ahead
            continue
        edits.append(options[0][0])
        return options[0][1]


@dataclass
class Plan:
    """What is wrong with a conversation, and the edits that repair it."""

    gaps: int
    blank: int
    duplicate: int
    truncated: int
    illegal: int
    cost: int
    audit: str


def examine(turns: Iterator[dict]) -> Plan:
    """Count the faults of a conversation's turns, given in order, and find its repair."""
    kinds, numbers, seen, faults, illegal, last = [], set(), set(), {"blank": 0, "duplicate": 0, "truncated": 0}, 0, None
    for turn in turns:
        role, initial, end = turn["role"], (turn["role"] or " ")[:1], turn["end"]
        key = (role, turn["digest"])
        fault = "blank" if not end else "duplicate" if key in seen else "truncated" if end not in ".!?" else None
        seen.add(key)
        if fault:
            faults[fault] += 1
        kinds.append(0 if fault in ("blank", "duplicate") else KIND[initial if initial in AFTER else "", fault == "truncated"])
        illegal += last is not None and last + initial not in ("su", "ua", "au")
        last = initial
        if turn["turn"] is not None:
            numbers.add(turn["turn"])
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    return Plan(gaps, *faults.values(), illegal, *cheapest_edits(kinds))


def repaired(audit: str, turns: Iterator[dict]) -> Iterator[tuple[str, str, str]]:
    """The turns that edits leave, as (edit, role, text)."""
    state = 0
    for edit in audit:
        turn = next(turns) if edit != "I" else None
        if edit == "D":
            continue
        role = turn["role"] if edit == "K" else NEXT[state][0]
        state = AFTER[role[:1]][state]
        yield edit, role, turn["text"] or "" if turn else ""


def _by_conversation(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, Plan, Iterator[dict]]]:
    """Each conversation's plan, made on a first pass without texts, and its turns on the second."""
    rows = (row for batch in batches for part in range(0, len(batch), 100) for row in batch.slice(part, 100).to_pylist())
    plan = None
    for (conversation, second), turns in groupby(rows, lambda row: (row["id"], row["second"])):
        if not second:
            plan = examine(turns)
        else:
            yield conversation, plan, turns


def _dealt(rows: DataFrame, id_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """Every turn twice, first without its text, in order; so a task holds no more than a few bytes of each turn."""
    end = F.right(F.rtrim(F.coalesce(text_col, F.lit("")), F.lit(SPACE)), F.lit(1))
    turns = rows.select(
        F.col(id_col).alias("id"), F.col(turn_col).alias("turn"), F.col(role_col).alias("role"), F.md5(F.coalesce(text_col, F.lit(""))).alias("digest"), end.alias("end"), F.col(text_col).alias("text")
    )
    passes = F.explode(F.array(F.lit(False), F.lit(True))).alias("second")
    twice = turns.select("*", passes).withColumn("text", F.when(F.col("second"), F.col("text")))
    return twice.repartition("id").sortWithinPartitions("id", "second", "turn", "role", "digest")


def _arrow(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += 100 + sum(len(v) for v in row if isinstance(v, str))
        if size > BATCH_BYTES:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def repair_turns(rows: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """The repaired conversations: their id, place (from 1), edit (K kept, R other role, I inserted), role and text.

    Turns that are blank, or that repeat the role and text of an earlier one, are deleted; the
    others are kept, given another role or deleted, whichever is cheapest for the whole
    conversation.  Turns go by number, NULL first, then by role and digest of the text.  A
    NULL text is blank, a NULL role is none of the three, and rows with a NULL id are one
    conversation.  An empty table gives no rows; other columns are not read.
    """
    dealt = _dealt(rows, id_col, turn_col, role_col, text_col)

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turns = ((c, k, *turn) for c, plan, given in _by_conversation(batches) for k, turn in enumerate(repaired(plan.audit, given), 1))
        yield from _arrow(turns, schema)

    names = [id_col, "place", "edit", "repaired_role", "repaired_text"]
    schema = pa.schema(list(zip(names, (to_arrow_type(rows.schema[id_col].dataType), pa.int64(), pa.string(), pa.string(), pa.string()))))
    return dealt.mapInArrow(repair, f"`{id_col}` {rows.schema[id_col].dataType.simpleString()}, place bigint, edit string, repaired_role string, repaired_text string")


def repair_report(rows: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per conversation: its faults, the cost and edits of its repair, and the digest of the repaired turns.

    Columns: the id; gaps, the turn numbers missing between the first and last; blank,
    duplicate and truncated turns, each turn counted by its first fault; illegal, the pairs of neighbours
    out of order; cost; audit, one letter per edit (D deleted, I inserted, K kept, R other
    role); repaired_sha256 over the lines `role:text`.  Rows are read as in `repair_turns`.
    """
    dealt = _dealt(rows, id_col, turn_col, role_col, text_col)

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _arrow(lines(batches), schema)

    def lines(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for conversation, plan, turns in _by_conversation(batches):
            digest, joint = hashlib.sha256(), ""
            for _, role, text in repaired(plan.audit, turns):
                digest.update(f"{joint}{role}:{text}".encode())
                joint = "\n"
            yield conversation, plan.gaps, plan.blank, plan.duplicate, plan.truncated, plan.illegal, plan.cost, plan.audit, digest.hexdigest()

    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    schema = pa.schema([(id_col, to_arrow_type(rows.schema[id_col].dataType)), *[(c, pa.int64()) for c in counts], ("audit", pa.string()), ("repaired_sha256", pa.string())])
    columns = ", ".join(f"{c} bigint" for c in counts)
    return dealt.mapInArrow(report, f"`{id_col}` {rows.schema[id_col].dataType.simpleString()}, {columns}, audit string, repaired_sha256 string")
