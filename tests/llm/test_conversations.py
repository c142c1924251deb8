"""Conversation repair against a search over all edit sequences.  All chat turns are made up for the tests."""

import hashlib
import heapq
import random
import re

import pytest

from skyledger.llm import conversations

SCHEMA = "conv_id long, turn long, role string, text string, place string, cost string"
SOUND = re.compile(r"(s?(ua)+)?")


def best_repair(turns):
    """Cheapest edits first, then the alphabetically least; every prefix of a sound conversation is tried."""
    seen, queue = set(), [(0, "", 0, "")]
    while queue:
        cost, audit, at, roles = heapq.heappop(queue)
        if at == len(turns) and SOUND.fullmatch(roles):
            return cost, audit
        state = (at, roles[-1:], roles == "s")
        if state in seen:
            continue
        seen.add(state)

        def push(more, edit, step, role):
            if re.fullmatch(r"(s?(ua)*u?)?", roles + role):
                heapq.heappush(queue, (cost + more, audit + edit, at + step, roles + role))

        for role in "ua":
            push(3, "I", 0, role)
        if at < len(turns):
            initial, fault = turns[at]
            heapq.heappush(queue, (cost + 4, audit + "D", at + 1, roles))
            if fault != "gone":
                cut = 3 * (fault == "cut")
                push(cut, "K", 1, initial)
                for role in "ua":
                    push(3 + cut, "R", 1, role)
    raise AssertionError


@pytest.mark.parametrize("length", range(10))
def test_cheapest_edits_equal_full_search(length):
    draw = random.Random(length)
    for _ in range(60):
        turns = [(draw.choice("suax"), draw.choice(["", "", "cut", "gone"])) for _ in range(length)]
        kinds = [0 if f == "gone" else conversations.KIND[r if r in "sua" else "", f == "cut"] for r, f in turns]
        assert conversations.cheapest_edits(kinds) == best_repair(turns), turns


def digest(*lines):
    return hashlib.sha256("\n".join(lines).encode()).hexdigest()


def test_report_and_turns(spark):
    rows = [
        (1, 0, "system", "Be kind.", "x", None), (1, 1, "user", "Hello there.", "x", None), (1, 2, "assistant", "Hi!", "x", None),
        (2, 0, "user", "One?", None, None), (2, 0, "user", "One?", None, None), (2, 4, "assistant", "half a sen", None, None), (2, 5, None, " \n", None, None),
        (3, None, "user", "", None, None), (3, 3, "user", None, None, None),
        (4, 1, "assistant", "Yes. ", None, None), (4, 2, "wizard", "No.", None, None),
        (None, 1, "user", "Alone.", None, None),
    ]
    table = spark.createDataFrame(rows, SCHEMA)
    got = {r[0]: tuple(r)[1:] for r in conversations.repair_report(table).collect()}
    assert got == {
        1: (0, 0, 0, 0, 0, 0, "KKK", digest("system:Be kind.", "user:Hello there.", "assistant:Hi!")),
        2: (3, 1, 1, 1, 2, 11, "KDKD", digest("user:One?", "assistant:half a sen")),
        3: (0, 2, 0, 0, 1, 8, "DD", digest("")),
        4: (0, 0, 0, 0, 1, 6, got[4][6], got[4][7]),
        None: (0, 0, 0, 0, 0, 3, "KI", digest("user:Alone.", "assistant:")),
    }
    assert (6, got[4][6]) == best_repair([("a", ""), ("x", "")])
    turns = sorted((tuple(r) for r in conversations.repair_turns(table).where("conv_id = 2").collect()), key=lambda r: r[1])
    assert turns == [(2, 1, "K", "user", "One?"), (2, 2, "K", "assistant", "half a sen")]


def test_long_conversation_and_empty_table(spark):
    rows = [(1, k, "assistant" if k % 2 else "user", f"Turn {k}.", None, None) for k in range(5000) if k != 2501]
    report = conversations.repair_report(spark.createDataFrame(rows, SCHEMA)).first()
    assert (report.gaps, report.illegal, report.cost, len(report.audit)) == (1, 1, 3, 5000)
    assert conversations.repair_report(spark.createDataFrame([], SCHEMA)).count() == 0
    assert conversations.repair_turns(spark.createDataFrame([], SCHEMA)).count() == 0
