"""Turn repair against all edit strings.  All turns are made up for the tests, faults included."""

import random
import re
import time

import pytest

from sensorlake.llm.turn_repair import cheapest_edits, digest, repair

TURNS = "conv_id long, turn long, role string, text string, row string"


def all_repairs(rows, most):
    """(cost, edits) of every edit string up to a cost that leaves a sound conversation."""
    found = []

    def go(i, roles, cost, edits):
        if cost > most:
            return
        if i == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            found.append((cost, edits))
        for role in "ua":
            go(i, roles + role, cost + 2, edits + "I")
        if i < len(rows):
            go(i + 1, roles, cost + 3, edits + "D")
            if rows[i] != "x":
                cut = rows[i].isupper()
                go(i + 1, roles + rows[i].lower(), cost + cut, edits + "K")
                for role in "ua":
                    go(i + 1, roles + role, cost + 2 + cut, edits + "R")

    go(0, "", 0, "")
    return found


def test_repairs_are_the_cheapest_and_first_in_order():
    draw = random.Random(5)
    cases = ["", "s", "x", "u", "a", "ss", "suau", "o", "S", "au"] + ["".join(draw.choices("suaxoSUA", k=draw.randint(1, 5))) for _ in range(250)]
    for rows in cases:
        edits, cost = cheapest_edits(rows)
        assert (cost, edits) == min(all_repairs(rows, cost)), rows


def test_long_conversations_take_linear_time():
    draw = random.Random(6)
    start = time.time()
    for letters in ("ua", "uaUAx", "suaxo"):
        edits, _ = cheapest_edits("s" + "".join(draw.choices(letters, k=50_000)))
        assert sum(e != "I" for e in edits) == 50_001
    assert time.time() - start < 60


def test_report_and_repaired_turns(spark):
    rows = [
        (1, None, "system", "Be kind."), (1, 1, "user", "Hi."), (1, 4, "user", "More!"), (1, 4, "user", "More!"),
        (1, 5, "assistant", " \t"), (1, 6, "assistant", "It is"), (2, 3, "user", ""), (3, None, None, None), (None, 1, "user", "Why?"),
    ]
    report, repaired = repair(spark.createDataFrame([(*r, "extra") for r in rows], TURNS))
    found = {r["conv_id"]: tuple(r)[1:] for r in report.select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "edits", "cost").collect()}
    assert found == {1: (2, 1, 1, 1, 3, "KKIKDDK", 9), 2: (0, 1, 0, 0, 0, "D", 3), 3: (0, 1, 0, 0, 0, "D", 3), None: (0, 0, 0, 0, 0, "KI", 2)}
    turns = {}
    for r in repaired.orderBy("position").collect():
        turns.setdefault(r["conv_id"], []).append((r["role"], r["text"]))
    assert turns == {
        1: [("system", "Be kind."), ("user", "Hi."), ("assistant", ""), ("user", "More!"), ("assistant", "It is")],
        None: [("user", "Why?"), ("assistant", "")],
    }
    assert {r["conv_id"] for r in digest(repaired).collect()} == {1, None}


def test_empty_table(spark):
    report, repaired = repair(spark.createDataFrame([], TURNS))
    assert (report.count(), repaired.count()) == (0, 0)
