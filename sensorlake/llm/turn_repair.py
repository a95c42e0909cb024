"""Repairing the turn structure of conversations with the cheapest edits.

A sound conversation is empty, or an optional system turn followed by user and
assistant turns that alternate and end with the assistant.  Logs break this: turns
are lost, sent twice, blank, cut off or filed under the wrong role.

The repair is an edit string, one letter per step: D deletes a row, I inserts an
empty turn, K keeps a row and R gives it the other role.  It is found by
iterative-deepening A*: a depth-first search that tries the letters in ASCII order
under a bound on the cost, which rises until a path succeeds.  A table of failed
states keeps it from searching the same rest twice.  The first path that succeeds
is the cheapest, and the first in ASCII order among those.

The search sees one letter per row.  Texts stay in Spark's rows and are joined to
the result by row number.
"""

from __future__ import annotations

from array import array

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.llm.common import join_null_safe, written

WHITE_SPACE = "\x20\x09\x0a\x0b\x0c\x0d"
SENTENCE_ENDS = (".", "!", "?")
LEGAL_PAIRS = ("su", "ua", "au")
DELETE, INSERT, REROLE, CUT_OFF = 3, 2, 2, 1

#: A row that must go; other rows are s, u, a or this for another role, in upper case when cut off.
GONE, OTHER = "x", "o"
START, SYSTEM, USER, ASSISTANT = range(4)
LETTER = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
ROLE = {USER: "user", ASSISTANT: "assistant"}
REPAIR = "edits string, cost long, turns array<struct<row: int, role: string>>"


def checked_rows(turns: DataFrame) -> DataFrame:
    """Rows numbered from 1 within their conversation, each with its first ``fault``.

    Ordered by turn, null first, then role and text.  ``letter`` is what the search
    sees, ``illegal`` marks a role that may not follow the one before, and
    ``new_turn`` the first row of a turn number.
    """
    rows = turns.select("conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    same = Window.partitionBy("conv_id", "role", "digest").orderBy(F.col("turn").asc_nulls_first())
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    end = F.substring(F.rtrim("text", F.lit(WHITE_SPACE)), -1, 1)
    initial = F.substring("role", 1, 1)
    fault = F.when(end == "", "blank").when(F.col("copy") > 1, "duplicate").when(~end.isin(*SENTENCE_ENDS), "truncated")
    letter = F.when(initial.isin(*LETTER), initial).otherwise(OTHER)
    return (
        rows.withColumn("digest", F.md5(F.col("text").cast("binary")))
        .withColumn("copy", F.row_number().over(same))
        .select(
            "conv_id", "turn", "role", "text",
            F.row_number().over(order).alias("row"),
            fault.alias("fault"),
            F.coalesce(~F.concat(F.lag(initial).over(order), initial).isin(*LEGAL_PAIRS), F.lit(False)).alias("illegal"),
            (F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.lag("turn").over(order))).alias("new_turn"),
        )
        .withColumn("letter", F.when(F.col("fault").isin("blank", "duplicate"), GONE).when(F.col("fault") == "truncated", F.upper(letter)).otherwise(letter))
    )


def _alternation_costs(rows: str) -> tuple[array, array]:
    """Least cost of making the rows from each on alternate, with a user or an assistant next.

    The conversation may end anywhere, so this never exceeds the true cost.
    """
    user, assistant = (array("l", bytes(8 * (len(rows) + 1))) for _ in range(2))
    for i in range(len(rows) - 1, -1, -1):
        u, a = DELETE + user[i + 1], DELETE + assistant[i + 1]
        if rows[i] != GONE:
            role, cut = rows[i].lower(), CUT_OFF * rows[i].isupper()
            u = min(u, cut + REROLE * (role != "u") + assistant[i + 1])
            a = min(a, cut + REROLE * (role != "a") + user[i + 1])
        user[i], assistant[i] = min(u, INSERT + a), min(a, INSERT + u)
    return user, assistant


def cheapest_edits(rows: str) -> tuple[str, int]:
    """The cheapest edit string for the rows' letters, the first in ASCII order, and its cost."""
    n = len(rows)
    user, assistant = _alternation_costs(rows)
    last_system = max(rows.rfind("s"), rows.rfind("S"))

    def at_least(i: int, last: int) -> int:
        if last == START:  # A system row may still be kept instead of deleted.
            return max(0, user[i] - DELETE * (i <= last_system))
        return assistant[i] if last == USER else user[i]

    def steps(i: int, last: int):
        """(letter, cost, row, last role) of each edit, in ASCII order."""
        wanted = ASSISTANT if last == USER else USER
        if i < n:
            yield "D", DELETE, i + 1, last
        yield "I", INSERT, i, wanted
        if i < n and rows[i] != GONE:
            role, cut = LETTER.get(rows[i].lower(), START), CUT_OFF * rows[i].isupper()
            if role == wanted or (role == SYSTEM and last == START):
                yield "K", cut, i + 1, role
            if role != wanted:
                yield "R", REROLE + cut, i + 1, wanted

    # By state: the largest remaining cost with which the search has failed.
    failed = array("l", [-1]) * (4 * (n + 1))
    bound = at_least(0, START)
    while True:
        higher = None
        path, stack = [], [(0, START, 0, steps(0, START))]
        while stack:
            i, last, spent, following = stack[-1]
            if i == n and last in (START, ASSISTANT):
                return "".join(path), spent
            for letter, cost, row, role in following:
                total = spent + cost
                need = max(at_least(row, role), failed[4 * row + role] + 1)
                if total + need <= bound:
                    path.append(letter)
                    stack.append((row, role, total, steps(row, role)))
                    break
                higher = total + need if higher is None else min(higher, total + need)
            else:
                failed[4 * i + last] = max(failed[4 * i + last], bound - spent)
                stack.pop()
                if path:
                    path.pop()
        bound = higher


def _kept_turns(rows: str, edits: str) -> list[dict]:
    """The repaired turns: number of the row each comes from, and its role where it is new."""
    turns, row, last = [], 0, START
    for edit in edits:
        row += edit != "I"
        if edit == "D":
            continue
        wanted = ASSISTANT if last == USER else USER
        turns.append({"row": None if edit == "I" else row, "role": None if edit == "K" else ROLE[wanted]})
        last = LETTER[rows[row - 1].lower()] if edit == "K" else wanted
    return turns


def _repair(rows: pd.Series) -> pd.DataFrame:
    found = [(*cheapest_edits(r), r) for r in rows]
    return pd.DataFrame({
        "edits": pd.Series([e for e, _, _ in found], dtype=object),
        "cost": pd.Series([c for _, c, _ in found], dtype="int64"),
        "turns": pd.Series([_kept_turns(r, e) for e, _, r in found], dtype=object),
    })


def repair(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(report, repaired) of conversations with conv_id, turn, role and text.

    ``report`` has a row per conversation: turn numbers missing in between (gaps),
    rows by first fault (blank, duplicate, truncated), illegal successions, the
    edits and their cost.  ``repaired`` has conv_id, position, role and text.

    Null roles and texts count as empty, so such texts are blank; repeated rows are
    duplicates; null turns come first and count for no gap.  An empty table gives
    two empty ones.  Other columns are ignored.
    """
    rows = written(checked_rows(turns), "checked-turns")
    letters = F.array_join(F.array_sort(F.collect_list(F.struct("row", "letter")))["letter"], "")
    faults = [F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")]
    gaps = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_if("new_turn"), F.lit(0)).cast("long").alias("gaps")
    report = rows.groupBy("conv_id").agg(gaps, *faults, F.count_if("illegal").alias("illegal"), letters.alias("letters"))
    report = written(report.withColumn("repair", F.pandas_udf(_repair, REPAIR)("letters")).select("*", "repair.*").drop("repair", "letters"), "turn-repairs")
    kept = report.select("conv_id", F.posexplode("turns").alias("position", "t")).select("conv_id", "position", "t.row", F.col("t.role").alias("new_role"))
    repaired = join_null_safe(kept, rows.select("conv_id", "row", "role", "text"), ["conv_id", "row"], "left")
    return report.drop("turns"), repaired.select(
        "conv_id", "position", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )


def digest(repaired: DataFrame) -> DataFrame:
    """(conv_id, repaired_sha256): SHA-256 of ``role:text`` of all turns, one a line."""
    lines = F.array_sort(F.collect_list(F.struct("position", F.concat("role", F.lit(":"), "text").alias("line"))))
    return repaired.groupBy("conv_id").agg(F.sha2(F.array_join(lines["line"], "\n").cast("binary"), 256).alias("repaired_sha256"))
