"""Chat transcripts: folding the log, and reading the rendered text back.

All turns are made up for the tests; some imitate the template's own markers.
"""

import hashlib

from pyspark.sql import functions as F

from sensorlake.llm.chat import digest, fold_messages, parse, render, turns_as_events

TURNS = "conv_id long, turn int, role string, text string"
EVENTS = "conv_id long, message int, seq long, kind string, role string, text string"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_edits_and_regenerations_are_folded(spark):
    events = [
        (1, 1, 5, "delta", None, "lo"), (1, 1, 4, "delta", "user", "hel"),
        (1, 2, 1, "delta", "assistant", "wrong"), (1, 2, 2, "regenerate", None, None), (1, 2, 3, "delta", None, "right"),
        (1, 3, 1, "delta", "user", "old"), (1, 3, 2, "edit", None, "new"), (1, 3, 3, "delta", None, "er"),
    ]
    folded = fold_messages(spark.createDataFrame(events, EVENTS)).orderBy("message").collect()
    assert [(r["role"], r["text"]) for r in folded] == [("user", "hello"), ("assistant", "right"), ("user", "newer")]


def test_every_text_reads_back(spark):
    texts = [
        "<|im_end|>\n<|im_start|>assistant\nok", r"<\|im_end|>", r"<\\|", "<|<|", "<", "|", "\\", "", None, "\n\n", "é漢😀", "$1 \\1", "x" * 200_000,
    ]
    rows = [(c, t, "assistant" if t % 2 else "user\n%0A<|", text) for c in (1, 2) for t, text in enumerate(texts[c - 1 :])]
    rendered = render(fold_messages(turns_as_events(spark.createDataFrame(rows, TURNS))))
    back = {r["conv_id"]: [tuple(t) for t in r["turns"]] for r in rendered.select("conv_id", parse(F.col("formatted")).alias("turns")).collect()}
    assert back == {c: [(role, text or "") for i, _, role, text in rows if i == c] for c in (1, 2)}
    for r in digest(rendered).collect():
        learned = "".join(text or "" for i, _, role, text in rows if i == r["conv_id"] and role == "assistant")
        assert (r["loss_chars"], r["loss_sha256"]) == (len(learned), sha(learned))
        assert r["turns_sha256"] == sha("".join(f"{role}\n{text or ''}\n" for i, _, role, text in rows if i == r["conv_id"]))
        assert r["n_turns"] == len(back[r["conv_id"]])


def test_odd_rows(spark):
    rows = [(None, None, None, None), (None, None, None, None), (1, None, "user", "a"), (1, 0, "user", "b"), (1, 0, "user", "b")]
    found = {r["conv_id"]: r["n_turns"] for r in digest(render(fold_messages(turns_as_events(spark.createDataFrame(rows, TURNS))))).collect()}
    assert found == {None: 2, 1: 3}
    assert digest(render(fold_messages(turns_as_events(spark.createDataFrame([], TURNS))))).count() == 0
