"""Piece encoding: exact round trips, and scores as good as a plain search."""

import pytest

from sensorlake.llm.sentencepiece import Encoder, decode_ids, default_model, load_vocabulary, tokenize

# Made up; the last ones hold a space marker, odd white space and rare characters.
TEXTS = [
    "hello world", "The river's level rose by 0.35 m.", "  two  spaces ", "Größe überschreitet", "ааа ббб", "", " ", "\n\n a\n", "a▁b ▁", "▁", "\t\r\x00\x7f", "𝔘😀漢",
]


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary(default_model())


def best_score(vocabulary, text):
    """Highest sum of scores over all ways to spell the text, searched plainly."""
    scores = {}
    for piece, score in zip(vocabulary.pieces, vocabulary.scores):
        if piece:
            scores[piece] = max(score, scores.get(piece, score))
    best = [0.0]
    for end in range(1, len(text) + 1):
        best.append(max(best[start] + scores[text[start:end]] for start in range(max(0, end - 64), end) if text[start:end] in scores))
    return best[-1]


def test_no_spelling_scores_higher(vocabulary):
    texts = [t for t in TEXTS if t and "▁" not in t]
    for text, ids in zip(texts, Encoder(vocabulary).encode(texts)):
        assert sum(vocabulary.scores[i] for i in ids) == pytest.approx(best_score(vocabulary, f" {text}".encode())), text


def test_texts_decode_exactly(vocabulary):
    assert [decode_ids(vocabulary.pieces, ids) for ids in Encoder(vocabulary).encode(TEXTS)] == TEXTS


def test_tokens_of_a_table(spark):
    rows = [(i, t, "mine") for i, t in enumerate([*TEXTS, None, "long word " * 50_000, "x" * 20_000])]
    found = tokenize(spark.createDataFrame(rows * 2, "doc_id long, text string, token_ids string")).collect()
    assert len(found) == 2 * len(rows)
    assert all(r["round_trip"] and r["n_tokens"] == len(r["token_ids"]) for r in found)
    assert {r["doc_id"] for r in found if not r["n_tokens"]} == {i for i, t, _ in rows if not t}
    assert tokenize(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_long_runs_get_the_same_pieces(vocabulary):
    encoder = Encoder(vocabulary)
    runs = [t.encode() for t in TEXTS if t] + [("Größe漢字" * n).encode() for n in range(1, 9)]
    assert encoder._segment(runs) == [encoder._segment_long(r) for r in runs]
