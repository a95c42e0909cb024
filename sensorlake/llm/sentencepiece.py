"""SentencePiece encoding and decoding with an existing vocabulary.

Texts are cut by the unigram rule: of all ways to spell a text in pieces, the
one with the highest sum of log scores, found by a Viterbi search over a
double-array trie of the pieces' bytes.  Characters without a piece are
spelled in byte pieces.  Decoding restores the text exactly.
"""

from __future__ import annotations

import math
import os
import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm.common import read

SPACE = "▁"
#: Memory for segmented words per task, with what Python adds to each; the table is emptied when full.
REMEMBERED_BYTES = 32_000_000
WORD_OVERHEAD = 200
#: Longer runs are segmented one by one.
LONG_RUN = 500
#: Texts are cut into words about this many characters at a time, and new
#: words are segmented this many bytes at a time, which bounds the memory.
PORTION_CHARS = 1_000_000
SEGMENTED_BYTES = 500_000
#: A byte piece costs this much more than the rarest ordinary piece.
BYTE_PENALTY = 10.0
# Pieces never hold a line break or a space marker after another character,
# so a text can be segmented run by run.
_RUNS = re.compile(f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n")


@dataclass
class Vocabulary:
    """Pieces as bytes (spaces unmarked), their log scores, and the trie."""

    pieces: list[bytes]
    scores: list[float]
    byte_ids: list[int]
    base: array
    check: array
    ends: array


def _build_trie(entries: list[tuple[bytes, int]]) -> tuple[array, array, array]:
    """Double array of sorted (bytes, id) entries.

    The child of ``node`` by byte ``b`` is ``base[node] + b + 1`` where
    ``check`` names ``node`` as its parent; ``ends`` holds the piece ending
    there or -1.
    """
    size = 1 << 16
    base, check, ends = [0] * size, [-1] * size, [-1] * size
    check[0] = 0
    # Nodes with one child fill the gaps that wider nodes leave behind them.
    free, wide = 257, 0
    pending = [(0, 0, len(entries), 0)]
    while pending:
        node, first, last, depth = pending.pop()
        if first < last and len(entries[first][0]) == depth:
            ends[node] = entries[first][1]
            first += 1
        children = []
        while first < last:
            byte, start = entries[first][0][depth], first
            while first < last and entries[first][0][depth] == byte:
                first += 1
            children.append((byte, start, first))
        if not children:
            continue
        while free < len(check) and check[free] != -1:
            free += 1
        offset = free - children[0][0] - 1 if len(children) == 1 else wide
        while True:
            if offset + 300 > len(check):
                base += [0] * size
                check += [-1] * size
                ends += [-1] * size
            if all(check[offset + byte + 1] == -1 for byte, _, _ in children):
                break
            offset += 1
        if len(children) > 1:
            wide = offset + 1
        base[node] = offset
        for byte, start, end in children:
            check[offset + byte + 1] = node
            pending.append((offset + byte + 1, start, end, depth + 1))
    return array("i", base), array("i", check), array("i", ends)


def load_vocabulary(model_file: str) -> Vocabulary:
    """Read a ``.model`` file with byte pieces.

    A vocabulary of merge ranks instead of log probabilities gets scores that
    fall with the logarithm of the rank, as word frequencies do.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    ids = range(model.get_piece_size())
    scores = [model.get_score(i) for i in ids]
    if all(s == int(s) for s in scores) and min(scores) < -1000:
        scores = [-math.log(2.0 - s) - math.log(math.log(len(scores))) for s in scores]
    names = [model.id_to_piece(i) for i in ids]
    special = [model.is_control(i) or model.is_unknown(i) or model.is_unused(i) for i in ids]
    byte_ids = [-1] * 256
    for i in ids:
        if model.is_byte(i):
            byte_ids[int(names[i][3:-1], 16)] = i
    if -1 in byte_ids:
        raise ValueError("the vocabulary has no byte pieces, so some texts could not be encoded")
    ordinary = [i for i in ids if not special[i] and not model.is_byte(i)]
    if any(re.search(f"[^{SPACE}]{SPACE}|.\n|\n.", names[i]) for i in ordinary):
        raise ValueError("pieces that reach over a word start are not supported")
    rarest = min(scores[i] for i in ordinary)
    for i in byte_ids:
        scores[i] = rarest - BYTE_PENALTY
    pieces = [b"" if special[i] else names[i].replace(SPACE, " ").encode() for i in ids]
    for byte, i in enumerate(byte_ids):
        pieces[i] = bytes([byte])
    return Vocabulary(pieces, scores, byte_ids, *_build_trie(sorted((names[i].encode(), i) for i in ordinary)))


class Encoder:
    """Encodes texts within one task, remembering words already segmented.

    New words are segmented together: one step of the Viterbi search moves
    all of them on by a byte.
    """

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.byte_ids = np.array(vocabulary.byte_ids)
        self.scores = np.array(vocabulary.scores)
        # The same memory as the vocabulary's arrays.
        self.base, self.check, self.ends = (np.frombuffer(x, dtype=np.int32) for x in (vocabulary.base, vocabulary.check, vocabulary.ends))
        #: Piece ids of each word, packed as 32-bit integers.
        self.known: dict[str, bytes] = {}
        self.held = 0

    def _segment(self, runs: list[bytes]) -> list[bytes]:
        """The best pieces of each run; memory is runs times the longest."""
        longest = max(map(len, runs))
        text = np.frombuffer(b"".join(r.ljust(longest, b"\0") for r in runs), dtype=np.uint8).reshape(len(runs), longest)
        lengths = np.array([len(r) for r in runs])
        best = np.full((longest + 1, len(runs)), -np.inf)
        came = np.zeros((longest + 1, len(runs)), dtype=np.int32)
        piece = np.zeros((longest + 1, len(runs)), dtype=np.int32)
        best[0] = 0.0

        def offer(rows: np.ndarray, start: int, end: int, found: np.ndarray) -> None:
            total = best[start, rows] + self.scores[found]
            better = total > best[end, rows]
            rows = rows[better]
            best[end, rows], came[end, rows], piece[end, rows] = total[better], start, found[better]

        for start in range(longest):
            rows = np.flatnonzero((lengths > start) & (best[start] > -np.inf))
            offer(rows, start, start + 1, self.byte_ids[text[rows, start]])
            node = np.zeros(len(rows), dtype=np.int64)
            for end in range(start, longest):
                child = self.base[node] + text[rows, end] + 1
                on = (self.check[child] == node) & (lengths[rows] > end)
                rows, node = rows[on], child[on]
                if not len(rows):
                    break
                whole = self.ends[node] >= 0
                offer(rows[whole], start, end + 1, self.ends[node[whole]])
        segmented = []
        for came_from, pieces, end in zip(came.T.tolist(), piece.T.tolist(), lengths.tolist()):
            ids = []
            while end:
                ids.append(pieces[end])
                end = came_from[end]
            segmented.append(array("i", ids[::-1]).tobytes())
        return segmented

    def _segment_long(self, run: bytes) -> bytes:
        """The best pieces of one run, in time and memory proportional to its length."""
        v, n = self.vocabulary, len(run)
        base, check, ends, scores, byte_ids = v.base, v.check, v.ends, v.scores, v.byte_ids
        best = array("d", [-math.inf]) * (n + 1)
        came, piece = array("i", [0]) * (n + 1), array("i", [0]) * (n + 1)
        best[0] = 0.0
        for start in range(n):
            reached = best[start]
            byte = byte_ids[run[start]]
            if reached + scores[byte] > best[start + 1]:
                best[start + 1], came[start + 1], piece[start + 1] = reached + scores[byte], start, byte
            node, end = 0, start
            while end < n:
                child = base[node] + run[end] + 1
                if check[child] != node:
                    break
                node, end = child, end + 1
                found = ends[node]
                if found >= 0 and reached + scores[found] > best[end]:
                    best[end], came[end], piece[end] = reached + scores[found], start, found
        ids, end = array("i"), n
        while end:
            ids.append(piece[end])
            end = came[end]
        ids.reverse()
        return ids.tobytes()

    def _learn(self, runs: set[str]) -> None:
        new = sorted(((r.encode("utf-8", "replace"), r) for r in runs if r not in self.known), key=lambda x: len(x[0]))
        self.held += sum(5 * len(raw) + WORD_OVERHEAD for raw, _ in new)
        while new and len(new[-1][0]) > LONG_RUN:
            raw, run = new.pop()
            self.known[run] = self._segment_long(raw)
        while new:
            # Runs of similar length together.
            count = max(1, min(len(new), SEGMENTED_BYTES // len(new[-1][0])))
            part, new = new[-count:], new[:-count]
            self.known.update(zip((r for _, r in part), self._segment([raw for raw, _ in part])))

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Piece ids of each text; a null or empty text has none.

        A marker character already in a text is spelled in bytes, which keeps
        it apart from the spaces that markers stand for.
        """
        if self.held > REMEMBERED_BYTES:
            self.known.clear()
            self.held = 0
        marker = array("i", [int(self.byte_ids[b]) for b in SPACE.encode()]).tobytes()
        cut = []
        for text in texts:
            first, *rest = (text or "").split(SPACE)
            parts = [_RUNS.findall(SPACE + first.replace(" ", SPACE))] if text else []
            cut.append(parts + [_RUNS.findall(part.replace(" ", SPACE)) for part in rest])
        self._learn({run for parts in cut for runs in parts for run in runs})
        known = self.known
        return [
            np.frombuffer(marker.join([b"".join([known[run] for run in runs]) for runs in parts]), dtype=np.int32)
            for parts in cut
        ]


def portions(texts: pd.Series) -> Iterator[list[str | None]]:
    """The texts in order, in lists of about ``PORTION_CHARS`` characters."""
    portion, size = [], 0
    for text in texts:
        portion.append(text)
        size += len(text or "")
        if size >= PORTION_CHARS:
            yield portion
            portion, size = [], 0
    if portion:
        yield portion


def decode_ids(pieces: list[bytes], ids: np.ndarray) -> str:
    """The text of ``ids``, without the space put before the first word."""
    return b"".join([pieces[i] for i in ids])[1:].decode("utf-8", "replace")


def encode(docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text", name: str = "token_ids") -> DataFrame:
    """``docs`` with the piece ids of each text, and ``round_trip``, whether they decode to exactly this text.

    Null and empty texts have no pieces.  Encoding and checking are one step, so
    a task holds one vocabulary, and ids are checked while they are at hand.
    """
    # Plain values: executors need not know this module to read them.
    shared = docs.sparkSession.sparkContext.broadcast(vars(vocabulary))

    @F.pandas_udf("ids array<int>, exact boolean")
    def encoded(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        vocabulary = Vocabulary(**shared.value)
        encoder = Encoder(vocabulary)
        for batch in texts:
            # Spark turns ids into Python numbers on the way out: a portion at a
            # time, not a whole batch of texts.
            for portion in portions(batch):
                found = encoder.encode(portion)
                exact = [decode_ids(vocabulary.pieces, i) == (text or "") for i, text in zip(found, portion)]
                yield pd.DataFrame({"ids": pd.Series(found, dtype=object), "exact": pd.Series(exact, dtype=bool)})

    tokens = docs.withColumn("round_trip", encoded(text_col))
    return tokens.withColumn(name, F.col("round_trip.ids")).withColumn("round_trip", F.col("round_trip.exact"))


def decode(encoded: DataFrame, vocabulary: Vocabulary, ids_col: str = "token_ids", name: str = "decoded") -> DataFrame:
    """``encoded`` with the text of its piece ids; null ids give an empty text."""
    pieces = encoded.sparkSession.sparkContext.broadcast(vocabulary.pieces)

    @F.pandas_udf("string")
    def decoded(batch: pd.Series) -> pd.Series:
        return pd.Series([decode_ids(pieces.value, ids) if ids is not None else "" for ids in batch], dtype=object)

    return encoded.withColumn(name, decoded(ids_col))


def default_model() -> str:
    """The 32,000-piece model in the folder named by ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def tokenize(docs: DataFrame, model_file: str | None = None, id_col: str = "doc_id") -> DataFrame:
    """(id, token_ids, n_tokens, round_trip): texts encoded and decoded again.

    ``round_trip`` tells whether decoding gave the text back exactly.
    """
    tokens = encode(docs.select(id_col, "text"), load_vocabulary(model_file or default_model()))
    return tokens.select(id_col, "token_ids", F.size("token_ids").alias("n_tokens"), "round_trip")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return tokenize(read(spark, data_dir, "documents", "doc_id", "text"))
