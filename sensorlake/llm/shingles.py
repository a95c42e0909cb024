"""Vectorised hashing of word shingles inside a task."""

from __future__ import annotations

import numpy as np

from sensorlake.llm.common import SHINGLE_WORDS

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_LOWER = np.arange(256, dtype=np.uint64) + np.uint64(1)
_LOWER[65:91] += np.uint64(32)
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True

# Powers of the base and of its inverse, grown to the longest text seen.
_powers = np.ones(1, dtype=np.uint64)
_inverses = np.ones(1, dtype=np.uint64)


def _grow(n: int) -> None:
    global _powers, _inverses
    if len(_powers) < n:
        size = max(n, 2 * len(_powers))
        for name, factor in (("_powers", _BASE), ("_inverses", _BASE_INVERSE)):
            steps = np.full(size, factor, dtype=np.uint64)
            steps[0] = 1
            globals()[name] = np.cumprod(steps)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (an invertible finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(text: str) -> np.ndarray:
    """One 64-bit hash per word, with A-Z lower-cased."""
    raw = np.frombuffer(text.encode("utf-8", "replace"), dtype=np.uint8)
    blank = np.ones(len(raw) + 2, dtype=bool)
    blank[1:-1] = _IS_SPACE[raw]
    edges = np.flatnonzero(blank[1:] != blank[:-1])
    starts, ends = edges[::2], edges[1::2]
    _grow(len(raw) + 1)
    prefix = np.zeros(len(raw) + 1, dtype=np.uint64)
    np.cumsum(_LOWER[raw] * _powers[: len(raw)], out=prefix[1:])
    return mix((prefix[ends] - prefix[starts]) * _inverses[starts] + (ends - starts).astype(np.uint64))


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted distinct hashes of a text's five-word shingles.

    With fewer words the whole sequence is the one shingle; a null text or
    one without words has none.
    """
    hashes = word_hashes(text or "")
    if not len(hashes):
        return hashes
    width = min(SHINGLE_WORDS, len(hashes))
    count = len(hashes) - width + 1
    total = np.full(count, width, dtype=np.uint64)
    for i in range(width):
        total = total * np.uint64(_BASE) + hashes[i : i + count]
    return np.unique(mix(total))
