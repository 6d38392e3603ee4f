"""Word shingles of whole texts as 64-bit hashes, computed with numpy."""

from __future__ import annotations

import numpy as np

_U = np.uint64
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every bit of each number over all 64 bits."""
    h = (h ^ (h >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> _U(27))) * _U(0x94D049BB133111EB)
    return h ^ (h >> _U(31))


_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: A number for each byte, the same for upper and lower case of A to Z.
_BYTE = mixed(np.arange(1, 257, dtype=np.uint64) * _U(0xD6E8FEB86659FD93))
_BYTE[0x41:0x5B] = _BYTE[0x61:0x7B]
_BYTE[_SPACE] = 0
_WORD = [_U(x) for x in (0xA0761D6478BD642F, 0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3, 0x589965CC75374CC3, 0x1D8E4E27C47D124F)]
_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, n of each at least."""
    global _powers
    if len(_powers[0]) < n:
        size = 1 << int(n).bit_length()
        tables = []
        for base in (_BASE, _INVERSE):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            tables.append(np.multiply.accumulate(steps))
        _powers = tables[0], tables[1]
    return _powers


def word_bounds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the words between ASCII white space start and end, in bytes."""
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = ~_SPACE[data]
    edges = np.flatnonzero(np.diff(inside))
    return edges[::2], edges[1::2]


def hash_words(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash for each stretch of bytes, A to Z as a to z."""
    power, inverse = _power_tables(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE[data] * power[: len(data)], out=total[1:])
    return mixed((total[end] - total[start]) * inverse[start] + (end - start).astype(np.uint64))


def word_hashes(text: str | None) -> np.ndarray:
    """A hash for each word of a text."""
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
    return hash_words(data, *word_bounds(data))


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """The distinct shingles of ``size`` words, in ascending order; a text of
    fewer words is one shingle, one without words has none."""
    words = word_hashes(text)
    n = len(words) - size + 1
    if not len(words):
        return words
    if n < 1:
        total = _U(len(words)) * _WORD[4] + sum((words[k : k + 1] * _WORD[k % 4] for k in range(len(words))), np.zeros(1, np.uint64))
        return mixed(total)
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total = (total ^ (total >> _U(29))) * _WORD[4] + words[k : k + n] * _WORD[k % 4]
    return np.unique(mixed(total))
