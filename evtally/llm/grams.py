"""Character n-grams of whole texts as hashed numbers, computed with numpy."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

#: Odd multipliers that spread the code points of an n-gram over 64 bits.
_SPREAD = np.array(
    [0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53],
    dtype=np.uint64,
)
SPACE = np.uint32(32)


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For every code point, whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), dtype=bool, count=0x110000)


def letter_codes(text: str | None) -> np.ndarray:
    """Lower-cased code points of ``text`` between two spaces, every run of
    other characters than letters as one space.  Empty if it has no letter."""
    if not text:
        return np.empty(0, np.uint32)
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    letter = _letters()[codes]
    if not letter.any():
        return np.empty(0, np.uint32)
    keep = letter.copy()
    keep[0] = True
    keep[1:] |= letter[:-1]
    return np.where(letter, codes, SPACE)[keep]


def gram_buckets(codes: np.ndarray, length: int, bits: int) -> np.ndarray:
    """The hash, below ``2 ** bits``, of each n-gram of ``length`` code points."""
    n = len(codes) - length + 1
    if n <= 0:
        return np.empty(0, np.int64)
    wide = codes.astype(np.uint64)
    total = wide[:n] * _SPREAD[0]
    for k in range(1, length):
        total += wide[k : k + n] * _SPREAD[k]
    total ^= total >> np.uint64(29)
    total *= _SPREAD[5]
    return (total >> np.uint64(64 - bits)).astype(np.int64)
