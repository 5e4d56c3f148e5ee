"""Words and word windows of many texts at once, as 64-bit hashes in numpy arrays."""

from __future__ import annotations

import numpy as np

_MIX = np.uint64(0x9E3779B97F4A7C15)
_STEP = np.uint64(0xD6E8FEB86659FD93)
_BACK = np.uint64(pow(0xD6E8FEB86659FD93, -1, 1 << 64))

#: A word is a run of digits, letters and non-ASCII characters; A-Z count as a-z.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the whole 64-bit result."""
    x = (x ^ (x >> np.uint64(32))) * _MIX
    x = (x ^ (x >> np.uint64(29))) * _STEP
    return x ^ (x >> np.uint64(32))


_is_word = np.zeros(256, bool)
_is_word[128:] = _is_word[ord("0"):ord("9") + 1] = True
_is_word[ord("a"):ord("z") + 1] = _is_word[ord("A"):ord("Z") + 1] = True
_code = mix(np.arange(1, 257, dtype=np.uint64))
_code[ord("A"):ord("Z") + 1] = _code[ord("a"):ord("z") + 1]


def hashed_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each word of the texts in order, and the index of each text's first word (n + 1 entries)."""
    inside = _is_word[data]
    joined = inside[1:] & inside[:-1]
    cuts = offsets[(offsets > 0) & (offsets < len(data))]
    joined[cuts - 1] = False
    begins = np.flatnonzero(inside & ~np.concatenate([[False], joined])) if len(data) else np.zeros(0, np.int64)
    ends = np.flatnonzero(inside & ~np.concatenate([joined, [False]])) if len(data) else np.zeros(0, np.int64)
    # Sum of code * step**position, moved back to position 0, so equal words agree wherever they stand.
    powers = np.cumprod(np.full(len(data), _STEP))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_code[data] * powers)])
    back = np.cumprod(np.full(len(data), _BACK))
    hashes = mix((sums[ends + 1] - sums[begins]) * back[begins] + (ends - begins).astype(np.uint64))
    return hashes, np.searchsorted(begins, offsets)


def windows(hashes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of the ``size`` words from each word on, and whether these all lie in its text."""
    total = np.zeros(len(hashes), np.uint64)
    for i in range(min(size, len(hashes))):
        total[:len(hashes) - i] = mix(total[:len(hashes) - i] + hashes[i:] + np.uint64(i + 1))
    inside = np.arange(len(hashes)) + size <= np.repeat(first[1:], np.diff(first))
    return total, inside
