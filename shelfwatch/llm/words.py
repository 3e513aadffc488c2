"""Words of a text and their hashes, computed with numpy over whole texts.

A word is a run of characters other than space and the ASCII controls tab to carriage
return.  Texts are hashed as UTF-8 in blocks that end between words, so a very long text
needs only a block's worth of working memory besides a few numbers per word.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np

WORD = r"[^\x20\x09-\x0D]+"
BLOCK = 1 << 16

_SEPARATOR = re.compile(rb"[\x20\x09-\x0D]")
_INSIDE = np.ones(256, dtype=np.int8)
_INSIDE[[9, 10, 11, 12, 13, 32]] = 0
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_MIX = np.uint64(0xFF51AFD7ED558CCD)
_SHIFT = np.uint64(32)
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, size: int) -> np.ndarray:
    """base^0, base^1, ... modulo 2^64."""
    if base not in _powers or _powers[base].size < size:
        steps = np.full(max(size, BLOCK * 2), base, dtype=np.uint64)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes so that any of them can be used alone."""
    values = (values ^ (values >> _SHIFT)) * _MIX
    return values ^ (values >> _SHIFT)


def _blocks(data: bytes) -> Iterator[tuple[int, bytes]]:
    start = 0
    while len(data) - start > BLOCK:
        cut = _SEPARATOR.search(data, start + BLOCK)
        if cut is None:
            break
        yield start, data[start : cut.start()]
        start = cut.start()
    yield start, data[start:]


def hash_words(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end (byte offsets) and the 64-bit hash of every word of a UTF-8 text."""
    parts = []
    for offset, block in _blocks(data):
        codes = np.frombuffer(block, dtype=np.uint8)
        inside = np.zeros(codes.size + 2, dtype=np.int8)
        inside[1:-1] = _INSIDE[codes]
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        starts, ends = edges[::2], edges[1::2]
        sums = np.zeros(codes.size + 1, dtype=np.uint64)
        np.cumsum((codes + np.uint64(1)) * _power_table(_BASE, codes.size)[: codes.size], out=sums[1:])
        words = (sums[ends] - sums[starts]) * _power_table(_INVERSE, codes.size)[starts]
        parts.append((starts + offset, ends + offset, mix(words)))
    return parts[0] if len(parts) == 1 else tuple(np.concatenate(column) for column in zip(*parts))


def hash_runs(words: np.ndarray, length: int) -> np.ndarray:
    """Hashes of every run of ``length`` consecutive word hashes; one hash of all words if there are fewer."""
    size = min(length, words.size)
    if not size:
        return words
    total = np.full(words.size - size + 1, size, dtype=np.uint64)
    for step in range(size):
        total = total * np.uint64(_BASE) + words[step : step + total.size]
    return mix(total)


def hash_ranges(words: np.ndarray, first: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Hashes of the word hashes from each of ``first`` up to, but not including, its place in ``after``."""
    sums = np.zeros(words.size + 1, dtype=np.uint64)
    np.cumsum(words * _power_table(_BASE, words.size)[: words.size], out=sums[1:])
    return mix((sums[after] - sums[first]) * _power_table(_INVERSE, words.size)[first])


def shingles(text: str | None, length: int) -> np.ndarray:
    """Sorted distinct hashes of a text's word runs, A-Z lower-cased; empty without words."""
    ordered = np.sort(hash_runs(hash_words((text or "").encode().lower())[2], length))
    return ordered[np.concatenate([[True], ordered[1:] != ordered[:-1]])] if ordered.size else ordered


def character_offsets(data: bytes, places: np.ndarray) -> np.ndarray:
    """Code point offsets of byte offsets into a UTF-8 text."""
    if data.isascii():
        return places
    first = np.zeros(len(data) + 1, dtype=np.int64)
    np.cumsum((np.frombuffer(data, dtype=np.uint8) & 0xC0) != 0x80, out=first[1:])
    return first[places]
