"""Words and word shingles of many texts at once, found and hashed with array operations.

A word is a run of ASCII letters, digits and non-ASCII characters; A-Z count as a-z.
Texts stay in the buffer Arrow delivers them in, so no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# A slice holds at most about this many bytes of text (one longer text is a slice of its own).
SLICE_BYTES = 2 << 20

#: What each byte becomes: 0 between words, lower case inside them.
FOLD = np.arange(256, dtype=np.uint8)
FOLD[:48] = FOLD[58:65] = FOLD[91:97] = FOLD[123:128] = 0
FOLD[65:91] += 32

_rng = np.random.default_rng(20240611)
_BYTE = _rng.integers(1, 2**63, 256, dtype=np.uint64)
_PLACE = _rng.integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C13
_MASK = 2**64 - 1


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on every input bit."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


@lru_cache(maxsize=2)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base modulo 2**64, and those of its inverse."""
    up, down = np.full((2, length), 1, np.uint64)
    up[1:], down[1:] = np.uint64(_BASE), np.uint64(pow(_BASE, -1, _MASK + 1))
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


class Words(NamedTuple):
    """The words of some texts: hash of each, and where each text's words begin (one more entry ends the last)."""

    hashes: np.ndarray
    first: np.ndarray


def buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, and the offset of each (one more entry ends the last); null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return raw[at[0] : at[-1]], at - at[0]


def slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """``texts`` cut into consecutive parts of about ``size`` bytes."""
    _, at = buffers(texts)
    begin = 0
    while begin < len(texts):
        end = max(begin + 1, int(np.searchsorted(at, at[begin] + size, "right")) - 1)
        yield texts[begin:end]
        begin = end


def word_bounds(raw: np.ndarray, at: np.ndarray, fold: np.ndarray = FOLD) -> tuple[np.ndarray, np.ndarray]:
    """Where words (runs of bytes that ``fold`` keeps) begin and end; a word never runs over the end of its text."""
    inside = np.zeros(len(raw) + 2, bool)
    inside[1:-1] = fold[raw] != 0
    begins, ends = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
    begins[at] = inside[at + 1]
    ends[at] = inside[at]
    return np.flatnonzero(begins), np.flatnonzero(ends)


def hashed_words(texts: pa.Array) -> Words:
    """Every word of ``texts`` as a 64-bit hash."""
    raw, at = buffers(texts)
    starts, ends = word_bounds(raw, at)
    up, down = _powers(1 << max(21, int(len(raw)).bit_length()))
    total = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(_BYTE[FOLD[raw]] * up[: len(raw)], out=total[1:])
    return Words(mix((total[ends] - total[starts]) * down[starts]), np.searchsorted(starts, at))


def shingles(words: Words, width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``width`` consecutive words, and where each text's shingles begin.

    A text of fewer words has one shingle of all its words; one without words has none.
    """
    n = np.diff(words.first)
    count = np.where(n > 0, np.maximum(n - width + 1, 1), 0)
    first = np.concatenate([[0], np.cumsum(count)])
    at = np.arange(first[-1]) + np.repeat(words.first[:-1] - first[:-1], count)
    left = np.repeat(words.first[1:], count) - at
    padded = np.concatenate([words.hashes, np.zeros(width, np.uint64)])
    out = np.zeros(len(at), np.uint64)
    for j in range(width):
        part = padded[at + j] * _PLACE[j]
        out += part if n.min(initial=width) >= width else np.where(j < left, part, np.uint64(0))
    return mix(out), first
