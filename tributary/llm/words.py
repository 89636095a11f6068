"""Words of Arrow text columns as arrays of 64-bit hashes, for use inside tasks.

Texts are read as UTF-8 bytes, half a megabyte at a time, and whole. A word is a run of
bytes other than space and the ASCII controls 9 to 13.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 19      # a task's arrays take about a hundred times that
U64 = np.uint64
BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(BASE, -1, 1 << 64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (splitmix64's finaliser), in place."""
    h ^= h >> U64(30)
    h *= U64(0xBF58476D1CE4E5B9)
    h ^= h >> U64(27)
    h *= U64(0x94D049BB133111EB)
    h ^= h >> U64(31)
    return h


def joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hashes of ordered pairs."""
    return mix(left * U64(0xD6E8FEB86659FD93) + right)


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, bytes, offsets) for runs of rows of about ``block_bytes``; NULL is empty."""
    texts = column.cast(pa.large_binary()).fill_null(b"")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset: texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + block_bytes, "right")) - 1)
        yield row, data[offsets[row]: offsets[end]], offsets[row: end + 1] - offsets[row]
        row = end


def lowered(data: np.ndarray) -> np.ndarray:
    """ASCII capitals as small letters; other bytes as they are."""
    return np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and each text's first word (one more entry at the end)."""
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = ~((data == 32) | ((data >= 9) & (data <= 13)))
    turns = np.diff(inside)
    starts, ends = turns[:-1] == 1, turns[1:] == -1
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    both = cuts[(inside[cuts] == 1) & (inside[cuts + 1] == 1)]     # a word never crosses two texts
    starts[both] = True
    ends[both - 1] = True
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return starts, ends, np.searchsorted(starts, offsets)


_powers = np.ones(1, U64), np.ones(1, U64)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers
    if len(_powers[0]) < n + 1:
        size = max(n + 1, BLOCK_BYTES * 2)
        _powers = tuple(np.cumprod(np.concatenate([np.ones(1, U64), np.full(size - 1, b, U64)]), dtype=U64)
                        for b in (BASE, _INVERSE))
    return _powers


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of the bytes of each span."""
    up, down = _power_tables(len(data))
    sums = np.zeros(len(data) + 1, U64)
    np.cumsum((data.astype(U64) + U64(1)) * up[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(U64))


def shingles(words: np.ndarray, first: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``n`` words of one text, and each text's first one.

    A text with fewer words, but at least one, gives one shingle of all its words.
    """
    counts = np.diff(first)
    many = np.where(counts == 0, 0, np.maximum(counts - n + 1, 1))
    begin = np.concatenate([np.zeros(1, np.int64), np.cumsum(many)])
    at = np.arange(begin[-1]) + np.repeat(first[:-1] - begin[:-1], many)
    last = np.repeat(first[1:], many)
    out = mix(words[at] + U64(n))
    for k in range(1, n):
        inside = at + k < last
        out = np.where(inside, joined(out, words[np.minimum(at + k, len(words) - 1)]), out)
    return out, begin
