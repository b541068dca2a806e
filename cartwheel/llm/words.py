"""Word spans and rolling hashes over the UTF-8 bytes of an Arrow text column.

Texts are never turned into Python strings: an Arrow string column already is
one run of bytes with offsets, so words, n-grams and lines of a whole batch
are found and hashed with a few numpy passes. Batches are walked in blocks of
whole texts, which bounds the memory of the intermediate arrays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 2 << 20
PIECE = 1 << 14

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER_ASCII = np.arange(256, dtype=np.uint8)
LOWER_ASCII[65:91] += 32

_random = np.random.default_rng(20)
_BYTE = _random.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = _random.integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_POWER = np.cumprod(np.full(PIECE, 0x9E3779B97F4A7C15, np.uint64))
_INVERSE = np.cumprod(np.append(np.uint64(1), np.full(PIECE - 1, pow(0x9E3779B97F4A7C15, -1, 1 << 64), np.uint64)))
_RUN = 16 * PIECE
_RUN_POWER = np.tile(_POWER, 16)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts in a row, and where each begins (one offset more than texts); null counts as empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    return np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8), offsets


def blocks(offsets: np.ndarray, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Runs of texts of at most ``limit`` bytes together; a longer text is a run of its own."""
    i, n = 0, len(offsets) - 1
    while i < n:
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + limit, "right")) - 1)
        yield i, min(j, n)
        i = min(j, n)


def spans(apart: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Begin, end and text index of every run of bytes that are not ``apart``; no run crosses a text's start."""
    inside = ~apart
    cut = np.zeros(len(apart) + 1, bool)
    cut[starts] = True
    first, last = inside.copy(), inside.copy()
    first[1:] &= apart[:-1] | cut[1:-1]
    last[:-1] &= apart[1:] | cut[1:-1]
    begin = np.flatnonzero(first)
    return begin, np.flatnonzero(last) + 1, np.searchsorted(starts, begin, "right") - 1


def _weighted(values: np.ndarray, begin: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Sum of values times a power of their place, for every span; spans hold 1 to PIECE values."""
    out = np.empty(len(begin), np.uint64)
    total = np.concatenate([[0], np.cumsum(length)])
    i = 0
    while i < len(begin):
        j = max(i + 1, int(np.searchsorted(total, total[i] + (1 << 20), "right")) - 1)
        at = np.arange(total[j] - total[i]) - np.repeat(total[i:j] - total[i], length[i:j])
        v = values[np.repeat(begin[i:j], length[i:j]) + at]
        v = (_BYTE[v] if v.dtype == np.uint8 else v) * _POWER[at]
        out[i:j] = np.add.reduceat(v, total[i:j] - total[i])
        i = j
    return out


def _byte_sums(data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The sums of :func:`_weighted` for spans of bytes in order, as differences of running totals."""
    out = np.empty(len(begin), np.uint64)
    for at in range(0, len(data), _RUN):
        i, j = np.searchsorted(begin, [at, at + _RUN])
        values = _BYTE[data[at : at + _RUN]]
        values *= _RUN_POWER[: len(values)]
        total = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values, out=total[1:])
        out[i:j] = (total[np.minimum(end[i:j] - at, len(values))] - total[begin[i:j] - at]) * _INVERSE[begin[i:j] % PIECE]
    across = np.flatnonzero(begin // PIECE != (end - 1) // PIECE)  # powers start anew every PIECE bytes
    out[across] = _weighted(data, begin[across], end[across] - begin[across])
    return out


def span_hashes(data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of every non-empty span, equal for equal bytes."""
    length = end - begin
    if not len(length):
        return np.zeros(0, np.uint64)
    if length.max() <= PIECE:
        dense = 2 * length.sum() > len(data) and (begin[1:] >= begin[:-1]).all()
        sums = _byte_sums(data, begin, end) if dense else _weighted(data, begin, length)
        return mix(sums + length.astype(np.uint64))
    pieces = -(-length // PIECE)
    first = np.cumsum(pieces) - pieces
    at = np.arange(pieces.sum()) - np.repeat(first, pieces)
    b = np.repeat(begin, pieces) + at * PIECE
    h = mix(_weighted(data, b, np.minimum(b + PIECE, np.repeat(end, pieces)) - b))
    whole = h[first].copy()
    long = np.flatnonzero(pieces > 1)
    for i in long:  # a few very long spans
        whole[i] = np.add.reduce(h[first[i] : first[i] + pieces[i]] * (2 * np.arange(pieces[i], dtype=np.uint64) + np.uint64(1)))
    short = pieces == 1
    whole[short] = _weighted(data, begin[short], length[short]) if short.any() else 0
    return mix(whole + length.astype(np.uint64))


def ngram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of every run of ``n`` consecutive word hashes; shorter input has none."""
    count = max(0, len(words) - n + 1)
    out = np.full(count, n, np.uint64)
    for k in range(n):
        out += words[k : k + count] * _STEP[k]
    return mix(out)
