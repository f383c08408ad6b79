"""Words, lines and shingles of whole Arrow text columns as 64-bit hashes, computed with NumPy on the UTF-8 buffer.

A word is a run of bytes other than ASCII white space (space and the codes 9 to 13). The hash of a span is a
polynomial over random byte values, read off one running sum, so a batch costs a few passes over its bytes and no
Python work per word. Two different spans share a hash with a probability of about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTE = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER_BYTE = _BYTE.copy()
_LOWER_BYTE[65:91] = _BYTE[97:123]
_R = 0x9E3779B97F4A7C15
_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the odd multiplier and of its inverse modulo 2**64, at least n of each."""
    global _powers
    if len(_powers[0]) < n:
        size = max(n, CHUNK_BYTES + 1)
        tables = []
        for base in (_R, pow(_R, -1, 2**64)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            tables.append(np.cumprod(steps, dtype=np.uint64))
        _powers = tuple(tables)
    return _powers


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value (a bijection)."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h ^= h >> np.uint64(33)
    h *= np.uint64(0xC4CEB9FE1A85EC53)
    h ^= h >> np.uint64(33)
    return h


def chunks(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of about max_bytes of text each (a longer text is a range of its own), to bound memory."""
    offsets = text_buffer(texts)[1].astype(np.int64)
    lo, n = 0, len(texts)
    while lo < n:
        hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + max_bytes, "right")) - 1)
        yield lo, min(hi, n)
        lo = hi


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and each row's start in them; null counts as empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, starts, data = texts.buffers()
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(starts, kind, len(texts) + 1, texts.offset * np.dtype(kind).itemsize)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[offsets[0] : offsets[-1]], (offsets - offsets[0]).astype(np.int64)


class SpanHasher:
    """Hashes of any spans of one byte buffer, or of 64-bit values that stand for characters."""

    def __init__(self, data: np.ndarray, lower: bool = False):
        power, self._inverse = _power_tables(len(data) + 1)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        values = data if data.dtype == np.uint64 else (_LOWER_BYTE if lower else _BYTE)[data]
        np.cumsum(values * power[: len(data)], out=self._sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._inverse[starts] + (ends - starts).astype(np.uint64))

    def runs(self, length: int, size: int | None = None) -> np.ndarray:
        """Hash of every run of length values within the first size values (all by default), by its start.

        These differ from the hashes of spans: their final mixing is left out, as only the leading bits look random."""
        size = len(self._sums) - 1 if size is None else size
        n = max(size - length + 1, 0)
        return (self._sums[length : length + n] - self._sums[:n]) * self._inverse[:n] + np.uint64(length)


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and for each row (and one past the last) the index of its first word."""
    inside = np.zeros(len(data) + 2, bool)
    np.logical_not(SPACE[data], out=inside[1:-1])
    starts, ends = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    cut = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < len(data))]
    starts[cut] |= inside[cut + 1]
    ends[cut - 1] |= inside[cut]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def line_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every newline-separated line (an empty text has one empty line), and each row's first line."""
    newlines = np.flatnonzero(data == 10)
    starts = np.concatenate([offsets[:-1], newlines + 1])
    ends = np.concatenate([newlines, offsets[1:]])
    row = np.concatenate([np.arange(len(offsets) - 1), np.searchsorted(offsets, newlines, "right") - 1])
    starts = starts[np.lexsort((starts, row))]
    end_row = np.concatenate([row[len(offsets) - 1 :], np.arange(len(offsets) - 1)])
    ends = ends[np.lexsort((ends, end_row))]
    counts = np.bincount(row, minlength=len(offsets) - 1)
    return starts, ends, np.concatenate([[0], np.cumsum(counts)])


def windows(words: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of size words within one row, and the index of each run's first word."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    h = words[:n].copy()
    for k in range(1, size):
        h *= np.uint64(_R)
        h += words[k : k + n]
    row_end = np.repeat(first[1:], np.diff(first))[:n]
    at = np.flatnonzero(np.arange(n) + size <= row_end)
    return mix(h[at]), at


def shingle_sets(texts: pa.Array, size: int = 5) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct hashes of its runs of size lower-cased words.

    A text with fewer words has its whole word sequence as its one shingle; one without words has none."""
    data, offsets = text_buffer(texts)
    starts, ends, first = word_spans(data, offsets)
    words = SpanHasher(data, lower=True)(starts, ends)
    hashes, at = windows(words, first, size)
    bounds = np.searchsorted(at, first)
    for row in range(len(offsets) - 1):
        lo, hi = first[row], first[row + 1]
        if 0 < hi - lo < size:
            yield windows(words[lo:hi], np.array([0, hi - lo]), hi - lo)[0] + np.uint64(hi - lo)
        else:
            yield np.unique(hashes[bounds[row] : bounds[row + 1]])
