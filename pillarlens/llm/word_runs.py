"""Periodic runs of words in whole texts, and texts with their repetitions collapsed.

The words of a batch of texts are compressed into a run-length grammar by recompression: each round first replaces every
block of one repeated symbol and then every adjacent pair whose symbols fall into a left and a right class. Equal passages
are compressed alike but for a few symbols at their edges, so the longest common extension of two places is found by
climbing the grammar while the symbols agree and coming down where they part. A run of period q covers a point of a grid
whose steps grow with q; the extensions of that point and the one q words on give the run exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pillarlens.llm import arrow, wordhash

# A run has at least so many words, and so many times its period.
LEAST_WORDS, LEAST_PERIODS = 24, 3
# Grid points compared at a time.
POINTS = 1 << 20
_MUL = np.uint64(0x9E3779B97F4A7C15)
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


class Grammar:
    """Levels of ever shorter strings of 64-bit symbols; equal symbols stand for equal words.

    The string must begin and end with symbols that occur nowhere else in it."""

    def __init__(self, symbols: np.ndarray):
        # Per level: symbols, place in the level above, first place in the level below, and for a level whose blocks
        # are replaced next the end of each place's block (else None and whether a place is the second of its pair).
        self.symbols, self.parent, self.first, self.block_end, self.second = [symbols], [], [np.zeros(0, int)], [], []
        while len(symbols) > 1:
            same = symbols[1:] == symbols[:-1]
            if same.any():
                begins = np.flatnonzero(np.concatenate([[True], ~same]))
                sizes = np.diff(np.append(begins, len(symbols)))
                name = wordhash.mix(symbols[begins] * _MUL + sizes.astype(np.uint64))
                above = np.where(sizes == 1, symbols[begins], name)
                self._add(symbols, above, begins, sizes, np.repeat(begins + sizes, sizes), None)
                symbols = above
                if len(symbols) == 1:
                    break
            left = wordhash.mix(symbols + np.uint64(len(self.parent))) >> np.uint64(63) == 0
            second = np.concatenate([[False], left[:-1] & ~left[1:]])
            if not second.any():
                # All classes happened to be in the wrong order; the next round deals them anew.
                second[1] = len(symbols) == 2
            begins = np.flatnonzero(~second)
            sizes = np.diff(np.append(begins, len(symbols)))
            pair = wordhash.mix(symbols[begins] ^ wordhash.mix(symbols[begins + sizes - 1] + _MUL))
            above = np.where(sizes == 1, symbols[begins], pair)
            self._add(symbols, above, begins, sizes, None, second)
            symbols = above

    def _add(self, symbols, above, begins, sizes, block_end, second) -> None:
        self.parent.append(np.repeat(np.arange(len(above)), sizes))
        self.first.append(begins)
        self.symbols.append(above)
        self.block_end.append(block_end)
        self.second.append(second)

    def extension(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words from place a on equal those from b on, for many pairs of different places at once."""
        start, query = a, np.arange(len(a))
        parted: list[tuple] = []
        for symbols, parent, block_end, second in zip(self.symbols, self.parent, self.block_end, self.second, strict=False):
            if not len(query):
                break
            same = symbols[a] == symbols[b]
            if block_end is not None:
                left = np.where(same, np.minimum(block_end[a] - a, block_end[b] - b), 0)
                up = same & (block_end[a] - a == block_end[b] - b)
            else:
                left = same.astype(int)
                up = same & (symbols[a + same] == symbols[b + same])
            a, b = a + left, b + left
            parted.append((query[~up], a[~up], b[~up]))
            query, a, b = query[up], a[up], b[up]
            if second is not None:
                a, b = a + second[a], b + second[b]
            a, b = parent[a], parent[b]
        query, a, b = (np.zeros(0, int),) * 3
        for level in range(len(parted) - 1, -1, -1):
            if len(query):
                a, b = self.first[level + 1][a], self.first[level + 1][b]
                symbols, block_end = self.symbols[level], self.block_end[level]
                same = symbols[a] == symbols[b]
                step = same if block_end is None else np.where(same, np.minimum(block_end[a] - a, block_end[b] - b), 0)
                a, b = a + step, b + step
            query, a, b = (np.concatenate(x) for x in zip((query, a, b), parted[level], strict=True))
        found = np.zeros(len(start), np.int64)
        found[query] = a - start[query]
        return found


def grid(sizes: np.ndarray, least_words: int, least_periods: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(text, word, period) of the points to compare: every run of a text with so many words covers one of its period.

    The places of a run that equal the word q on number at least its length less q, so a grid with such steps meets them."""
    periods = np.where(sizes >= least_words, sizes // least_periods, 0)
    first = np.concatenate([[0], np.cumsum(periods)])
    lo = 0
    while lo < first[-1]:
        # A slice of (text, period) pairs, then of its points.
        hi = min(lo + POINTS // 4, int(first[-1]))
        pair = np.arange(lo, hi)
        text = np.searchsorted(first, pair, "right") - 1
        period = pair - first[text] + 1
        step = np.maximum(least_words - period, (least_periods - 1) * period)
        points = -(-(sizes[text] - period) // step)
        ends = np.cumsum(points)
        at = 0
        while at < len(pair):
            to = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + POINTS, "right")))
            n = points[at:to]
            nth = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            yield np.repeat(text[at:to], n), nth * np.repeat(step[at:to], n), np.repeat(period[at:to], n)
            at = to
        lo = hi


def runs_of(words: np.ndarray, first: np.ndarray, least_words: int = LEAST_WORDS, least_periods: int = LEAST_PERIODS) -> np.ndarray:
    """Rows (text, start, length, period) of all runs, in that order, from word hashes and each text's first word."""
    sizes = np.diff(first)
    # Every text stands between two marks of its own.
    marks = wordhash.mix(np.arange(len(sizes) + 1, dtype=np.uint64) + np.uint64(1 << 40))
    symbols = np.insert(words, first, marks)
    begin = first[:-1] + np.arange(len(sizes)) + 1
    forward = backward = None
    found = [np.zeros((0, 4), np.int64)]
    for text, word, period in grid(sizes, least_words, least_periods):
        at = begin[text] + word
        alike = np.flatnonzero(symbols[at] == symbols[at + period])
        if not len(alike):
            continue
        text, at, period = text[alike], at[alike], period[alike]
        if forward is None:
            forward, backward = Grammar(symbols), Grammar(symbols[::-1].copy())
        after = forward.extension(at, at + period)
        last = len(symbols) - 1
        before = backward.extension(last - (at + period) + 1, last - at + 1)
        length = before + after + period
        whole = length >= np.maximum(least_words, least_periods * period)
        rows = np.stack([text, at - before - begin[text], length, period], 1)[whole]
        found.append(np.unique(rows, axis=0))
    rows = np.unique(np.concatenate(found), axis=0)
    # Multiples of a run's period give the same stretch; the smallest comes first.
    new = np.ones(len(rows), bool)
    new[1:] = (rows[1:, :3] != rows[:-1, :3]).any(axis=1)
    rows = rows[new]
    return rows[np.lexsort((rows[:, 3], rows[:, 1], rows[:, 0]))]


def collapse_runs(docs: DataFrame, least_words: int = LEAST_WORDS, least_periods: int = LEAST_PERIODS) -> DataFrame:
    """docs with runs, an array of (start, length, period) in words, and collapsed, the text with each run's first period only.

    A run is a longest stretch of words of which those `period` apart are equal, with the smallest such period, at least
    `least_words` words and `least_periods` periods long. Words are separated by ASCII white space and compared exactly;
    collapsed joins those kept by single spaces. A null or empty text has no runs and collapses to an empty one. Rows are
    independent of each other, so repeated ones give equal results; a text is read whole, however long it is. Columns of
    docs named runs or collapsed are replaced."""

    def compute(texts: pa.Array) -> list:
        data, offsets = wordhash.text_buffer(texts)
        starts, ends, first = wordhash.word_spans(data, offsets)
        rows = runs_of(wordhash.SpanHasher(data)(starts, ends), first, least_words, least_periods)
        bounds = np.searchsorted(rows[:, 0], np.arange(len(texts) + 1))
        raw, collapsed = data.tobytes(), []
        for i in range(len(texts)):
            words = raw[offsets[i] : offsets[i + 1]].split()
            if bounds[i] < bounds[i + 1]:
                change = np.zeros(len(words) + 1, np.int64)
                _, start, length, period = rows[bounds[i] : bounds[i + 1]].T
                np.add.at(change, start + period, 1)
                np.add.at(change, start + length, -1)
                words = compress(words, np.cumsum(change[:-1]) == 0)
            collapsed.append(b" ".join(words))
        values = pa.StructArray.from_arrays([pa.array(c) for c in rows[:, 1:].T.copy()], fields=list(_RUN))
        return [pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values), pa.array(collapsed, pa.binary()).cast(pa.string())]

    fields = "runs array<struct<start: long, length: long, period: long>>, collapsed string"
    return arrow.with_text_columns(docs, lambda: compute, fields)
