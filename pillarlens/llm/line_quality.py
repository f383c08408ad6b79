"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad. Its features describe its characters and words and those of the lines beside it, and the
chain makes neighbouring lines agree. A document's quality is the mean probability of its lines being bad, weighted by
their length, put on a calibrated scale.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pillarlens import session
from pillarlens.llm import arrow, wordhash
from pillarlens.llm.labelled import fit_logistic, labelled_sample, sigmoid

# Labelled documents that the model is fitted on, at most.
SAMPLE_ROWS = 4000
# Longer documents are fitted in pieces of so many lines; they are scored whole.
FITTED_LINES = 64
SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&<>@^~=+_{}[]\\", np.uint8))


class Field(NamedTuple):
    weights: np.ndarray  # of a line's features for the state "bad"
    change: np.ndarray  # 2 x 2 scores of a line's state after the previous one's
    scale: np.ndarray  # calibration of the document's score: intercept and slope


def line_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One row of features per line, the length of each line in bytes, and each text's first line."""
    data, offsets = wordhash.text_buffer(texts)
    starts, ends, first_line = wordhash.line_spans(data, offsets)
    word_start, word_end, first_word = wordhash.word_spans(data, offsets)
    words = wordhash.SpanHasher(data, lower=True)(word_start, word_end)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(first_line))
    size = np.maximum(ends - starts, 1)
    at = np.searchsorted(word_start, starts), np.searchsorted(word_start, ends)
    n_words = at[1] - at[0]

    def share(flags: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(flags)])
        return (sums[ends] - sums[starts]) / size

    def word_share(flags: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(flags)])
        return (sums[at[1]] - sums[at[0]]) / np.maximum(n_words, 1)

    same = np.zeros(len(words), bool)
    same[1:] = words[1:] == words[:-1]
    same[first_word[:-1][first_word[:-1] < len(words)]] = False
    keys = wordhash.mix(words + np.repeat(np.arange(len(offsets) - 1), np.diff(first_word)).astype(np.uint64))
    again = np.ones(len(words), bool)
    again[np.unique(keys, return_index=True)[1]] = False
    lines = wordhash.mix(wordhash.SpanHasher(data)(starts, ends) + row.astype(np.uint64))
    repeated = np.ones(len(lines), bool)
    repeated[np.unique(lines, return_index=True)[1]] = False
    own = np.column_stack([
        share(SYMBOLS[data]), share(data == ord("|")), share(data == ord("!")), share((data >= 65) & (data <= 90)),
        share((data >= 48) & (data <= 57)), word_share(same), word_share(again) * np.minimum(n_words / 50, 1), repeated & (n_words > 0),
        np.minimum(size / np.maximum(n_words, 1), 40) / 10, np.log1p(n_words) / 5, n_words == 0,
    ]).astype(float)
    own[:, :6] = np.sqrt(own[:, :6])
    before, after = np.zeros_like(own), np.zeros_like(own)
    before[1:], after[:-1] = own[:-1], own[1:]
    before[first_line[:-1]] = 0
    after[first_line[1:] - 1] = 0
    return np.column_stack([np.ones(len(own)), own, before, after]), size, first_line


def marginals(bad: np.ndarray, change: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of each line being bad, and expected counts of each pair of neighbouring states.

    bad holds each line's score for that state. The forward and backward passes run over all chains at once, line
    number by line number."""
    order = np.argsort(-np.diff(first), kind="stable")
    starts, sizes = first[:-1][order], np.diff(first)[order]
    longest = int(sizes[0]) if len(sizes) else 0
    active = np.searchsorted(-sizes, -np.arange(longest), "left")
    emit = np.column_stack([np.zeros(len(bad)), bad])
    ahead, back = np.zeros((len(bad), 2)), np.zeros((len(bad), 2))
    for t in range(longest):
        at = starts[: active[t]] + t
        ahead[at] = emit[at] if t == 0 else emit[at] + np.logaddexp(*(ahead[at - 1][:, s, None] + change[s] for s in (0, 1)))
        ahead[at] -= ahead[at].max(axis=1, keepdims=True)
    for t in range(longest - 2, -1, -1):
        at = starts[: active[t + 1]] + t
        later = emit[at + 1] + back[at + 1]
        back[at] = np.logaddexp(*(later[:, s, None] + change[:, s] for s in (0, 1)))
        back[at] -= back[at].max(axis=1, keepdims=True)
    total = ahead + back
    inner = np.ones(len(bad), bool)
    inner[first[:-1]] = False
    at = np.flatnonzero(inner)
    pairs = ahead[at - 1][:, :, None] + change + (emit[at] + back[at])[:, None, :]
    pairs = np.exp(pairs - pairs.max(axis=(1, 2), keepdims=True))
    pairs /= pairs.sum(axis=(1, 2), keepdims=True)
    return sigmoid(total[:, 1] - total[:, 0]), pairs.sum(axis=0)


def document_evidence(field: Field, features: np.ndarray, size: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Length-weighted mean probability of bad lines per document, as log-odds."""
    bad, _ = marginals(features @ field.weights, field.change, first)
    mean = np.add.reduceat(bad * size, first[:-1]) / np.add.reduceat(size, first[:-1])
    return np.log((mean + 1e-3) / (1 - mean + 1e-3))


def fit(docs: DataFrame, labels: DataFrame, label: str = "quality", sample_rows: int = SAMPLE_ROWS) -> Field:
    """Fit on at most sample_rows documents whose label is 1 (good) or 0 (bad); lines take their document's label."""
    session.ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi in wordhash.chunks(batch.column(0)):
                features, size, first = line_features(batch.column(0).slice(lo, hi - lo))
                columns = [pa.array(list(np.split(x.ravel(), first[1:-1] * (x.size // len(x))))) for x in (features, size.astype(float))]
                yield pa.RecordBatch.from_arrays([*columns, batch.column(1).slice(lo, hi - lo)], ["x", "size", "label"])

    found = labelled_sample(docs, labels, label, sample_rows).select("text", "label")
    rows = found.mapInArrow(run, "x array<double>, size array<double>, label int").toPandas()
    if not len(rows):
        n = line_features(pa.array([""]))[0].shape[1]
        return Field(np.zeros(n), np.zeros((2, 2)), np.zeros(2))
    lengths = np.array([len(s) for s in rows["size"]])
    size = np.concatenate(rows["size"].to_numpy())
    x = np.concatenate(rows["x"].to_numpy()).reshape(len(size), -1)
    first = np.concatenate([[0], np.cumsum(lengths)])
    y = 1.0 - rows["label"].to_numpy()
    state = np.repeat(y, lengths).astype(int)
    pieces = np.concatenate([np.arange(a, b, FITTED_LINES) for a, b in zip(first, first[1:], strict=False)] + [[len(x)]]).astype(int)
    inner = np.setdiff1d(np.arange(len(x)), pieces)
    seen = np.bincount(2 * state[inner - 1] + state[inner], minlength=4).reshape(2, 2)
    w, change = np.zeros(x.shape[1]), np.zeros((2, 2))
    moment, power = np.zeros(len(w) + 4), np.zeros(len(w) + 4)
    for step in range(1, 201):
        p, pairs = marginals(x @ w, change, pieces)
        slope = np.concatenate([x.T @ (p - state) + 0.1 * w, (pairs - seen).ravel() + 0.1 * change.ravel()]) / len(x)
        moment, power = 0.9 * moment + 0.1 * slope, 0.99 * power + 0.01 * slope**2
        move = 0.15 * (moment / (1 - 0.9**step)) / (np.sqrt(power / (1 - 0.99**step)) + 1e-8)
        w, change = w - move[: len(w)], change - move[len(w) :].reshape(2, 2)
    raw = Field(w, change, np.zeros(2))
    return raw._replace(scale=fit_logistic(document_evidence(raw, x, size, first)[:, None], 1 - y, 0.01))


def score_quality(docs: DataFrame, field: Field) -> DataFrame:
    """docs with score, the probability that a document is good. A null or empty text is scored as one empty line."""

    def make():
        def compute(texts: pa.Array) -> list:
            return [sigmoid(field.scale[0] + field.scale[1] * document_evidence(field, *line_features(texts)))]

        return compute

    return arrow.with_text_columns(docs, make, "score double")
