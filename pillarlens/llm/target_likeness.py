"""Keep documents that read more like trusted text than like the raw corpus.

Words and word pairs are hashed into buckets. One pass over all documents counts the buckets twice: for the raw corpus
and for the trusted documents. The score of a document is the mean log-likelihood ratio of its buckets under the two
multinomials, and a fixed threshold decides. Plain rules on counts reject broken texts first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pillarlens import session
from pillarlens.llm import arrow, wordhash
from pillarlens.operators import sizing

BUCKETS = 1 << 14
# Weight of the corpus distribution mixed into the trusted one, as a share of the trusted n-grams. An n-gram that trusted
# text lacks then costs at most log(0.2 / 1.2).
PRIOR = 0.2
# Mean log-likelihood ratio per n-gram below which a document is dropped.
THRESHOLD = -0.25
# Up to so many trusted ids (about 16 MB) are sent to every executor; more are joined by a shuffle.
MAX_TRUSTED_BROADCAST = 1_000_000
SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))


def buckets(words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of every word, then of every word pair within a row, and each one's row."""
    pairs, at = wordhash.windows(words, first, 2)
    row = np.repeat(np.arange(len(first) - 1), np.diff(first))
    return (np.concatenate([words, pairs]) & np.uint64(BUCKETS - 1)).astype(np.int64), np.concatenate([row, row[at]])


def hashed_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = wordhash.text_buffer(texts)
    starts, ends, first = wordhash.word_spans(data, offsets)
    return wordhash.SpanHasher(data, lower=True)(starts, ends), first


def bucket_counts(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """(bucket, corpus, target): occurrences in all documents and in those whose doc_id is in trusted.

    Each task sends one row per bucket, so the shuffle doesn't grow with the text of a task."""
    session.ship_package(docs.sparkSession)
    ids = trusted.select("doc_id").distinct().withColumn("t", F.lit(True))
    marked = docs.select("doc_id", "text").join(sizing.broadcast_if_small(ids, MAX_TRUSTED_BROADCAST), "doc_id", "left")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, BUCKETS), np.int64)
        for batch in batches:
            target = np.array([t is True for t in batch.column(1).to_pylist()], bool)
            for lo, hi in wordhash.chunks(batch.column(0)):
                found, row = buckets(*hashed_words(batch.column(0).slice(lo, hi - lo)))
                counts[0] += np.bincount(found, minlength=BUCKETS)
                counts[1] += np.bincount(found[target[lo:hi][row]], minlength=BUCKETS)
        seen = np.flatnonzero(counts[0])
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (seen, *counts[:, seen])], ["bucket", "corpus", "target"])

    partial = marked.select("text", "t").mapInArrow(run, "bucket long, corpus long, target long")
    return partial.groupBy("bucket").agg(F.sum("corpus").alias("corpus"), F.sum("target").alias("target"))


def log_ratios(counts: DataFrame) -> np.ndarray:
    """log(P(bucket | trusted) / P(bucket | corpus)) per bucket; 0 everywhere if there is no trusted text."""
    both = np.zeros((2, BUCKETS))
    for r in counts.collect():  # at most BUCKETS rows
        both[:, r.bucket] = r.corpus, r.target
    if not both[1].any():
        return np.zeros(BUCKETS)
    corpus = (both[0] + 1) / (both[0] + 1).sum()
    n = both[1].sum()
    return np.log((both[1] + PRIOR * n * corpus) / ((1 + PRIOR) * n) / corpus)


def repeated_words(words: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Per row, the words that lie in a three-word window found twice or more in that row."""
    windows, at = wordhash.windows(words, first, 3)
    row = np.searchsorted(first, at, "right") - 1
    keys = wordhash.mix(windows + row.astype(np.uint64))
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    twice = np.zeros(len(keys), bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    inside = np.zeros(len(words), bool)
    for k in range(3):
        inside[at[twice] + k] = True
    return np.diff(np.concatenate([[0], np.cumsum(inside)])[first])


def text_counts(texts: pa.Array) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of each text; its words' hashes and their rows."""
    data, offsets = wordhash.text_buffer(texts)
    starts, ends, first = wordhash.word_spans(data, offsets)

    def per_text(flags: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(flags)])[offsets])

    exact = wordhash.SpanHasher(data)
    line_start, line_end, line_first = wordhash.line_spans(data, offsets)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(line_first))
    with_word = np.searchsorted(starts, line_end) > np.searchsorted(starts, line_start)
    lines = wordhash.mix(exact(line_start, line_end) + row.astype(np.uint64))[with_word]
    new = np.zeros(len(lines), bool)
    new[np.unique(lines, return_index=True)[1]] = True
    repeats = np.bincount(row[with_word][~new], minlength=len(offsets) - 1)
    chars = per_text(((data & 0xC0) != 0x80) & ~wordhash.SPACE[data])
    counts = [np.diff(first), chars, per_text(SYMBOLS[data]), repeats, repeated_words(exact(starts, ends), first)]
    return counts, wordhash.SpanHasher(data, lower=True)(starts, ends), first


def quality_rules(docs: DataFrame, trusted: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """docs with counts of each text, base_failed, score and kept.

    trusted has the doc_id of every trusted document. base_failed: fewer than 50 words, or more than half of them in
    repeated three-word windows. score is the mean log-likelihood ratio per n-gram (0 for a text without words).
    kept: not base_failed and score >= threshold. A null text counts as empty. With no trusted document in docs every
    score is 0."""
    spark = docs.sparkSession
    ratios = spark.sparkContext.broadcast(log_ratios(bucket_counts(docs, trusted)))

    def make():
        weights = ratios.value

        def compute(texts: pa.Array) -> list:
            counts, words, first = text_counts(texts)
            found, row = buckets(words, first)
            total = np.bincount(row, weights[found], len(texts))
            return [*(c.astype(np.int64) for c in counts), total / np.maximum(np.bincount(row, minlength=len(texts)), 1)]

        return compute

    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    plain = docs.drop("base_failed", "kept")
    scored = arrow.with_text_columns(plain, make, ", ".join(f"{n} long" for n in names) + ", score double")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return scored.withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("score") >= threshold))
