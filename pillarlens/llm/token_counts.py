"""Token counts of whole texts, without moving or storing any token.

Each worker looks a word's pre-tokens up in a broadcast table of lengths of frequent pre-tokens. Those it lacks are
encoded once and kept in the worker's own cache. Nothing is shuffled.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pillarlens.llm import arrow, vocabulary


# Pre-tokens that a worker keeps beyond the broadcast table; it starts anew when they are reached.
RARE_LIMIT = 800_000


def frequent_lengths(encoder: vocabulary.Encoder) -> dict[str, int]:
    """Token count of each pre-token that the vocabulary spells, as it stands, after a space and with a capital.

    A BPE vocabulary holds the most frequent strings of its training text, so it names the frequent pre-tokens. The
    table has at most four entries per vocabulary entry, whatever the size of the corpus."""
    whole = regex.compile(vocabulary.PRETOKEN).fullmatch
    seen: dict[str, int] = {}
    for token in encoder.tokens:
        word = token.decode("utf-8", "ignore").strip()
        for form in (word, " " + word, word.capitalize(), " " + word.capitalize()):
            if word and form not in seen and whole(form):
                seen[form] = len(encoder.ordinary(form))
    return seen


def token_counts(docs: DataFrame, vocabulary_file: str | None = None, limit: int = 512) -> DataFrame:
    """docs with n_bytes, n_tokens and over_limit (n_tokens > limit) of each text.

    Counts are those of the tokenizers library for a byte-level BPE file, without added begin or end tokens. A special
    token's string inside a text counts as that one token. A null or empty text has 0 bytes and 0 tokens."""
    spark = docs.sparkSession
    content = vocabulary.read_vocabulary(vocabulary_file)
    shared = spark.sparkContext.broadcast((content, frequent_lengths(vocabulary.Encoder(content))))

    def make():
        content, frequent = shared.value
        encoder = vocabulary.Encoder(content)
        split = regex.compile(vocabulary.PRETOKEN).findall
        rare: dict[str, int] = {}

        def length(pretoken: str) -> int:
            n = frequent.get(pretoken) or rare.get(pretoken)
            if not n:
                if len(rare) >= RARE_LIMIT:
                    rare.clear()
                n = rare[pretoken] = len(encoder.ordinary(pretoken))
            return n

        cached = vocabulary.WordCache(lambda word: sum(map(length, split(" " + word))))

        def count(text: str) -> int:
            first, *rest = text.split(" ")
            if vocabulary.joins_next(first):
                return len(encoder.ordinary(text))
            try:
                return len(encoder.ordinary(first)) + sum(map(cached.__getitem__, rest))
            except TypeError:
                return len(encoder.ordinary(text))

        def total(text: str | None) -> int:
            return sum(1 if p in encoder.special else count(p) for p in encoder.parts(text)) if text else 0

        def compute(texts: pa.Array) -> list:
            return [np.fromiter(map(total, texts.to_pylist()), np.int64, len(texts))]

        return compute

    counted = arrow.with_text_columns(docs.drop("n_bytes", "over_limit"), make, "n_tokens long")
    return counted.withColumns(
        {"n_bytes": F.coalesce(F.octet_length("text").cast("long"), F.lit(0).cast("long")), "over_limit": F.col("n_tokens") > limit}
    )
