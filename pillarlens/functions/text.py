"""Text columns: white-space tokens, hashed term buckets and the noun-string format."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters Python's str.split() treats as white space: U+0009-U+000D, U+001C-U+0020, U+0085,
# U+00A0, U+1680, U+2000-U+200A, U+2028, U+2029, U+202F, U+205F and U+3000.
WHITESPACE = "".join(map(chr, [
    *range(0x09, 0x0E), *range(0x1C, 0x21), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000,
]))

NUM_BUCKETS = 100


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokens(text: str | Column) -> Column:
    """Split text on runs of white space, in order: no empty tokens, no case folding, no trimming.

    A null text gives null; an empty or white-space-only text gives an empty array.

    Any white space first becomes a space: splitting at one plain character takes no regular expression."""
    return F.array_remove(F.split(F.translate(_col(text), WHITESPACE, " " * len(WHITESPACE)), " "), "")


def term_hash(term: str | Column) -> Column:
    """The first 8 hex digits of MD5 over a term's UTF-8 bytes, as a number."""
    return F.conv(F.substring(F.md5(_col(term)), 1, 8), 16, 10).cast("bigint")


def token_buckets(columns: Sequence[str], num_buckets: int = NUM_BUCKETS) -> Column:
    """Hash buckets of an article's tokens, in order: its column ``buckets`` where that is at hand, else computed."""
    if "buckets" in columns and num_buckets == NUM_BUCKETS:
        return F.col("buckets")
    return F.transform("tokens", lambda t: bucket(t, num_buckets))


def bucket(term: str | Column, num_buckets: int = NUM_BUCKETS) -> Column:
    """Hash bucket of a term: its hash modulo num_buckets."""
    return (term_hash(term) % F.lit(num_buckets)).cast("int")


def join_nouns(nouns: str | Column) -> Column:
    """The preprocessed-summary format: each noun preceded by one space, joined with nothing."""
    return F.array_join(F.transform(_col(nouns), lambda n: F.concat(F.lit(" "), n)), "")


def words(text: str | Column) -> Column:
    """Words for noun extraction; the same white-space rule as tokens."""
    return tokens(text)
