"""Broadcast only behind an explicit size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension table (rows) shipped whole to every executor. Beyond it the join shuffles.
MAX_BROADCAST_ROWS = 200_000


def is_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> bool:
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark df for broadcast when it has at most max_rows rows; otherwise leave the join to a shuffle.

    Meant for fixed dimension tables (lexicon, companies, dictionaries) whose count is a cheap scan.
    Tables derived from the growing data are left to adaptive execution, which makes the same
    decision from the sizes it measures at run time."""
    return F.broadcast(df) if is_small(df, max_rows) else df
