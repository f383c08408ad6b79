"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = [
    "companies", "lexicon", "noun_dict", "agency_ratings", "news_nouns", "labelled_news",
    "raw_articles", "search_pages", "score_log", "rating_cells",
]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def rows_of_spark(df, columns=None):
    columns = columns or df.columns
    return [tuple(r[c] for c in columns) for r in df.select(*columns).collect()]


def multiset_diff(left, right, digits: int = 6):
    a = Counter(tuple(_norm(v, digits) for v in r) for r in left)
    b = Counter(tuple(_norm(v, digits) for v in r) for r in right)
    return a - b, b - a


def assert_same(spark_df, con, sql: str, digits: int = 6, columns=None):
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    duck_rows = cur.fetchall()
    columns = columns or spark_df.columns
    assert [c.lower() for c in names] == [c.lower() for c in columns], (names, columns)
    only_spark, only_duck = multiset_diff(rows_of_spark(spark_df, columns), duck_rows, digits)
    assert not only_spark and not only_duck, (
        f"spark-only {sum(only_spark.values())}: {list(only_spark)[:3]}; "
        f"duckdb-only {sum(only_duck.values())}: {list(only_duck)[:3]}"
    )
    return len(duck_rows)
