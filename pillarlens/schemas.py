"""Declared schemas of the tables the jobs read and write. Nothing is inferred on the read path."""

from __future__ import annotations

from pyspark.sql import types as T

S, L, I, TS, D, B = T.StringType(), T.LongType(), T.IntegerType(), T.TimestampType(), T.DateType(), T.BooleanType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


COMPANIES = _struct(("corp", S), ("slug", S), ("sector", S), ("listed_year", I), ("enabled", B))
LEXICON = _struct(("pillar", S), ("term", S), ("added_on", D))
NOUN_DICT = _struct(("noun", S), ("freq", L))
AGENCY_RATINGS = _struct(("corp", S), ("year", I), ("rating", S))
NEWS_NOUNS = _struct(
    ("article_id", L), ("corp", S), ("time", S), ("news", S), ("title", S), ("summary", S), ("ingested_at", TS)
)
LABELLED_NEWS = _struct(
    ("article_id", L), ("time", S), ("news", S), ("title", S), ("summary", S), ("label", S)
)
RAW_ARTICLES = _struct(
    ("article_id", L), ("corp", S), ("time", S), ("ds", S), ("start", I), ("item_pos", I),
    ("news", S), ("title", S), ("summary", S), ("crawled_at", TS),
)
SEARCH_PAGES = _struct(
    ("page_id", L), ("crawl_id", L), ("corp", S), ("time", S), ("ds", S), ("de", S), ("start", I),
    ("status", I), ("fetched_at", TS), ("html", S),
)
SCORE_LOG = _struct(
    ("log_id", L), ("corp", S), ("slug", S), ("year", S), ("month", S),
    ("eg", L), ("eb", L), ("sg", L), ("sb", L), ("gg", L), ("gb", L), ("written_at", TS),
)
RATING_CELLS = _struct(("seq", L), ("user_id", S), ("item_id", S), ("rating", S))

# Four positional columns of a headerless article file.
ARTICLE_FILE = _struct(("time", S), ("news", S), ("title", S), ("summary", S))

COUNTERS = ["eg", "eb", "sg", "sb", "gg", "gb"]
SCORES = _struct(("corp", S), ("year", S), ("month", S), *[(c, L) for c in COUNTERS])
CELLS = _struct(("row_key", S), ("family", S), ("qualifier", S), ("value", S))

TABLES = {
    "companies": COMPANIES,
    "lexicon": LEXICON,
    "noun_dict": NOUN_DICT,
    "agency_ratings": AGENCY_RATINGS,
    "news_nouns": NEWS_NOUNS,
    "labelled_news": LABELLED_NEWS,
    "raw_articles": RAW_ARTICLES,
    "search_pages": SEARCH_PAGES,
    "score_log": SCORE_LOG,
    "rating_cells": RATING_CELLS,
}
