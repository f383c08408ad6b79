"""Monthly E/S/G keyword counters per company, zero months included."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pillarlens.functions import calendar, text
from pillarlens.operators import tokens
from pillarlens.schemas import COUNTERS

PILLAR_FLAGS = ["e", "s", "g"]
# Counter name -> (pillar flag column, predicted class).
COUNTER_SPEC = {"eg": ("e", 1), "eb": ("e", 0), "sg": ("s", 1), "sb": ("s", 0), "gg": ("g", 1), "gb": ("g", 0)}


def company_months(companies: DataFrame, first: str = calendar.FIRST_MONTH, last: str = calendar.LAST_MONTH) -> DataFrame:
    """Every company with every calendar month (corp, time), generated per company row: no join."""
    return companies.select("corp", F.explode(calendar.months_between_inclusive(first, last)).alias("time"))


def condensed(tokenized: DataFrame, flags: DataFrame) -> DataFrame:
    """tokenized with what scoring reads of an article in place of its tokens: their hash buckets, and its keywords e, s and g.

    Text is split and hashed once here, however often the articles are then scored."""
    rows = flags.collect()
    listed = {p: [r["term"] for r in rows if r[p]] for p in PILLAR_FLAGS}
    buckets = F.transform("tokens", lambda t: text.bucket(t).cast("tinyint"))
    # All tokens are looked up once; each pillar then goes through the few that are keywords.
    keywords = F.filter("tokens", lambda t: t.isin(sorted({term for terms in listed.values() for term in terms})))
    return tokenized.withColumns({"buckets": buckets, "tokens": keywords}).withColumns(tokens.keyword_hits("tokens", listed)).drop("tokens")


def keyword_counts(classified: DataFrame, flags: DataFrame | None, copies: str | None = None) -> DataFrame:
    """Six counters per (corp, time): eg are E-term occurrences in articles predicted 1, eb in those predicted 0, and so on.

    classified has corp, time, prediction and tokens; flags has each keyword's e, s and g. An article counts once, or
    as often as its column copies says (negative to take it back). Only keywords go on to the sums, which begin where
    the articles lie. Without flags, classified has each article's keywords already counted (see condensed)."""
    n = (F.col(copies) if copies else F.lit(1)).alias("n")
    if flags is None:
        found = classified.select("corp", "time", "prediction", n, *PILLAR_FLAGS)
    else:
        found = classified.select("corp", "time", "prediction", n, F.explode("tokens").alias("term")).join(flags, "term")
    sums = [
        F.sum(F.when(F.col("prediction") == cls, F.col(flag) * F.col("n")).otherwise(0)).cast("bigint").alias(name)
        for name, (flag, cls) in COUNTER_SPEC.items()
    ]
    return found.groupBy("corp", "time").agg(*sums)


def monthly_counters(classified: DataFrame, flags: DataFrame | None, grid: DataFrame) -> DataFrame:
    """The keyword counters of every grid row (corp, time); rows without articles give zeros, other months count nowhere."""
    counted = keyword_counts(classified.where(calendar.is_valid_month("time")), flags)
    out = grid.join(counted, ["corp", "time"], "left").fillna(0, subset=COUNTERS)
    return out.select(
        "corp", calendar.year_of("time").alias("year"), calendar.month_of("time").alias("month"), *COUNTERS
    )


def article_counts(classified: DataFrame, grid: DataFrame) -> DataFrame:
    """Articles predicted 1 (n_pos) and 0 (n_neg) per grid row, zeros included."""
    counted = classified.groupBy("corp", "time").agg(
        F.sum((F.col("prediction") == 1).cast("int")).cast("bigint").alias("n_pos"),
        F.sum((F.col("prediction") == 0).cast("int")).cast("bigint").alias("n_neg"),
    )
    return grid.join(counted, ["corp", "time"], "left").fillna(0, subset=["n_pos", "n_neg"])
