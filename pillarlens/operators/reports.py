"""Score-table reports: the current row per company and month, yearly trends, rating groups, gaps and long form."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pillarlens.functions import calendar
from pillarlens.schemas import COUNTERS

LATEST_COLUMNS = ["corp", "slug", "year", "month", *COUNTERS, "written_at"]
# The score table also keeps the log row that a score came from, which decides between equal times.
STORED_COLUMNS = [*LATEST_COLUMNS, "log_id"]


def padded_month(month: str = "month"):
    """Month text read as a number and written back with two digits: '3' and '03' are the same month."""
    return F.lpad(F.col(month).try_cast("int").cast("string"), 2, "0")


def latest_scores(log: DataFrame, companies: DataFrame) -> DataFrame:
    """One row per (slug, year, month): the run with the latest written_at, ties to the larger log_id.

    A max over a struct per key is a partial aggregate, so a month rewritten by many runs is combined
    map-side. corp comes from the companies table by slug, also where the log row has none."""
    keyed = log.withColumn("month", padded_month())
    packed = F.struct("written_at", "log_id", *COUNTERS)
    latest = keyed.groupBy("slug", "year", "month").agg(F.max(packed).alias("k"))
    flat = latest.select("slug", "year", "month", *[F.col(f"k.{c}").alias(c) for c in [*COUNTERS, "written_at", "log_id"]])
    names = companies.select("slug", "corp")
    return flat.join(names, "slug", "left").select(*STORED_COLUMNS)


def score_versions(log: DataFrame, companies: DataFrame) -> DataFrame:
    """Every state that a company month's score has had, with the time from which and until which it was current.

    Of rows written at the same time the one with the largest log_id counts, and a row that repeats the counters before
    it opens no version. At any time, the version then current is what latest_scores gives for the log written so far."""
    keys = ["slug", "year", "month"]
    keyed = log.withColumn("month", padded_month())
    at_once = keyed.groupBy(*keys, "written_at").agg(F.max(F.struct("log_id", *COUNTERS)).alias("k"))
    rows = at_once.select(*keys, F.col("written_at").alias("valid_from"), F.struct(*[F.col(f"k.{c}") for c in COUNTERS]).alias("counters"))
    in_time = Window.partitionBy(*keys).orderBy("valid_from")
    changed = rows.withColumn("before", F.lag("counters").over(in_time)).where(F.col("before").isNull() | (F.col("before") != F.col("counters")))
    versions = changed.withColumns({"version": F.row_number().over(in_time), "valid_to": F.lead("valid_from").over(in_time)})
    named = versions.join(companies.select("slug", "corp"), "slug", "left")
    return named.select("corp", *keys, "version", "counters.*", "valid_from", "valid_to")


def merge_scores(current: DataFrame | None, updates: DataFrame) -> DataFrame:
    """Upsert score rows by (slug, year, month): the row with the later written_at wins, ties to the larger log_id."""
    rows = updates if current is None else current.unionByName(updates)
    packed = F.struct("written_at", "log_id", *[c for c in ("corp", *COUNTERS)])
    merged = rows.groupBy("slug", "year", "month").agg(F.max(packed).alias("k"))
    return merged.select("slug", "year", "month", "k.*").select(*STORED_COLUMNS)


def yearly_trend(latest: DataFrame) -> DataFrame:
    """Per (corp, year): months present and each counter summed over them."""
    return latest.groupBy("corp", "year").agg(
        F.count("*").alias("n_months"), *[F.sum(c).cast("bigint").alias(c) for c in COUNTERS]
    )


def rating_comparison(trend: DataFrame, ratings: DataFrame, year: int) -> DataFrame:
    """Mean yearly counters of the companies an agency rates excellent versus the others, for one year."""
    clean = ratings.where(F.col("year") == year).select(
        "corp", F.lower(F.trim("rating")).alias("rating")
    ).where(F.col("rating").isin("excellent", "other")).distinct()
    joined = trend.where(F.col("year") == str(year)).join(clean, "corp")
    return joined.groupBy("rating").agg(
        F.count("*").alias("n_companies"), *[F.avg(c).alias(f"avg_{c}") for c in COUNTERS]
    )


def score_gaps(latest: DataFrame, companies: DataFrame, first: str = calendar.FIRST_MONTH, last: str = calendar.LAST_MONTH) -> DataFrame:
    """Company months of the calendar the score table has no row for."""
    grid = companies.select("corp", "slug", F.explode(calendar.months_between_inclusive(first, last)).alias("time"))
    have = latest.select("slug", F.concat("year", "month").alias("time"))
    return grid.join(have, ["slug", "time"], "left_anti").select("corp", "slug", "time")


def scores_long(latest: DataFrame) -> DataFrame:
    """Six rows per score row: pillar from the counter's first letter, sentiment 1 for g and 0 for b."""
    long = latest.unpivot(["corp", "slug", "year", "month"], COUNTERS, "counter", "n")
    return long.select(
        "corp", "slug", "year", "month",
        F.upper(F.substring("counter", 1, 1)).alias("pillar"),
        F.when(F.substring("counter", 2, 1) == "g", 1).otherwise(0).cast("int").alias("sentiment"),
        F.col("n").cast("bigint").alias("n"),
    )


def scores_to_cells(latest: DataFrame, metrics: Sequence[str] = ("EG", "EB")) -> DataFrame:
    """One cell per score row and metric: key slug + METRIC + yyyyMM, family METRIC_frequency, qualifier yyyyMM."""
    metrics = [m.upper() for m in metrics]
    unknown = set(metrics) - {c.upper() for c in COUNTERS}
    if unknown:
        raise ValueError(f"unknown metrics {sorted(unknown)}")
    entries = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m.lower()).cast("string").alias("value")) for m in metrics])
    cells = latest.select("slug", F.concat("year", "month").alias("ym"), F.inline(entries))
    return cells.select(
        F.concat("slug", "metric", "ym").alias("row_key"),
        F.concat("metric", F.lit("_frequency")).alias("family"),
        F.col("ym").alias("qualifier"),
        "value",
    )
