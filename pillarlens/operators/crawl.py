"""Search windows and request tables for a news crawl."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pillarlens.functions import calendar


def search_windows(companies: DataFrame, first: str = calendar.FIRST_MONTH, last: str = calendar.LAST_MONTH) -> DataFrame:
    """Two half-month windows (1st-15th, 16th-last day) per enabled company and calendar month.

    Generated per company row with explode and inline, so no join is involved."""
    months = companies.where(F.col("enabled")).select("corp", F.explode(calendar.months_between_inclusive(first, last)).alias("time"))
    start = calendar.month_start("time")
    fmt = "yyyy.MM.dd"
    halves = F.array(
        F.struct(F.date_format(start, fmt).alias("ds"), F.date_format(F.date_add(start, 14), fmt).alias("de")),
        F.struct(F.date_format(F.date_add(start, 15), fmt).alias("ds"), F.date_format(F.last_day(start), fmt).alias("de")),
    )
    return months.select("corp", "time", F.inline(halves))


def search_requests(windows: DataFrame, template: str, max_pages: int = 10) -> DataFrame:
    """One request per window and result offset 1, 11, 21, ...; the query is form-encoded UTF-8."""
    paged = windows.select("corp", "ds", "de", F.explode(F.sequence(F.lit(0), F.lit(max_pages - 1))).alias("k"))
    paged = paged.withColumn("start", (F.col("k") * 10 + 1).cast("int"))
    url = F.lit(template)
    for placeholder, value in (("{ds}", F.col("ds")), ("{de}", F.col("de")), ("{start}", F.col("start").cast("string"))):
        url = F.replace(url, F.lit(placeholder), value)
    url = F.replace(url, F.lit("{query}"), F.url_encode("corp"))
    return paged.select("corp", "ds", "de", "start", url.alias("url"))
