"""Crawl jobs over stored search pages: windows, requests, item extraction, paging and article tables."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pillarlens import session
from pillarlens.functions import calendar
from pillarlens.operators import articles, crawl, pages, scores
from pillarlens.plans import common
from pillarlens.sources.tables import read_table

# Request template of the search endpoint; placeholders are filled per window and offset.
DEFAULT_TEMPLATE = "https://search.example.com/news?query={query}&ds={ds}&de={de}&start={start}"
ARTICLE_COLUMNS = ["page_id", "item_pos", "corp", "time", "ds", "start", "news", "title", "summary"]
ARTICLE_TABLE = (
    "page_id bigint, item_pos int, corp string, time string, ds string, start int, news string, title string, summary string"
)


def _pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "search_pages")


def search_windows(spark: SparkSession, data_dir: str, first: str = calendar.FIRST_MONTH, last: str = calendar.LAST_MONTH) -> DataFrame:
    """Half-month search windows for every enabled company and calendar month."""
    return crawl.search_windows(common.companies(spark, data_dir), first, last).select("corp", "time", "ds", "de")


def search_requests(
    spark: SparkSession, data_dir: str, template: str = DEFAULT_TEMPLATE, max_pages: int = 10,
    first: str = calendar.FIRST_MONTH, last: str = calendar.LAST_MONTH,
) -> DataFrame:
    """One search URL per window and result offset."""
    return crawl.search_requests(crawl.search_windows(common.companies(spark, data_dir), first, last), template, max_pages)


def extract_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per result item of every usable stored page, with a marker row for pages without items."""
    items = pages.extract_items(_pages(spark, data_dir))
    return items.select(
        "page_id", "item_pos", "crawl_id", "corp", "time", "ds", "start", "n_items", "news", "title", "summary"
    )


def complete_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Result items that carry publisher, title and snippet."""
    items = pages.complete_items(pages.extract_items(_pages(spark, data_dir)))
    return items.select("page_id", "item_pos", "crawl_id", "corp", "time", "ds", "start", "news", "title", "summary")


def page_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where paging ended in each crawled window."""
    return pages.page_stop(pages.extract_items(_pages(spark, data_dir)))


def run_history_crawl(spark: SparkSession, pages_df: DataFrame, out_path: str) -> DataFrame:
    """Articles of all stored pages, deduplicated per company over its history, replacing the table at out_path."""
    arts = pages.crawled_articles(pages.extract_items(pages_df), scope=("corp",)).select(*ARTICLE_COLUMNS)
    arts.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("corp").parquet(out_path)
    return pages_df.sparkSession.read.schema(ARTICLE_TABLE).parquet(out_path).select(*ARTICLE_COLUMNS)


def crawl_history_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Historical crawl: one article table per company, written partitioned by company."""
    return run_history_crawl(spark, _pages(spark, data_dir), session.work_path(spark, "crawl_history_articles"))


def run_month_crawl(spark: SparkSession, pages_df: DataFrame, month: str, out_path: str) -> DataFrame:
    """Articles of one month's pages, deduplicated within company and month; replaces that month only."""
    month_pages = pages_df.where(F.col("time") == month)
    arts = pages.crawled_articles(pages.extract_items(month_pages), scope=("corp", "time")).select(*ARTICLE_COLUMNS)
    # The month's folder is replaced as a whole, so a company without articles this time keeps none from before.
    month_path = f"{out_path.rstrip('/')}/time={month}"
    arts.drop("time").write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("corp").parquet(month_path)
    table = pages_df.sparkSession.read.schema(ARTICLE_TABLE).parquet(out_path)
    return table.where(F.col("time") == month).select(*ARTICLE_COLUMNS)


def crawl_month_articles(
    spark: SparkSession, data_dir: str, month: str | None = None, as_of: _dt.date | str = "2018-04-01"
) -> DataFrame:
    """Monthly crawl of the month before as_of (or of month), into a fresh month-partitioned table."""
    month = month or calendar.previous_month(as_of)
    return run_month_crawl(spark, _pages(spark, data_dir), month, session.work_path(spark, "crawl_month_articles"))


def _usable_fetch_window(pages_df: DataFrame) -> DataFrame:
    usable = pages.usable_pages(pages_df)
    return pages_df.join(usable, "page_id", "left_semi").select("corp", "ds", "start")


def _done_windows(items: DataFrame) -> DataFrame:
    stops = pages.page_stop(items)
    return stops.where(F.col("complete")).select("corp", "ds").distinct()


def company_month_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per company and month: windows crawled and completed, pages kept, and articles that reached scoring.

    Shows where gaps in the crawl become gaps in the scores. A window crawled twice counts once; its pages add up."""
    month = F.regexp_replace(F.substring("ds", 1, 7), r"\.", "")
    stops = page_stop(spark, data_dir).groupBy("corp", month.alias("time")).agg(
        F.countDistinct("ds").alias("windows_crawled"),
        F.countDistinct(F.when(F.col("complete"), F.col("ds"))).alias("windows_done"),
        F.sum("kept_pages").cast("long").alias("pages_kept"),
    )
    news = articles.scoring_articles(read_table(spark, data_dir, "news_nouns"), scope=("corp",))
    scored = news.groupBy("corp", "time").agg(F.count("*").alias("n_articles"))
    grid = scores.company_months(common.companies(spark, data_dir))
    return grid.join(stops, ["corp", "time"], "left").join(scored, ["corp", "time"], "left").fillna(0)


def crawl_resume_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Windows whose paging never reached an end page, with the last fetched offset and the next one to fetch."""
    pages_df = _pages(spark, data_dir)
    windows = pages_df.groupBy("corp", "ds").agg(F.max("de").alias("de"))
    last = _usable_fetch_window(pages_df).groupBy("corp", "ds").agg(F.max("start").alias("last_start"))
    open_windows = windows.join(_done_windows(pages.extract_items(pages_df)), ["corp", "ds"], "left_anti")
    out = open_windows.join(last, ["corp", "ds"], "left")
    return out.select(
        "corp", "ds", "de", "last_start",
        F.coalesce(F.col("last_start") + 10, F.lit(1)).cast("int").alias("next_start"),
    )


def crawl_gaps(spark: SparkSession, data_dir: str, first: str = calendar.FIRST_MONTH, last: str = calendar.LAST_MONTH) -> DataFrame:
    """Windows still to crawl: never started, or started without reaching an end page."""
    pages_df = _pages(spark, data_dir)
    windows = crawl.search_windows(common.companies(spark, data_dir), first, last)
    todo = windows.join(_done_windows(pages.extract_items(pages_df)), ["corp", "ds"], "left_anti")
    started = _usable_fetch_window(pages_df).select("corp", "ds").distinct().withColumn("started", F.lit(True))
    out = todo.join(started, ["corp", "ds"], "left")
    return out.select("corp", "ds", "de", "time", F.coalesce("started", F.lit(False)).alias("started"))


SEARCH_WINDOWS_SQL = """
WITH m AS (
  SELECT c.corp, g.d FROM companies c CROSS JOIN generate_series(DATE '2015-01-01', DATE '2021-10-01', INTERVAL 1 MONTH) g(d)
  WHERE c.enabled)
SELECT corp, strftime(d, '%Y%m') AS time, strftime(d, '%Y.%m.01') AS ds, strftime(d, '%Y.%m.15') AS de FROM m
UNION ALL
SELECT corp, strftime(d, '%Y%m'), strftime(d, '%Y.%m.16'), strftime(last_day(d), '%Y.%m.%d') FROM m
"""


def crawl_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crawler health per crawl run: pages fetched, refused and repeated, pages kept before the end page,
    and complete items on kept pages.

    Fetch counts come from the page table alone (no page text read); kept pages and items come from the
    parsed usable pages, which are written once, aggregated per window and then per run."""
    pages_df = _pages(spark, data_dir)
    fetches = pages_df.groupBy("crawl_id", "corp").agg(
        F.count("*").alias("n_fetches"),
        F.sum((F.col("status") != 200).cast("int")).cast("bigint").alias("n_refused"),
    )
    items = common.write_and_read(pages.extract_items(pages_df), session.work_path(spark, "page_items"))
    stops = pages.page_stop(items)
    kept = pages.kept_items(items).groupBy("crawl_id", "corp").agg(F.count("*").alias("n_items_kept"))
    per_run = stops.groupBy("crawl_id", "corp").agg(
        F.count("*").alias("n_windows"),
        F.sum(F.col("complete").cast("int")).cast("bigint").alias("n_windows_complete"),
        F.sum("pages").cast("bigint").alias("n_usable_pages"),
        F.sum("kept_pages").cast("bigint").alias("n_kept_pages"),
    )
    out = fetches.join(per_run, ["crawl_id", "corp"], "left").join(kept, ["crawl_id", "corp"], "left")
    counts = ["n_windows", "n_windows_complete", "n_usable_pages", "n_kept_pages", "n_items_kept"]
    out = out.fillna(0, subset=counts)
    return out.select(
        "crawl_id", "corp", "n_fetches", "n_refused",
        (F.col("n_fetches") - F.col("n_refused") - F.col("n_usable_pages")).alias("n_repeated"),
        *counts,
    )
