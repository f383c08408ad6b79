"""File jobs: article CSV round trips, per-company article files, score files and the report view."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pillarlens import schemas, session
from pillarlens.operators import reports
from pillarlens.sources import csv as csv_io
from pillarlens.sources.tables import read_table

SCORE_FILE = (
    "corp string, slug string, year string, month string, eg bigint, eb bigint, sg bigint, sb bigint, gg bigint, gb bigint"
)
REPORT_SQL = """
SELECT log_id,
       to_date(concat(CAST(year AS STRING), lpad(CAST(month AS STRING), 2, '0'), '01'), 'yyyyMMdd') AS date,
       CAST(eg AS BIGINT) AS eg, CAST(eb AS BIGINT) AS eb, CAST(sg AS BIGINT) AS sg,
       CAST(sb AS BIGINT) AS sb, CAST(gg AS BIGINT) AS gg, CAST(gb AS BIGINT) AS gb
FROM {view} WHERE slug = :slug
"""


def round_trip_articles(spark: SparkSession, articles: DataFrame, path: str) -> DataFrame:
    """Write crawled articles as CSV with a header and read them back with their declared types."""
    csv_io.write_csv(articles, path, header=True)
    return csv_io.read_csv(spark, path, schemas.RAW_ARTICLES, header=True)


def csv_header_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """raw_articles through a CSV file with a header and back, every value intact."""
    return round_trip_articles(spark, read_table(spark, data_dir, "raw_articles"), session.work_path(spark, "raw_articles_csv"))


def read_inferred_scores(spark: SparkSession, path: str) -> DataFrame:
    """A score file read as the report notebook reads it: header and types inferred."""
    return csv_io.read_csv_inferred(spark, path)


def score_report(spark: SparkSession, scores_csv: str, slug: str, view: str = "scores") -> DataFrame:
    """Chart input for one company from a score CSV file: each row with a first-of-month date.

    The file is read with inferred types and exposed as a temporary view for SQL users."""
    read_inferred_scores(spark, scores_csv).createOrReplaceTempView(view)
    return spark.sql(REPORT_SQL.format(view=view), args={"slug": slug})


def append_twice_and_read(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    """Append the same score rows to a score folder twice and read the folder back."""
    rows = rows.select(*[c.split()[0] for c in SCORE_FILE.split(", ")])
    csv_io.append_scores(rows, path)
    csv_io.append_scores(rows, path)
    return csv_io.read_csv(spark, path, SCORE_FILE, header=True)


def latest_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.latest_scores(read_table(spark, data_dir, "score_log"), read_table(spark, data_dir, "companies"))


CSV_HEADER_ROUND_TRIP_SQL = """
SELECT article_id, nullif(corp, '') AS corp, nullif(time, '') AS time, nullif(ds, '') AS ds, start, item_pos,
       nullif(news, '') AS news, nullif(title, '') AS title, nullif(summary, '') AS summary, crawled_at
FROM raw_articles
"""
