"""Score-table jobs over the appended score log: current scores, reports, gaps, long form and cells."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pillarlens import session
from pillarlens.operators import reports
from pillarlens.plans import common
from pillarlens.schemas import COUNTERS
from pillarlens.sources import cells as cell_store
from pillarlens.sources.tables import read_table

LATEST_SCHEMA = (
    "corp string, slug string, eg bigint, eb bigint, sg bigint, sb bigint, gg bigint, gb bigint, "
    "written_at timestamp, log_id bigint, year string, month string"
)


def _latest(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.latest_scores(read_table(spark, data_dir, "score_log"), common.companies(spark, data_dir))


def upsert_score_table(spark: SparkSession, path: str, updates: DataFrame) -> DataFrame:
    """Merge score rows into the current score table at path, keyed by (slug, year, month).

    Only the (year, month) partitions the updates touch are read and rewritten; the merged rows are
    checkpointed first, since the job replaces the very files it reads."""
    existing = spark.read.schema(LATEST_SCHEMA).parquet(path) if session.path_exists(spark, path) else None
    touched = updates.select("year", "month").distinct()
    current = None if existing is None else existing.join(touched, ["year", "month"], "left_semi").select(*reports.STORED_COLUMNS)
    merged = reports.merge_scores(current, updates.select(*reports.STORED_COLUMNS)).checkpoint()
    merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("year", "month").parquet(path)
    return spark.read.schema(LATEST_SCHEMA).parquet(path).select(*reports.LATEST_COLUMNS)


def latest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current row per company and month, upserted into a fresh score table."""
    return upsert_score_table(spark, session.work_path(spark, "latest_scores"), _latest(spark, data_dir))


def score_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Point-in-time history of the score log: which score of a company month was current when."""
    return reports.score_versions(read_table(spark, data_dir, "score_log"), common.companies(spark, data_dir))


def yearly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counters summed per company and year over the months present."""
    return reports.yearly_trend(_latest(spark, data_dir)).select("corp", "year", "n_months", *COUNTERS)


def rating_comparison(spark: SparkSession, data_dir: str, year: int = 2021) -> DataFrame:
    """Mean yearly counters of agency-rated excellent companies versus the others."""
    trend = reports.yearly_trend(_latest(spark, data_dir))
    return reports.rating_comparison(trend, read_table(spark, data_dir, "agency_ratings"), year)


def score_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar months per company that the score log never received."""
    return reports.score_gaps(_latest(spark, data_dir), common.companies(spark, data_dir))


def scores_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current scores as six long rows each, by pillar and sentiment."""
    return reports.scores_long(_latest(spark, data_dir))


def export_cells(spark: SparkSession, cells: DataFrame, path: str) -> DataFrame:
    """Recreate the cell table at path with the families the cells use, load them and read the table back."""
    fams = [r["family"] for r in cells.select("family").distinct().collect()]
    cell_store.create_table(spark, path, fams)
    cell_store.load(spark, path, cells.withColumn("seq", F.lit(0).cast("bigint")))
    return cell_store.read(spark, path)


def scores_to_cells(spark: SparkSession, data_dir: str, metrics: Sequence[str] = ("EG", "EB")) -> DataFrame:
    """Current scores exported as keyed cells, one per company, metric and month."""
    cells = reports.scores_to_cells(_latest(spark, data_dir), metrics)
    return export_cells(spark, cells, session.work_path(spark, "scores_to_cells"))


_LATEST_CTE = """
latest AS (
  SELECT c.corp, l.slug, l.year, l.month, l.eg, l.eb, l.sg, l.sb, l.gg, l.gb, l.written_at FROM (
    SELECT *, lpad(TRY_CAST(month AS INTEGER)::VARCHAR, 2, '0') AS month2,
           row_number() OVER (PARTITION BY slug, year, lpad(TRY_CAST(month AS INTEGER)::VARCHAR, 2, '0')
                              ORDER BY written_at DESC, log_id DESC) AS rn
    FROM score_log) x
  LEFT JOIN companies c ON c.slug = x.slug
  CROSS JOIN LATERAL (SELECT x.slug, x.year, x.month2 AS month, x.eg, x.eb, x.sg, x.sb, x.gg, x.gb, x.written_at) l
  WHERE x.rn = 1)
"""

LATEST_SCORES_SQL = "WITH " + _LATEST_CTE.strip() + " SELECT * FROM latest"

YEARLY_TREND_SQL = "WITH " + _LATEST_CTE.strip() + """
SELECT corp, year, count(*)::BIGINT AS n_months, sum(eg)::BIGINT AS eg, sum(eb)::BIGINT AS eb, sum(sg)::BIGINT AS sg,
       sum(sb)::BIGINT AS sb, sum(gg)::BIGINT AS gg, sum(gb)::BIGINT AS gb
FROM latest GROUP BY corp, year
"""

RATING_COMPARISON_SQL = "WITH " + _LATEST_CTE.strip() + """,
t AS (SELECT corp, year, sum(eg) AS eg, sum(eb) AS eb, sum(sg) AS sg, sum(sb) AS sb, sum(gg) AS gg, sum(gb) AS gb
      FROM latest WHERE year = '2021' GROUP BY corp, year),
r AS (SELECT DISTINCT corp, lower(trim(rating)) AS rating FROM agency_ratings WHERE year = 2021
      AND lower(trim(rating)) IN ('excellent', 'other'))
SELECT r.rating, count(*)::BIGINT AS n_companies, avg(eg) AS avg_eg, avg(eb) AS avg_eb, avg(sg) AS avg_sg,
       avg(sb) AS avg_sb, avg(gg) AS avg_gg, avg(gb) AS avg_gb
FROM t JOIN r USING (corp) GROUP BY r.rating
"""

SCORE_GAPS_SQL = "WITH " + _LATEST_CTE.strip() + """
SELECT c.corp, c.slug, strftime(g.d, '%Y%m') AS time
FROM companies c CROSS JOIN generate_series(DATE '2015-01-01', DATE '2021-10-01', INTERVAL 1 MONTH) g(d)
WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE l.slug = c.slug AND l.year || l.month = strftime(g.d, '%Y%m'))
"""

SCORES_LONG_SQL = "WITH " + _LATEST_CTE.strip() + """
SELECT corp, slug, year, month, upper(substr(k, 1, 1)) AS pillar, (CASE WHEN substr(k, 2, 1) = 'g' THEN 1 ELSE 0 END)::INTEGER AS sentiment, n::BIGINT AS n
FROM (UNPIVOT (SELECT corp, slug, year, month, eg, eb, sg, sb, gg, gb FROM latest) ON eg, eb, sg, sb, gg, gb INTO NAME k VALUE n)
"""

SCORES_TO_CELLS_SQL = "WITH " + _LATEST_CTE.strip() + """
SELECT slug || 'EG' || year || month AS row_key, 'EG_frequency' AS family, year || month AS qualifier, eg::VARCHAR AS value FROM latest
UNION ALL
SELECT slug || 'EB' || year || month, 'EB_frequency', year || month, eb::VARCHAR FROM latest
"""

SCORE_VERSIONS_SQL = """
WITH l AS (SELECT slug, year, lpad(TRY_CAST(month AS INTEGER)::VARCHAR, 2, '0') AS month, written_at, log_id, [eg, eb, sg, sb, gg, gb] AS c FROM score_log),
o AS (SELECT *, row_number() OVER (PARTITION BY slug, year, month, written_at ORDER BY log_id DESC) AS rn FROM l),
b AS (SELECT *, lag(c) OVER (PARTITION BY slug, year, month ORDER BY written_at) AS before FROM o WHERE rn = 1)
SELECT n.corp, b.slug, b.year, b.month, (row_number() OVER w)::INTEGER AS version, c[1] AS eg, c[2] AS eb, c[3] AS sg, c[4] AS sb, c[5] AS gg, c[6] AS gb,
       written_at AS valid_from, lead(written_at) OVER w AS valid_to
FROM b LEFT JOIN companies n ON n.slug = b.slug WHERE before IS NULL OR before <> c
WINDOW w AS (PARTITION BY b.slug, b.year, b.month ORDER BY written_at)
"""
