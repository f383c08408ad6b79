"""Keyed-cell jobs: the rating cell load, row fetches and the E-pillar backfill export."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from pillarlens import session
from pillarlens.operators import cells as cell_ops
from pillarlens.operators import reports as report_ops
from pillarlens.plans import backfill, common, reports
from pillarlens.sources import cells as cell_store
from pillarlens.sources.tables import read_table


def run_rating_load(spark: SparkSession, data_dir: str, path: str) -> DataFrame:
    """Create the cell table with family ``rating`` and load every write of the rating file as one batch."""
    cell_store.create_table(spark, path, ["rating"])
    cell_store.load(spark, path, cell_ops.rating_writes(read_table(spark, data_dir, "rating_cells")))
    return cell_store.read(spark, path)


def load_rating_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rating cell table after one load: the latest write of each cell."""
    return run_rating_load(spark, data_dir, session.work_path(spark, "rating_cells"))


def fetch_rows(spark: SparkSession, data_dir: str, keys: Sequence[str] = ("1", "33")) -> DataFrame:
    """Whole rows of the loaded rating cell table for the given row keys, as nested maps."""
    return cell_ops.fetch_rows(load_rating_cells(spark, data_dir), keys)


def backfill_cells(spark: SparkSession, data_dir: str, year: int = 2015) -> DataFrame:
    """One year of E-pillar counters per company and month, exported as cells for key lookup.

    The scores are written first: laying out cells by key reads them twice, to find the ranges and to fill them."""
    first, last = f"{year}01", f"{year}12"
    frame = backfill.backfill_frame(spark, data_dir, first=first, last=last)
    scores = common.write_and_read(frame, session.work_path(spark, "year_scores"))
    slugs = common.companies(spark, data_dir).select("corp", "slug")
    cells = report_ops.scores_to_cells(scores.join(slugs, "corp"), ("EG", "EB"))
    return reports.export_cells(spark, cells, session.work_path(spark, "backfill_cells"))


LOAD_RATING_CELLS_SQL = """
SELECT user_id AS row_key, 'rating' AS family, item_id AS qualifier, arg_max(rating, (seq, rating)) AS value
FROM (SELECT DISTINCT * FROM rating_cells WHERE rating IS NOT NULL) GROUP BY user_id, item_id
"""

BACKFILL_CELLS_SQL = f"""
WITH s AS ({backfill.BACKFILL_SCORES_SQL}),
y AS (SELECT c.slug, s.year || s.month AS ym, s.eg, s.eb FROM s JOIN companies c USING (corp) WHERE s.year = '2015')
SELECT slug || 'EG' || ym AS row_key, 'EG_frequency' AS family, ym AS qualifier, eg::VARCHAR AS value FROM y
UNION ALL
SELECT slug || 'EB' || ym, 'EB_frequency', ym, eb::VARCHAR FROM y
"""
