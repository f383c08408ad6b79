"""Keyed cells: (row_key, family, qualifier) -> value, the latest write of each cell winning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CELL_COLUMNS = ["row_key", "family", "qualifier", "value"]
CELL_KEY = ["row_key", "family", "qualifier"]


def rating_writes(rating_cells: DataFrame, family: str = "rating") -> DataFrame:
    """Cell writes of the rating load file: row key user_id, qualifier item_id, value the rating as stored.

    Rows with a null rating write nothing."""
    rows = rating_cells.where(F.col("rating").isNotNull())
    return rows.select(
        F.col("user_id").alias("row_key"), F.lit(family).alias("family"), F.col("item_id").alias("qualifier"),
        F.col("rating").alias("value"), F.col("seq"),
    )


def resolve(writes: DataFrame) -> DataFrame:
    """Latest write per cell by seq (then value), as a partial aggregate: a hot cell combines map-side."""
    latest = writes.groupBy(*CELL_KEY).agg(F.max(F.struct("seq", "value")).alias("k"))
    return latest.select(*CELL_KEY, F.col("k.value").alias("value"), F.col("k.seq").alias("seq"))


def check_families(cells: DataFrame, families: Sequence[str]) -> DataFrame:
    """Fail the job when a cell names a family the table was not created with."""
    ok = F.col("family").isin(*families)
    checked = F.when(ok, F.col("family")).otherwise(F.raise_error(F.concat(F.lit("unknown column family "), F.col("family"))))
    return cells.withColumn("family", checked)


def fetch_rows(cells: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Whole rows for the requested keys as family -> qualifier -> value maps; unknown keys give no row."""
    wanted = cells.where(F.col("row_key").isin(*sorted(set(keys))))
    per_family = wanted.groupBy("row_key", "family").agg(
        F.map_from_entries(F.collect_list(F.struct("qualifier", "value"))).alias("q")
    )
    return per_family.groupBy("row_key").agg(F.map_from_entries(F.collect_list(F.struct("family", "q"))).alias("cells"))
