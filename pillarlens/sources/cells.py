"""The keyed cell table as Parquet: declared column families plus batches of cell writes.

Layout under the table folder: ``families`` lists the column families the table was created with;
``writes`` holds cell writes partitioned by ``batch``. A read keeps the write with the largest seq
per cell, so loading a batch is an append and reloading the same batch id replaces only that batch,
which makes streaming loads idempotent.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pillarlens.operators import cells as cell_ops

WRITES_SCHEMA = "row_key string, family string, qualifier string, value string, seq bigint, batch bigint"


def create_table(spark: SparkSession, path: str, families: Sequence[str]) -> None:
    """Create (or recreate) an empty cell table with the given column families."""
    spark.createDataFrame([(f,) for f in families], "family string").coalesce(1).write.mode("overwrite").parquet(
        f"{path}/families"
    )
    spark.createDataFrame([], WRITES_SCHEMA).write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(
        "batch"
    ).parquet(f"{path}/writes")


def families(spark: SparkSession, path: str) -> list[str]:
    """The declared families: a handful of names, read to the driver to check writes against."""
    return [r["family"] for r in spark.read.schema("family string").parquet(f"{path}/families").collect()]


def load(spark: SparkSession, path: str, writes: DataFrame, batch: int = 0) -> None:
    """Resolve writes (row_key, family, qualifier, value, seq) per cell and store them as one batch.

    Fails on a family the table does not declare. Reloading the same batch id replaces it. Each file holds a range of row
    keys, and a row with very many cells several files, so a lookup opens few; a Bloom filter tells it which keys
    within the range a file lacks."""
    checked = cell_ops.check_families(writes, families(spark, path))
    resolved = cell_ops.resolve(checked).withColumn("batch", F.lit(batch).cast("bigint"))
    by_row = resolved.repartitionByRange("row_key", "qualifier").sortWithinPartitions("batch", "row_key")
    by_row = by_row.write.option("parquet.bloom.filter.enabled#row_key", "true").option("parquet.bloom.filter.adaptive.enabled", "true")
    by_row.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(
        f"{path}/writes"
    )


def read(spark: SparkSession, path: str) -> DataFrame:
    """Current cells: the latest write of each cell over all batches."""
    writes = spark.read.schema(WRITES_SCHEMA).parquet(f"{path}/writes")
    return cell_ops.resolve(writes.drop("batch")).select(*cell_ops.CELL_COLUMNS)

