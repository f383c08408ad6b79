"""Streaming cell load: each micro-batch of cell writes is merged into the cell table by key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pillarlens import schemas, session
from pillarlens.operators import cells as cell_ops
from pillarlens.sources import cells as cell_store
from pillarlens.streaming import runner


def run_cell_upsert(spark: SparkSession, landing: str, table: str, checkpoint: str, files_per_batch: int = 1) -> DataFrame:
    """Load rating writes as they arrive; per cell the write with the largest seq wins across batches.

    A micro-batch is stored as the cell table's batch of the same id, so a batch replayed after a
    failure replaces its own earlier attempt instead of adding to it."""
    if not session.path_exists(spark, table):
        cell_store.create_table(spark, table, ["rating"])
    stream = runner.file_stream(spark, landing, schemas.RATING_CELLS, files_per_batch)

    def merge(batch: DataFrame, batch_id: int) -> None:
        cell_store.load(batch.sparkSession, table, cell_ops.rating_writes(batch), batch=batch_id + 1)

    runner.run_until_caught_up(stream.writeStream.foreachBatch(merge), checkpoint)
    return cell_store.read(spark, table)
