"""Run a NumPy function over the text column of a DataFrame in Arrow batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from pillarlens import session
from pillarlens.llm import wordhash


def with_text_columns(
    df: DataFrame, make: Callable[[], Callable[[pa.Array], list]], fields: str, text: str = "text"
) -> DataFrame:
    """df with the columns that `fields` declares, computed from its text column.

    make() runs once per task and returns a function from an Arrow string array (of about one megabyte, or one longer
    text) to one array per new column. A column of df with the name of a new one is replaced; others pass through."""
    spark = df.sparkSession
    session.ship_package(spark)
    new = T.StructType.fromDDL(fields)
    kept = df.drop(*new.fieldNames())
    names = kept.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = make()
        for batch in batches:
            column = batch.column(names.index(text))
            for lo, hi in wordhash.chunks(column):
                part = batch.slice(lo, hi - lo)
                made = [x if isinstance(x, pa.Array) else pa.array(x) for x in compute(column.slice(lo, hi - lo))]
                yield pa.RecordBatch.from_arrays([*part.columns, *made], names=[*names, *new.fieldNames()])

    return kept.mapInArrow(run, T.StructType([*kept.schema.fields, *new.fields]))
