"""CSV article and score files.

Options are explicit on both sides: ``"`` quotes and escapes, white space inside values is kept, quoted
newlines stay inside one record (``multiLine``), and timestamps keep microseconds. An empty string is
written as an empty field and reads back as null, as the project's files always behaved.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pillarlens.operators import sizing

FILE_ROWS = 500_000
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
COMMON = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": TIMESTAMP_FORMAT,
    "encoding": "UTF-8",
}


def read_csv(spark: SparkSession, path: str | Sequence[str], schema: T.StructType | str, header: bool = True) -> DataFrame:
    """CSV with declared column types; with a header the names come from the schema, a byte order mark is skipped."""
    return spark.read.schema(schema).options(**COMMON).option("header", header).option("multiLine", True).csv(path)


def read_csv_positional(spark: SparkSession, path: str | Sequence[str], columns: Sequence[str] = ("time", "news", "title", "summary")) -> DataFrame:
    """Headerless CSV whose columns are named by position, all strings."""
    schema = T.StructType([T.StructField(c, T.StringType(), True) for c in columns])
    return read_csv(spark, path, schema, header=False)


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """CSV with a header and column types inferred from the text, as a notebook reads a score file."""
    return spark.read.options(**COMMON).option("header", True).option("multiLine", True).option("inferSchema", True).csv(path)


def write_csv(df: DataFrame, path: str, header: bool = True, mode: str = "overwrite", partition_by: Sequence[str] = ()) -> None:
    """Write df as UTF-8 CSV with the common options; no index column is ever added.

    A record may hold newlines, so a reader can't split a file among tasks. Rows are therefore dealt anew by the size that
    adaptive execution aims at: small parts of the data share a file, a partition with many rows takes several, and none
    has more than FILE_ROWS."""
    even = df.hint("rebalance", *map(F.col, partition_by))
    w = even.write.mode(mode).options(**COMMON).option("header", header).option("maxRecordsPerFile", FILE_ROWS)
    if partition_by:
        w = w.option("partitionOverwriteMode", "static").partitionBy(*partition_by)
    w.csv(path)


def write_article_files(df: DataFrame, path: str, header: bool = False, with_label: bool = False) -> None:
    """Per-company article files of time, news, title, summary (and label), replacing path.

    Companies become ``corp=<name>`` folders, so one write serves every company."""
    cols = ["corp", "time", "news", "title", "summary"] + (["label"] if with_label else [])
    write_csv(df.select(*cols), path, header=header, partition_by=["corp"])


def scan_corp_files(spark: SparkSession, folder: str, companies: DataFrame, name_column: str = "slug") -> DataFrame:
    """Headerless article files named ``<name>.csv``, or ``<name>-<number>.csv`` for further ones, read in a single scan.

    Columns are named by position; the company comes from the file name through the companies table
    (name_column says whether files carry the slug or the display name). A file of no known company fails the job."""
    files = read_csv_positional(spark, f"{folder.rstrip('/')}/*.csv").withColumn(
        "_name", F.regexp_extract(F.col("_metadata.file_name"), r"^(.*?)(?:-\d+)?\.csv$", 1)
    )
    names = sizing.broadcast_if_small(companies.select(F.col(name_column).alias("_name"), "corp"))
    unknown = F.raise_error(F.concat(F.lit("article file of an unknown company: "), F.col("_name")))
    return files.join(names, "_name", "left").select(F.coalesce("corp", unknown).alias("corp"), "time", "news", "title", "summary")


def append_scores(df: DataFrame, path: str) -> None:
    """Plain append of score rows with a header; running twice duplicates the rows."""
    write_csv(df, path, header=True, mode="append")
