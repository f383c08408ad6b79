"""From crawled documents to packed training sequences.

Five steps, each over all that the one before kept: drop bad documents, drop toxic ones, cut site boilerplate, keep one of
each group of near copies, and pack the rest into sequences of 1024 tokens. Every step's result is a written table, so a
failure costs one step at most.

A document is its doc_id: rows that repeat one are scored each by its own text, and kept or dropped together as near copies.
Null and empty texts are scored like any other, aren't copies of anything, and become a single end token when packed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pillarlens import session
from pillarlens.llm import line_quality, near_duplicates, packing, site_lines, toxicity
from pillarlens.llm.queries import fold
from pillarlens.operators import sizing
from pillarlens.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose lines read like those of documents labelled as good. A third of the labels is left for testing."""
    field = line_quality.fit(docs, read_table(spark, sf_dir, "labels").filter(fold(3) != 1))
    return line_quality.score_quality(docs, field).filter("score >= 0.5").select(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are not toxic. A fifth of the labels is left for testing."""
    model = toxicity.fit(docs, read_table(spark, sf_dir, "labels").filter(fold(5) != 0))
    return toxicity.score_toxicity(docs, model).filter("score < 0.5").select(*docs.columns)


def cut_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without their source's boilerplate lines; n_chars is that of the shortened text."""
    cut = site_lines.drop_site_boilerplate(docs)
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    path = session.work_path(spark, "copies")
    near_duplicates.near_duplicates(docs).filter("not kept").select("doc_id").distinct().write.parquet(path)
    copies = spark.read.schema("doc_id long").parquet(path)
    return docs.join(sizing.broadcast_if_small(copies, near_duplicates.MAX_BROADCAST_IDS), "doc_id", "left_anti").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of the documents, packed into sequences of 1024."""
    return packing.pack(docs)


STAGES = [
    ("quality", keep_good),
    ("toxicity", drop_toxic),
    ("line_dedup", cut_boilerplate),
    ("near_dedup", keep_one_copy),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; returns the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = session.work_path(spark, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
