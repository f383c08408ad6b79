"""The corpus operators with production parameters over a folder of tables: documents, labels and embeddings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pillarlens.llm import (
    alignment,
    disclosure,
    licences,
    line_quality,
    near_duplicates,
    neighbours,
    packing,
    segmentations,
    site_lines,
    target_likeness,
    token_counts,
    toxicity,
)
from pillarlens.sources.tables import read_table


def fold(parts: int) -> Column:
    """The part of a fixed split of documents that a row falls in."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(parts))


def texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: the digest of its canonical text, the licence it is, and licences that its lines name."""
    return licences.scan_licences(texts(spark, data_dir)).drop("text")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: bytes, tokens, and whether it exceeds 512 tokens."""
    return token_counts.token_counts(texts(spark, data_dir)).select("doc_id", "n_bytes", "n_tokens", "over_limit")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pieces of documents in training sequences of 1024 tokens."""
    return packing.pack(texts(spark, data_dir), with_ids=False).drop("ids")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth embedding."""
    vectors = read_table(spark, data_dir, "embeddings")
    return neighbours.nearest(vectors.filter("vec_id % 100 = 0"), vectors)


def trusted_like(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: text counts, plain rules, and whether it reads like documents labelled as good."""
    trusted = read_table(spark, data_dir, "labels").filter("quality = 1")
    return target_likeness.quality_rules(texts(spark, data_dir), trusted).drop("text")


def without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without lines that more than a hundredth of their source's pages contain."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    return site_lines.drop_site_boilerplate(docs)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: probability of being toxic. A fifth of the labels is held out."""
    docs, held_out = texts(spark, data_dir), fold(5) == 0
    model = toxicity.fit(docs, read_table(spark, data_dir, "labels").filter(~held_out))
    return with_prediction(toxicity.score_toxicity(docs, model), held_out)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its group of near copies and whether it is the one to keep."""
    return near_duplicates.near_duplicates(texts(spark, data_dir))


def sampled_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: two different sampled segmentations, with their lengths, inclusion scores, and checksums of ids and decoded text."""
    return segmentations.sample_segmentations(texts(spark, data_dir), with_ids=False).drop("ids")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: probability of being good. A third of the labels is held out."""
    docs, held_out = texts(spark, data_dir), fold(3) == 1
    field = line_quality.fit(docs, read_table(spark, data_dir, "labels").filter(~held_out))
    return with_prediction(line_quality.score_quality(docs, field), held_out)


def with_prediction(scored: DataFrame, held_out: Column) -> DataFrame:
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: how much personal data it holds, a digest of where, and these places with those of disclosing words."""
    found = disclosure.find_personal_data(texts(spark, data_dir))
    kinds = F.array(*[F.lit(k) for k in disclosure.KINDS])
    place = lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))
    base = F.filter("spans", lambda s: s["kind"] < len(disclosure.PATTERNS))
    digest = F.sha2(F.array_join(F.transform(base, place), ",").cast("binary"), 256)
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == disclosure.KINDS.index(kind))).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, disclosure.PATTERNS), digest.alias("base_sha256"), F.array_join(F.transform("spans", place), ",").alias("spans"))


def tokenizer_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: how two tokenizers' cuts of it agree, and how usual its pairings of token ids are in the corpus."""
    return alignment.align_tokenizers(texts(spark, data_dir)).drop("groups")
