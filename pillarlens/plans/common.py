"""Helpers shared by the jobs: inputs, the trained model and written results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pillarlens import session
from pillarlens.functions import text
from pillarlens.operators import articles, bayes, scores, sizing, tokens
from pillarlens.sources.tables import read_table


def lexicon_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Broadcast-checked (term, e, s, g) flags of the clean lexicon."""
    return sizing.broadcast_if_small(tokens.lexicon_flags(tokens.lexicon_terms(read_table(spark, data_dir, "lexicon"))))


def companies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "companies")


def scoring_tokens(news: DataFrame, scope: tuple[str, ...] = ("corp",)) -> DataFrame:
    """The articles that are scored, with their tokens: article_id, corp, time, tokens."""
    arts = articles.scoring_texts(news, scope=scope)
    return arts.select("article_id", "corp", "time", text.tokens("summary").alias("tokens"))


def condensed_articles(news: DataFrame, flags: DataFrame, scope: tuple[str, ...] = ("corp",)) -> DataFrame:
    """The articles that are scored, written once as buckets and keyword counts, so that later steps read no text."""
    rows = scores.condensed(scoring_tokens(news, scope), flags)
    return write_and_read(rows, session.work_path(news.sparkSession, "condensed_articles"))


def trained_model(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Train on the labelled file, save under model_path (a fresh work folder by default) and load it back."""
    path = model_path or session.work_path(spark, "model")
    rows = bayes.training_rows(read_table(spark, data_dir, "labelled_news"))
    bayes.save(bayes.fit(rows), path)
    return bayes.load(spark, path)


def write_and_read(df: DataFrame, path: str, partition_by: list[str] | None = None, mode: str = "overwrite") -> DataFrame:
    """Write df as Parquet and return the written table, so callers read the result instead of recomputing it."""
    w = df.write.mode(mode)
    if partition_by:
        # Replace the whole table, whatever the session's partition overwrite default.
        w = w.option("partitionOverwriteMode", "static").partitionBy(*partition_by)
    w.parquet(path)
    out = df.sparkSession.read.schema(df.schema).parquet(path)
    return out.select(*df.columns)
