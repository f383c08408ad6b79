"""Tokens, token occurrences and the E/S/G lexicon."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pillarlens.functions import text

PILLARS = ["E", "S", "G"]


def distinct_articles(news: DataFrame) -> DataFrame:
    """One row per article_id; delivered copies are identical, so a plain distinct collapses them."""
    return news.distinct()


def tokenize(news: DataFrame) -> DataFrame:
    """Tokens of each distinct article with a non-null summary: article_id, corp, time, tokens."""
    arts = distinct_articles(news.where(F.col("summary").isNotNull()).select("article_id", "corp", "time", "summary"))
    return arts.select("article_id", "corp", "time", text.tokens("summary").alias("tokens"))


def token_occurrences(tokenized: DataFrame) -> DataFrame:
    """One row per token occurrence with its 1-based position."""
    return tokenized.select(
        "article_id", F.posexplode("tokens").alias("pos", "token"), "corp", "time"
    ).select("article_id", (F.col("pos") + 1).cast("int").alias("pos"), "corp", "time", "token")


def lexicon_terms(lexicon: DataFrame) -> DataFrame:
    """Distinct (pillar, term) pairs, terms kept exactly as written."""
    return lexicon.select("pillar", "term").distinct()


def lexicon_flags(terms: DataFrame) -> DataFrame:
    """One row per term with 0/1 columns e, s and g for the pillars that list it."""
    return terms.groupBy("term").agg(
        *[F.max((F.col("pillar") == p).cast("int")).alias(p.lower()) for p in PILLARS]
    )


def keyword_hits(words: str, listed: dict[str, list[str]]) -> dict[str, Column]:
    """How many of an article's tokens (column words) each list holds, by the list's name; repeats count.

    A lexicon is kept by hand and small, so it becomes part of the expression and no token leaves its row."""
    def among(column: str | Column, terms: list[str]) -> Column:
        return F.filter(column, lambda t: t.isin(terms))

    found = among(words, sorted({term for terms in listed.values() for term in terms}))
    return {name: F.size(among(found, terms)).cast("long") for name, terms in listed.items()}


def lexicon_match(tokenized: DataFrame, terms: DataFrame) -> DataFrame:
    """Whole-token matches per (article_id, pillar, term) with n > 0; a term in two pillars gives two rows."""
    occ = tokenized.select("article_id", F.explode("tokens").alias("term"))
    return occ.join(terms, "term").groupBy("article_id", "pillar", "term").agg(F.count("*").alias("n"))


def lexicon_candidates(articles: DataFrame, terms: DataFrame, k: int) -> DataFrame:
    """Per pillar the k unlisted tokens that occur with its keywords most surprisingly often, by log-likelihood ratio.

    articles has article_id and tokens; terms is (pillar, term). An article holds a token once, however often it repeats.
    Each article is marked with the pillars whose keywords it holds, so that one count per token serves all pillars."""
    flags = [p.lower() for p in PILLARS]
    distinct = articles.select("article_id", F.array_distinct("tokens").alias("tokens"))
    hits = distinct.select("article_id", F.explode("tokens").alias("term")).join(F.broadcast(lexicon_flags(terms)), "term")
    held = hits.groupBy("article_id").agg(*[F.max(f).alias(f) for f in flags])
    marked = distinct.join(held, "article_id", "left").fillna(0, flags)
    size = marked.agg(F.count("*").alias("n"), *[F.coalesce(F.sum(f), F.lit(0)).alias(f) for f in flags]).first()
    counts = marked.select(*flags, F.explode("tokens").alias("token")).groupBy("token").agg(F.count("*").alias("n_articles"), *[F.sum(f).alias(f) for f in flags])
    unlisted = counts.join(F.broadcast(terms.select(F.col("term").alias("token")).distinct()), "token", "left_anti")
    pillars = F.array(*[F.struct(F.lit(p).alias("pillar"), F.col(f).alias("n_with"), F.lit(size[f]).cast("long").alias("k")) for p, f in zip(PILLARS, flags, strict=True)])
    long = unlisted.select("token", "n_articles", F.inline(pillars)).where(F.col("n_with") * size.n > F.col("n_articles") * F.col("k"))
    n, with_token, with_keyword, both = F.lit(size.n), F.col("n_articles"), F.col("k"), F.col("n_with")

    def cell(observed, token_total, keyword_total):
        return F.when(observed > 0, observed * F.log(observed * n / (token_total * keyword_total).cast("double"))).otherwise(0.0)

    strength = 2 * (
        cell(both, with_token, with_keyword) + cell(with_token - both, with_token, n - with_keyword)
        + cell(with_keyword - both, n - with_token, with_keyword) + cell(n - with_token - with_keyword + both, n - with_token, n - with_keyword)
    )
    strongest = Window.partitionBy("pillar").orderBy(F.desc("strength"), "token")
    ranked = long.withColumn("strength", strength).withColumn("rank", F.row_number().over(strongest)).where(F.col("rank") <= k)
    return ranked.select("pillar", "rank", "token", "n_articles", "n_with", "strength")
