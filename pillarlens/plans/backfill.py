"""Train-and-backfill: classify every company's whole history and count E/S/G keywords per month.

One plan covers all companies and months. The shuffles are the summary dedup, one partial aggregate
for document frequencies per company and bucket, and the final (corp, month) aggregate of keyword
occurrences; the lexicon and each company's array of 100 weights are broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pillarlens import session
from pillarlens.functions import calendar
from pillarlens.operators import bayes, scores
from pillarlens.plans import common, sql_fragments
from pillarlens.sources.tables import read_table


def backfill_frame(
    spark: SparkSession,
    data_dir: str,
    model: DataFrame | None = None,
    idf_scope: tuple[str, ...] | None = ("corp",),
    first: str = calendar.FIRST_MONTH,
    last: str = calendar.LAST_MONTH,
    condensed: DataFrame | None = None,
) -> DataFrame:
    """The score rows (corp, year, month, eg, eb, sg, sb, gg, gb) as a lazy plan.

    condensed holds the articles to score where they are already split and counted; otherwise the news is read."""
    model = model if model is not None else common.trained_model(spark, data_dir)
    grid = scores.company_months(common.companies(spark, data_dir), first, last)
    if condensed is not None:
        return scores.monthly_counters(bayes.classify(condensed, model, idf_scope=idf_scope, groups=condensed), None, grid)
    news = read_table(spark, data_dir, "news_nouns")
    classified = bayes.classify(common.scoring_tokens(news), model, idf_scope=idf_scope, groups=news)
    return scores.monthly_counters(classified, common.lexicon_flags(spark, data_dir), grid)


def run_backfill(
    spark: SparkSession,
    data_dir: str,
    out_path: str,
    model_path: str | None = None,
    idf_scope: tuple[str, ...] | None = ("corp",),
    first: str = calendar.FIRST_MONTH,
    last: str = calendar.LAST_MONTH,
) -> DataFrame:
    """Train (or load from model_path when it holds a model), score, and replace the score table at out_path."""
    model = None
    if model_path:
        saved = session.path_exists(spark, model_path)
        model = bayes.load(spark, model_path) if saved else common.trained_model(spark, data_dir, model_path)
    frame = backfill_frame(spark, data_dir, model, idf_scope, first, last)
    return common.write_and_read(frame, out_path, partition_by=["year"])


def backfill_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill with a per-company idf over the whole history, written to a fresh score table."""
    return run_backfill(spark, data_dir, session.work_path(spark, "backfill_scores"))


def backfill_scores_model_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill whose features use the training idf, so a prediction depends on the article alone."""
    return run_backfill(spark, data_dir, session.work_path(spark, "backfill_scores_model_idf"), idf_scope=None)


# DuckDB statements of what the two backfills return.
BACKFILL_SCORES_SQL = (
    sql_fragments.with_ctes(
        sql_fragments.SCORING_ARTICLES, sql_fragments.TRAINED_MODEL, sql_fragments.BATCH_PREDICTIONS,
        sql_fragments.CALENDAR, sql_fragments.COUNTERS_FROM_PRED,
    )
    + sql_fragments.COUNTERS_SELECT
)
BACKFILL_SCORES_MODEL_IDF_SQL = (
    sql_fragments.with_ctes(
        sql_fragments.SCORING_ARTICLES, sql_fragments.TRAINED_MODEL, sql_fragments.MODEL_IDF_PREDICTIONS,
        sql_fragments.CALENDAR, sql_fragments.COUNTERS_FROM_PRED,
    )
    + sql_fragments.COUNTERS_SELECT
)


def pillar_sentiment_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per company, year and pillar: keyword occurrences in positive and negative news and the positive share.

    Built on the backfill counters; the share is null for a year without occurrences of the pillar."""
    from pyspark.sql import functions as F

    frame = backfill_frame(spark, data_dir)
    yearly = frame.groupBy("corp", "year").agg(*[F.sum(c).alias(c) for c in ["eg", "eb", "sg", "sb", "gg", "gb"]])
    pillars = F.array(*[
        F.struct(F.lit(p.upper()).alias("pillar"), F.col(p + "g").alias("n_pos"), F.col(p + "b").alias("n_neg"))
        for p in ("e", "s", "g")
    ])
    long = yearly.select("corp", "year", F.inline(pillars))
    total = F.col("n_pos") + F.col("n_neg")
    return long.select(
        "corp", "year", "pillar", F.col("n_pos").cast("bigint").alias("n_pos"), F.col("n_neg").cast("bigint").alias("n_neg"),
        F.when(total > 0, F.col("n_pos") / total).alias("pos_share"),
    )


PILLAR_SENTIMENT_SHARE_SQL = f"""
WITH s AS ({BACKFILL_SCORES_SQL}),
y AS (SELECT corp, year, sum(eg) AS eg, sum(eb) AS eb, sum(sg) AS sg, sum(sb) AS sb, sum(gg) AS gg, sum(gb) AS gb FROM s GROUP BY corp, year)
SELECT corp, year, 'E' AS pillar, eg::BIGINT AS n_pos, eb::BIGINT AS n_neg, CASE WHEN eg + eb > 0 THEN eg / (eg + eb) END AS pos_share FROM y
UNION ALL SELECT corp, year, 'S', sg::BIGINT, sb::BIGINT, CASE WHEN sg + sb > 0 THEN sg / (sg + sb) END FROM y
UNION ALL SELECT corp, year, 'G', gg::BIGINT, gb::BIGINT, CASE WHEN gg + gb > 0 THEN gg / (gg + gb) END FROM y
"""
