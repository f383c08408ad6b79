"""The news behind the monthly scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pillarlens.operators import bayes, scores, sizing, tokens
from pillarlens.plans import common, sql_fragments
from pillarlens.sources.tables import read_table


def score_evidence(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The k articles with the most keyword occurrences per company, month, pillar and sentiment; ties to the smaller id.

    Only ids and counts are ranked, and each task keeps its own best k before the shuffle. Publisher and title are
    attached to the ranked articles alone."""
    news = read_table(spark, data_dir, "news_nouns")
    model = common.trained_model(spark, data_dir)
    classified = bayes.classify(common.scoring_tokens(news), model, groups=news)
    months = scores.company_months(common.companies(spark, data_dir))
    ids = ["corp", "time", "prediction", "article_id"]
    found = classified.join(sizing.broadcast_if_small(months), ["corp", "time"], "left_semi").select(*ids, F.explode("tokens").alias("term"))
    hits = found.join(common.lexicon_flags(spark, data_dir), "term").groupBy(*ids).agg(*[F.sum(p.lower()).alias(p) for p in tokens.PILLARS])
    pillars = F.array(*[F.struct(F.lit(p).alias("pillar"), F.col(p).alias("n")) for p in tokens.PILLARS])
    long = hits.select(*ids, F.inline(pillars)).where("n > 0")
    best_first = Window.partitionBy("corp", "time", "pillar", "prediction").orderBy(F.desc("n"), "article_id")
    top = long.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)
    named = news.select("article_id", "news", "title").join(top, "article_id").dropDuplicates(["article_id", "pillar"])
    return named.select("corp", "time", "pillar", F.col("prediction").alias("sentiment"), "rank", "article_id", "news", "title", "n")


SCORE_EVIDENCE_SQL = sql_fragments.with_ctes(
    sql_fragments.SCORING_ARTICLES, sql_fragments.TRAINED_MODEL, sql_fragments.BATCH_PREDICTIONS, sql_fragments.CALENDAR
) + """,
hits AS (
  SELECT t.article_id, l.pillar, count(*) AS n FROM arts_tok t JOIN (SELECT DISTINCT pillar, term FROM lexicon) l ON l.term = t.t
  GROUP BY t.article_id, l.pillar),
ranked AS (
  SELECT a.corp, a.time, h.pillar, p.prediction AS sentiment, a.article_id, a.news, a.title, h.n,
         row_number() OVER (PARTITION BY a.corp, a.time, h.pillar, p.prediction ORDER BY h.n DESC, a.article_id) AS rank
  FROM hits h JOIN arts a USING (article_id) JOIN pred p USING (article_id) JOIN grid g ON g.corp = a.corp AND g.time = a.time)
SELECT corp, time, pillar, sentiment, rank, article_id, news, title, n FROM ranked WHERE rank <= 3
"""
