"""From stored search pages to monthly scores in one job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pillarlens import session
from pillarlens.functions import text
from pillarlens.operators import bayes, scores
from pillarlens.plans import common, crawl, preprocess
from pillarlens.sources.tables import read_table


def run_pages_to_scores(spark: SparkSession, data_dir: str, out_path: str, model_path: str | None = None) -> DataFrame:
    """Write articles, noun_articles and scores under out_path, replacing earlier ones; returns the scores.

    All companies run together. A crawled article has no id of its own, so its page and position identify it.
    The model saved at model_path is used if there is one, and otherwise trained."""
    crawled = crawl.run_history_crawl(spark, read_table(spark, data_dir, "search_pages"), f"{out_path}/articles")
    keyed = crawled.withColumn("article_id", F.struct("page_id", "item_pos"))
    reduced = preprocess.noun_articles(keyed, read_table(spark, data_dir, "noun_dict"))
    articles = common.write_and_read(reduced, f"{out_path}/noun_articles")
    saved = model_path and session.path_exists(spark, model_path)
    model = bayes.load(spark, model_path) if saved else common.trained_model(spark, data_dir, model_path)
    tokenized = articles.select("corp", "time", text.tokens("summary").alias("tokens"))
    classified = bayes.classify(tokenized, model, groups=articles)
    grid = scores.company_months(common.companies(spark, data_dir))
    frame = scores.monthly_counters(classified, common.lexicon_flags(spark, data_dir), grid)
    return common.write_and_read(frame, f"{out_path}/scores", partition_by=["year"])


def pages_to_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole job into a fresh folder."""
    return run_pages_to_scores(spark, data_dir, session.work_path(spark, "pages_to_scores"))
