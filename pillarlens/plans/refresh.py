"""Scores kept up to date: after new deliveries, only companies whose scored articles changed are scored again."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pillarlens import schemas, session
from pillarlens.functions import calendar, text
from pillarlens.operators import articles, bayes, scores
from pillarlens.plans import backfill, common, sql_fragments
from pillarlens.sources.tables import read_table

INPUTS = "corp string, n long, first decimal(38,0), second decimal(38,0)"
SINCE = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def readings(news: DataFrame, lexicon_flags: DataFrame) -> DataFrame:
    """What a refresh reads of each article with a summary: digest, hash buckets and keyword counts stand for the text.

    Written once, they serve any number of refreshes."""
    valid = F.col("time").isNotNull() & F.col("news").isNotNull() & F.col("title").isNotNull() & (F.col("summary") != "")
    rows = news.where(F.col("summary").isNotNull()).select(
        "corp", F.unhex(F.sha2("summary", 256)).alias("digest"), "article_id", "time", valid.alias("valid"), "ingested_at",
        text.tokens("summary").alias("tokens"),
    )
    return scores.condensed(rows, lexicon_flags)


def fingerprints(rows: DataFrame, companies: DataFrame) -> DataFrame:
    """(corp, n, first, second) per company: what identifies the set of (time, summary) of its scoring articles.

    rows are readings of the news. Two sums of hashes don't depend on the order of rows and are added up where the rows lie.
    Only ids, months and digests move, no text. A company without articles has zeros."""
    kept = rows.groupBy("corp", "digest").agg(F.min(F.struct("article_id", "time", "valid")).alias("k")).where("k.valid")
    hashes = [F.sum(F.xxhash64("k.time", "digest", F.lit(seed)).cast("decimal(38,0)")).alias(seed) for seed in ("first", "second")]
    found = kept.groupBy("corp").agg(F.count("*").alias("n"), *hashes)
    every = companies.select("corp").distinct().join(found, "corp", "left")
    return every.select("corp", F.coalesce("n", F.lit(0)).alias("n"), *[F.coalesce(c, F.lit(0)).cast("decimal(38,0)").alias(c) for c in ("first", "second")])


def refresh(spark: SparkSession, news: DataFrame, model: DataFrame, lexicon_flags: DataFrame, companies: DataFrame, path: str) -> DataFrame:
    """Bring the score table under path up to date with news; returns the rows of the companies scored again.

    news is the table of delivered articles or its readings. Of the table, only changed companies' texts are split.
    path holds scores, one partition per company, and inputs, the fingerprint that each company was scored from. A company
    whose fingerprint is unchanged is neither scored nor rewritten. Fingerprints are written last, so companies of a run
    that stopped halfway are scored again by the next one."""
    rows = news if "digest" in news.columns else readings(news, lexicon_flags)
    now = fingerprints(rows, companies)
    stored = f"{path}/inputs"
    if session.path_exists(spark, stored):
        now = now.join(spark.read.schema(INPUTS).parquet(stored), ["corp", "n", "first", "second"], "left_anti")
    changed = common.write_and_read(now, session.work_path(spark, "changed_companies"))
    # At most one row per company.
    touched = F.broadcast(changed.select("corp"))
    grid = scores.company_months(companies.select("corp").distinct().join(touched, "corp", "left_semi"), calendar.FIRST_MONTH, calendar.LAST_MONTH)
    columns = [f.name for f in schemas.SCORES]
    if changed.isEmpty():
        return spark.createDataFrame([], schemas.SCORES)
    kept = articles.keep_first(rows.drop("ingested_at").join(touched, "corp", "left_semi"), ["corp", "digest"], ["article_id"])
    own = common.write_and_read(kept.where("valid"), session.work_path(spark, "condensed_articles"))
    frame = scores.monthly_counters(bayes.classify(own, model, groups=changed), None, grid)
    for table, name in ((frame, "scores"), (changed, "inputs")):
        table.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("corp").parquet(f"{path}/{name}")
    return spark.read.schema(schemas.SCORES).parquet(f"{path}/scores").join(touched, "corp", "left_semi").select(*columns)


def refresh_scores(spark: SparkSession, data_dir: str, since: dt.datetime = SINCE) -> DataFrame:
    """Score the news delivered before `since`, then take in the rest: the new rows of the companies that it changed."""
    companies, flags = common.companies(spark, data_dir), common.lexicon_flags(spark, data_dir)
    news = common.write_and_read(readings(read_table(spark, data_dir, "news_nouns"), flags), session.work_path(spark, "readings"))
    model, path = common.trained_model(spark, data_dir), session.work_path(spark, "refreshed_scores")
    refresh(spark, news.where(F.col("ingested_at") < F.lit(since)), model, flags, companies, path)
    return refresh(spark, news, model, flags, companies, path)


REFRESH_SCORES_SQL = f"""
WITH s AS ({backfill.BACKFILL_SCORES_SQL}),
{sql_fragments.SCORING_ARTICLES.strip()},
before AS (
  SELECT corp, time, summary FROM (
    SELECT *, row_number() OVER (PARTITION BY corp, summary ORDER BY article_id) AS rn
    FROM news_nouns WHERE summary IS NOT NULL AND ingested_at < TIMESTAMPTZ '2024-01-01 00:00:00+00')
  WHERE rn = 1 AND time IS NOT NULL AND news IS NOT NULL AND title IS NOT NULL AND summary <> ''),
now AS (SELECT corp, time, summary FROM arts),
changed AS (SELECT corp FROM (SELECT * FROM now EXCEPT SELECT * FROM before) UNION SELECT corp FROM (SELECT * FROM before EXCEPT SELECT * FROM now))
SELECT s.* FROM s WHERE corp IN (SELECT corp FROM changed)
"""
