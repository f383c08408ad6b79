"""Intake monitoring: row counts, late deliveries, validation, company slugs and cheap sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pillarlens import session
from pillarlens.functions import calendar
from pillarlens.operators import articles, sizing, tokens
from pillarlens.plans import common, sql_fragments
from pillarlens.sources.tables import read_table


def _news(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "news_nouns")


def input_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per company: delivered rows, distinct articles, and how many the summary dedup and the null rule remove.

    n_articles = n_repeat + n_null + n_scoring. One aggregate per (corp, summary) group of distinct
    articles gives every count: the group's keeper either passes the null rule or not, the rest are
    repeats, and a null summary group is removed whole."""
    news = _news(spark, data_dir)
    n_rows = news.groupBy("corp").agg(F.count("*").alias("n_rows"))
    arts = tokens.distinct_articles(news)
    keeper = F.struct("article_id", "time", "news", "title")
    groups = arts.groupBy("corp", "summary").agg(F.count("*").alias("n"), F.min(keeper).alias("k"))
    keeper_ok = (
        F.col("k.time").isNotNull() & F.col("k.news").isNotNull() & F.col("k.title").isNotNull()
        & (F.col("summary") != "")
    )
    null_group = F.col("summary").isNull()
    per_corp = groups.groupBy("corp").agg(
        F.sum("n").cast("bigint").alias("n_articles"),
        F.sum(F.when(null_group, 0).otherwise(F.col("n") - 1)).cast("bigint").alias("n_repeat"),
        F.sum(F.when(null_group, F.col("n")).when(keeper_ok, 0).otherwise(1)).cast("bigint").alias("n_null"),
        F.sum(F.when(~null_group & keeper_ok, 1).otherwise(0)).cast("bigint").alias("n_scoring"),
    )
    return n_rows.join(per_corp, "corp").select("corp", "n_rows", "n_articles", "n_repeat", "n_null", "n_scoring")


def late_arrivals(spark: SparkSession, data_dir: str, grace_days: int = 7) -> DataFrame:
    """Per company and month: articles, those delivered after the month closed, and the largest lag in days.

    A month closes grace_days after the first day of the following month, 00:00 UTC."""
    arts = tokens.distinct_articles(_news(spark, data_dir).select("article_id", "corp", "time", "ingested_at"))
    arts = arts.where(calendar.is_valid_month("time"))
    next_start = F.add_months(calendar.month_start("time"), 1)
    close = calendar.utc_midnight(F.date_add(next_start, grace_days))
    lag_days = F.floor((F.unix_micros("ingested_at") - F.unix_micros(calendar.utc_midnight(next_start))) / F.lit(86_400_000_000))
    return arts.groupBy("corp", "time").agg(
        F.count("*").alias("n_articles"),
        F.sum((F.col("ingested_at") >= close).cast("int")).cast("bigint").alias("n_late"),
        F.max(lag_days).cast("bigint").alias("max_lag_days"),
    )


def run_validation(spark: SparkSession, data_dir: str, clean_path: str, quarantine_path: str) -> DataFrame:
    """Write passing articles (one copy each) to clean_path and failing ones with a reason to quarantine_path.

    The checks run once over distinct articles; both outputs are written from one cached result."""
    checked = articles.validate_articles(_news(spark, data_dir), sizing.broadcast_if_small(common.companies(spark, data_dir)))
    checked = checked.persist()
    try:
        checked.where(F.col("reason").isNull()).drop("reason", "n_copies").write.mode("overwrite").parquet(clean_path)
        checked.where(F.col("reason").isNotNull()).select("article_id", "reason", "n_copies").write.mode(
            "overwrite"
        ).parquet(quarantine_path)
    finally:
        checked.unpersist()
    return spark.read.parquet(quarantine_path).select("article_id", "reason", "n_copies")


def validate_news_nouns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarantine: each rejected article with the first failing check and its delivered copies."""
    base = session.work_path(spark, "validate_news_nouns")
    return run_validation(spark, data_dir, f"{base}/clean", f"{base}/quarantine")


def corp_slugs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each company of the news with its ASCII slug and row count; an unknown company fails the job."""
    counts = _news(spark, data_dir).groupBy("corp").agg(F.count("*").alias("n_rows"))
    slugs = sizing.broadcast_if_small(common.companies(spark, data_dir).select("corp", "slug"))
    joined = counts.join(slugs, "corp", "left")
    checked = F.when(
        F.col("slug").isNull(), F.raise_error(F.concat(F.lit("company without slug: "), F.col("corp")))
    ).otherwise(F.col("slug"))
    return joined.select("corp", checked.alias("slug"), "n_rows")


def approx_distinct_summaries(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Rows and an approximate count of distinct summaries per company and month (HyperLogLog++)."""
    rows = _news(spark, data_dir).where(F.col("summary").isNotNull())
    agg = rows.groupBy("corp", "time").agg(
        F.count("*").alias("n_rows"), F.approx_count_distinct("summary", rsd).alias("est")
    )
    return agg.select("corp", "time", "n_rows", F.least(F.col("est"), F.col("n_rows")).cast("double").alias("est_distinct"))


def approx_summary_length_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Per company: articles, and approximate 50th, 90th and 99th percentiles of their token counts."""
    tok = tokens.tokenize(_news(spark, data_dir)).select("corp", F.size("tokens").alias("n_tokens"))
    q = F.percentile_approx("n_tokens", [0.5, 0.9, 0.99], accuracy)
    agg = tok.groupBy("corp").agg(F.count("*").alias("n_articles"), q.alias("q"))
    return agg.select(
        "corp", "n_articles", *[F.col("q")[i].cast("bigint").alias(n) for i, n in enumerate(["q50", "q90", "q99"])]
    )


def approx_top_terms(spark: SparkSession, data_dir: str, min_share: float = 0.01) -> DataFrame:
    """Per company, every token holding at least min_share of its token occurrences, with that share.

    Counts are combined map-side per (corp, token), so the shuffle carries one row per distinct
    token and map task; the shares are exact, well inside the promised error."""
    occ = tokens.tokenize(_news(spark, data_dir)).select("corp", F.explode("tokens").alias("token"))
    per_token = occ.groupBy("corp", "token").agg(F.count("*").alias("n"))
    totals = per_token.groupBy("corp").agg(F.sum("n").alias("total"))
    shares = per_token.join(totals, "corp").withColumn("est_share", F.col("n") / F.col("total"))
    return shares.where(F.col("est_share") >= min_share).select("corp", "token", "est_share")


LATE_ARRIVALS_SQL = """
WITH a AS (
  SELECT DISTINCT article_id, corp, time, ingested_at FROM news_nouns
  WHERE regexp_full_match(time, '[0-9]{6}') AND substr(time, 5, 2)::INT BETWEEN 1 AND 12),
b AS (SELECT *, (strptime(time || '01', '%Y%m%d') + INTERVAL 1 MONTH) AS nxt FROM a)
SELECT corp, time, count(*)::BIGINT AS n_articles,
  count(*) FILTER (WHERE ingested_at >= timezone('UTC', nxt + INTERVAL 7 DAY))::BIGINT AS n_late,
  max(floor((epoch_us(ingested_at) - epoch_us(timezone('UTC', nxt))) / 86400000000.0))::BIGINT AS max_lag_days
FROM b GROUP BY corp, time
"""

INPUT_ROW_COUNTS_SQL = """
WITH d AS (SELECT DISTINCT * FROM news_nouns),
r AS (SELECT corp, count(*) AS n_rows FROM news_nouns GROUP BY corp),
k AS (SELECT *, row_number() OVER (PARTITION BY corp, summary ORDER BY article_id) AS rn FROM d),
c AS (
  SELECT corp, count(*) AS n_articles,
    count(*) FILTER (WHERE summary IS NOT NULL AND rn > 1) AS n_repeat,
    count(*) FILTER (WHERE summary IS NULL OR (rn = 1 AND (time IS NULL OR news IS NULL OR title IS NULL OR summary = ''))) AS n_null,
    count(*) FILTER (WHERE summary IS NOT NULL AND rn = 1 AND time IS NOT NULL AND news IS NOT NULL AND title IS NOT NULL AND summary <> '') AS n_scoring
  FROM k GROUP BY corp)
SELECT r.corp, r.n_rows::BIGINT AS n_rows, n_articles::BIGINT AS n_articles, n_repeat::BIGINT AS n_repeat,
       n_null::BIGINT AS n_null, n_scoring::BIGINT AS n_scoring
FROM r JOIN c USING (corp)
"""

CORP_SLUGS_SQL = """
SELECT n.corp, c.slug, count(*)::BIGINT AS n_rows FROM news_nouns n JOIN companies c USING (corp) GROUP BY n.corp, c.slug
"""

VALIDATE_NEWS_NOUNS_SQL = f"""
WITH d AS (
  SELECT article_id, corp, time, news, title, summary, count(*) AS n_copies
  FROM news_nouns GROUP BY article_id, corp, time, news, title, summary, ingested_at),
r AS (
  SELECT article_id, n_copies, CASE
    WHEN time IS NULL OR news IS NULL OR title IS NULL OR summary IS NULL THEN 'null_field'
    WHEN NOT (regexp_full_match(time, '[0-9]{{6}}') AND substr(time, 5, 2)::INT BETWEEN 1 AND 12) OR time < '201501' THEN 'bad_time'
    WHEN corp NOT IN (SELECT corp FROM companies) THEN 'unknown_corp'
    WHEN len(regexp_extract_all(summary, '{sql_fragments.TOKEN_RE}')) = 0 THEN 'no_tokens'
  END AS reason FROM d)
SELECT article_id, reason, n_copies::BIGINT AS n_copies FROM r WHERE reason IS NOT NULL
"""
