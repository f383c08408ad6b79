"""Monthly scoring: one month's delivery per run, a resumable replay of all months, and backfill drift.

A monthly batch is the news of month M delivered before the run date. It is deduplicated and given an
idf of its own per company, so the same article can be classified differently than in the backfill.
The replay evaluates many monthly batches in one plan by keying every step on (corp, month); since
the batches are disjoint, that equals running them one by one."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pillarlens import session
from pillarlens.functions import calendar
from pillarlens.operators import bayes, scores
from pillarlens.plans import backfill, common, sql_fragments
from pillarlens.schemas import COUNTERS
from pillarlens.sources.tables import read_table

SCORE_TABLE = "corp string, eg bigint, eb bigint, sg bigint, sb bigint, gg bigint, gb bigint, year string, month string"
SCORE_COLUMNS = ["corp", "year", "month", *COUNTERS]


def _as_date(d: _dt.date | str) -> _dt.date:
    return _dt.date.fromisoformat(d) if isinstance(d, str) else d


BATCH = ("corp", "time")


def score_batches(condensed: DataFrame, model: DataFrame, grid: DataFrame) -> DataFrame:
    """Counters of monthly batches of condensed articles: idf and counts keyed by (corp, time)."""
    return scores.monthly_counters(bayes.classify(condensed, model, idf_scope=BATCH, groups=condensed), None, grid)


def batch_scores(news: DataFrame, model: DataFrame, flags: DataFrame, grid: DataFrame) -> DataFrame:
    """Counters of monthly batches: dedup, idf and counts all keyed by (corp, time)."""
    return score_batches(common.condensed_articles(news, flags, BATCH), model, grid)


def monthly_frame(spark: SparkSession, data_dir: str, as_of: _dt.date | str, model: DataFrame | None = None) -> DataFrame:
    """Score rows of month M = previous_month(as_of) for every company, from rows delivered before as_of."""
    as_of = _as_date(as_of)
    month = calendar.previous_month(as_of)
    cutoff = calendar.utc_midnight(F.lit(as_of))
    news = read_table(spark, data_dir, "news_nouns").where((F.col("time") == month) & (F.col("ingested_at") < cutoff))
    model = model if model is not None else common.trained_model(spark, data_dir)
    grid = scores.company_months(common.companies(spark, data_dir), month, month)
    return batch_scores(news, model, common.lexicon_flags(spark, data_dir), grid)


def write_months(frame: DataFrame, table_path: str) -> None:
    """Replace the months present in frame in the score table; other months stay untouched."""
    frame.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("year", "month").parquet(table_path)


def read_scores(spark: SparkSession, table_path: str) -> DataFrame:
    return spark.read.schema(SCORE_TABLE).parquet(table_path).select(*SCORE_COLUMNS)


def run_monthly_increment(spark: SparkSession, data_dir: str, as_of: _dt.date | str, table_path: str, model: DataFrame | None = None) -> DataFrame:
    """Score the previous month and replace it in the score table; rerunning the same as_of changes nothing."""
    month = calendar.previous_month(_as_date(as_of))
    write_months(monthly_frame(spark, data_dir, as_of, model), table_path)
    table = read_scores(spark, table_path)
    return table.where(F.concat("year", "month") == month)


def monthly_increment(spark: SparkSession, data_dir: str, as_of: _dt.date | str = "2020-01-08") -> DataFrame:
    """Monthly job for the month before as_of, written into a fresh score table."""
    return run_monthly_increment(spark, data_dir, as_of, session.work_path(spark, "monthly_scores"))


def run_date(delay_days: int) -> Column:
    """When the month of an article's ``time`` is scored: so many days after the first of the next month, 00:00 UTC."""
    return calendar.utc_midnight(F.date_add(F.add_months(calendar.month_start("time"), 1), delay_days))


def replay_articles(spark: SparkSession, data_dir: str, months: list[str], delay_days: int) -> DataFrame:
    """The condensed articles of several monthly runs: each month sees rows delivered by its own run date."""
    news = read_table(spark, data_dir, "news_nouns").where(F.col("time").isin(*months))
    news = news.where(F.col("ingested_at") < run_date(delay_days))
    return common.condensed_articles(news, common.lexicon_flags(spark, data_dir), BATCH)


def finished_months(spark: SparkSession, table_path: str) -> set[str]:
    """Months that the score table already holds (a small list read to the driver)."""
    if not session.path_exists(spark, table_path):
        return set()
    months = read_scores(spark, table_path).select(F.concat("year", "month").alias("time")).distinct()
    return {r["time"] for r in months.collect()}


def run_monthly_replay(
    spark: SparkSession,
    data_dir: str,
    table_path: str,
    delay_days: int = 7,
    months_per_run: int = 12,
    first: str = calendar.FIRST_MONTH,
    last: str = calendar.LAST_MONTH,
    model: DataFrame | None = None,
) -> DataFrame:
    """Rebuild the score history month by month in ascending order, resumable after a stop.

    The news of all open months is cleaned and split once. Months are then scored in groups of months_per_run. Every company has a row in every month, so a month's
    partition in the table shows that it is finished, and a restart goes on with the months that have none."""
    done = finished_months(spark, table_path)
    todo = [m for m in calendar.calendar_months(first, last) if m not in done]
    if not todo:
        return read_scores(spark, table_path)
    model = model if model is not None else common.trained_model(spark, data_dir)
    condensed = replay_articles(spark, data_dir, todo, delay_days)
    companies = common.companies(spark, data_dir)
    for i in range(0, len(todo), months_per_run):
        group = todo[i : i + months_per_run]
        grid = scores.company_months(companies, group[0], group[-1]).where(F.col("time").isin(*group))
        write_months(score_batches(condensed.where(F.col("time").isin(*group)), model, grid), table_path)
    return read_scores(spark, table_path)


def monthly_replay(spark: SparkSession, data_dir: str, delay_days: int = 7) -> DataFrame:
    """The score history rebuilt as monthly runs, in a fresh score table."""
    return run_monthly_replay(spark, data_dir, session.work_path(spark, "replay_scores"), delay_days)


def run_rescore_late_months(spark: SparkSession, data_dir: str, table_path: str, delay_days: int = 7, model: DataFrame | None = None) -> DataFrame:
    """Score again every company month with news delivered after its run, and replace only those rows of the table.

    Returns the rows written. The months they touch are merged and checkpointed before they are replaced, since
    the job reads the files it overwrites. A second run on the same news writes the same rows."""
    news = read_table(spark, data_dir, "news_nouns")
    late = news.where(F.col("ingested_at") >= run_date(delay_days)).select("corp", "time").distinct()
    stale = scores.company_months(common.companies(spark, data_dir)).join(late, ["corp", "time"], "left_semi")
    stale = common.write_and_read(stale, session.work_path(spark, "stale_months"))
    model = model if model is not None else common.trained_model(spark, data_dir)
    delivered = news.join(stale, ["corp", "time"], "left_semi")
    frame = batch_scores(delivered, model, common.lexicon_flags(spark, data_dir), stale)
    scored = common.write_and_read(frame.select(*SCORE_COLUMNS), session.work_path(spark, "rescored"))
    current = read_scores(spark, table_path).join(scored.select("year", "month").distinct(), ["year", "month"], "left_semi")
    others = current.join(scored, ["corp", "year", "month"], "left_anti").select(*SCORE_COLUMNS)
    write_months(others.union(scored).checkpoint(), table_path)
    return scored


def rescore_late_months(spark: SparkSession, data_dir: str, delay_days: int = 7) -> DataFrame:
    """Catch-up after the monthly runs: the company months that late news made stale, scored on all their news."""
    model, table_path = common.trained_model(spark, data_dir), session.work_path(spark, "caught_up_scores")
    run_monthly_replay(spark, data_dir, table_path, delay_days, model=model)
    return run_rescore_late_months(spark, data_dir, table_path, delay_days, model)


def score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Company months where the full backfill and the monthly replay disagree, with the differences."""
    model = common.trained_model(spark, data_dir)
    condensed = common.condensed_articles(read_table(spark, data_dir, "news_nouns"), common.lexicon_flags(spark, data_dir))
    full = backfill.backfill_frame(spark, data_dir, model=model, condensed=condensed)
    replay = run_monthly_replay(spark, data_dir, session.work_path(spark, "drift_replay"), model=model)
    r = replay.select("corp", "year", "month", *[F.col(c).alias(f"r_{c}") for c in COUNTERS])
    joined = full.join(r, ["corp", "year", "month"])
    diffs = [(F.col(c) - F.col(f"r_{c}")).alias(f"d_{c}") for c in COUNTERS]
    out = joined.select("corp", "year", "month", *diffs)
    any_diff = F.lit(False)
    for c in COUNTERS:
        any_diff = any_diff | (F.col(f"d_{c}") != 0)
    return out.where(any_diff)


def _monthly_sql(source: str, first: str, last: str) -> str:
    from pillarlens.plans import sql_fragments as q

    return q.with_ctes(
        q.scoring_ctes(source, "corp, time"), q.TRAINED_MODEL, q.batch_predictions("corp, time"),
        q.calendar_grid(first, last), q.COUNTERS_FROM_PRED,
    ) + q.COUNTERS_SELECT


# DuckDB statements of what the jobs return: the monthly run for as_of 2020-01-08 (month 201912), and the replay
# where each month sees the rows delivered before the 8th of the following month.
MONTHLY_INCREMENT_SQL = _monthly_sql(
    "SELECT * FROM news_nouns WHERE time = '201912' AND ingested_at < TIMESTAMPTZ '2020-01-08 00:00:00+00'",
    "201912", "201912",
)
MONTHLY_REPLAY_SQL = _monthly_sql(
    "SELECT * FROM news_nouns WHERE regexp_full_match(time, '[0-9]{6}') AND substr(time, 5, 2)::INT BETWEEN 1 AND 12 "
    "AND time BETWEEN '201501' AND '202110' "
    "AND ingested_at < timezone('UTC', strptime(time || '01', '%Y%m%d') + INTERVAL 1 MONTH + INTERVAL 7 DAY)",
    "201501", "202110",
)

SCORE_DRIFT_SQL = f"""
SELECT b.corp, b.year, b.month,
  (b.eg - r.eg)::BIGINT AS d_eg, (b.eb - r.eb)::BIGINT AS d_eb, (b.sg - r.sg)::BIGINT AS d_sg,
  (b.sb - r.sb)::BIGINT AS d_sb, (b.gg - r.gg)::BIGINT AS d_gg, (b.gb - r.gb)::BIGINT AS d_gb
FROM ({backfill.BACKFILL_SCORES_SQL}) b JOIN ({MONTHLY_REPLAY_SQL}) r USING (corp, year, month)
WHERE b.eg <> r.eg OR b.eb <> r.eb OR b.sg <> r.sg OR b.sb <> r.sb OR b.gg <> r.gg OR b.gb <> r.gb
"""

RESCORE_LATE_MONTHS_SQL = sql_fragments.with_ctes(
    sql_fragments.scoring_ctes("SELECT * FROM news_nouns", "corp, time"), sql_fragments.TRAINED_MODEL,
    sql_fragments.batch_predictions("corp, time"), sql_fragments.CALENDAR.replace("grid AS", "months AS"),
    """
grid AS (
  SELECT DISTINCT m.corp, m.time FROM months m JOIN news_nouns n ON n.corp = m.corp AND n.time = m.time
  WHERE n.ingested_at >= timezone('UTC', strptime(m.time || '01', '%Y%m%d') + INTERVAL 1 MONTH + INTERVAL 7 DAY))
""",
    sql_fragments.COUNTERS_FROM_PRED,
) + sql_fragments.COUNTERS_SELECT
