"""Results do not depend on partitioning, on other companies or on reruns."""

import os

from pyspark.sql import functions as F

import oracle
from pillarlens.operators import bayes
from pillarlens.plans import backfill, common, monitoring, monthly
from pillarlens.sources.tables import read_table


def test_backfill_independent_of_partitioning(spark, small_dir):
    model = common.trained_model(spark, small_dir)
    a = oracle.rows_of_spark(backfill.backfill_frame(spark, small_dir, model=model))
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = oracle.rows_of_spark(backfill.backfill_frame(spark, small_dir, model=model))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert not any(oracle.multiset_diff(a, b))


def test_companies_do_not_affect_each_other(spark, small_dir):
    model = common.trained_model(spark, small_dir)
    news = read_table(spark, small_dir, "news_nouns")
    one = news.select("corp").where(F.col("corp").isNotNull()).first()["corp"]
    full = common.scoring_tokens(news)
    alone = common.scoring_tokens(news.where(F.col("corp") == one))
    p_full = {r["article_id"]: r["prediction"] for r in bayes.classify(full, model).where(F.col("corp") == one).collect()}
    p_alone = {r["article_id"]: r["prediction"] for r in bayes.classify(alone, model).collect()}
    assert p_full == p_alone


def test_model_idf_predictions_depend_on_the_article_alone(spark, small_dir):
    model = common.trained_model(spark, small_dir)
    tok = common.scoring_tokens(read_table(spark, small_dir, "news_nouns"))
    whole = {r["article_id"]: r["prediction"] for r in bayes.classify(tok, model, idf_scope=None).collect()}
    months = [r["time"] for r in tok.select("time").distinct().limit(5).collect()]
    for m in months:
        part = {r["article_id"]: r["prediction"] for r in bayes.classify(tok.where(F.col("time") == m), model, idf_scope=None).collect()}
        assert all(whole[k] == v for k, v in part.items())


def test_monthly_rerun_changes_nothing(spark, small_dir, scratch):
    table = os.path.join(scratch, "scores")
    model = common.trained_model(spark, small_dir)
    monthly.run_monthly_increment(spark, small_dir, "2020-01-08", table, model)
    monthly.run_monthly_increment(spark, small_dir, "2020-02-08", table, model)
    before = sorted(tuple(r) for r in monthly.read_scores(spark, table).collect())
    monthly.run_monthly_increment(spark, small_dir, "2020-01-08", table, model)
    after = sorted(tuple(r) for r in monthly.read_scores(spark, table).collect())
    assert before == after and len(before) == 2 * 40


def test_replay_resumes_after_a_stop(spark, small_dir, scratch):
    model = common.trained_model(spark, small_dir)
    table = os.path.join(scratch, "replay")
    monthly.run_monthly_replay(spark, small_dir, table, last="201506", model=model, months_per_run=3)
    assert monthly.finished_months(spark, table) == {f"2015{m:02d}" for m in range(1, 7)}
    resumed = monthly.run_monthly_replay(spark, small_dir, table, last="201512", model=model, months_per_run=4)
    fresh = monthly.run_monthly_replay(spark, small_dir, os.path.join(scratch, "fresh"), last="201512", model=model, months_per_run=12)
    assert sorted(tuple(r) for r in resumed.collect()) == sorted(tuple(r) for r in fresh.collect())


def test_approximate_sketches_within_bounds(spark, small_dir):
    con = oracle.duck(small_dir)
    est = {(r["corp"], r["time"]): (r["n_rows"], r["est_distinct"]) for r in monitoring.approx_distinct_summaries(spark, small_dir).collect()}
    exact = {(c, t): (n, d) for c, t, n, d in con.execute(
        "SELECT corp, time, count(*), count(DISTINCT summary) FROM news_nouns WHERE summary IS NOT NULL GROUP BY ALL").fetchall()}
    assert est.keys() == exact.keys()
    close = [abs(est[k][1] - exact[k][1]) <= 0.05 * exact[k][1] for k in exact]
    assert sum(close) >= 0.95 * len(close)
    assert all(est[k][0] == exact[k][0] and est[k][1] <= est[k][0] and abs(est[k][1] - exact[k][1]) <= 0.15 * exact[k][1] for k in exact)
    top = {(r["corp"], r["token"]): r["est_share"] for r in monitoring.approx_top_terms(spark, small_dir).collect()}
    assert top and all(v >= 0.009 for v in top.values())
    q = monitoring.approx_summary_length_quantiles(spark, small_dir).collect()
    assert all(r["q50"] <= r["q90"] <= r["q99"] for r in q)


def test_cutoffs_do_not_depend_on_session_time_zone(spark, small_dir):
    want = sorted(tuple(r) for r in monitoring.late_arrivals(spark, small_dir).collect())
    model = common.trained_model(spark, small_dir)
    want_month = sorted(tuple(r) for r in monthly.monthly_frame(spark, small_dir, "2020-01-08", model).collect())
    spark.conf.set("spark.sql.session.timeZone", "Asia/Seoul")
    try:
        got = sorted(tuple(r) for r in monitoring.late_arrivals(spark, small_dir).collect())
        got_month = sorted(tuple(r) for r in monthly.monthly_frame(spark, small_dir, "2020-01-08", model).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == want and got_month == want_month
