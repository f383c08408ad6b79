"""Jobs that chain others: crawl to scores, catching up on late news, and cross-validation."""

import oracle
import pytest

from pillarlens.plans import crawl, monthly, preprocess, sql_fragments, training, whole_job
from pillarlens.sources.tables import read_table


def test_pages_to_scores_equals_its_steps_in_sql(spark, small_dir, scratch):
    got = whole_job.run_pages_to_scores(spark, small_dir, f"{scratch}/out")
    con = oracle.duck(small_dir)
    con.register("crawled", crawl.crawl_history_articles(spark, small_dir).toPandas())
    con.execute("CREATE TABLE stored AS SELECT row_number() OVER () AS article_id, corp, time, news, title, summary FROM crawled")
    con.execute("CREATE OR REPLACE VIEW raw_articles AS SELECT * FROM stored")
    con.execute(f"CREATE TABLE arts AS {preprocess.PREPROCESS_NOUNS_SQL}")
    tokens = f"""
arts_tok AS (
  SELECT article_id, corp, time, t, {sql_fragments.BUCKET.format(t="t")} AS bucket
  FROM (SELECT article_id, corp, time, unnest(regexp_extract_all(summary, '{sql_fragments.TOKEN_RE}')) AS t FROM arts))"""
    parts = [tokens, sql_fragments.TRAINED_MODEL, sql_fragments.BATCH_PREDICTIONS, sql_fragments.CALENDAR, sql_fragments.COUNTERS_FROM_PRED]
    oracle.assert_same(got, con, sql_fragments.with_ctes(*parts) + sql_fragments.COUNTERS_SELECT)
    assert got.count() == 40 * 82


def test_catching_up_replaces_only_stale_rows(spark, small_dir, scratch):
    table = f"{scratch}/scores"
    before = {tuple(r)[:3]: tuple(r)[3:] for r in monthly.run_monthly_replay(spark, small_dir, table).collect()}
    scored = {tuple(r)[:3]: tuple(r)[3:] for r in monthly.run_rescore_late_months(spark, small_dir, table).collect()}
    assert scored and len(scored) < len(before)
    for _ in range(2):
        after = {tuple(r)[:3]: tuple(r)[3:] for r in monthly.read_scores(spark, table).collect()}
        assert after == before | scored
        monthly.run_rescore_late_months(spark, small_dir, table)


def test_cross_validation_judges_every_article_once(spark, small_dir, scratch):
    labelled = read_table(spark, small_dir, "labelled_news")
    folds = {r.fold: r for r in training.sentiment_cross_validation(spark, small_dir, k=3).collect()}
    assert sum(r.n_test for r in folds.values()) == training.training_accuracy(spark, small_dir).first().n_rows
    for f, r in folds.items():
        others = labelled.where(f"pmod(article_id, 3) <> {f}")
        model = training.bayes.fit(training.bayes.training_rows(others)).cache()
        alone = training.evaluate(spark, labelled.where(f"pmod(article_id, 3) = {f}"), model).first()
        assert r.n_train == training.bayes.training_rows(others).count()
        assert (r.tp + r.tn, r.tp + r.tn + r.fp + r.fn) == (alone.n_correct, alone.n_rows)
        assert r.accuracy == pytest.approx(alone.accuracy)
