"""Score reports and duplicate summaries on a few made-up rows, with results worked out by hand."""

import datetime as dt

import pytest

from pillarlens.operators import articles, reports

LOG = "log_id long, corp string, slug string, year string, month string, eg long, eb long, sg long, sb long, gg long, gb long, written_at timestamp"
DAYS = [dt.datetime(2021, 5, d) for d in range(1, 10)]


@pytest.fixture(scope="module")
def companies(spark):
    return spark.createDataFrame([("Aro", "aro"), ("Bel", "bel"), ("Cyn", "cyn")], "corp string, slug string")


@pytest.fixture(scope="module")
def latest(spark, companies):
    rows = [
        (1, "Aro", "aro", "2021", "01", 1, 1, 1, 1, 1, 1, DAYS[0]),
        (2, None, "aro", "2021", "1", 5, 0, 2, 0, 0, 3, DAYS[1]),
        (3, "Aro", "aro", "2021", "02", 4, 2, 0, 0, 0, 0, DAYS[0]),
        (5, "Bel", "bel", "2021", "02", 7, 0, 0, 0, 0, 0, DAYS[2]),
        (4, "Bel", "bel", "2021", "02", 9, 9, 9, 9, 9, 9, DAYS[2]),
    ]
    return reports.latest_scores(spark.createDataFrame(rows, LOG), companies)


def test_latest_row_of_each_month(latest):
    got = {(r.corp, r.year, r.month): (r.log_id, r.eg) for r in latest.collect()}
    assert got == {("Aro", "2021", "01"): (2, 5), ("Aro", "2021", "02"): (3, 4), ("Bel", "2021", "02"): (5, 7)}


def test_yearly_sums_and_rating_groups(spark, latest):
    trend = reports.yearly_trend(latest)
    assert {tuple(r) for r in trend.collect()} == {("Aro", "2021", 2, 9, 2, 2, 0, 0, 3), ("Bel", "2021", 1, 7, 0, 0, 0, 0, 0)}
    ratings = [("Aro", 2021, " Excellent "), ("Bel", 2021, "excellent"), ("Bel", 2020, "other"), ("Cyn", 2021, "other"), ("Aro", 2021, None)]
    compared = reports.rating_comparison(trend, spark.createDataFrame(ratings, "corp string, year int, rating string"), 2021)
    assert [tuple(r) for r in compared.collect()] == [("excellent", 2, 8.0, 1.0, 1.0, 0.0, 0.0, 1.5)]


def test_missing_months(latest, companies):
    gaps = reports.score_gaps(latest, companies, "202101", "202102")
    assert {(r.slug, r.time) for r in gaps.collect()} == {("bel", "202101"), ("cyn", "202101"), ("cyn", "202102")}


def test_long_form(latest):
    rows = reports.scores_long(latest.where("log_id = 2")).collect()
    assert {(r.pillar, r.sentiment, r.n) for r in rows} == {("E", 1, 5), ("E", 0, 0), ("S", 1, 2), ("S", 0, 0), ("G", 1, 0), ("G", 0, 3)}


def test_shared_summaries(spark):
    rows = [
        (1, "Aro", "2021.01.01", 1, 1, "same", DAYS[1]), (2, "Bel", "2021.01.01", 1, 2, "same", DAYS[0]), (2, "Bel", "2021.01.01", 1, 2, "same", DAYS[0]),
        (3, "Aro", "2021.01.01", 1, 3, "own", DAYS[0]), (3, "Aro", "2021.01.01", 1, 3, "own", DAYS[0]), (4, "Aro", "2021.01.01", 1, 4, None, DAYS[0]),
    ]
    raw = spark.createDataFrame(rows, "article_id long, corp string, ds string, start int, item_pos int, summary string, crawled_at timestamp")
    assert [tuple(r) for r in articles.duplicate_summaries(raw).collect()] == [("same", 2, 2, 2)]


def test_scored_texts_are_those_of_the_scored_articles(spark):
    rows = [
        (1, "Aro", "202101", "n", "t", "a"), (2, "Aro", "202102", None, "t", "b"), (3, "Aro", "202102", "n", "t", "b"), (4, "Bel", "202101", "n", None, "a"),
        (5, "Bel", "202102", "n", "t", ""), (6, "Bel", None, "n", "t", "c"), (7, "Bel", "202103", "n", "t", " "), (8, "Bel", "202103", "n", "t", None), (1, "Aro", "202101", "n", "t", "a"),
    ]
    news = spark.createDataFrame(rows, "article_id long, corp string, time string, news string, title string, summary string")
    for scope, wanted in ((("corp",), [1, 7]), (("corp", "time"), [1, 7])):
        assert sorted(r.article_id for r in articles.scoring_texts(news, scope).collect()) == wanted
        assert sorted(r.article_id for r in articles.scoring_articles(news, scope).collect()) == wanted
