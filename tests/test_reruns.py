"""Reruns and failures leave tables right: hand-worked cases."""

import os
from datetime import datetime

import pytest

from pillarlens import schemas, session
from pillarlens.operators import reports
from pillarlens.plans import crawl, features
from pillarlens.plans import reports as report_jobs

PAGE = '<ul class="list_news">{}</ul>'
ITEM = '<li><a class="info">n</a><a class="news_tit">t{0}</a><a class="api_txt_lines">s{0}</a></li>'


def page(spark, page_id, corp, start, items, status=200):
    html = PAGE.format("".join(ITEM.format(i) for i in items)) if status == 200 else None
    row = {
        "page_id": page_id, "crawl_id": 1, "corp": corp, "time": "201803", "ds": "2018.03.01", "de": "2018.03.15",
        "start": start, "status": status, "fetched_at": datetime(2018, 4, 1, 0, page_id), "html": html,
    }
    return spark.createDataFrame([tuple(row[f.name] for f in schemas.SEARCH_PAGES.fields)], schemas.SEARCH_PAGES)


def test_month_crawl_replaces_the_whole_month(spark, scratch):
    out = f"{scratch}/articles"
    first = page(spark, 1, "A", 1, [1, 2]).union(page(spark, 2, "B", 1, [3, 4]))
    assert crawl.run_month_crawl(spark, first, "201803", out).count() == 4
    again = crawl.run_month_crawl(spark, page(spark, 1, "A", 1, [1, 2]), "201803", out)
    assert {r.corp for r in again.collect()} == {"A"}
    assert crawl.run_month_crawl(spark, first.limit(0), "201803", out).count() == 0


def test_unreadable_score_table_fails_and_stays(spark, scratch):
    path = f"{scratch}/scores"
    row = ("A", "a", "2021", "01", 1, 0, 0, 0, 0, 0, datetime(2021, 2, 1), 7)
    kinds = "corp string, slug string, year string, month string, eg long, eb long, sg long, sb long, gg long, gb long, written_at timestamp, log_id long"
    updates = spark.createDataFrame([row], kinds).select(*reports.STORED_COLUMNS)
    report_jobs.upsert_score_table(spark, path, updates)
    broken = f"{path}/year=2021/month=01/part-broken.parquet"
    with open(broken, "w") as f:  # made up for the test: a file that isn't Parquet
        f.write("not a table")
    before = sorted(os.listdir(os.path.dirname(broken)))
    with pytest.raises(Exception):
        report_jobs.upsert_score_table(spark, path, updates)
    assert sorted(os.listdir(os.path.dirname(broken))) == before


def test_equal_times_go_to_the_larger_log_id(spark, scratch):
    kinds = "corp string, slug string, year string, month string, eg long, eb long, sg long, sb long, gg long, gb long, written_at timestamp, log_id long"
    rows = [("A", "a", "2021", "01", eg, 0, 0, 0, 0, 0, datetime(2021, 2, 1), log_id) for eg, log_id in ((9, 1), (2, 5))]
    for row in rows:
        got = report_jobs.upsert_score_table(spark, f"{scratch}/t", spark.createDataFrame([row], kinds))
    assert [r.eg for r in got.collect()] == [2]


def test_missing_path_is_not_an_error(spark, scratch):
    assert session.path_exists(spark, scratch) and not session.path_exists(spark, f"{scratch}/none")


def test_term_trend_agrees_with_totals(spark, small_dir):
    from pillarlens.plans import backfill

    trend = features.lexicon_term_trend(spark, small_dir).groupBy("pillar").sum("n").collect()
    scores = backfill.backfill_scores(spark, small_dir).groupBy().sum().first()
    by = {r.pillar: r["sum(n)"] for r in trend}
    for pillar, good, bad in (("E", "eg", "eb"), ("S", "sg", "sb"), ("G", "gg", "gb")):
        assert by[pillar] == scores[f"sum({good})"] + scores[f"sum({bad})"]


def test_coverage_has_every_company_month(spark, small_dir):
    rows = crawl.company_month_coverage(spark, small_dir).collect()
    assert len(rows) == 40 * 82 and len({(r.corp, r.time) for r in rows}) == len(rows)
    assert sum(r.n_articles for r in rows) > 0 and all(r.windows_done <= r.windows_crawled for r in rows)


def test_coverage_by_hand(spark, scratch, small_dir):
    """Window 1 of A ends at offset 11 (one item); its gap, resume point and coverage follow from that."""
    from pillarlens.sources.tables import read_table

    pages = page(spark, 1, "A", 1, [1, 2]).union(page(spark, 2, "A", 11, [3])).union(page(spark, 3, "B", 1, [4, 5]))
    pages = pages.union(page(spark, 4, "C", 1, [], status=429))
    pages.write.parquet(f"{scratch}/search_pages.parquet")
    rows = [(c, c.lower(), "x", 2000, c != "D") for c in "ABCD"]
    columns = "corp string, slug string, sector string, listed_year int, enabled boolean"
    spark.createDataFrame(rows, columns).write.parquet(f"{scratch}/companies.parquet")
    read_table(spark, small_dir, "news_nouns").limit(0).write.parquet(f"{scratch}/news_nouns.parquet")

    frontier = {r.corp: (r.last_start, r.next_start) for r in crawl.crawl_resume_frontier(spark, scratch).collect()}
    assert frontier == {"B": (1, 11), "C": (None, 1)}
    gaps = crawl.crawl_gaps(spark, scratch, "201803", "201803").collect()
    assert {(r.corp, r.ds[-2:], r.started) for r in gaps} == {
        ("A", "16", False), ("B", "01", True), ("B", "16", False), ("C", "01", False), ("C", "16", False),
    }
    covered = {r.corp: tuple(r)[2:] for r in crawl.company_month_coverage(spark, scratch).where("time = '201803'").collect()}
    assert covered == {"A": (1, 1, 1, 0), "B": (1, 0, 1, 0), "C": (0, 0, 0, 0), "D": (0, 0, 0, 0)}


def parsers(frame):
    return frame._jdf.queryExecution().optimizedPlan().toString().count("BatchEvalPython")


def test_pages_are_parsed_once(spark, small_dir):
    from pillarlens.operators import pages
    from pillarlens.sources.tables import read_table

    items = pages.extract_items(read_table(spark, small_dir, "search_pages"))
    for frame in (pages.page_stop(items), pages.crawled_articles(items), crawl.crawl_gaps(spark, small_dir), crawl.crawl_resume_frontier(spark, small_dir)):
        assert parsers(frame) == 1


def test_refresh_scores_only_changed_companies(spark, small_dir, scratch):
    """Nothing new: no company is scored. One made-up article: its company alone, with the same table as a full run."""
    import os

    import oracle
    from pillarlens.operators import bayes, scores
    from pillarlens.plans import common, refresh
    from pillarlens.sources.tables import read_table

    news, companies, flags = read_table(spark, small_dir, "news_nouns"), common.companies(spark, small_dir), common.lexicon_flags(spark, small_dir)
    model = common.trained_model(spark, small_dir)

    def run(rows):
        return refresh.refresh(spark, rows, model, flags, companies, scratch)

    def files():
        return {os.path.join(d, f) for d, _, names in os.walk(f"{scratch}/scores") for f in names if f.endswith(".parquet")}

    assert run(news).count() == 82 * companies.count()
    before = files()
    assert run(news.orderBy("summary")).count() == 0 and files() == before
    corp = companies.agg({"corp": "min"}).first()[0]
    term = read_table(spark, small_dir, "lexicon").first().term
    more = news.unionByName(spark.createDataFrame([(-5, corp, "202001", "n", "t", f" {term} new", None)], news.schema))
    assert {r.corp for r in run(more).collect()} == {corp} and len(before ^ files()) == 2
    grid = scores.company_months(companies)
    full = scores.monthly_counters(bayes.classify(common.scoring_tokens(more), model), flags, grid)
    stored = spark.read.schema(full.schema).parquet(f"{scratch}/scores").select(*full.columns)
    assert not any(oracle.multiset_diff(oracle.rows_of_spark(stored), oracle.rows_of_spark(full)))


def test_model_from_daily_counts_equals_one_fit(spark, small_dir, scratch):
    import oracle
    from pillarlens.operators import bayes
    from pillarlens.plans import training
    from pillarlens.sources.tables import read_table

    labelled = read_table(spark, small_dir, "labelled_news")
    days = [labelled.where(f"pmod(article_id, 3) = {i}") for i in range(3)]
    for i in (0, 1, 2, 1):
        model = training.add_labels(spark, days[i], scratch, f"2021-01-0{i + 1}")
    want = bayes.fit(bayes.training_rows(labelled))
    assert not any(oracle.multiset_diff(oracle.rows_of_spark(model), oracle.rows_of_spark(want), 9))
