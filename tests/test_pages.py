"""Item extraction, the end-page rule and the crawl article table on hand-written pages."""

import datetime as dt

from pyspark.sql import functions as F

from pillarlens.operators import pages
from pillarlens.plans import crawl

# Made-up result pages for the tests.
PAGE_1 = """<ul class="list_news">
  <li><a class="info press">P1</a><a class="news_tit">T1</a><a class="api_txt_lines">x <mark>y</mark> &amp; z</a></li>
  <li><a class="info">P2</a><a class="news_tit">T2</a></li>
  <li><a class="info">P3</a><a class="news_tit">T3</a><a class="api_txt_lines">w</a><ul><li>related</li></ul></li>
</ul>"""


def _item(pub, title, snippet):
    return f'<li><a class="info">{pub}</a><a class="news_tit">{title}</a><a class="api_txt_lines">{snippet}</a></li>'


PAGE_11 = '<ul class="list_news">' + _item("P4", "T4", "v") + "</ul>"
PAGE_21 = '<ul class="list_news">' + _item("P5", "T5", "u") + _item("P6", "T6", "w") + "</ul>"
SCHEMA = ("page_id long, crawl_id long, corp string, time string, ds string, de string, start int, status int, "
          "fetched_at timestamp, html string")


def _pages(spark):
    t = dt.datetime(2021, 1, 20)
    rows = [
        (1, 7, "a", "202101", "2021.01.01", "2021.01.15", 1, 429, t, "Too Many Requests"),
        (2, 7, "a", "202101", "2021.01.01", "2021.01.15", 1, 200, t + dt.timedelta(minutes=1), PAGE_1),
        (3, 7, "a", "202101", "2021.01.01", "2021.01.15", 1, 200, t + dt.timedelta(minutes=9), PAGE_11),
        (4, 7, "a", "202101", "2021.01.01", "2021.01.15", 11, 200, t + dt.timedelta(minutes=2), PAGE_11),
        (5, 7, "a", "202101", "2021.01.01", "2021.01.15", 21, 200, t + dt.timedelta(minutes=3), PAGE_21),
        (6, 8, "b", "202101", "2021.01.16", "2021.01.31", 1, 200, t, "<html><div class='not_found'></div></html>"),
        (7, 9, "b", "202102", "2021.02.01", "2021.02.15", 1, 200, t, PAGE_21),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_parse_items_rules():
    items = pages.parse_items(PAGE_1)
    assert items == [
        {"news": "P1", "title": "T1", "summary": "x y & z"},
        {"news": "P2", "title": "T2", "summary": None},
        {"news": "P3", "title": "T3", "summary": "w"},
    ]
    assert pages.parse_items("<ul class='other'><li>x</li></ul>") == []
    assert pages.parse_items(None) == []


def test_extract_page_stop_and_articles(spark, scratch):
    df = _pages(spark)
    items = pages.extract_items(df).collect()
    assert {r["page_id"] for r in items} == {2, 4, 5, 6, 7}
    marker = [r for r in items if r["page_id"] == 6]
    assert len(marker) == 1 and marker[0]["item_pos"] is None and marker[0]["n_items"] == 0
    stops = {(r["crawl_id"], r["ds"]): (r["pages"], r["stop_start"], r["kept_pages"], r["complete"])
             for r in pages.page_stop(pages.extract_items(df)).collect()}
    assert stops[(7, "2021.01.01")] == (3, 11, 1, True)
    assert stops[(8, "2021.01.16")] == (1, 1, 0, True)
    assert stops[(9, "2021.02.01")] == (1, None, 1, False)
    arts = crawl.run_history_crawl(spark, df, f"{scratch}/history").collect()
    got = sorted((r["corp"], r["news"], r["title"], r["summary"]) for r in arts)
    assert got == [("a", "P1", "T1", "x y & z"), ("a", "P3", "T3", "w"), ("b", "P5", "T5", "u"), ("b", "P6", "T6", "w")]


def test_month_crawl_replaces_only_its_month(spark, scratch):
    df = _pages(spark)
    out = f"{scratch}/months"
    first = sorted(r["page_id"] for r in crawl.run_month_crawl(spark, df, "202101", out).collect())
    crawl.run_month_crawl(spark, df, "202102", out)
    again = sorted(r["page_id"] for r in crawl.run_month_crawl(spark, df, "202101", out).collect())
    assert first == again == [2, 2]
    assert spark.read.parquet(out).where("time = '202102'").count() == 2


def test_crawl_run_summary_counts(spark, scratch):
    import os

    df = _pages(spark)
    folder = os.path.join(scratch, "tables")
    df.write.parquet(os.path.join(folder, "search_pages.parquet"))
    got = {r["crawl_id"]: r for r in crawl.crawl_run_summary(spark, folder).collect()}
    a = got[7]
    assert (a["n_fetches"], a["n_refused"], a["n_repeated"], a["n_usable_pages"], a["n_kept_pages"], a["n_items_kept"]) == (5, 1, 1, 3, 1, 2)
    assert (a["n_windows"], a["n_windows_complete"]) == (1, 1)
    b = got[9]
    assert (b["n_windows_complete"], b["n_kept_pages"], b["n_items_kept"]) == (0, 1, 2)


def test_one_element_fills_every_field_that_its_classes_name():
    html = '<ul class="list_news"><li><a class="info news_tit">Both</a><a class="news_tit api_txt_lines">Text</a></li></ul>'
    assert pages.parse_items(html) == [{"news": "Both", "title": "Both", "summary": "Text"}]


def test_parsing_hands_python_few_pages_at_a_time(spark):
    # Arrow batches would hold 10,000 pages and their items in each worker.
    made = spark.range(0, 3000, 1, 1).select(
        F.col("id").alias("page_id"), F.lit(7).cast("long").alias("crawl_id"), *[F.lit("a").alias(c) for c in ("corp", "time", "ds")],
        F.lit(1).alias("start"), F.lit(200).alias("status"), F.lit(dt.datetime(2021, 1, 20)).alias("fetched_at"), F.lit(PAGE_11).alias("html"),
    )
    plan = pages.parse_pages(made)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" in plan and "InPandas" not in plan and "Arrow" not in plan
    assert pages.parse_pages(made).count() == 3000
