"""Streaming jobs stopped halfway and restarted on the same checkpoint end where a batch run ends."""

import os

from pyspark.sql import functions as F

import oracle
from pillarlens.plans import cells, features
from pillarlens.sources.tables import read_table
from pillarlens.streaming import cells as cell_stream
from pillarlens.streaming import news as news_stream


def _land(df, order_col, folder, parts, only):
    """Write rows in arrival order as separate files, one per quantile slice of order_col."""
    key = F.unix_micros(order_col).cast("double") if dict(df.dtypes)[order_col] == "timestamp" else F.col(order_col).cast("double")
    bounds = df.select(F.percentile_approx(key, [i / parts for i in range(1, parts)], 10000).alias("b")).first()["b"]
    chunk = F.lit(len(bounds))
    for i, b in reversed(list(enumerate(bounds))):
        chunk = F.when(key <= F.lit(b), F.lit(i)).otherwise(chunk)
    tagged = df.withColumn("_k", chunk)
    for i in only:
        tagged.where(F.col("_k") == i).drop("_k").coalesce(1).write.mode("overwrite").parquet(f"{folder}/chunk-{i:04d}")
    return f"{folder}/chunk-*/*.parquet"


def test_news_dedup_restart(spark, small_dir, scratch):
    news = read_table(spark, small_dir, "news_nouns")
    land, out, ck = (os.path.join(scratch, p) for p in ("land", "out", "ck"))
    glob = _land(news, "ingested_at", land, 4, range(2))
    news_stream.run_news_dedup(spark, glob, out, ck)
    _land(news, "ingested_at", land, 4, range(2, 4))
    got = oracle.rows_of_spark(news_stream.run_news_dedup(spark, glob, out, ck))
    assert not any(oracle.multiset_diff(got, oracle.rows_of_spark(news.distinct())))


def test_pillar_counts_and_cells_restart(spark, small_dir, scratch):
    news = read_table(spark, small_dir, "news_nouns")
    land, out, ck = (os.path.join(scratch, p) for p in ("land", "out", "ck"))
    glob = _land(news, "ingested_at", land, 3, range(1))
    lex = read_table(spark, small_dir, "lexicon")
    news_stream.run_pillar_term_counts(spark, glob, lex, out, ck)
    _land(news, "ingested_at", land, 3, range(1, 3))
    got = oracle.rows_of_spark(news_stream.run_pillar_term_counts(spark, glob, lex, out, ck))
    want = oracle.rows_of_spark(features.pillar_term_counts(spark, small_dir))
    assert not any(oracle.multiset_diff(got, want))

    ratings = read_table(spark, small_dir, "rating_cells")
    land2, table, ck2 = (os.path.join(scratch, p) for p in ("land2", "cells", "ck2"))
    glob2 = _land(ratings, "seq", land2, 3, range(2))
    cell_stream.run_cell_upsert(spark, glob2, table, ck2)
    _land(ratings, "seq", land2, 3, range(2, 3))
    got = oracle.rows_of_spark(cell_stream.run_cell_upsert(spark, glob2, table, ck2))
    want = oracle.rows_of_spark(cells.load_rating_cells(spark, small_dir))
    assert not any(oracle.multiset_diff(got, want))


def test_monthly_scores_restart_equals_model_idf_backfill(spark, small_dir, scratch):
    from pillarlens.plans import backfill, common
    from pillarlens.streaming import news as ns

    news = read_table(spark, small_dir, "news_nouns")
    model = common.trained_model(spark, small_dir)
    lex = read_table(spark, small_dir, "lexicon")
    land, out, ck = (os.path.join(scratch, p) for p in ("land", "out", "ck"))
    glob = _land(news, "ingested_at", land, 4, range(2))
    ns.run_monthly_scores(spark, glob, model, lex, out, ck)
    _land(news, "ingested_at", land, 4, range(2, 4))
    ns.run_monthly_scores(spark, glob, model, lex, out, ck)
    got = oracle.rows_of_spark(ns.read_monthly_scores(spark, out, read_table(spark, small_dir, "companies")))
    want = oracle.rows_of_spark(backfill.backfill_frame(spark, small_dir, model=model, idf_scope=None))
    assert not any(oracle.multiset_diff(got, want))


def test_page_intake_restart_equals_history_crawl(spark, small_dir, scratch):
    from pillarlens.plans import crawl
    from pillarlens.streaming import pages as ps

    pages_df = read_table(spark, small_dir, "search_pages")
    land, out, ck = (os.path.join(scratch, p) for p in ("land", "out", "ck"))
    glob = _land(pages_df, "fetched_at", land, 3, range(1))
    ps.run_extract_articles(spark, glob, out, ck)
    _land(pages_df, "fetched_at", land, 3, range(1, 3))
    got = oracle.rows_of_spark(ps.run_extract_articles(spark, glob, out, ck))
    want = oracle.rows_of_spark(crawl.run_history_crawl(spark, pages_df, os.path.join(scratch, "batch")))
    assert not any(oracle.multiset_diff(got, want))


def test_one_new_page_rewrites_only_its_company(spark, scratch):
    """Made-up result pages of three companies; a later page shows that one company's results end before its stored ones."""
    import datetime as dt

    from pillarlens import schemas
    from pillarlens.plans import crawl
    from pillarlens.streaming import pages as ps

    def page(page_id, corp, start, names):
        items = "".join(f'<li><a class="info">P</a><a class="news_tit">T</a><a class="api_txt_lines">{n}</a></li>' for n in names)
        return (page_id, ord(corp), corp, "202001", "2020.01.01", "2020.01.15", start, 200, dt.datetime(2020, 2, 1, page_id), f'<ul class="list_news">{items}</ul>')

    first = [page(1, "a", 1, ["x", "y"]), page(2, "b", 11, ["x", "z"]), page(3, "c", 1, ["x", "v"])]
    land, out, ck = (os.path.join(scratch, p) for p in ("land", "out", "ck"))
    spark.createDataFrame(first, schemas.SEARCH_PAGES).coalesce(1).write.parquet(f"{land}/1")
    assert ps.run_extract_articles(spark, f"{land}/*", out, ck).count() == 6

    def files():
        return {os.path.join(d, f) for d, _, names in os.walk(f"{out}/articles") for f in names if f.endswith(".parquet")}

    before = files()
    late = [page(4, "b", 1, ["only"])]
    spark.createDataFrame(late, schemas.SEARCH_PAGES).coalesce(1).write.parquet(f"{land}/2")
    got = oracle.rows_of_spark(ps.run_extract_articles(spark, f"{land}/*", out, ck))
    want = oracle.rows_of_spark(crawl.run_history_crawl(spark, spark.createDataFrame(first + late, schemas.SEARCH_PAGES), os.path.join(scratch, "batch")))
    assert not any(oracle.multiset_diff(got, want)) and {r[2] for r in got} == {"a", "c"}
    assert all("corp=b" in f for f in before ^ files())
    unchanged = files()
    ps.run_extract_articles(spark, f"{land}/*", out, ck)
    assert files() == unchanged


def test_merging_news_needs_no_python_worker(spark, small_dir):
    """A smaller id takes a summary's counts to its own month; the plan that decides it is Spark's own."""
    news = read_table(spark, small_dir, "news_nouns").where("summary like '% %'").limit(1)
    flags = spark.createDataFrame([("kw", 1, 0, 1)], "term string, e int, s int, g int")

    def rows(*made):
        return news.select(F.explode(F.array(*[F.struct(F.lit(i).cast("long").alias("article_id"), F.lit(t).alias("time"), F.lit(s).alias("summary")) for i, t, s in made])).alias("r")).select(
            "r.*", F.lit("a").alias("corp"), F.lit("n").alias("news"), F.lit("t").alias("title"))

    def scored(df):
        return news_stream.scored_summaries(df, 1.0, [0.0] * 100, flags)

    old = news_stream.changed_keepers(scored(rows((5, "202001", "kw kw b"), (5, "202001", "kw kw b"), (7, "202002", "kw kw b"))), None)
    assert [(r.corp, r.time, r.eg, r.gg, r.sb) for r in news_stream.counter_changes(old).collect()] == [("a", "202001", 2, 2, 0)]
    changes = news_stream.changed_keepers(scored(rows((3, "201912", "kw kw b"), (9, "202003", "kw"), (8, None, "kw z"))), old)
    moved = news_stream.counter_changes(changes)
    assert {(r.time, r.eg) for r in moved.collect()} == {("201912", 2), ("202001", -2), ("202003", 1)}
    assert "Python" not in moved._jdf.queryExecution().toString() and "Pandas" not in moved._jdf.queryExecution().toString()


def test_all_tasks_share_the_texts_of_one_file(spark, small_dir, monkeypatch):
    """Each text is made to read as the number of the task that splits it; one keyword is such a number."""
    monkeypatch.setattr(news_stream.text, "tokens", lambda column: F.array(F.spark_partition_id().cast("string")))
    monkeypatch.setitem(news_stream.__dict__, "PILLARS", ["e"])
    flags = spark.createDataFrame([("0", 1)], "term string, e int")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        one_file = read_table(spark, small_dir, "news_nouns").coalesce(1)
        first_task = {r.e for r in news_stream.scored_summaries(one_file, 1.0, [0.0] * 100, flags).select("e").distinct().collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert first_task == {0, 1}


def test_running_totals_read_a_batch_once(spark):
    kinds = news_stream.COUNTS_SCHEMA
    previous = spark.createDataFrame([("a", "202001", "E", 2), ("a", None, "E", 1), ("b", "202001", "S", 7)], kinds)
    changed = spark.range(1).select(F.inline(F.expr("array(('a', '202001', 'E', 5L), ('a', string(null), 'E', 4L), ('c', '202001', 'G', 1L))")).alias("corp", "time", "pillar", "n"))
    got = news_stream.larger_totals(previous, changed)
    assert {tuple(r) for r in got.collect()} == {("a", "202001", "E", 5), ("a", None, "E", 4), ("b", "202001", "S", 7), ("c", "202001", "G", 1)}
    assert got._jdf.queryExecution().optimizedPlan().toString().count("Range (") == 1
