"""Dictionary nouns, keyed cells and CSV round trips."""

import codecs
import datetime as dt
import os
import random
import re

import pytest
from pyspark.sql import functions as F

from pillarlens import schemas
from pillarlens.operators import cells as cell_ops
from pillarlens.operators import nouns, reports
from pillarlens.plans import cells as cell_plans
from pillarlens.sources import cells as cell_store
from pillarlens.sources import csv as csv_io


def _nouns(spark, words, texts):
    d = spark.createDataFrame([(w, 1) for w in words], "noun string, freq long")
    arts = spark.createDataFrame([(i, "c", t) for i, t in enumerate(texts)], "article_id long, corp string, summary string")
    return {r["article_id"]: r["nouns"] for r in nouns.extract_nouns(arts, nouns.dictionary(d)).collect()}


def test_longest_dictionary_prefix(spark):
    got = _nouns(spark, ["ab", "abc", "d", "ab"], ["abcx d, q Ab", "zz", "", None])
    assert got == {0: ["abc", "d"], 1: [], 2: []}


def test_korean_prefix_nouns(spark):
    got = _nouns(spark, ["환경", "환경오염", "평가", "주주", "경영"], ["환경오염을 줄인 평가, 주주가 평가를 환경경영에"])
    assert got == {0: ["환경오염", "평가", "주주", "평가", "환경"]}


def test_scores_to_cells_example(spark):
    latest = spark.createDataFrame([("acme", "2021", "01", 3, 1, 0, 0, 0, 0)],
                                   "slug string, year string, month string, eg long, eb long, sg long, sb long, gg long, gb long")
    got = sorted(tuple(r) for r in reports.scores_to_cells(latest).collect())
    assert got == [("acmeEB202101", "EB_frequency", "202101", "1"), ("acmeEG202101", "EG_frequency", "202101", "3")]


def test_rating_cells_latest_write_wins(spark, scratch):
    rows = [(1, "1", "10", "4.0"), (2, "1", "20", "3.0"), (3, "33", "10", "5.0"), (4, "1", "10", "2.0"),
            (5, "1", "20", None), (4, "1", "10", "2.0")]
    writes = cell_ops.rating_writes(spark.createDataFrame(rows, schemas.RATING_CELLS))
    cell_store.create_table(spark, scratch, ["rating"])
    cell_store.load(spark, scratch, writes)
    fetched = {r["row_key"]: r["cells"] for r in cell_ops.fetch_rows(cell_store.read(spark, scratch), ["1", "01", "1", "999"]).collect()}
    assert fetched == {"1": {"rating": {"10": "2.0", "20": "3.0"}}}
    later = cell_ops.rating_writes(spark.createDataFrame([(3, "1", "10", "9.9"), (9, "33", "10", "1.0")], schemas.RATING_CELLS))
    cell_store.load(spark, scratch, later, batch=1)
    cur = {(r["row_key"], r["qualifier"]): r["value"] for r in cell_store.read(spark, scratch).collect()}
    assert cur == {("1", "10"): "2.0", ("1", "20"): "3.0", ("33", "10"): "1.0"}


def test_unknown_family_fails(spark, scratch):
    
    cell_store.create_table(spark, scratch, ["rating"])
    bad = spark.createDataFrame([("k", "other", "q", "v", 1)], "row_key string, family string, qualifier string, value string, seq long")
    with pytest.raises(Exception, match="unknown column family"):
        cell_store.load(spark, scratch, bad)


def test_csv_with_bom_and_quoted_newlines(spark, scratch):
    text = 'time,news,title,summary\n201501,n,"a ""q"", b","l1\nl2"\n201502,n,t,\n201503,n,t,""\n201504,n,t, a b\n'
    path = f"{scratch}/c.csv"
    with open(path, "wb") as fh:
        fh.write(codecs.BOM_UTF8 + text.encode("utf-8"))
    df = csv_io.read_csv(spark, path, schemas.ARTICLE_FILE)
    rows = df.collect()
    assert df.columns[0] == "time" and len(rows) == 4
    assert rows[0]["title"] == 'a "q", b' and rows[0]["summary"] == "l1\nl2"
    assert rows[1]["summary"] is None and rows[2]["summary"] is None and rows[3]["summary"] == " a b"


def test_article_csv_round_trip_keeps_values(spark, scratch):
    ts = dt.datetime(2021, 3, 4, 5, 6, 7, 123456)
    # Made-up article rows with awkward characters for the round trip.
    rows = [(1, "c", "201501", "2015.01.01", 1, 1, " lead", "trail ", 'q "x", y\nz', ts), (2, "c", None, "d", 11, 2, "", None, "\t", None)]
    df = spark.createDataFrame(rows, schemas.RAW_ARTICLES)
    csv_io.write_csv(df, f"{scratch}/a", header=True)
    back = csv_io.read_csv(spark, f"{scratch}/a", schemas.RAW_ARTICLES).collect()
    expected = [tuple(None if v == "" else v for v in r) for r in rows]
    assert sorted(tuple(r) for r in back) == sorted(expected, key=lambda r: r[0])


def test_corp_files_scan_by_slug(spark, scratch):
    os.makedirs(f"{scratch}/files")
    with open(f"{scratch}/files/acme.csv", "w") as fh:
        fh.write('201501,n,t," x\ty"\n201502,n,t,z\n')
    with open(f"{scratch}/files/beta.csv", "w") as fh:
        fh.write("201503,n,t,w\n")
    companies = spark.createDataFrame([("에이", "acme"), ("비", "beta")], "corp string, slug string")
    got = sorted(tuple(r) for r in csv_io.scan_corp_files(spark, f"{scratch}/files", companies).collect())
    assert got == [("비", "201503", "n", "t", "w"), ("에이", "201501", "n", "t", " x\ty"), ("에이", "201502", "n", "t", "z")]


def test_further_files_and_unknown_companies(spark, scratch):
    os.makedirs(f"{scratch}/files")
    for name in ("acme", "acme-1", "other"):
        with open(f"{scratch}/files/{name}.csv", "w") as fh:
            fh.write(f"201501,n,t,{name}\n")
    companies = spark.createDataFrame([("A", "acme"), ("O", "other")], "corp string, slug string")
    got = sorted((r.corp, r.summary) for r in csv_io.scan_corp_files(spark, f"{scratch}/files", companies).collect())
    assert got == [("A", "acme"), ("A", "acme-1"), ("O", "other")]
    with pytest.raises(Exception, match="unknown company"):
        csv_io.scan_corp_files(spark, f"{scratch}/files", companies.filter("slug = 'acme'")).collect()


def test_recreating_cell_table_clears_old_batches(spark, scratch):
    cell_store.create_table(spark, scratch, ["rating"])
    w = cell_ops.rating_writes(spark.createDataFrame([(1, "1", "10", "4.0")], schemas.RATING_CELLS))
    cell_store.load(spark, scratch, w, batch=3)
    cell_store.create_table(spark, scratch, ["rating"])
    assert cell_store.read(spark, scratch).count() == 0
    cell_store.load(spark, scratch, w, batch=1)
    cell_store.load(spark, scratch, w, batch=2)
    assert cell_store.read(spark, scratch).count() == 1


def scanned_rows(df):
    """How many rows the file scans of an executed frame have given on."""
    plan = df._jdf.queryExecution().executedPlan()
    plan = plan.executedPlan() if plan.nodeName().startswith("AdaptiveSparkPlan") else plan
    leaves, rows = plan.collectLeaves(), 0
    for i in range(leaves.size()):
        leaf = leaves.apply(i)
        while leaf.nodeName().endswith("QueryStage"):
            leaf = leaf.plan().collectLeaves().apply(0)
        rows += leaf.metrics().apply("numOutputRows").value()
    return rows


@pytest.fixture()
def small_parts(spark):
    """Let adaptive execution aim at small parts, so that few rows take several tasks."""
    sizes = [f"spark.sql.adaptive.{name}" for name in ("advisoryPartitionSizeInBytes", "coalescePartitions.minPartitionSize")]
    before = [spark.conf.get(size) for size in sizes]
    for size in sizes:
        spark.conf.set(size, "100k")
    yield
    for size, value in zip(sizes, before, strict=True):
        spark.conf.set(size, value)


def test_lookup_opens_only_files_with_the_row(spark, scratch, small_parts):
    """A row of very many cells among others; the scan gives few rows beside those asked for."""
    rows = spark.range(40_000).selectExpr("if(id % 4 = 0, 'hot', concat('r', id % 5000)) row_key", "'rating' family", "concat('q', id) qualifier", "'4' value", "id seq")
    cell_store.create_table(spark, scratch, ["rating"])
    cell_store.load(spark, scratch, rows)
    for key, most in (("r77", 12_000), ("hot", 25_000), ("r77x", 0)):
        found = spark.read.schema(cell_store.WRITES_SCHEMA).parquet(f"{scratch}/writes").where(f"row_key = '{key}'")
        assert len(found.collect()) <= scanned_rows(found) <= most
    assert cell_store.read(spark, scratch).count() == 40_000


def test_article_files_are_neither_tiny_nor_huge(spark, scratch, small_parts):
    """Made-up articles: one company has most of them. Its rows are written by several tasks, those of others by one each.

    Only a company whose rows were dealt to the large one's part can share its tasks."""
    arts = spark.range(60_000).selectExpr("if(id % 40 > 0, 'large', concat('c', id % 200 div 40)) corp", "'202001' time", "'n' news", "'t\n,' title", "concat('s ', sha2(cast(id as string), 512)) summary")
    csv_io.write_article_files(arts.repartition(16), f"{scratch}/files")
    files = {d: [os.path.getsize(os.path.join(d, f)) for f in names if f.endswith(".csv")] for d, _, names in os.walk(f"{scratch}/files") if "corp=" in d}
    large = files.pop(f"{scratch}/files/corp=large")
    assert len(large) > 2 and max(large) < 4 << 20 and len(files) == 5 and sum(len(sizes) == 1 for sizes in files.values()) >= 3


def test_labelled_preprocess_writes_header_and_label(spark, scratch):
    from pillarlens.plans import preprocess

    d = spark.createDataFrame([("환경", 1), ("주주", 1)], "noun string, freq long")
    raw = spark.createDataFrame(
        [(1, "202101", "n", "t", "환경을 주주가", "1"), (2, "202101", "n", "t", "날씨", "0"), (3, "202101", "n", "t", None, "1")],
        "article_id long, time string, news string, title string, summary string, label string",
    )
    out = f"{scratch}/labelled"
    kept = preprocess.run_preprocess_labelled(spark, raw, d, out).collect()
    assert [(r["article_id"], r["summary"], r["label"]) for r in kept] == [(1, " 환경 주주", "1")]
    back = csv_io.read_csv(spark, out, "time string, news string, title string, summary string, label string").collect()
    assert [(r["summary"], r["label"]) for r in back] == [(" 환경 주주", "1")]


def test_compound_nouns_equal_all_splits(spark):
    """Every chain of dictionary nouns of short made-up words, ranked by the stated preferences."""
    from pillarlens.operators import nouns

    rng = random.Random(6)
    listed = [("ab", 5), ("ab", 2), ("abc", 1), ("cd", 2), ("d", 9), ("", 3)] + [("".join(rng.choices("abcd", k=rng.randint(1, 3))), rng.randint(1, 4)) for _ in range(14)]
    freq = {}
    for noun, n in listed:
        freq[noun] = max(n, freq.get(noun, 0))

    def chains(word, at=0):
        yield []
        for end in range(at + 1, len(word) + 1):
            if word[at:end] in freq:
                yield from ([word[at:end], *rest] for rest in chains(word, end))

    def best(word):
        return min(chains(word), key=lambda c: (len(word) - len("".join(c)), len(c), -sum(freq[n] for n in c), [-len(n) for n in c]))

    texts = ['abcdx, "ab', "", None, "  ", "가나 ab", *(" ".join("".join(rng.choices("abcdx", k=rng.randint(1, 7))) for _ in range(5)) for _ in range(60))]
    rows = [(i, "c", t) for i, t in enumerate(texts)]
    arts = spark.createDataFrame(rows + rows[:3], "article_id long, corp string, summary string")
    got = {r.article_id: r.nouns for r in nouns.compound_nouns(arts, spark.createDataFrame(listed, "noun string, freq long")).collect()}
    assert got == {i: [n for w in re.findall(r"\w+", t) for n in best(w)] for i, _, t in rows if t is not None}


def test_names_inside_longer_names_do_not_count(spark):
    """Made-up companies whose names contain each other."""
    from pillarlens.operators import articles

    companies = spark.createDataFrame([("ab",), ("xab",), ("abab",), ("c.",)], "corp string")
    texts = [("ab", "xab only", "c. 1"), ("ab", "xab and ab", ""), ("ab", None, "abab"), ("xab", "xabab", ""), ("ab", "ababab", "cx"), ("c.", "ab ab", "cab")]
    raw = spark.createDataFrame([(i, *t) for i, t in enumerate(texts)], "article_id long, corp string, title string, summary string")
    got = {r.article_id: r.named for r in articles.misattributed(raw, companies).collect()}
    assert got == {0: ["c.", "xab"], 2: ["abab"], 4: ["abab"], 5: ["ab"]}


def test_backfill_cells_score_the_news_once(spark, monkeypatch):
    companies = spark.createDataFrame([("가", "ga")], "corp string, slug string")
    rows = spark.createDataFrame([("가", "2015", "03", 2, 1), ("가", "2015", "03", 1, 0)], "corp string, year string, month string, eg long, eb long")
    scored = rows.groupBy("corp", "year", "month").agg(*[F.sum(c).alias(c) for c in ("eg", "eb")], *[F.lit(0).cast("long").alias(c) for c in ("sg", "sb", "gg", "gb")])
    monkeypatch.setattr(cell_plans.backfill, "backfill_frame", lambda *args, **months: scored)
    monkeypatch.setattr(cell_plans.common, "companies", lambda *args: companies)
    exported = []
    monkeypatch.setattr(cell_plans.reports, "export_cells", lambda spark, cells, path: exported.append(cells) or cells)
    found = {(r["row_key"], r["value"]) for r in cell_plans.backfill_cells(spark, "unread").collect()}
    assert found == {("gaEG201503", "3"), ("gaEB201503", "1")}
    assert "Aggregate" not in exported[0]._jdf.queryExecution().optimizedPlan().toString()
