"""Dedup, counting, TF-IDF and Naive Bayes on small hand-built rows."""

import datetime as dt
import hashlib
import math

import pytest
from pyspark.sql import functions as F

from pillarlens.functions import text
from pillarlens.operators import articles, bayes, features, scores, tokens

NEWS = "article_id long, corp string, time string, news string, title string, summary string, ingested_at timestamp"
TS = dt.datetime(2021, 5, 1)


def _lexicon(spark):
    rows = [("E", "환경"), ("E", "기준"), ("S", "인권"), ("S", "기준"), ("G", "주주"), ("G", "기준"), ("E", "환경")]
    return spark.createDataFrame([(p, t, dt.date(2020, 1, 1)) for p, t in rows], "pillar string, term string, added_on date")


def _fixture_a(spark):
    # Made-up articles and sentiments for the test.
    rows = [
        (1, "a", "202101", "n", "t", "환경 환경 기준", 1),
        (2, "a", "202101", "n", "t", "인권 주주 환경오염", 0),
        (3, "a", "202102", "n", "t", "환경 환경 기준", 1),
        (4, "a", "202103", "n", "t", None, 1),
        (5, "a", "202103", "n", "t", " 주주  기준", 0),
        (6, "b", "202101", "n", "t", "환경 환경 기준", 0),
        (7, "b", "202102", "n", "t", "날씨", 1),
        (7, "b", "202102", "n", "t", "날씨", 1),
    ]
    return spark.createDataFrame([(*r[:6], TS, r[6]) for r in rows], NEWS + ", sentiment int")


def test_keyword_counters_with_given_sentiment(spark):
    news = _fixture_a(spark)
    arts = articles.scoring_articles(news)
    assert sorted(r["article_id"] for r in arts.collect()) == [1, 2, 5, 6, 7]
    tok = arts.withColumn("tokens", text.tokens("summary"))
    flags = tokens.lexicon_flags(tokens.lexicon_terms(_lexicon(spark)))
    classified = tok.withColumnRenamed("sentiment", "prediction")
    companies = spark.createDataFrame([("a",), ("b",)], "corp string")
    grid = scores.company_months(companies, "202101", "202103")
    got = {(r["corp"], r["year"] + r["month"]): tuple(r[c] for c in ["eg", "eb", "sg", "sb", "gg", "gb"])
           for r in scores.monthly_counters(classified, flags, grid).collect()}
    assert got == {
        ("a", "202101"): (3, 0, 1, 1, 1, 1), ("a", "202102"): (0,) * 6, ("a", "202103"): (0, 1, 0, 1, 0, 2),
        ("b", "202101"): (0, 3, 0, 1, 0, 1), ("b", "202102"): (0,) * 6, ("b", "202103"): (0,) * 6,
    }


def test_scoring_articles_rules(spark):
    rows = [
        (10, "a", "202101", "n", "t", "same", TS), (11, "a", "202101", None, "t", "keep-null-news", TS),
        (9, "a", None, "n", "t", "same", TS), (12, "a", "202101", "n", "t", "", TS), (13, "a", "2021-01", "n", "t", "   ", TS),
        (14, "b", "202101", "n", "t", "same", TS),
    ]
    got = sorted(r["article_id"] for r in articles.scoring_articles(spark.createDataFrame(rows, NEWS)).collect())
    # 9 keeps "same" for company a but has no month, so it and its copy 10 both drop; 13 stays.
    assert got == [13, 14]


def _tokens_for_buckets(k):
    """Made-up tokens whose bucket modulo k is 0, 1 and 2."""
    found, i = {}, 0
    while len(found) < k:
        t = f"w{i}"
        found.setdefault(int(hashlib.md5(t.encode()).hexdigest()[:8], 16) % k, t)
        i += 1
    return [found[b] for b in range(k)]


def _fixture_b(spark):
    t0, t1, t2 = _tokens_for_buckets(3)
    rows = [(1, 1, [t0, t0, t2]), (2, 1, [t0, t2]), (3, 0, [t1, t1, t1, t2])]
    return spark.createDataFrame(rows, "article_id long, label int, tokens array<string>")


def test_naive_bayes_formulas(spark):
    rows = _fixture_b(spark)
    model = bayes.fit(rows, num_buckets=3).collect()
    idf = {r["bucket"]: r["idf"] for r in model}
    assert [round(idf[b], 6) for b in range(3)] == [0.287682, 0.693147, 0.0]
    pi = {r["label"]: r["pi"] for r in model}
    assert round(pi[0], 6) == -0.916291 and round(pi[1], 6) == -0.510826
    theta = {(r["label"], r["bucket"]): r["theta"] for r in model}
    assert [round(theta[(0, b)], 6) for b in range(3)] == [-1.625201, -0.500453, -1.625201]
    assert [round(theta[(1, b)], 6) for b in range(3)] == [-0.729243, -1.351456, -1.351456]
    m = spark.createDataFrame(model)
    batch = rows.withColumn("corp", F.lit("c")).withColumn("time", F.lit("202101"))
    idf_df = features.idf_fit(batch, scope=(), num_buckets=3).where("df > 0")
    pred = bayes.classify(batch, m, idf_scope=(), idf=idf_df, num_buckets=3)
    assert {r["article_id"]: r["prediction"] for r in pred.collect()} == {1: 1, 2: 1, 3: 0}
    alone = bayes.classify(batch.where("article_id = 3"), m, idf_scope=("corp",), num_buckets=3)
    assert alone.first()["prediction"] == 1


def test_matches_mllib_naive_bayes(spark):
    from pyspark.ml.classification import NaiveBayes
    from pyspark.ml.linalg import Vectors

    rows = _fixture_b(spark)
    model = {(r["label"], r["bucket"]): r for r in bayes.fit(rows, num_buckets=3).collect()}
    idf = [model[(0, b)]["idf"] for b in range(3)]
    dense = []
    for r in rows.collect():
        tf = [0.0] * 3
        for t in r["tokens"]:
            tf[int(hashlib.md5(t.encode()).hexdigest()[:8], 16) % 3] += 1
        dense.append((float(r["label"]), Vectors.dense([v * w for v, w in zip(tf, idf)])))
    ml = NaiveBayes(smoothing=1.0, modelType="multinomial").fit(spark.createDataFrame(dense, ["label", "features"]))
    for c in (0, 1):
        assert math.isclose(ml.pi[c], model[(c, 0)]["pi"], abs_tol=1e-12)
        for b in range(3):
            assert math.isclose(ml.theta[c, b], model[(c, b)]["theta"], abs_tol=1e-12)


def test_training_requires_both_classes(spark):
    rows = _fixture_b(spark).where("label = 1")
    with pytest.raises(Exception, match="no training rows"):
        bayes.fit(rows, num_buckets=3).collect()


def test_idf_lists_every_bucket_and_counts_empty_articles(spark):
    rows = spark.createDataFrame([(1, "c", ["x"]), (2, "c", []), (3, "d", ["x", "x"])], "article_id long, corp string, tokens array<string>")
    idf = features.idf_fit(rows, num_buckets=4).collect()
    assert len(idf) == 8
    m = {r["corp"]: r["m"] for r in idf}
    assert m == {"c": 2, "d": 1}


def test_hashed_counts_move_one_row_per_article(spark):
    rows = [(1, "a", ["x", "y", "x"]), (1, "a", ["x"]), (1, "b", ["y"]), (2, "a", []), (3, "a", None), (None, "a", ["y", "y"])]
    df = spark.createDataFrame(rows, "article_id long, corp string, tokens array<string>")
    tf = features.hashing_tf(df, ids=("article_id", "corp"))
    x, y = (int(hashlib.md5(t).hexdigest()[:8], 16) % 100 for t in (b"x", b"y"))
    got = {(r["article_id"], r["corp"], r["bucket"]): r["tf"] for r in tf.collect()}
    assert got == {(1, "a", x): 3, (1, "a", y): 1, (1, "b", y): 1, (None, "a", y): 2}
    # Articles are spread out into buckets only after their rows have met.
    plan = tf._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Generate") < plan.index("Aggregate")
