"""Tokens, hash buckets, label casting and request URLs."""

import hashlib

from hypothesis import given, settings
from hypothesis import strategies as st

from pillarlens.functions import labels, text

WHITESPACE = "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0        　"


def test_bucket_known_values(spark):
    df = spark.createDataFrame([("the",), ("환경",), ("주주",)], "t string")
    got = {r["t"]: r["b"] for r in df.select("t", text.bucket("t").alias("b")).collect()}
    assert got == {"the": 17, "환경": 60, "주주": 23}


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet=WHITESPACE + "ab가나Z​", max_size=12), max_size=8))
def test_tokens_equal_python_split(spark, parts):
    s = "".join(parts)
    row = spark.createDataFrame([(s,)], "s string").select(text.tokens("s").alias("t")).first()
    assert row["t"] == s.split()


def test_tokens_edge_cases(spark):
    rows = [(" 주주  기준",), ("",), ("   ",), (None,), ("a　b\tc",)]
    got = [r["t"] for r in spark.createDataFrame(rows, "s string").select(text.tokens("s").alias("t")).collect()]
    assert got == [["주주", "기준"], [], [], None, ["a", "b", "c"]]


def test_tokens_are_split_and_not_matched_one_by_one(spark):
    df = spark.createDataFrame([("\u3000주주\t 기준\x85",)], "s string").select(text.tokens("s").alias("t"))
    assert df.first()["t"] == ["주주", "기준"]
    assert "regexp_extract_all" not in df._jdf.queryExecution().optimizedPlan().toString()


def test_bucket_matches_md5_rule(spark):
    words = ["Esg", "CO2", "esg", "폊옧꿸얾", "x"]
    df = spark.createDataFrame([(w,) for w in words], "t string").select("t", text.bucket("t").alias("b"))
    for r in df.collect():
        assert r["b"] == int(hashlib.md5(r["t"].encode("utf-8")).hexdigest()[:8], 16) % 100


def test_label_to_int(spark):
    cases = {"1": 1, "1.0": 1, " 1": 1, "0": 0, "0.0": 0, " 0": 0, "2": 2, "pos": None, "neg": None, "": None, "-1.7": -1, None: None}
    df = spark.createDataFrame([(k,) for k in cases], "label string")
    got = {r["label"]: r["v"] for r in df.select("label", labels.label_to_int("label").alias("v")).collect()}
    assert got == cases


def test_join_nouns(spark):
    df = spark.createDataFrame([(["a", "b"],), ([],)], "n array<string>")
    assert [r["s"] for r in df.select(text.join_nouns("n").alias("s")).collect()] == [" a b", ""]


def test_search_requests_form_encoding(spark):
    from pillarlens.operators import crawl

    companies = spark.createDataFrame([("s-oil 가", "s", "x", 2000, True), ("off", "o", "x", 2000, False)],
                                      "corp string, slug string, sector string, listed_year int, enabled boolean")
    windows = crawl.search_windows(companies, "202102", "202102")
    assert sorted((r["ds"], r["de"]) for r in windows.collect()) == [("2021.02.01", "2021.02.15"), ("2021.02.16", "2021.02.28")]
    reqs = crawl.search_requests(windows, "q={query}&a={ds}&b={de}&s={start}", max_pages=2).collect()
    assert len(reqs) == 4
    assert {r["start"] for r in reqs} == {1, 11}
    assert any(r["url"] == "q=s-oil+%EA%B0%80&a=2021.02.01&b=2021.02.15&s=11" for r in reqs)
