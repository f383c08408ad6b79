"""Texts are split once, however often their articles are scored, and what is kept of them scores the same."""

from pillarlens.operators import bayes, scores, tokens
from pillarlens.plans import common, monthly, refresh
from pillarlens.sources.tables import read_table


def counted_splits(monkeypatch) -> list:
    calls, split = [], common.scoring_tokens
    monkeypatch.setattr(common, "scoring_tokens", lambda *args, **names: calls.append(args) or split(*args, **names))
    return calls


def test_replay_splits_all_months_once(spark, small_dir, scratch, monkeypatch):
    model = common.trained_model(spark, small_dir)
    calls = counted_splits(monkeypatch)
    monthly.run_monthly_replay(spark, small_dir, f"{scratch}/t", first="202001", last="202103", months_per_run=5, model=model)
    assert len(calls) == 1


def test_refresh_scores_without_text(spark, small_dir, scratch, monkeypatch):
    seen, count = [], scores.monthly_counters
    monkeypatch.setattr(scores, "monthly_counters", lambda rows, *rest: seen.append(rows.columns) or count(rows, *rest))
    news, flags = read_table(spark, small_dir, "news_nouns"), common.lexicon_flags(spark, small_dir)
    refresh.refresh(spark, news, common.trained_model(spark, small_dir), flags, common.companies(spark, small_dir), scratch)
    assert len(seen) == 1 and "tokens" not in seen[0]


def test_both_refreshes_split_texts_once(spark, small_dir, monkeypatch):
    calls, condense = [], scores.condensed
    monkeypatch.setattr(scores, "condensed", lambda *args: calls.append(args) or condense(*args))
    assert refresh.refresh_scores(spark, small_dir).count() > 0
    assert len(calls) == 1


def test_keyword_hits_by_hand(spark):
    rows = spark.createDataFrame([(["x", "q", "x", "y"],), ([],)], "tokens array<string>")
    hits = tokens.keyword_hits("tokens", {"E": ["x"], "other": ["x", "y"], "none": []})
    assert [tuple(r) for r in rows.select(*hits.values()).collect()] == [(2, 3, 0), (0, 0, 0)]


def test_condensed_articles_score_as_their_texts(spark, small_dir):
    news, flags = read_table(spark, small_dir, "news_nouns"), common.lexicon_flags(spark, small_dir)
    model, grid = common.trained_model(spark, small_dir), scores.company_months(common.companies(spark, small_dir))
    texts = scores.monthly_counters(bayes.classify(common.scoring_tokens(news), model), flags, grid)
    kept = scores.monthly_counters(bayes.classify(common.condensed_articles(news, flags), model), None, grid)
    assert sorted(map(tuple, texts.collect())) == sorted(map(tuple, kept.collect()))
