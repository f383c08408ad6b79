"""Token, feature and keyword-match jobs over the delivered news."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pillarlens.functions import calendar, text
from pillarlens.operators import articles, bayes, features, scores, sizing, tokens
from pillarlens.plans import common, sql_fragments as q
from pillarlens.sources.tables import read_table


def _news(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "news_nouns")


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every distinct article with a summary, exactly as classifier and counts see them."""
    return tokens.tokenize(_news(spark, data_dir))


def token_occurrences(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per token occurrence (article_id, pos, corp, time, token)."""
    return tokens.token_occurrences(tokens.tokenize(_news(spark, data_dir)))


def lexicon_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """The E, S and G keyword lists as distinct (pillar, term) pairs."""
    return tokens.lexicon_terms(read_table(spark, data_dir, "lexicon"))


def _terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return sizing.broadcast_if_small(tokens.lexicon_terms(read_table(spark, data_dir, "lexicon")))


def lexicon_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-token keyword matches per article, pillar and term."""
    return tokens.lexicon_match(tokens.tokenize(_news(spark, data_dir)), _terms(spark, data_dir))


def pillar_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyword occurrences per company, month (as stored) and pillar, whatever the sentiment."""
    occ = tokens.tokenize(_news(spark, data_dir)).select("corp", "time", F.explode("tokens").alias("term"))
    return occ.join(_terms(spark, data_dir), "term").groupBy("corp", "time", "pillar").agg(F.count("*").alias("n"))


def top_lexicon_terms(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The k most frequent matched keywords per company and pillar; ties to the smaller term.

    A ranking window runs per (corp, pillar) over already-summed terms, so a group holds at most one
    row per lexicon term."""
    tok = tokens.tokenize(_news(spark, data_dir)).select("corp", F.explode("tokens").alias("term"))
    summed = tok.join(_terms(spark, data_dir), "term").groupBy("corp", "pillar", "term").agg(F.count("*").alias("n"))
    w = Window.partitionBy("corp", "pillar").orderBy(F.col("n").desc(), F.col("term").asc())
    ranked = summed.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    return ranked.select("corp", "pillar", "rank", "term", "n")


def lexicon_term_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every keyword per pillar and year over all companies, and its share of the pillar's in that year.

    Tokens are matched and counted before anything is shuffled; keywords that never occur give 0."""
    arts = articles.scoring_articles(_news(spark, data_dir), scope=("corp",))
    months = scores.company_months(common.companies(spark, data_dir))
    inside = arts.join(sizing.broadcast_if_small(months), ["corp", "time"], "left_semi")
    found = inside.select(F.substring("time", 1, 4).alias("year"), F.explode(text.tokens("summary")).alias("term"))
    keywords = _terms(spark, data_dir).select("pillar", "term")
    counts = found.join(F.broadcast(keywords.select("term").distinct()), "term", "left_semi").groupBy("term", "year").agg(F.count("*").alias("n"))
    years = F.explode(F.array(*[F.lit(str(y)) for y in range(int(calendar.FIRST_MONTH[:4]), int(calendar.LAST_MONTH[:4]) + 1)]))
    every = keywords.withColumn("year", years).join(counts, ["term", "year"], "left").fillna(0, ["n"])
    total = F.sum("n").over(Window.partitionBy("pillar", "year"))
    return every.select("pillar", "term", "year", "n", F.when(total > 0, F.col("n") / total).alias("share"))


def hashing_tf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashed term counts in 100 buckets per scoring article."""
    return features.hashing_tf(common.scoring_tokens(_news(spark, data_dir)))


def idf_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inverse document frequency per company and bucket over its scoring articles."""
    return features.idf_fit(common.scoring_tokens(_news(spark, data_dir)))


def tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """TF-IDF per scoring article and bucket, scaled by its company's idf, not normalised."""
    tok = common.scoring_tokens(_news(spark, data_dir))
    tf = features.hashing_tf(tok, ids=("article_id", "corp"))
    return features.tfidf(tf, features.idf_fit(tok)).select("article_id", "bucket", "value")


def nb_predict(spark: SparkSession, data_dir: str, model: DataFrame | None = None) -> DataFrame:
    """Positive (1) or negative (0) per scoring article, with the company's own batch idf."""
    model = model if model is not None else common.trained_model(spark, data_dir)
    news = _news(spark, data_dir)
    out = bayes.classify(common.scoring_tokens(news), model, groups=news)
    return out.select("article_id", "corp", "time", "prediction")


def sentiment_article_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Articles per company and calendar month by predicted sentiment, zero months included."""
    pred = nb_predict(spark, data_dir)
    grid = scores.company_months(common.companies(spark, data_dir))
    return scores.article_counts(pred, grid).select("corp", "time", "n_pos", "n_neg")


def scoring_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned, deduplicated article set that classification and keyword counts run on."""
    return articles.scoring_articles(_news(spark, data_dir))


def drop_null_any(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered rows with no null among time, news, title and summary."""
    return articles.drop_null_any(_news(spark, data_dir))


def filter_period(spark: SparkSession, data_dir: str, period: str = "2019") -> DataFrame:
    """Rows of one search month (yyyyMM) or one year (yyyy)."""
    return articles.filter_period(_news(spark, data_dir), period)


def article_counts_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scoring articles per company and calendar month, zeros included."""
    arts = articles.scoring_articles(_news(spark, data_dir))
    counted = arts.groupBy("corp", "time").agg(F.count("*").alias("n_articles"))
    grid = scores.company_months(common.companies(spark, data_dir))
    return grid.join(counted, ["corp", "time"], "left").fillna(0, subset=["n_articles"])


TOKENIZE_SQL = f"""
SELECT article_id, corp, time, regexp_extract_all(summary, '{q.TOKEN_RE}') AS tokens
FROM (SELECT DISTINCT article_id, corp, time, summary FROM news_nouns WHERE summary IS NOT NULL)
"""

TOKEN_OCCURRENCES_SQL = f"""
SELECT article_id, pos::INTEGER AS pos, corp, time, tokens[pos] AS token
FROM ({TOKENIZE_SQL}) t, LATERAL (SELECT unnest(range(1, len(tokens) + 1)) AS pos)
"""

LEXICON_TERMS_SQL = "SELECT DISTINCT pillar, term FROM lexicon"

LEXICON_MATCH_SQL = f"""
SELECT o.article_id, l.pillar, l.term, count(*)::BIGINT AS n
FROM ({TOKEN_OCCURRENCES_SQL}) o JOIN ({LEXICON_TERMS_SQL}) l ON l.term = o.token
GROUP BY o.article_id, l.pillar, l.term
"""

PILLAR_TERM_COUNTS_SQL = f"""
SELECT o.corp, o.time, l.pillar, count(*)::BIGINT AS n
FROM ({TOKEN_OCCURRENCES_SQL}) o JOIN ({LEXICON_TERMS_SQL}) l ON l.term = o.token
GROUP BY o.corp, o.time, l.pillar
"""

TOP_LEXICON_TERMS_SQL = f"""
SELECT corp, pillar, rank::INTEGER AS rank, term, n FROM (
  SELECT *, row_number() OVER (PARTITION BY corp, pillar ORDER BY n DESC, term ASC) AS rank FROM (
    SELECT o.corp, l.pillar, l.term, count(*)::BIGINT AS n
    FROM ({TOKEN_OCCURRENCES_SQL}) o JOIN ({LEXICON_TERMS_SQL}) l ON l.term = o.token
    GROUP BY o.corp, l.pillar, l.term))
WHERE rank <= 5
"""

SCORING_ARTICLES_SQL = q.with_ctes(q.SCORING_ARTICLES) + " SELECT * FROM arts"

DROP_NULL_ANY_SQL = """
SELECT * FROM news_nouns
WHERE time IS NOT NULL AND news IS NOT NULL AND title IS NOT NULL AND summary IS NOT NULL
"""

FILTER_PERIOD_SQL = "SELECT * FROM news_nouns WHERE starts_with(time, '2019')"

HASHING_TF_SQL = q.with_ctes(q.SCORING_ARTICLES) + """
SELECT article_id, bucket, count(*)::BIGINT AS tf FROM arts_tok GROUP BY article_id, bucket
"""

IDF_FIT_SQL = q.with_ctes(q.SCORING_ARTICLES) + """,
m AS (SELECT corp, count(*) AS m FROM arts GROUP BY corp),
d AS (SELECT corp, bucket, count(DISTINCT article_id) AS df FROM arts_tok GROUP BY corp, bucket)
SELECT m.corp, b.bucket::INTEGER AS bucket, m.m::BIGINT AS m, coalesce(d.df, 0)::BIGINT AS df,
       ln((m.m + 1.0) / (coalesce(d.df, 0) + 1.0)) AS idf
FROM m CROSS JOIN range(100) b(bucket) LEFT JOIN d ON d.corp = m.corp AND d.bucket = b.bucket
"""

TFIDF_SQL = q.with_ctes(q.SCORING_ARTICLES) + """,
m AS (SELECT corp, count(*) AS m FROM arts GROUP BY corp),
d AS (SELECT corp, bucket, count(DISTINCT article_id) AS df FROM arts_tok GROUP BY corp, bucket),
tf AS (SELECT article_id, corp, bucket, count(*) AS tf FROM arts_tok GROUP BY article_id, corp, bucket)
SELECT tf.article_id, tf.bucket, tf.tf * ln((m.m + 1.0) / (d.df + 1.0)) AS value
FROM tf JOIN m USING (corp) JOIN d ON d.corp = tf.corp AND d.bucket = tf.bucket
"""

NB_PREDICT_SQL = q.with_ctes(q.SCORING_ARTICLES, q.TRAINED_MODEL, q.BATCH_PREDICTIONS) + """
SELECT article_id, corp, time, prediction::INTEGER AS prediction FROM pred
"""

SENTIMENT_ARTICLE_COUNTS_SQL = q.with_ctes(q.SCORING_ARTICLES, q.TRAINED_MODEL, q.BATCH_PREDICTIONS, q.CALENDAR) + """
SELECT g.corp, g.time,
  count(p.article_id) FILTER (WHERE p.prediction = 1)::BIGINT AS n_pos,
  count(p.article_id) FILTER (WHERE p.prediction = 0)::BIGINT AS n_neg
FROM grid g LEFT JOIN pred p ON p.corp = g.corp AND p.time = g.time
GROUP BY g.corp, g.time
"""

ARTICLE_COUNTS_BY_MONTH_SQL = q.with_ctes(q.SCORING_ARTICLES, q.CALENDAR) + """
SELECT g.corp, g.time, count(a.article_id)::BIGINT AS n_articles
FROM grid g LEFT JOIN arts a ON a.corp = g.corp AND a.time = g.time
GROUP BY g.corp, g.time
"""


def lexicon_candidates(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Words that may belong on each pillar's keyword list, by how often they occur together with its keywords."""
    terms = tokens.lexicon_terms(read_table(spark, data_dir, "lexicon"))
    return tokens.lexicon_candidates(common.scoring_tokens(read_table(spark, data_dir, "news_nouns")), terms, k)


def publisher_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scoring articles per publisher, company and month, to watch how concentrated coverage is."""
    arts = articles.scoring_articles(_news(spark, data_dir))
    return arts.groupBy("corp", "time", "news").agg(F.count("*").alias("n_articles"))


PUBLISHER_COUNTS_SQL = q.with_ctes(q.SCORING_ARTICLES) + """
SELECT corp, time, news, count(*)::BIGINT AS n_articles FROM arts GROUP BY corp, time, news
"""

LEXICON_CANDIDATES_SQL = q.with_ctes(q.SCORING_ARTICLES) + """,
tok AS (SELECT DISTINCT article_id, t FROM arts_tok),
lex AS (SELECT DISTINCT pillar, term FROM lexicon),
kw AS (SELECT DISTINCT l.pillar, tok.article_id FROM tok JOIN lex l ON l.term = tok.t),
n AS (SELECT count(*)::DOUBLE AS n FROM arts),
ks AS (SELECT p.pillar, count(kw.article_id)::DOUBLE AS k FROM (VALUES ('E'), ('S'), ('G')) p(pillar) LEFT JOIN kw USING (pillar) GROUP BY p.pillar),
c AS (SELECT t, count(*)::DOUBLE AS m FROM tok WHERE t NOT IN (SELECT term FROM lex) GROUP BY t),
w AS (SELECT kw.pillar, tok.t, count(*)::DOUBLE AS o FROM tok JOIN kw USING (article_id) GROUP BY ALL),
x AS (SELECT w.pillar, c.t, m, o, k, n FROM c JOIN w USING (t) JOIN ks USING (pillar) CROSS JOIN n WHERE o * n > m * k),
s AS (SELECT *, 2 * (o * ln(o * n / (m * k)) + CASE WHEN m > o THEN (m - o) * ln((m - o) * n / (m * (n - k))) ELSE 0 END
        + CASE WHEN k > o THEN (k - o) * ln((k - o) * n / ((n - m) * k)) ELSE 0 END
        + CASE WHEN n - m - k + o > 0 THEN (n - m - k + o) * ln((n - m - k + o) * n / ((n - m) * (n - k))) ELSE 0 END) AS strength FROM x)
SELECT pillar, rank, t AS token, m::BIGINT AS n_articles, o::BIGINT AS n_with, strength
FROM (SELECT *, row_number() OVER (PARTITION BY pillar ORDER BY round(strength, 9) DESC, t) AS rank FROM s) WHERE rank <= 20
"""
