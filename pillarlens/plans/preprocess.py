"""Crawled-article jobs: snippet dedup and null rules, repeat reports, and noun reduction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pillarlens import session
from pillarlens.functions import text
from pillarlens.operators import articles, nouns
from pillarlens.plans import common
from pillarlens.plans import sql_fragments as q
from pillarlens.sources import csv as csv_io
from pillarlens.sources.tables import read_table


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_articles")


def dedup_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per company and exact snippet: the first crawled copy."""
    return articles.dedup_first_crawled(_raw(spark, data_dir))


def drop_null_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crawled articles that have a snippet; repeats stay."""
    return articles.drop_null_summary(_raw(spark, data_dir))


def duplicate_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snippets shared by two or more articles, with article and company counts and the first article."""
    return articles.duplicate_summaries(_raw(spark, data_dir))


def extract_nouns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dictionary nouns of each crawled snippet, in order."""
    return nouns.extract_nouns(_raw(spark, data_dir), nouns.dictionary(read_table(spark, data_dir, "noun_dict")))


def compound_nouns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every dictionary noun of each crawled snippet, those in the later parts of compounds included."""
    return nouns.compound_nouns(_raw(spark, data_dir), read_table(spark, data_dir, "noun_dict"))


def misattributed_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crawled articles that never name the company they were found for, with the companies that they do name."""
    return articles.misattributed(_raw(spark, data_dir), common.companies(spark, data_dir))


def noun_articles(raw: DataFrame, noun_dict: DataFrame) -> DataFrame:
    """Articles whose snippet is replaced by its nouns, each preceded by one space; empty lists drop out."""
    reduced = nouns.extract_nouns(raw, nouns.dictionary(noun_dict), carry=("corp", "time", "news", "title"))
    kept = reduced.where(F.size("nouns") > 0)
    return kept.select("article_id", "corp", "time", "news", "title", text.join_nouns("nouns").alias("summary"))


def run_preprocess(spark: SparkSession, data_dir: str, out_path: str) -> DataFrame:
    """Write the headerless per-company article files that scoring reads, replacing out_path.

    The articles are reduced once, into a table that the files and the caller both read."""
    reduced = noun_articles(_raw(spark, data_dir), read_table(spark, data_dir, "noun_dict"))
    reduced = common.write_and_read(reduced, session.work_path(spark, "noun_articles"))
    csv_io.write_article_files(reduced, out_path, header=False)
    return reduced


def run_preprocess_labelled(spark: SparkSession, labelled_raw: DataFrame, noun_dict: DataFrame, out_path: str) -> DataFrame:
    """Noun-reduce a hand-labelled article file and write it as one CSV with a header, label kept.

    Training reads this file by column name, so unlike the per-company scoring files it has a header."""
    reduced = nouns.extract_nouns(labelled_raw, nouns.dictionary(noun_dict), carry=("time", "news", "title", "label"))
    kept = reduced.where(F.size("nouns") > 0).select(
        "article_id", "time", "news", "title", text.join_nouns("nouns").alias("summary"), "label"
    )
    csv_io.write_csv(kept.select("time", "news", "title", "summary", "label"), out_path, header=True)
    return kept


def preprocess_nouns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Noun-reduction job: preprocessed articles, also written as headerless CSV per company."""
    return run_preprocess(spark, data_dir, session.work_path(spark, "preprocess_nouns"))


DEDUP_FIRST_SQL = """
SELECT article_id, corp, time, ds, start, item_pos, news, title, summary, crawled_at FROM (
  SELECT *, row_number() OVER (PARTITION BY corp, summary ORDER BY crawled_at, ds, start, item_pos, article_id) AS rn
  FROM raw_articles WHERE summary IS NOT NULL) WHERE rn = 1
"""

DROP_NULL_SUMMARY_SQL = "SELECT * FROM raw_articles WHERE summary IS NOT NULL"

DUPLICATE_SUMMARIES_SQL = """
WITH d AS (SELECT DISTINCT * FROM raw_articles WHERE summary IS NOT NULL)
SELECT summary, count(DISTINCT article_id)::BIGINT AS n_articles, count(DISTINCT corp)::BIGINT AS n_companies,
       arg_min(article_id, (crawled_at, ds, start, item_pos, article_id)) AS first_article_id
FROM d GROUP BY summary HAVING count(DISTINCT article_id) >= 2
"""

EXTRACT_NOUNS_SQL = f"""
WITH d AS (SELECT DISTINCT noun FROM noun_dict WHERE noun <> ''),
a AS (SELECT DISTINCT article_id, corp, summary FROM raw_articles WHERE summary IS NOT NULL),
w AS (
  SELECT article_id, unnest(ws) AS word, unnest(range(1, len(ws) + 1)) AS wpos
  FROM (SELECT article_id, regexp_extract_all(summary, '{q.TOKEN_RE}') AS ws FROM a)),
p AS (SELECT article_id, wpos, substr(word, 1, n) AS prefix FROM (SELECT *, unnest(range(1, length(word) + 1)) AS n FROM w)),
best AS (SELECT p.article_id, p.wpos, arg_max(d.noun, length(d.noun)) AS noun FROM p JOIN d ON d.noun = p.prefix GROUP BY p.article_id, p.wpos)
SELECT a.article_id, a.corp, coalesce(list(b.noun ORDER BY b.wpos) FILTER (WHERE b.noun IS NOT NULL), []::VARCHAR[]) AS nouns
FROM a LEFT JOIN best b ON b.article_id = a.article_id GROUP BY a.article_id, a.corp
"""

MISATTRIBUTED_ARTICLES_SQL = """
WITH a AS (SELECT DISTINCT article_id, corp, title, summary FROM raw_articles WHERE summary IS NOT NULL),
t AS (SELECT article_id, 1 AS part, title AS s FROM a WHERE title IS NOT NULL UNION ALL SELECT article_id, 2, summary FROM a),
c AS (SELECT DISTINCT corp AS name FROM companies WHERE corp <> ''),
p AS (SELECT t.article_id, t.part, c.name, i FROM t JOIN c ON contains(t.s, c.name), unnest(range(1, length(t.s) + 1)) AS u(i)
      WHERE substr(t.s, i, length(c.name)) = c.name),
n AS (SELECT DISTINCT article_id, name FROM p WHERE NOT EXISTS (
      SELECT 1 FROM p q WHERE q.article_id = p.article_id AND q.part = p.part AND length(q.name) > length(p.name)
        AND q.i <= p.i AND q.i + length(q.name) >= p.i + length(p.name)))
SELECT a.article_id, a.corp, coalesce(list(n.name ORDER BY n.name) FILTER (WHERE n.name IS NOT NULL), []::VARCHAR[]) AS named
FROM a LEFT JOIN n ON n.article_id = a.article_id GROUP BY a.article_id, a.corp
HAVING coalesce(NOT bool_or(n.name = a.corp), true)
"""

PREPROCESS_NOUNS_SQL = f"""
WITH n AS ({EXTRACT_NOUNS_SQL}),
a AS (SELECT DISTINCT article_id, corp, time, news, title FROM raw_articles WHERE summary IS NOT NULL)
SELECT a.article_id, a.corp, a.time, a.news, a.title, array_to_string(list_transform(n.nouns, lambda x: ' ' || x), '') AS summary
FROM a JOIN n USING (article_id) WHERE len(n.nouns) > 0
"""
