"""DuckDB statements that state what the jobs compute, used by the tests as independent checks.

They run over views named like the tables. Each fragment is a list of common table expressions that
the per-query statements beside the jobs compose."""

# A token: a maximal run of characters that are not Python white space (RE2 syntax).
TOKEN_RE = (
    "[^\\x{09}-\\x{0D}\\x{1C}-\\x{20}\\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}"
    "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]+"
)
WS_RE = (
    "[\\x{09}-\\x{0D}\\x{1C}-\\x{20}\\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}"
    "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"
)
BUCKET = "((('0x' || substr(md5({t}), 1, 8))::BIGINT % 100)::INTEGER)"

# Decimal label text truncated toward zero.
LABEL_INT = (
    "CASE WHEN regexp_full_match(regexp_replace(regexp_replace(label, '^" + WS_RE + "+', ''), '" + WS_RE
    + "+$', ''), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') "
    "THEN TRY_CAST(trunc(TRY_CAST(regexp_replace(regexp_replace(label, '^" + WS_RE + "+', ''), '" + WS_RE
    + "+$', '') AS DOUBLE)) AS INTEGER) END"
)

SCORING_ARTICLES = f"""
nn_kept AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY corp, summary ORDER BY article_id) AS rn
    FROM news_nouns WHERE summary IS NOT NULL) WHERE rn = 1),
arts AS (
  SELECT article_id, corp, time, news, title, summary, ingested_at FROM nn_kept
  WHERE time IS NOT NULL AND news IS NOT NULL AND title IS NOT NULL AND summary <> ''),
arts_tok AS (
  SELECT article_id, corp, time, t, {BUCKET.format(t='t')} AS bucket
  FROM (SELECT article_id, corp, time, unnest(regexp_extract_all(summary, '{TOKEN_RE}')) AS t FROM arts))
"""

TRAINED_MODEL = f"""
tr AS (
  SELECT row_number() OVER () AS rid, label_int AS label, summary FROM (
    SELECT *, {LABEL_INT} AS label_int FROM labelled_news)
  WHERE summary IS NOT NULL AND label_int IN (0, 1)),
tr_tok AS (
  SELECT rid, label, {BUCKET.format(t='t')} AS bucket
  FROM (SELECT rid, label, unnest(regexp_extract_all(summary, '{TOKEN_RE}')) AS t FROM tr)),
tr_n AS (SELECT count(*) AS n FROM tr),
tr_nc AS (SELECT c.label, count(tr.rid) AS nc FROM (VALUES (0), (1)) c(label) LEFT JOIN tr USING (label) GROUP BY c.label),
tr_df AS (SELECT bucket, count(DISTINCT rid) AS df FROM tr_tok GROUP BY bucket),
tr_idf AS (
  SELECT b.bucket::INTEGER AS bucket, ln((tr_n.n + 1.0) / (coalesce(tr_df.df, 0) + 1.0)) AS idf
  FROM range(100) b(bucket) CROSS JOIN tr_n LEFT JOIN tr_df ON tr_df.bucket = b.bucket),
tr_occ AS (SELECT label, bucket, count(*) AS occ FROM tr_tok GROUP BY label, bucket),
tr_s AS (
  SELECT c.label, i.bucket, coalesce(o.occ, 0) * i.idf AS s
  FROM (VALUES (0), (1)) c(label) CROSS JOIN tr_idf i
  LEFT JOIN tr_occ o ON o.label = c.label AND o.bucket = i.bucket),
model AS (
  SELECT s.label, s.bucket, ln((nc.nc + 1.0) / (tr_n.n + 2.0)) AS pi,
         ln((s.s + 1.0) / (sum(s.s) OVER (PARTITION BY s.label) + 100.0)) AS theta, i.idf
  FROM tr_s s JOIN tr_nc nc USING (label) CROSS JOIN tr_n JOIN tr_idf i USING (bucket))
"""

BATCH_PREDICTIONS = """
b_m AS (SELECT corp, count(*) AS m FROM arts GROUP BY corp),
b_df AS (SELECT corp, bucket, count(DISTINCT article_id) AS df FROM arts_tok GROUP BY corp, bucket),
b_idf AS (SELECT d.corp, d.bucket, ln((b_m.m + 1.0) / (d.df + 1.0)) AS idf FROM b_df d JOIN b_m USING (corp)),
b_w AS (
  SELECT i.corp, i.bucket, i.idf * t0.theta AS w0, i.idf * t1.theta AS w1
  FROM b_idf i JOIN model t0 ON t0.bucket = i.bucket AND t0.label = 0
  JOIN model t1 ON t1.bucket = i.bucket AND t1.label = 1),
b_sc AS (
  SELECT a.article_id, a.corp, a.time, coalesce(sum(w.w0), 0) AS s0, coalesce(sum(w.w1), 0) AS s1
  FROM arts a LEFT JOIN arts_tok t ON t.article_id = a.article_id
  LEFT JOIN b_w w ON w.corp = t.corp AND w.bucket = t.bucket
  GROUP BY a.article_id, a.corp, a.time),
pred AS (
  SELECT article_id, corp, time,
         CASE WHEN (SELECT max(pi) FROM model WHERE label = 1) + s1 > (SELECT max(pi) FROM model WHERE label = 0) + s0
              THEN 1 ELSE 0 END AS prediction
  FROM b_sc)
"""

MODEL_IDF_PREDICTIONS = """
m_w AS (
  SELECT t0.bucket, t0.idf * t0.theta AS w0, t1.idf * t1.theta AS w1
  FROM model t0 JOIN model t1 ON t1.bucket = t0.bucket AND t0.label = 0 AND t1.label = 1),
m_sc AS (
  SELECT a.article_id, a.corp, a.time, coalesce(sum(w.w0), 0) AS s0, coalesce(sum(w.w1), 0) AS s1
  FROM arts a LEFT JOIN arts_tok t ON t.article_id = a.article_id
  LEFT JOIN m_w w ON w.bucket = t.bucket
  GROUP BY a.article_id, a.corp, a.time),
pred AS (
  SELECT article_id, corp, time,
         CASE WHEN (SELECT max(pi) FROM model WHERE label = 1) + s1 > (SELECT max(pi) FROM model WHERE label = 0) + s0
              THEN 1 ELSE 0 END AS prediction
  FROM m_sc)
"""

CALENDAR = """
grid AS (
  SELECT c.corp, strftime(g.d, '%Y%m') AS time
  FROM companies c CROSS JOIN generate_series(DATE '2015-01-01', DATE '2021-10-01', INTERVAL 1 MONTH) g(d))
"""

COUNTERS_FROM_PRED = """
lex AS (SELECT DISTINCT pillar, term FROM lexicon),
hits AS (
  SELECT t.corp, t.time, p.prediction, l.pillar, count(*) AS n
  FROM arts_tok t JOIN lex l ON l.term = t.t JOIN pred p ON p.article_id = t.article_id
  GROUP BY t.corp, t.time, p.prediction, l.pillar)
"""

COUNTERS_SELECT = """
SELECT g.corp, substr(g.time, 1, 4) AS year, substr(g.time, 5, 2) AS month,
  coalesce(sum(n) FILTER (WHERE pillar = 'E' AND prediction = 1), 0)::BIGINT AS eg,
  coalesce(sum(n) FILTER (WHERE pillar = 'E' AND prediction = 0), 0)::BIGINT AS eb,
  coalesce(sum(n) FILTER (WHERE pillar = 'S' AND prediction = 1), 0)::BIGINT AS sg,
  coalesce(sum(n) FILTER (WHERE pillar = 'S' AND prediction = 0), 0)::BIGINT AS sb,
  coalesce(sum(n) FILTER (WHERE pillar = 'G' AND prediction = 1), 0)::BIGINT AS gg,
  coalesce(sum(n) FILTER (WHERE pillar = 'G' AND prediction = 0), 0)::BIGINT AS gb
FROM grid g LEFT JOIN hits h ON h.corp = g.corp AND h.time = g.time
GROUP BY g.corp, g.time
"""


def with_ctes(*fragments: str) -> str:
    return "WITH " + ",\n".join(f.strip().rstrip(",") for f in fragments)


def scoring_ctes(source: str, scope: str) -> str:
    """Scoring articles and their tokens from a news relation, deduplicated per (scope, summary)."""
    return f"""
nn_kept AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY {scope}, summary ORDER BY article_id) AS rn
    FROM ({source}) WHERE summary IS NOT NULL) WHERE rn = 1),
arts AS (
  SELECT article_id, corp, time, news, title, summary, ingested_at FROM nn_kept
  WHERE time IS NOT NULL AND news IS NOT NULL AND title IS NOT NULL AND summary <> ''),
arts_tok AS (
  SELECT article_id, corp, time, t, {BUCKET.format(t='t')} AS bucket
  FROM (SELECT article_id, corp, time, unnest(regexp_extract_all(summary, '{TOKEN_RE}')) AS t FROM arts))
"""


def batch_predictions(scope: str) -> str:
    """Predictions with an idf fitted per batch, the batch being the scope columns (e.g. corp, time)."""
    cols = [c.strip() for c in scope.split(",")]
    on = " AND ".join(f"w.{c} = t.{c}" for c in cols)
    sel = ", ".join(f"d.{c}" for c in cols)
    return f"""
b_m AS (SELECT {scope}, count(*) AS m FROM arts GROUP BY {scope}),
b_df AS (SELECT {scope}, bucket, count(DISTINCT article_id) AS df FROM arts_tok GROUP BY {scope}, bucket),
b_idf AS (SELECT {sel}, d.bucket, ln((b_m.m + 1.0) / (d.df + 1.0)) AS idf FROM b_df d JOIN b_m USING ({scope})),
b_w AS (
  SELECT i.*, i.idf * t0.theta AS w0, i.idf * t1.theta AS w1
  FROM b_idf i JOIN model t0 ON t0.bucket = i.bucket AND t0.label = 0
  JOIN model t1 ON t1.bucket = i.bucket AND t1.label = 1),
b_sc AS (
  SELECT a.article_id, a.corp, a.time, coalesce(sum(w.w0), 0) AS s0, coalesce(sum(w.w1), 0) AS s1
  FROM arts a LEFT JOIN arts_tok t ON t.article_id = a.article_id
  LEFT JOIN b_w w ON {on} AND w.bucket = t.bucket
  GROUP BY a.article_id, a.corp, a.time),
pred AS (
  SELECT article_id, corp, time,
         CASE WHEN (SELECT max(pi) FROM model WHERE label = 1) + s1 > (SELECT max(pi) FROM model WHERE label = 0) + s0
              THEN 1 ELSE 0 END AS prediction
  FROM b_sc)
"""


def calendar_grid(first: str, last: str) -> str:
    return f"""
grid AS (
  SELECT c.corp, strftime(g.d, '%Y%m') AS time
  FROM companies c CROSS JOIN generate_series(DATE '{first[:4]}-{first[4:]}-01', DATE '{last[:4]}-{last[4:]}-01', INTERVAL 1 MONTH) g(d))
"""
