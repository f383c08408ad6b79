"""Training-side jobs: label cleaning, class balance, model training, accuracy and the saved-model check."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pillarlens import session
from pillarlens.functions import text
from pillarlens.functions.labels import label_to_int
from pillarlens.operators import articles, bayes, features, label_counts
from pillarlens.plans import common, sql_fragments as q
from pillarlens.sources.tables import read_table

# Right and wrong predictions of label 1, then of label 0 in reverse: positives found and missed, false alarms, negatives found.
OUTCOMES = ["tp", "fn", "fp", "tn"]
LABEL_COUNTS = "label int, width int, bucket int, occ long, rows long, day string"


def _labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labelled_news")


def cast_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every labelled row with its label read as an integer (null when it is not a number)."""
    return _labelled(spark, data_dir).select("article_id", "label", label_to_int("label").alias("label_int"))


def label_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per cleaned label value among rows with a summary; null labels form their own group."""
    rows = _labelled(spark, data_dir).where(F.col("summary").isNotNull())
    return rows.groupBy(label_to_int("label").alias("label_int")).agg(F.count("*").alias("n_rows"))


def train_and_save(spark: SparkSession, data_dir: str, model_path: str) -> DataFrame:
    """Fit on the labelled file, replace the model saved at model_path and return it as read back."""
    bayes.save(bayes.fit(bayes.training_rows(_labelled(spark, data_dir))), model_path)
    return bayes.load(spark, model_path)


def train_sentiment_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trained model table (label, bucket, pi, theta, idf), saved to and read from storage."""
    return train_and_save(spark, data_dir, session.work_path(spark, "sentiment_model"))


def evaluation_rows(labelled: DataFrame) -> DataFrame:
    """Rows with no null field and a 0/1 label, with label_int and tokens; repeated rows stay."""
    rows = articles.drop_null_any(labelled, ["time", "news", "title", "summary", "label"])
    rows = rows.withColumn("label_int", label_to_int("label")).where(F.col("label_int").isin(*bayes.CLASSES))
    return rows.withColumn("tokens", text.tokens("summary"))


def evaluate(spark: SparkSession, labelled: DataFrame, model: DataFrame) -> DataFrame:
    """Accuracy over the evaluation rows; repeated rows count each time.

    The idf is fitted over all evaluation rows (repeats included). Copies share an article_id and
    their text, so each distinct article is classified once and weighted by its copies."""
    rows = evaluation_rows(labelled)
    idf = features.idf_fit(rows, scope=())
    distinct = rows.groupBy("article_id", "label_int", "tokens").agg(F.count("*").alias("n_copies"))
    pred = bayes.classify(distinct, model, idf_scope=(), idf=idf)
    return pred.agg(
        F.sum("n_copies").cast("bigint").alias("n_rows"),
        F.sum(F.when(F.col("prediction") == F.col("label_int"), F.col("n_copies")).otherwise(0)).cast("bigint").alias("n_correct"),
    ).withColumn("accuracy", F.col("n_correct") / F.col("n_rows"))


def training_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often the saved model's prediction equals the label on the labelled file itself."""
    model = common.trained_model(spark, data_dir)
    return evaluate(spark, _labelled(spark, data_dir), model)


def judged_folds(labelled: DataFrame, k: int, widths: Sequence[int], smoothings: Sequence[float]) -> DataFrame:
    """Per fold (article_id modulo k), width and smoothing: how a model trained on the other folds judges the fold's articles.

    The labelled file is read for its training rows and for its evaluation rows, whatever the number of models."""
    fold = F.pmod(F.col("article_id"), F.lit(k)).cast("int")
    train, test = (rows.withColumn("fold", fold) for rows in (bayes.training_rows(labelled), evaluation_rows(labelled)))
    return label_counts.judge_folds(train, test, k, widths, smoothings)


def sentiment_cross_validation(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Honest accuracy of the classifier: every labelled article is judged by a model trained without it."""
    found = judged_folds(_labelled(spark, data_dir), k, [text.NUM_BUCKETS], [1.0])
    return found.select("fold", "n_train", "n_test", *OUTCOMES, ((F.col("tp") + F.col("tn")) / F.col("n_test")).alias("accuracy"))


def tune(spark: SparkSession, labelled: DataFrame, model_path: str, k: int, widths: Sequence[int], smoothings: Sequence[float]) -> DataFrame:
    """Cross-validate all widths and smoothings, then train the best on all rows and save it with both under model_path.

    The best has the largest mean of the shares of right positives and right negatives, compared in whole numbers; ties
    go to the smaller width, then the smaller smoothing. Fails when a label has no evaluation rows."""
    sums = judged_folds(labelled, k, widths, smoothings).groupBy("width", "smoothing").agg(*[F.sum(c).alias(c) for c in OUTCOMES])
    # One row per setting.
    rows = sums.collect()
    if not rows or not all((r.tp + r.fn) * (r.tn + r.fp) for r in rows):
        raise ValueError("no evaluation rows of one label")
    best = min(rows, key=lambda r: (-(r.tp * (r.tn + r.fp) + r.tn * (r.tp + r.fn)), r.width, r.smoothing))
    counts = label_counts.count_terms(bayes.training_rows(labelled), ["label"], [best.width])
    bayes.save(label_counts.model_of(counts, best.width, best.smoothing), model_path)
    settings = spark.createDataFrame([(best.width, best.smoothing)], "width int, smoothing double")
    settings.coalesce(1).write.mode("overwrite").parquet(f"{model_path}/settings")
    table = [
        (r.width, r.smoothing, r.tp, r.fn, r.fp, r.tn, (r.tp + r.tn) / (r.tp + r.fn + r.fp + r.tn), (r.tp / (r.tp + r.fn) + r.tn / (r.tn + r.fp)) / 2, r == best)
        for r in rows
    ]
    return spark.createDataFrame(table, "width int, smoothing double, tp long, fn long, fp long, tn long, accuracy double, balanced double, chosen boolean")


def tune_sentiment_model(
    spark: SparkSession, data_dir: str, k: int = 5, widths: Sequence[int] = (100, 1000, 10000), smoothings: Sequence[float] = (0.1, 1.0, 10.0)
) -> DataFrame:
    """How well the classifier does with several numbers of buckets and smoothings, and which was saved for scoring."""
    return tune(spark, _labelled(spark, data_dir), session.work_path(spark, "tuned_model"), k, widths, smoothings)


def add_labels(spark: SparkSession, labelled: DataFrame, model_path: str, day: str) -> DataFrame:
    """Add one day's labelled articles to the model under model_path; returns the new model.

    The day's counts are kept beside those of earlier days, whose articles are not read again. Adding a day once more
    replaces its counts."""
    counts = label_counts.count_terms(bayes.training_rows(labelled), ["label"]).withColumn("day", F.lit(day))
    path = f"{model_path}/counts"
    counts.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path)
    bayes.save(label_counts.model_of(spark.read.schema(LABEL_COUNTS).parquet(path)), model_path)
    return bayes.load(spark, model_path)


def model_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save, then load the model in a new session and classify the scoring articles with it."""
    path = session.work_path(spark, "round_trip_model")
    train_and_save(spark, data_dir, path)
    later = spark.newSession()
    loaded = bayes.load(later, path)
    news = read_table(later, data_dir, "news_nouns")
    return bayes.classify(common.scoring_tokens(news), loaded, groups=news).select("article_id", "corp", "time", "prediction")


CAST_LABEL_SQL = f"SELECT article_id, label, {q.LABEL_INT} AS label_int FROM labelled_news"

LABEL_BALANCE_SQL = f"""
SELECT {q.LABEL_INT} AS label_int, count(*)::BIGINT AS n_rows FROM labelled_news
WHERE summary IS NOT NULL GROUP BY 1
"""

TRAIN_SENTIMENT_MODEL_SQL = q.with_ctes(q.TRAINED_MODEL) + """
SELECT label::INTEGER AS label, bucket::INTEGER AS bucket, pi, theta, idf FROM model
"""

TRAINING_ACCURACY_SQL = q.with_ctes(q.TRAINED_MODEL) + f""",
ev AS (
  SELECT row_number() OVER () AS rid, label_int, summary FROM (
    SELECT *, {q.LABEL_INT} AS label_int FROM labelled_news
    WHERE time IS NOT NULL AND news IS NOT NULL AND title IS NOT NULL AND summary IS NOT NULL AND label IS NOT NULL)
  WHERE label_int IN (0, 1)),
ev_tok AS (
  SELECT rid, {q.BUCKET.format(t='t')} AS bucket
  FROM (SELECT rid, unnest(regexp_extract_all(summary, '{q.TOKEN_RE}')) AS t FROM ev)),
ev_n AS (SELECT count(*) AS n FROM ev),
ev_df AS (SELECT bucket, count(DISTINCT rid) AS df FROM ev_tok GROUP BY bucket),
ev_w AS (
  SELECT d.bucket, ln((ev_n.n + 1.0) / (d.df + 1.0)) * t0.theta AS w0, ln((ev_n.n + 1.0) / (d.df + 1.0)) * t1.theta AS w1
  FROM ev_df d CROSS JOIN ev_n JOIN model t0 ON t0.bucket = d.bucket AND t0.label = 0
  JOIN model t1 ON t1.bucket = d.bucket AND t1.label = 1),
ev_sc AS (
  SELECT e.rid, e.label_int, coalesce(sum(w.w0), 0) AS s0, coalesce(sum(w.w1), 0) AS s1
  FROM ev e LEFT JOIN ev_tok t ON t.rid = e.rid LEFT JOIN ev_w w ON w.bucket = t.bucket
  GROUP BY e.rid, e.label_int),
ev_pred AS (
  SELECT label_int, CASE WHEN (SELECT max(pi) FROM model WHERE label = 1) + s1 > (SELECT max(pi) FROM model WHERE label = 0) + s0
                    THEN 1 ELSE 0 END AS prediction FROM ev_sc)
SELECT count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE prediction = label_int)::BIGINT AS n_correct,
       count(*) FILTER (WHERE prediction = label_int) / count(*) AS accuracy
FROM ev_pred
"""

MODEL_ROUND_TRIP_SQL = q.with_ctes(q.SCORING_ARTICLES, q.TRAINED_MODEL, q.BATCH_PREDICTIONS) + """
SELECT article_id, corp, time, prediction::INTEGER AS prediction FROM pred
"""

_FOLDS = f"""
WITH tr AS (SELECT row_number() OVER () AS rid, * FROM (
  SELECT ((article_id % 5) + 5) % 5 AS fold, {q.LABEL_INT} AS label, summary FROM labelled_news WHERE summary IS NOT NULL) WHERE label IN (0, 1)),
ev AS (SELECT row_number() OVER () AS rid, * FROM (
  SELECT ((article_id % 5) + 5) % 5 AS fold, {q.LABEL_INT} AS label, summary FROM labelled_news
  WHERE time IS NOT NULL AND news IS NOT NULL AND title IS NOT NULL AND summary IS NOT NULL AND label IS NOT NULL) WHERE label IN (0, 1)),
grid AS (SELECT w, s FROM (VALUES (100), (1000), (10000)) a(w), (VALUES (0.1::DOUBLE), (1.0), (10.0)) b(s)),
tt AS (SELECT rid, fold, label, ('0x' || substr(md5(t), 1, 8))::BIGINT AS h FROM (SELECT rid, fold, label, unnest(regexp_extract_all(summary, '{q.TOKEN_RE}')) AS t FROM tr)),
et AS (SELECT rid, fold, ('0x' || substr(md5(t), 1, 8))::BIGINT AS h FROM (SELECT rid, fold, unnest(regexp_extract_all(summary, '{q.TOKEN_RE}')) AS t FROM ev)),
f AS (SELECT DISTINCT fold FROM ev),
n AS (SELECT f.fold, count(*)::DOUBLE AS n, count(*) FILTER (WHERE label = 0)::DOUBLE AS n0, count(*) FILTER (WHERE label = 1)::DOUBLE AS n1 FROM f JOIN tr ON tr.fold <> f.fold GROUP BY f.fold),
o AS (SELECT f.fold, w, h % w AS b, count(*) FILTER (WHERE label = 0) AS o0, count(*) FILTER (WHERE label = 1) AS o1, count(DISTINCT rid) AS df
      FROM f JOIN tt ON tt.fold <> f.fold CROSS JOIN (SELECT DISTINCT w FROM grid) GROUP BY ALL),
x AS (SELECT o.fold, w, b, o0 * ln((n + 1) / (df + 1)) AS s0, o1 * ln((n + 1) / (df + 1)) AS s1 FROM o JOIN n USING (fold)),
xs AS (SELECT fold, w, sum(s0) AS t0, sum(s1) AS t1 FROM x GROUP BY ALL),
m AS (SELECT fold, count(*)::DOUBLE AS m FROM ev GROUP BY fold),
d AS (SELECT fold, w, h % w AS b, count(DISTINCT rid) AS df FROM et CROSS JOIN (SELECT DISTINCT w FROM grid) GROUP BY ALL),
wt AS (SELECT d.fold, d.w, g.s, d.b, ln((m + 1) / (d.df + 1)) * (ln((coalesce(s1, 0) + g.s) / (t1 + d.w * g.s)) - ln((coalesce(s0, 0) + g.s) / (t0 + d.w * g.s))) AS v
       FROM d JOIN m USING (fold) JOIN xs ON xs.fold = d.fold AND xs.w = d.w JOIN grid g ON g.w = d.w LEFT JOIN x ON x.fold = d.fold AND x.w = d.w AND x.b = d.b),
sc AS (SELECT et.rid, wt.w, wt.s, sum(v) AS v FROM et JOIN wt ON wt.fold = et.fold AND wt.b = et.h % wt.w GROUP BY ALL),
p AS (SELECT ev.fold, g.w, g.s, ev.label, (ln((n1 + g.s) / (n0 + g.s)) + coalesce(sc.v, 0) > 0)::INTEGER AS p
      FROM ev JOIN n USING (fold) CROSS JOIN grid g LEFT JOIN sc ON sc.rid = ev.rid AND sc.w = g.w AND sc.s = g.s),
j AS (SELECT fold, w, s, count(*) AS n_test, count(*) FILTER (WHERE label = 1 AND p = 1) AS tp, count(*) FILTER (WHERE label = 1 AND p = 0) AS fn,
             count(*) FILTER (WHERE label = 0 AND p = 1) AS fp, count(*) FILTER (WHERE label = 0 AND p = 0) AS tn FROM p GROUP BY ALL)
"""

SENTIMENT_CROSS_VALIDATION_SQL = _FOLDS + """
SELECT fold::INTEGER AS fold, n::BIGINT AS n_train, n_test, tp, fn, fp, tn, (tp + tn) / n_test AS accuracy FROM j JOIN n USING (fold) WHERE w = 100 AND s = 1
"""

TUNE_SENTIMENT_MODEL_SQL = _FOLDS + """,
a AS (SELECT w, s, sum(tp)::BIGINT AS tp, sum(fn)::BIGINT AS fn, sum(fp)::BIGINT AS fp, sum(tn)::BIGINT AS tn FROM j GROUP BY w, s)
SELECT w AS width, s AS smoothing, tp, fn, fp, tn, (tp + tn) / (tp + fn + fp + tn) AS accuracy, (tp / (tp + fn) + tn / (tn + fp)) / 2 AS balanced,
       row_number() OVER (ORDER BY tp * (tn + fp) + tn * (tp + fn) DESC, w, s) = 1 AS chosen FROM a
"""
