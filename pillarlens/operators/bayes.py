"""Multinomial Naive Bayes over hashed TF-IDF features, as DataFrame aggregates.

With x the TF-IDF value, N training rows, N_c of class c, K buckets and smoothing 1:

    pi[c]      = ln((N_c + 1) / (N + 2))
    theta[c,b] = ln((S[c,b] + 1) / (sum_b S[c,b] + K))    S[c,b] = sum of x[d,b] over rows d of class c
    predict(d) = argmax_c (pi[c] + sum_b x[d,b] * theta[c,b]), ties to class 0

Because x[d,b] = tf[d,b] * idf[b], S[c,b] = idf[b] * (token occurrences of bucket b in class c), and an
article's score is a sum over its token occurrences of idf[b(t)] * theta[c,b(t)]. Training is therefore a
handful of partial aggregates, and scoring an expression over an article's own tokens and an array of 100
weights: no vectors, no per-row Python and nothing proportional to the data on the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pillarlens.functions import text
from pillarlens.functions.labels import label_to_int
from pillarlens.operators import features, sizing

CLASSES = (0, 1)
MODEL_COLUMNS = ["label", "bucket", "pi", "theta", "idf"]
# Scopes whose weights are sent to every executor, at most; each takes about 1 kB.
MAX_BROADCAST_GROUPS = 20_000


def training_rows(labelled: DataFrame) -> DataFrame:
    """Rows with a summary and a label that reads as 0 or 1; repeated rows count each time."""
    rows = labelled.where(F.col("summary").isNotNull()).withColumn("label", label_to_int("label"))
    return rows.where(F.col("label").isin(*CLASSES)).withColumn("tokens", text.tokens("summary"))


def fit(rows: DataFrame, num_buckets: int = text.NUM_BUCKETS, smoothing: float = 1.0) -> DataFrame:
    """Model table (label, bucket, pi, theta, idf): one row per class and bucket.

    rows needs ``label`` (0 or 1) and ``tokens``. The idf is fitted over all rows together. The plan
    raises when a class has no rows, since the classifier would then only ever predict one class."""
    spark = rows.sparkSession
    idf = features.idf_fit(rows, scope=(), num_buckets=num_buckets).select("bucket", "idf")
    n_c = rows.groupBy("label").agg(F.count("*").alias("n_c"))
    classes = spark.createDataFrame([(c,) for c in CLASSES], "label int")
    n_c = classes.join(n_c, "label", "left").withColumn("n_c", F.coalesce("n_c", F.lit(0)).cast("bigint"))
    n_c = n_c.withColumn("n", F.sum("n_c").over(Window.partitionBy()))  # two rows, one per class
    occ = rows.select("label", F.explode("tokens").alias("t"))
    counts = occ.groupBy("label", text.bucket("t", num_buckets).alias("bucket")).agg(F.count("*").alias("occ"))
    grid = n_c.select("label", "n_c", "n", F.explode(F.sequence(F.lit(0), F.lit(num_buckets - 1))).alias("bucket"))
    grid = (
        grid.join(counts, ["label", "bucket"], "left")
        .join(F.broadcast(idf), "bucket")
        .withColumn("s", F.coalesce("occ", F.lit(0)) * F.col("idf"))
    )
    sums = grid.groupBy("label").agg(F.sum("s").alias("s_sum"))
    k, lam = float(num_buckets), float(smoothing)
    classes_n = len(CLASSES)
    model = (
        grid.join(sums, "label")
        .withColumn(
            "pi",
            F.when(
                F.col("n_c") == 0,
                F.raise_error(F.concat(F.lit("no training rows of class "), F.col("label").cast("string"))),
            ).otherwise(F.log((F.col("n_c") + lam) / (F.col("n") + classes_n * lam))),
        )
        .withColumn("theta", F.log((F.col("s") + lam) / (F.col("s_sum") + k * lam)))
    )
    return model.select(*MODEL_COLUMNS)


def save(model: DataFrame, path: str) -> None:
    """Write the model under path (``model``) with the training idf beside it (``idf``), replacing both."""
    model = model.cache()
    model.select(*MODEL_COLUMNS).coalesce(1).write.mode("overwrite").parquet(f"{path}/model")
    model.where(F.col("label") == CLASSES[0]).select("bucket", "idf").coalesce(1).write.mode("overwrite").parquet(
        f"{path}/idf"
    )
    model.unpersist()


def load(spark: SparkSession, path: str) -> DataFrame:
    """The model table saved by ``save``, with the training idf joined back on."""
    model = spark.read.schema("label int, bucket int, pi double, theta double, idf double").parquet(f"{path}/model")
    idf = spark.read.schema("bucket int, idf double").parquet(f"{path}/idf")
    return model.drop("idf").join(F.broadcast(idf), "bucket").select(*MODEL_COLUMNS)


def class_priors(model: DataFrame) -> tuple[float, float]:
    """pi of class 0 and class 1: two numbers, the only model values taken to the driver."""
    rows = model.where(F.col("bucket") == 0).select("label", "pi").collect()
    pis = {r["label"]: r["pi"] for r in rows}
    return pis[0], pis[1]


def class_weights(model: DataFrame) -> DataFrame:
    """Per bucket: theta of both classes and the training idf (100 rows)."""
    return model.groupBy("bucket").agg(
        F.max(F.when(F.col("label") == 0, F.col("theta"))).alias("theta0"),
        F.max(F.when(F.col("label") == 1, F.col("theta"))).alias("theta1"),
        F.max("idf").alias("train_idf"),
    )


def bucket_margins(
    model: DataFrame, idf: DataFrame | None, scope: Sequence[str], num_buckets: int = text.NUM_BUCKETS
) -> DataFrame:
    """One row per scope with the array ``margins``: what a token of each bucket adds to class 1 over class 0.

    With idf None the training idf is used (no scope). Buckets that idf does not list add nothing."""
    weights = class_weights(model)
    rows = weights.withColumnRenamed("train_idf", "idf") if idf is None else idf.join(F.broadcast(weights), "bucket")
    margin = F.struct("bucket", F.col("idf") * (F.col("theta1") - F.col("theta0")))
    per_scope = rows.groupBy(*scope).agg(F.map_from_entries(F.collect_list(margin)).alias("m"))
    buckets = F.sequence(F.lit(0), F.lit(num_buckets - 1))
    margins = F.transform(buckets, lambda b: F.coalesce(F.try_element_at("m", b), F.lit(0.0)))
    return per_scope.select(*scope, margins.alias("margins"))


def prediction(prior: float, margins: Column, buckets: Column) -> Column:
    """1 or 0 from the hash buckets of an article's tokens: the sign of the prior plus their margins, ties to 0."""
    total = F.aggregate(buckets, F.lit(prior), lambda acc, b: acc + F.coalesce(F.get(margins, b.cast("int")), F.lit(0.0)))
    return F.when(total > 0, 1).otherwise(0).cast("int")


def classify(
    tokenized: DataFrame,
    model: DataFrame,
    idf_scope: Sequence[str] | None = ("corp",),
    idf: DataFrame | None = None,
    groups: DataFrame | None = None,
    num_buckets: int = text.NUM_BUCKETS,
) -> DataFrame:
    """tokenized (any columns and ``tokens``, or their ``buckets``) with the predicted class of each row.

    idf_scope names the columns the batch idf is fitted over (per company by default); None uses the
    training idf, so a prediction depends on the article alone. A precomputed idf (scope columns,
    bucket, idf) may be passed instead of fitting one. An article is scored where it lies, from its
    scope's array of weights: no token is shuffled. groups is a cheap table that holds every value of
    the scope columns; when it shows few of them, the arrays are broadcast, and otherwise adaptive
    execution decides."""
    pi0, pi1 = class_priors(model)
    buckets = text.token_buckets(tokenized.columns, num_buckets)
    scope = list(idf_scope or ())
    if idf_scope is not None and idf is None:
        idf = features.idf_fit(tokenized, scope=scope, num_buckets=num_buckets)
    weights = bucket_margins(model, idf, scope, num_buckets)
    if not scope:
        return tokenized.withColumn("prediction", prediction(pi1 - pi0, F.lit(weights.first()["margins"]), buckets))
    if groups is not None and sizing.is_small(groups.select(*scope).distinct(), MAX_BROADCAST_GROUPS):
        weights = F.broadcast(weights)
    scored = tokenized.join(weights, scope, "left")
    return scored.select(*tokenized.columns, prediction(pi1 - pi0, F.col("margins"), buckets).alias("prediction"))
