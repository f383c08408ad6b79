"""The classifier's training file as additive counts.

Everything that training needs is a sum over labelled rows: tokens per bucket and label, rows per bucket, and rows. Counts
of separate folds or days therefore add up to a model of all of them, and a fold's counts taken off the total give the
model trained without it. The labelled rows themselves are read once, whatever the number of models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pillarlens.functions import text
from pillarlens.operators.bayes import CLASSES, MODEL_COLUMNS

COUNTS = ["occ", "rows"]
# The bucket under which rows are counted, whether they hold tokens or not.
ALL_ROWS = -1


def count_terms(tokenized: DataFrame, keys: Sequence[str], widths: Sequence[int] = (text.NUM_BUCKETS,)) -> DataFrame:
    """(keys..., width, bucket, occ, rows): tokens in each bucket and rows that hold one, for several numbers of buckets."""
    hashed = tokenized.select(*keys, F.transform("tokens", text.term_hash).alias("_hashes"))

    def entries(width: int) -> list[Column]:
        buckets = F.transform("_hashes", lambda h: (h % width).cast("int"))
        entry = lambda occ, rows: lambda b: F.struct(F.lit(width).alias("width"), b.alias("bucket"), F.lit(occ).alias("occ"), F.lit(rows).alias("rows"))
        return [F.transform(buckets, entry(1, 0)), F.transform(F.concat(F.array(F.lit(ALL_ROWS)), F.array_distinct(buckets)), entry(0, 1))]

    every = F.concat(*[e for width in widths for e in entries(width)])
    return hashed.select(*keys, F.inline(every)).groupBy(*keys, "width", "bucket").agg(*[F.sum(c).alias(c) for c in COUNTS])


def every_bucket(spark: SparkSession, widths: Sequence[int]) -> DataFrame:
    """(width, bucket, label) for all buckets of all widths and both labels."""
    width = F.explode(F.array(*[F.lit(w) for w in widths])).alias("width")
    buckets = spark.range(1).select(width).select("width", F.explode(F.sequence(F.lit(ALL_ROWS), F.col("width") - 1)).alias("bucket"))
    return buckets.select("width", "bucket", F.explode(F.array(*[F.lit(c) for c in CLASSES])).alias("label"))


def without_each_fold(counts: DataFrame, k: int, widths: Sequence[int]) -> DataFrame:
    """counts by fold (0 to k-1) turned into those of all other folds together, every bucket listed."""
    grid = every_bucket(counts.sparkSession, widths).select("*", F.explode(F.sequence(F.lit(0), F.lit(k - 1))).alias("fold"))
    known = grid.join(counts, ["fold", "width", "bucket", "label"], "left").fillna(0, COUNTS)
    all_folds = Window.partitionBy("width", "bucket", "label")
    return known.select("fold", "width", "bucket", "label", *[(F.sum(c).over(all_folds) - F.col(c)).alias(c) for c in COUNTS])


def weights(counts: DataFrame, scope: Sequence[str], smoothings: Sequence[float] = (1.0,)) -> DataFrame:
    """(scope..., smoothing, bucket, idf, theta0, theta1, n0, n1) of one model per scope, which includes width, and smoothing.

    counts lists every bucket. The plan raises when a model has no rows of a class."""
    of = lambda column, label: F.sum(F.when(F.col("label") == label, F.col(column)).otherwise(0))
    wide = counts.groupBy(*scope, "bucket").agg(*[of(c, label).alias(f"{c}{label}") for c in COUNTS for label in CLASSES])
    whole = Window.partitionBy(*scope)
    size = lambda label: F.max(F.when(F.col("bucket") == ALL_ROWS, F.col(f"rows{label}"))).over(whole)
    checked = F.when((F.col("n0") == 0) | (F.col("n1") == 0), F.raise_error(F.lit("no training rows of one class"))).otherwise(F.col("n0") + F.col("n1"))
    sized = wide.withColumns({"n0": size(0), "n1": size(1)}).withColumn("n", checked)
    scaled = sized.where(F.col("bucket") != ALL_ROWS).withColumn("idf", F.log((F.col("n") + 1) / (F.col("rows0") + F.col("rows1") + 1)))
    each = scaled.select("*", F.explode(F.array(*[F.lit(float(s)) for s in smoothings])).alias("smoothing"))
    model = Window.partitionBy(*scope, "smoothing")

    def theta(label: int) -> Column:
        s = F.col(f"occ{label}") * F.col("idf")
        return F.log((s + F.col("smoothing")) / (F.sum(s).over(model) + F.col("width") * F.col("smoothing")))

    return each.select(*scope, "smoothing", "bucket", "idf", theta(0).alias("theta0"), theta(1).alias("theta1"), "n0", "n1")


def model_of(counts: DataFrame, width: int = text.NUM_BUCKETS, smoothing: float = 1.0) -> DataFrame:
    """The classifier's model table from counts by label, which may hold several parts to be added up."""
    total = counts.where(F.col("width") == width).groupBy("width", "bucket", "label").agg(*[F.sum(c).alias(c) for c in COUNTS])
    full = every_bucket(counts.sparkSession, [width]).join(total, ["width", "bucket", "label"], "left").fillna(0, COUNTS)
    found = weights(full, ["width"], [smoothing])
    prior = lambda n: F.log((F.col(n) + smoothing) / (F.col("n0") + F.col("n1") + len(CLASSES) * smoothing))
    rows = F.array(*[F.struct(F.lit(c).alias("label"), prior(f"n{c}").alias("pi"), F.col(f"theta{c}").alias("theta")) for c in CLASSES])
    return found.select("bucket", "idf", F.inline(rows)).select(*MODEL_COLUMNS)


def judge_folds(train: DataFrame, test: DataFrame, k: int, widths: Sequence[int], smoothings: Sequence[float]) -> DataFrame:
    """(fold, width, smoothing, n_train, n_test, tp, fn, fp, tn): each fold's test rows judged by models trained without it.

    train has fold, label and tokens, test fold, label_int and tokens. The test idf is fitted over the fold's test rows.
    All of a fold's models are one row of arrays, k rows in all, that goes to every task; articles stay where they lie."""
    models = weights(without_each_fold(count_terms(train, ["fold", "label"], widths), k, widths), ["fold", "width"], smoothings)
    seen = count_terms(test, ["fold"], widths).select("fold", "width", "bucket", "rows")
    sizes = seen.where(F.col("bucket") == ALL_ROWS).select("fold", "width", F.col("rows").alias("m"))
    joined = models.join(F.broadcast(sizes), ["fold", "width"]).join(seen, ["fold", "width", "bucket"], "left").fillna(0, ["rows"])
    margin = F.log((F.col("m") + 1) / (F.col("rows") + 1)) * (F.col("theta1") - F.col("theta0"))
    arrays = joined.groupBy("fold", "width", "smoothing", "n0", "n1").agg(F.array_sort(F.collect_list(F.struct("bucket", margin.alias("margin")))).alias("b"))
    prior = F.log((F.col("n1") + F.col("smoothing")) / (F.col("n0") + F.col("smoothing")))
    one = F.struct("width", "smoothing", (F.col("n0") + F.col("n1")).alias("n_train"), prior.alias("prior"), F.transform("b", lambda b: b["margin"]).alias("margins"))
    per_fold = arrays.groupBy("fold").agg(F.collect_list(one).alias("models"))
    hashed = test.select("fold", "label_int", F.transform("tokens", text.term_hash).alias("_hashes"))

    def judged(m: Column) -> Column:
        score = F.aggregate("_hashes", m["prior"], lambda total, h: total + F.get(m["margins"], (h % m["width"]).cast("int")))
        return F.struct(m["width"].alias("width"), m["smoothing"].alias("smoothing"), m["n_train"].alias("n_train"), (score > 0).cast("int").alias("prediction"))

    found = hashed.join(F.broadcast(per_fold), "fold").select("fold", "label_int", F.inline(F.transform("models", judged)))
    outcome = {"tp": (1, 1), "fn": (1, 0), "fp": (0, 1), "tn": (0, 0)}
    return found.groupBy("fold", "width", "smoothing", "n_train").agg(
        F.count("*").alias("n_test"), *[F.count_if((F.col("label_int") == label) & (F.col("prediction") == p)).alias(n) for n, (label, p) in outcome.items()]
    )
