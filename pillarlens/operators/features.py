"""Hashed term frequencies, inverse document frequency and TF-IDF in long form.

Features stay as ``(article, bucket, value)`` rows instead of vectors: they shuffle compactly, join to
the 100-row idf of a company, and the classifier only ever needs sums over them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pillarlens.functions import text


def hashing_tf(tokenized: DataFrame, ids: Sequence[str] = ("article_id",), num_buckets: int = text.NUM_BUCKETS) -> DataFrame:
    """tf per (ids..., bucket) for tf > 0; articles without tokens give no rows.

    An article moves as one array of bucket numbers, and its equal numbers are counted where they meet. Rows that share
    their ids count together."""
    hashed = tokenized.select(*ids, F.transform("tokens", lambda t: text.bucket(t, num_buckets)).alias("_buckets"))
    one_row = hashed.groupBy(*ids).agg(F.array_sort(F.flatten(F.collect_list("_buckets"))).alias("_buckets"))
    # The places where a new number begins in the sorted array: the distance to the next such place is its tf.
    new = F.filter(
        F.sequence(F.lit(0), F.size("_buckets") - 1, F.lit(1)),
        lambda i: (i == 0) | (F.get("_buckets", i) != F.get("_buckets", i - 1)),
    )
    starts = one_row.where(F.size("_buckets") > 0).select("*", new.alias("_starts"))
    end = lambda k: F.coalesce(F.get("_starts", k + 1), F.size("_buckets"))
    counted = F.transform("_starts", lambda i, k: F.struct(F.get("_buckets", i).alias("bucket"), (end(k) - i).cast("bigint").alias("tf")))
    return starts.select(*ids, F.inline(counted))


def idf_fit(tokenized: DataFrame, scope: Sequence[str] = ("corp",), num_buckets: int = text.NUM_BUCKETS) -> DataFrame:
    """idf = ln((m + 1) / (df + 1)) per scope and bucket, every bucket listed, no minimum frequency.

    m counts every article of the scope (those without tokens too); df counts articles with the
    bucket. Each article contributes its distinct buckets plus a marker bucket -1, whose count is m.
    Map tasks send at most one row per scope and bucket, and a scope's counts then meet in one row,
    so the articles are read once."""
    scope = list(scope)
    present = F.array_distinct(text.token_buckets(tokenized.columns, num_buckets))
    marked = F.concat(F.array(F.lit(-1)), present.cast("array<int>"))
    counts = tokenized.select(*scope, F.explode(marked).alias("bucket")).groupBy(*scope, "bucket").agg(
        F.count("*").alias("n")
    )
    by_bucket = F.map_from_entries(F.collect_list(F.struct("bucket", "n")))
    per_scope = counts.groupBy(*scope).agg(by_bucket.alias("n")).withColumn("m", F.try_element_at("n", F.lit(-1)))
    rows = per_scope.where(F.col("m").isNotNull()).select(
        *scope, F.explode(F.sequence(F.lit(0), F.lit(num_buckets - 1))).alias("bucket"), "m", "n"
    )
    rows = rows.withColumn("df", F.coalesce(F.try_element_at("n", F.col("bucket")), F.lit(0)).cast("bigint"))
    return rows.select(*scope, "bucket", "m", "df", F.log((F.col("m") + 1) / (F.col("df") + 1)).alias("idf"))


def tfidf(tf: DataFrame, idf: DataFrame, scope: Sequence[str] = ("corp",)) -> DataFrame:
    """value = tf x idf of the article's scope and bucket, not normalised."""
    keys = [*scope, "bucket"]
    return tf.join(idf.select(*keys, "idf"), keys).withColumn("value", F.col("tf") * F.col("idf")).drop("idf")
