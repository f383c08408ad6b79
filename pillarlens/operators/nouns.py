"""Dictionary nouns: the stand-in for morphological analysis.

For each word of a snippet, in order, the longest dictionary noun that is a prefix of the word. The
plan generates each word's prefixes up to the longest dictionary noun, joins them to the broadcast
dictionary and keeps the longest match per word. Articles are first deduplicated by article_id, which
hash-partitions them by it; the per-word and per-article aggregates that follow need no further
shuffle, and a word without a dictionary prefix simply yields nothing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pillarlens.functions import text
from pillarlens.operators import sizing


def dictionary(noun_dict: DataFrame) -> DataFrame:
    return noun_dict.select("noun").where(F.col("noun").isNotNull() & (F.col("noun") != "")).distinct()


def extract_nouns(articles: DataFrame, nouns: DataFrame, carry: tuple[str, ...] = ("corp",)) -> DataFrame:
    """article_id, the carried columns and ``nouns``: one row per distinct article with a non-null summary.

    Every article keeps at least one row through the outer explodes, so articles whose words match
    nothing come out with an empty list. Words and prefixes carry the id alone; the other columns join at the end."""
    max_len = nouns.agg(F.max(F.length("noun"))).first()[0] or 0
    dict_b = sizing.broadcast_if_small(nouns.select(F.col("noun").alias("prefix"), F.lit(True).alias("_hit")))
    arts = articles.where(F.col("summary").isNotNull()).dropDuplicates(["article_id"])
    words = arts.select("article_id", F.posexplode_outer(text.words("summary")).alias("wpos", "word"))
    lengths = F.sequence(F.lit(1), F.least(F.length("word"), F.lit(max(max_len, 1))))
    prefixes = words.select(
        "article_id", "wpos", F.explode_outer(F.transform(lengths, lambda n: F.substring(F.col("word"), 1, n))).alias("prefix")
    )
    matched = prefixes.join(dict_b, "prefix", "left").select(
        "article_id", "wpos", F.when(F.col("_hit"), F.col("prefix")).alias("noun")
    )
    best = matched.groupBy("article_id", "wpos").agg(F.max_by("noun", F.length("noun")).alias("noun"))
    per_article = best.groupBy("article_id").agg(
        F.array_sort(F.collect_list(F.when(F.col("noun").isNotNull(), F.struct("wpos", "noun")))).alias("ps")
    )
    found = per_article.select("article_id", F.transform("ps", lambda p: p["noun"]).alias("nouns"))
    return arts.select("article_id", *carry).join(found, "article_id")


COMPOUND_WORD = r"[\p{L}\p{M}\p{N}]+"


def compound_readings(words: DataFrame, noun_dict: DataFrame) -> DataFrame:
    """(word, nouns): the best chain of dictionary nouns from each distinct word's first character on.

    The best chain leaves the fewest characters over, then has the fewest nouns, then the largest sum of their
    frequencies, then the longer noun where two chains first differ. Words without any are left out.

    Each word's nouns are found by joining its parts to the dictionary. Chains are then built from the word's end: the best
    one from a place is the best over its nouns of that noun and the best chain from where it ends. A chain is a struct
    whose fields are in order of preference, so the smallest struct is the best chain."""
    nouns = noun_dict.where(F.col("noun") != "").groupBy("noun").agg(F.max("freq").alias("freq"))
    longest = nouns.agg(F.max(F.length("noun"))).first()[0] or 0
    distinct = words.select("word").distinct()
    places = distinct.select("word", F.explode(F.sequence(F.lit(1), F.length("word"))).alias("at"))
    ends = F.sequence(F.lit(1), F.least(F.length("word") - F.col("at") + 1, F.lit(max(longest, 1))))
    parts = places.select("word", "at", F.explode(ends).alias("size")).withColumn("noun", F.substring("word", F.col("at"), F.col("size")))
    found = parts.join(sizing.broadcast_if_small(nouns), "noun").groupBy("word").agg(F.collect_list(F.struct("at", "size", "freq", "noun")).alias("found"))
    chain = "struct<over: int, n: int, freq: bigint, sizes: array<int>, nouns: array<string>>"

    def best_from(chains, at):
        """Put the best chain from place `at` before those from the places after it."""
        end = F.struct((F.length("word") - at + 1).alias("over"), F.lit(0).alias("n"), F.lit(0).cast("long").alias("freq"),
                       F.array().cast("array<int>").alias("sizes"), F.array().cast("array<string>").alias("nouns"))

        def with_noun(m):
            rest = F.get(chains, m["size"] - 1)
            return F.struct(rest["over"].alias("over"), (rest["n"] + 1).alias("n"), (rest["freq"] - m["freq"]).alias("freq"),
                            F.concat(F.array(-m["size"]), rest["sizes"]).alias("sizes"), F.concat(F.array(m["noun"]), rest["nouns"]).alias("nouns"))

        here = F.transform(F.filter("found", lambda m: m["at"] == at), with_noun)
        return F.concat(F.array(F.array_min(F.concat(F.array(end), here)).cast(chain)), chains)

    nothing = F.expr(f"array(cast(named_struct('over', 0, 'n', 0, 'freq', 0L, 'sizes', array(), 'nouns', array()) as {chain}))")
    backwards = F.sequence(F.length("word"), F.lit(1), F.lit(-1))
    read = found.select("word", F.get(F.aggregate(backwards, nothing, best_from), F.lit(0))["nouns"].alias("nouns"))
    return read.where(F.size("nouns") > 0)


def compound_nouns(articles: DataFrame, noun_dict: DataFrame, carry: tuple[str, ...] = ("corp",)) -> DataFrame:
    """article_id, the carried columns and ``nouns``: all nouns of all words, one row per distinct article with a summary.

    A word is split once, however many articles hold it."""
    arts = articles.where(F.col("summary").isNotNull()).dropDuplicates(["article_id"])
    words = arts.select("article_id", F.posexplode(F.regexp_extract_all("summary", F.lit(COMPOUND_WORD), F.lit(0))).alias("pos", "word"))
    readings = sizing.broadcast_if_small(compound_readings(words, noun_dict))
    found = words.join(readings, "word").groupBy("article_id").agg(F.array_sort(F.collect_list(F.struct("pos", "nouns"))).alias("ws"))
    nouns = F.coalesce(F.flatten(F.transform("ws", lambda w: w["nouns"])), F.array().cast("array<string>"))
    return arts.select("article_id", *carry).join(found, "article_id", "left").select("article_id", *carry, nouns.alias("nouns"))
