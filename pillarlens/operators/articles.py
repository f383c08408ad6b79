"""Article cleaning: dedup rules, null rules, period filters and validation."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pillarlens.functions import calendar, text

# Company names that each article is searched for, at most.
MAX_NAMES = 5000
ARTICLE_FIELDS = ["time", "news", "title", "summary"]


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str], name: str = "_kept") -> DataFrame:
    """One row per distinct keys: the row with the smallest ``order`` tuple (then the other columns).

    Expressed as ``min(struct(order..., rest...))`` per key, so the shuffle carries one partial result
    per key and map task: a key holding a third of all rows never lands whole in one task, unlike a
    window over the key. Column order of df is kept."""
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in list(order) + rest])
    kept = df.groupBy(*keys).agg(F.min(packed).alias(name))
    return kept.select(*[F.col(c) if c in keys else F.col(f"{name}.{c}").alias(c) for c in df.columns])


def scoring_articles(news: DataFrame, scope: Sequence[str] = ("corp",)) -> DataFrame:
    """The article set classification and keyword counts run on.

    Per scope (a company, or a company and month for monthly batches) one row per exact non-null
    summary, the smallest article_id; delivered copies of an article are identical, so this also
    collapses them. Then rows with a null time, news, title or summary, or an empty summary, are
    dropped. White-space-only summaries stay (they have no tokens); malformed months stay."""
    deduped = keep_first(news.where(F.col("summary").isNotNull()), [*scope, "summary"], ["article_id"])
    return drop_unscorable(deduped)


def scoring_texts(news: DataFrame, scope: Sequence[str] = ("corp",)) -> DataFrame:
    """The rows of scoring_articles with only what classification reads: article_id, corp, time and summary.

    Whether the other fields are there becomes one flag before the shuffle, so titles and publishers stay behind."""
    whole = F.lit(True)
    for c in ARTICLE_FIELDS:
        whole = whole & F.col(c).isNotNull()
    lean = news.where(F.col("summary").isNotNull()).select("article_id", "corp", "time", "summary", whole.alias("whole"))
    return keep_first(lean, [*scope, "summary"], ["article_id"]).where("whole AND summary != ''").drop("whole")


def drop_unscorable(df: DataFrame) -> DataFrame:
    cond = F.col("summary") != ""
    for c in ARTICLE_FIELDS:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def drop_null_any(df: DataFrame, columns: Sequence[str] = ARTICLE_FIELDS) -> DataFrame:
    """Rows with none of the delivered fields null; empty strings are kept."""
    return df.na.drop(how="any", subset=list(columns))


def drop_null_summary(df: DataFrame) -> DataFrame:
    """Rows whose summary is not null; empty and white-space-only summaries are kept."""
    return df.where(F.col("summary").isNotNull())


def filter_period(df: DataFrame, period: str) -> DataFrame:
    """``yyyyMM`` keeps rows whose time equals it; ``yyyy`` keeps rows whose time starts with it."""
    if len(period) == 6 and period.isdigit():
        return df.where(F.col("time") == period)
    if len(period) == 4 and period.isdigit():
        return df.where(F.col("time").startswith(period))
    raise ValueError(f"period must be yyyyMM or yyyy, got {period!r}")


def dedup_first_crawled(raw: DataFrame, scope: Sequence[str] = ("corp",)) -> DataFrame:
    """Per scope one row per exact non-null summary: the first crawled copy.

    First means the earliest crawled_at, then window start ds, result offset, item position and
    finally the smallest article_id. Exact duplicate rows collapse into one."""
    order = ["crawled_at", "ds", "start", "item_pos", "article_id"]
    return keep_first(raw.where(F.col("summary").isNotNull()), [*scope, "summary"], order)


def duplicate_summaries(raw: DataFrame) -> DataFrame:
    """Summaries held by two or more distinct articles, with how many articles and companies share them.

    One pass: articles are made distinct first, then each summary is aggregated with partial
    aggregation, so a summary copied a million times is combined map-side."""
    order = F.struct("crawled_at", "ds", "start", "item_pos", "article_id")
    arts = raw.where(F.col("summary").isNotNull()).select("article_id", "corp", "summary", order.alias("o")).distinct()
    per_corp = arts.groupBy("summary", "corp").agg(F.count("*").alias("n"), F.min("o").alias("o"))
    agg = per_corp.groupBy("summary").agg(
        F.sum("n").alias("n_articles"), F.count("*").alias("n_companies"), F.min("o").alias("o")
    )
    return agg.where(F.col("n_articles") >= 2).select(
        "summary", "n_articles", "n_companies", F.col("o.article_id").alias("first_article_id")
    )


def validation_reason() -> Column:
    """The first failing check of an article; null when it passes. Needs a ``_known_corp`` column."""
    any_null = F.lit(False)
    for c in ARTICLE_FIELDS:
        any_null = any_null | F.col(c).isNull()
    ok_time = calendar.is_valid_month("time") & (F.col("time") >= calendar.FIRST_MONTH)
    return (
        F.when(any_null, F.lit("null_field"))
        .when(~ok_time, F.lit("bad_time"))
        .when(~F.col("_known_corp"), F.lit("unknown_corp"))
        .when(F.size(text.tokens("summary")) == 0, F.lit("no_tokens"))
    )


def validate_articles(news: DataFrame, companies: DataFrame) -> DataFrame:
    """Distinct articles with n_copies and the first failing check (null reason when clean)."""
    counted = news.groupBy(*news.columns).agg(F.count("*").alias("n_copies"))
    known = companies.select("corp").distinct().withColumn("_known_corp", F.lit(True))
    joined = counted.join(known, "corp", "left").withColumn(
        "_known_corp", F.coalesce(F.col("_known_corp"), F.lit(False))
    )
    return joined.withColumn("reason", validation_reason()).drop("_known_corp")


def misattributed(raw: DataFrame, companies: DataFrame) -> DataFrame:
    """(article_id, corp, named): distinct articles with a snippet whose title and snippet don't name their own company.

    A name counts wherever its characters stand, but not inside an occurrence of a longer name. Which names contain
    which others is a property of the company table alone: a text is searched for each name with the longer ones that
    hold it taken out, so articles need no join. named is in code point order."""
    names = [r.corp for r in companies.where(F.col("corp") != "").select("corp").distinct().orderBy("corp").limit(MAX_NAMES + 1).collect()]
    if len(names) > MAX_NAMES:
        raise ValueError(f"more than {MAX_NAMES} company names to search for")

    def holds(text: Column, name: str) -> Column:
        longer = sorted((n for n in names if name in n and n != name), key=len, reverse=True)
        if not longer:
            return F.contains(text, F.lit(name))
        # Occurrences of a longer name may overlap, so each place is tested by what stands around it.
        return text.rlike(outside_of(name, longer))

    arts = raw.where(F.col("summary").isNotNull()).select("article_id", "corp", "title", "summary").dropDuplicates(["article_id"])
    found = F.array_compact(F.array(*[
        F.when(F.coalesce(holds(F.col("title"), n), F.lit(False)) | holds(F.col("summary"), n), F.lit(n)) for n in names
    ])) if names else F.array().cast("array<string>")
    marked = arts.select("article_id", "corp", found.alias("named"))
    return marked.where(~F.array_contains("named", F.col("corp")))


def outside_of(name: str, longer: Sequence[str]) -> str:
    """Java pattern of an occurrence of name that is not part of one of the longer names."""
    def quoted(text: str) -> str:
        return re.sub(r"([^\w\s])", r"\\\1", text)

    around = []
    for other in longer:
        at = other.find(name)
        while at >= 0:
            around.append(f"(?<!(?={quoted(other)}).{{{at}}})" if at else f"(?!{quoted(other)})")
            at = other.find(name, at + 1)
    return "(?s)" + "".join(around) + quoted(name)
