"""Drop boilerplate lines: those that a large share of a site's pages contain.

Only 64-bit line hashes are counted and moved, never the lines. Copies and near copies of a page count as one page, so a
page that a site publishes many times doesn't turn its own text into boilerplate.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pillarlens import session
from pillarlens.operators import sizing

# Share of a site's pages above which a line is boilerplate, and the least number of pages that must hold it.
MAX_SHARE = 0.01
LEAST_PAGES = 4
# Sites whose line lists are sent to every executor. A list has at most (2 * lines per page / MAX_SHARE) entries.
MAX_BROADCAST_SITES = 10_000
# Characters from which a line tells articles apart; shorter ones are mostly menu entries.
LONG_LINE = 20
# Orders of lines in which near copies are looked for.
KEYS = ["first_a", "first_b", "first_c", "first_d"]
# Rounds of merging near copies, at most. Each halves a site's larger groups of copies or more; past the last, the counts stand.
MAX_ROUNDS = 12
# A line is known by its hash, whose last 12 bits are replaced by its length, so that shared text can be measured.
LINE_KEY = "((xxhash64(l) & -4096L) | least(length(l), 4095))"


def stored(df: DataFrame, name: str) -> DataFrame:
    """df, written to the work folder and read from there."""
    path = session.work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def distinct_pages(docs: DataFrame, site: str) -> DataFrame:
    """(site, lines, n_long) per different text: the hashes of its lines that hold more than white space, long lines first."""
    lines = docs.filter("text is not null").select(
        F.coalesce(F.col(site).cast("string"), F.lit("")).alias("site"), F.xxhash64("text").alias("page"),
        F.expr("filter(split(text, '\\n'), l -> l rlike '[^ \\\\x09-\\\\x0D]')").alias("lines"),
    )
    long, short = (f"array_distinct(transform(filter(lines, l -> length(l) {than} {LONG_LINE}), l -> {LINE_KEY}))" for than in (">=", "<"))
    hashed = lines.select("site", "page", F.expr(long).alias("long"), F.expr(short).alias("short"))
    pages = hashed.select("site", "page", F.concat("long", "short").alias("lines"), F.size("long").alias("n_long"))
    return pages.groupBy("site", "page").agg(F.first("lines").alias("lines"), F.first("n_long").alias("n_long")).drop("page")


def common_lines(pages: DataFrame, max_share: float, least_pages: int) -> DataFrame:
    """(site, lines, known, partial): hashes of lines on more than max_share of a site's pages, on more than half that share,
    and those of the latter on half of its pages at most.

    Copies change different lines, so those of a group near the limit lie on either side of it; half the limit holds them all."""
    totals = pages.groupBy("site").agg(F.count("*").alias("total"))
    counts = pages.select("site", F.explode("lines").alias("line")).groupBy("site", "line").agg(F.count("*").alias("n"))
    often = counts.filter(2 * F.col("n") >= least_pages).join(sizing.broadcast_if_small(totals), "site").filter(2 * F.col("n") > max_share * F.col("total"))
    boilerplate = (F.col("n") >= least_pages) & (F.col("n") > max_share * F.col("total"))
    return often.groupBy("site").agg(
        F.collect_list(F.when(boilerplate, F.col("line"))).alias("lines"), F.collect_list("line").alias("known"),
        F.collect_list(F.expr("if(2 * n <= total, line, null)")).alias("partial"),
    )


def boilerplate_lines(docs: DataFrame, site: str = "source", max_share: float = MAX_SHARE, least_pages: int = LEAST_PAGES) -> DataFrame:
    """(site, lines): the hashes of each site's boilerplate lines. A null site is a site of its own, named ''.

    A line counts once per page. Pages are near copies when three quarters or more of the text in their long lines is in common ones;
    lines on over half of a site's pages are its template and don't count for that. Near copies become one page, and the
    lines of sites that had some are counted again, until none are left."""
    pages, settled = stored(distinct_pages(docs, site), "page-lines"), []
    for number in range(MAX_ROUNDS):
        common = stored(common_lines(pages, max_share, least_pages), "common-lines")
        copies = stored(with_shared(pages, common).filter("is_copy").drop("is_copy"), "near-copies")
        # A changed line can be the first that two copies share in one order of lines, but is seldom so in all orders.
        merged = copies
        for key in KEYS:
            merged = merged.groupBy("site", F.col(key).alias("key")).agg(*[F.first(c).alias(c) for c in copies.columns[1:]]).drop("key")
        merged = stored(merged, "merged-copies")
        left = merged.groupBy("site").agg(F.count("*").alias("left"))
        changed = stored(copies.groupBy("site").agg(F.count("*").alias("n")).join(left, "site").filter("left < n").select("site"), "changed-sites")
        if changed.isEmpty() or number == MAX_ROUNDS - 1:
            return reduce(DataFrame.unionByName, settled, common.select("site", "lines"))
        changed = sizing.broadcast_if_small(changed)
        settled.append(common.select("site", "lines").join(changed, "site", "left_anti"))
        others = with_shared(pages.join(changed, "site", "left_semi"), common).filter("not is_copy")
        merged = merged.join(changed, "site", "left_semi")
        pages = stored(others.select(*pages.columns).unionByName(merged.select(*pages.columns)), "page-lines")


def with_shared(pages: DataFrame, common: DataFrame) -> DataFrame:
    """pages with is_copy, whether a page is a near copy, and the first of the long lines it shares with some, in several orders."""
    lists = sizing.broadcast_if_small(common.drop("lines"), MAX_BROADCAST_SITES)
    long = pages.join(lists, "site", "left").withColumn("long", F.slice("lines", F.lit(1), F.col("n_long")))
    shared = long.withColumn("shared", F.array_intersect("long", "partial")).withColumn("own", F.array_except("long", "known"))
    size = lambda lines: F.aggregate(lines, F.lit(0).cast("long"), lambda n, line: n + line.bitwiseAND(F.lit(4095)))
    is_copy = F.coalesce((F.size("shared") > 0) & (3 * size("own") <= size("shared")), F.lit(False))
    first = [F.array_min(F.transform("shared", lambda line: F.xxhash64(line, F.lit(key)))).alias(key) for key in KEYS]
    return shared.select(*pages.columns, *first, is_copy.alias("is_copy"))


def drop_site_boilerplate(
    docs: DataFrame, site: str = "source", max_share: float = MAX_SHARE, least_pages: int = LEAST_PAGES
) -> DataFrame:
    """docs with boilerplate lines cut out of text, and dropped_lines, how many were cut.

    Lines are separated by newlines; the others keep their order and content. A page that would lose all its words is
    left as it is, for it has no text of its own to set free. A null text stays null, with 0 lines dropped."""
    known = boilerplate_lines(docs, site, max_share, least_pages)
    known = sizing.broadcast_if_small(known.select(F.col("site").alias("_site"), F.col("lines").alias("_lines")), MAX_BROADCAST_SITES)
    marked = docs.drop("dropped_lines").join(known, F.coalesce(F.col(site).cast("string"), F.lit("")) == F.col("_site"), "left")
    kept = f"filter(split(text, '\\n'), l -> not array_contains(_lines, {LINE_KEY}))"
    cut = marked.withColumn("_kept", F.when(F.col("_lines").isNotNull(), F.array_join(F.expr(kept), "\n")))
    changed = F.coalesce((F.length("_kept") < F.length("text")) & F.col("_kept").rlike("[^ \\x09-\\x0D]"), F.lit(False))
    lines = [F.length(c) - F.length(F.replace(c, F.lit("\n"))) for c in (F.col("text"), F.col("_kept"))]
    return (
        cut.withColumn("dropped_lines", F.when(changed, lines[0] - lines[1]).otherwise(0).cast("long"))
        .withColumn("text", F.when(changed, F.col("_kept")).otherwise(F.col("text")))
        .select(*[c for c in docs.columns if c != "dropped_lines"], "dropped_lines")
    )
