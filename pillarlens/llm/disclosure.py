"""Find personal data in texts, and the words that give it away, with Spark's own functions alone.

Patterns find email addresses, IP addresses, card numbers and phone numbers. Words that keep occurring beside one of them
can reveal it even where it is blacked out: the name of a person beside their address, for instance. How much a word t tells
about an entity e is their pointwise mutual information over all the information that e holds,

    disclosure(t, e) = ln(n(t, e) N / (n(t) n(e))) / ln(N / n(e))

with n(e) the documents' contexts of e, n(t, e) those that hold t, n(t) the documents that hold t, and N all documents. It is
1 when t never occurs without e. Words above one threshold are made less exact, those above a higher one removed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pillarlens import session
from pillarlens.operators import sizing

# Leftmost matches of these patterns count. Possessive quantifiers and the look-behinds keep them linear in the text.
LOCAL = "[A-Za-z0-9._%+-]"
PATTERNS = {
    "email": rf"(?:\G|(?<!{LOCAL})){LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = [*PATTERNS, "term"]
TERM = r"[\p{L}\p{M}]{3,40}"
# Characters on either side of an entity that are its context.
CONTEXT = 60
# Different contexts of one entity that must hold a word before it is judged.
LEAST_CONTEXTS = 3
GENERALISE, REMOVE = 0.7, 0.9
# Sums of longer arrays are taken in blocks of so many values.
SUM_BLOCK = 128
MAX_BROADCAST_TERMS = 1_000_000


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """body(value), with value computed once however often body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0), lambda a, b: a + b)


def running_sums(values: Column) -> Column:
    """Sums of an int array's values up to each place, itself included."""

    def cut(values: Column) -> Column:
        numbers = F.sequence(F.lit(0), ((F.size(values) - 1) / SUM_BLOCK).cast("int"))
        return F.transform(numbers, lambda i: F.slice(values, i * SUM_BLOCK + 1, F.lit(SUM_BLOCK)))

    def within(blocks: Column, sums: Column) -> Column:
        return F.flatten(F.transform(blocks, lambda block, i: let(
            total(F.slice(sums, F.lit(1), i)), lambda before: F.transform(block, lambda _, j: before + total(F.slice(block, F.lit(1), j + 1))))))

    return let(let(values, cut), lambda blocks: let(F.transform(blocks, total), lambda sums: within(blocks, sums)))


def located(text: Column, pattern: Column) -> Column:
    """Array of (start, end, value, before, after) of the pattern's matches: places in code points, and the text around them."""

    def placed(values: Column) -> Column:
        gaps = F.split(text, pattern, -1)
        steps = lambda gaps: F.transform(values, lambda v, i: F.length(F.get(gaps, i)) + F.length(v))
        row = lambda v, end, gaps, i: F.struct(
            (end - F.length(v)).alias("start"), end.alias("end"), v.alias("value"),
            F.right(F.get(gaps, i), F.lit(CONTEXT)).alias("before"), F.left(F.get(gaps, i + 1), F.lit(CONTEXT)).alias("after"))
        found = let(gaps, lambda g: let(running_sums(steps(g)), lambda ends: F.transform(values, lambda v, i: row(v, F.get(ends, i), g, i))))
        return F.when(F.size(values) > 0, found)

    return let(F.regexp_extract_all(text, pattern, F.lit(0)), placed)


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(number: Column) -> Column:
    """Whether the digits, every second one from the right doubled and 9 taken off results above 9, add up to a multiple of 10."""
    doubled = lambda d, i: F.when(i % 2 == 0, d).when(d > 4, 2 * d - 9).otherwise(2 * d)
    each = F.transform(F.split(F.reverse(number), ""), lambda d, i: doubled(F.coalesce(d.try_cast("int"), F.lit(0)), i))
    return total(each) % 10 == 0


VALID: dict[str, Callable[[Column], Column]] = {
    "email": lambda v: F.lit(True),
    "ip": lambda v: F.forall(F.split(v, r"\."), lambda p: p.rlike("^0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])$")),
    "card": lambda v: let(digits(v), lambda d: F.length(d).between(12, 19) & passes_luhn(d)),
    "phone": lambda v: F.length(digits(v)).between(9, 15),
}
# A text without these can't hold the kind; a cheap look spares the search.
NEEDS = {"email": "@", "ip": ".", "phone": "+"}


def identifiers(text: Column, kind: str) -> Column:
    """Array of (start, end, value, before, after) of the valid identifiers of one kind."""
    found = F.filter(located(text, F.lit(PATTERNS[kind])), lambda m: VALID[kind](m["value"]))
    return F.when(F.contains(text, F.lit(NEEDS[kind])), found) if kind in NEEDS else found


def contexts(docs: DataFrame) -> DataFrame:
    """(entity, words, n): the words of every different context of every identifier, and how often it occurs."""

    def of_kind(kind: str) -> Column:
        name = {"email": F.lower, "ip": lambda value: value, "card": digits, "phone": digits}[kind]
        around = lambda m: F.lower(F.concat_ws(" | ", m["before"], m["after"]))
        row = lambda m: F.struct(F.concat(F.lit(kind + ":"), name(m["value"])).alias("entity"), around(m).alias("context"))
        return F.coalesce(F.transform(identifiers(F.col("text"), kind), row), F.array())

    found = F.concat(*map(of_kind, PATTERNS))
    rows = docs.select(F.explode(found).alias("m")).select("m.entity", "m.context").groupBy("entity", "context").agg(F.count("*").alias("n"))
    return rows.select("entity", "n", F.array_distinct(F.regexp_extract_all("context", F.lit(TERM), F.lit(0))).alias("words"))


def disclosing_terms(docs: DataFrame, threshold: float = GENERALISE, least_contexts: int = LEAST_CONTEXTS) -> tuple[DataFrame, DataFrame]:
    """Words that disclose some entity by at least `threshold`, and where they occur: (term, disclosure) and (term, doc_id)."""
    spark = docs.sparkSession
    path = session.work_path(spark, "entity-contexts")
    contexts(docs).write.parquet(path)
    around = spark.read.schema("entity string, n long, words array<string>").parquet(path)
    often = lambda n: [F.sum("n").alias(n), F.count("*").alias("contexts")]
    entities = around.groupBy("entity").agg(*often("n_e")).filter(F.col("contexts") >= least_contexts).drop("contexts")
    pairs = around.select("entity", "n", F.explode("words").alias("term")).groupBy("entity", "term").agg(*often("n_te"))
    pairs = pairs.filter(F.col("contexts") >= least_contexts).drop("contexts").join(entities, "entity")
    n = docs.filter("text is not null").count()
    words = F.explode(F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(TERM), F.lit(0)))).alias("term")
    held = docs.select(words).groupBy("term").agg(F.count("*").alias("n_t"))
    joint = F.log(F.col("n_te") * float(n) / (F.greatest("n_t", "n_te") * F.col("n_e")))
    scored = pairs.join(held, "term").filter(F.col("n_e") < n).withColumn("disclosure", joint / F.log(float(n) / F.col("n_e")))
    path = session.work_path(spark, "disclosing-terms")
    scored.groupBy("term").agg(F.max("disclosure").alias("disclosure")).filter(F.col("disclosure") >= threshold).write.parquet(path)
    terms = spark.read.schema("term string, disclosure double").parquet(path)
    if terms.isEmpty():
        return terms, spark.createDataFrame([], "term string, doc_id long")
    # Words in most documents disclose nothing, so few places are left.
    return terms, docs.select("doc_id", words).join(sizing.broadcast_if_small(terms.select("term"), MAX_BROADCAST_TERMS), "term").distinct()


def find_personal_data(docs: DataFrame, threshold: float = GENERALISE, remove: float = REMOVE, least_contexts: int = LEAST_CONTEXTS) -> DataFrame:
    """docs with spans, an array of (start, kind, end, value, disclosure) in order, and clean_text.

    kind counts from 0: email, ip, card, phone, and term for a word that discloses an entity by `threshold` or more and lies
    outside of the others; places are in code points, end exclusive. Of the text of one kind, the leftmost matches count and
    don't overlap; different kinds may. clean_text puts [email] and so on for identifiers, [removed] for words
    whose disclosure is `remove` or more, and for others their first letter and a full stop. A null text has no spans and stays null,
    an empty one stays empty; a text is searched whole. Copies of a context don't add to the `least_contexts` that a word
    needs, and rows that repeat a doc_id are searched for each other's terms. Columns of docs named spans or clean_text are replaced."""
    kept = docs.drop("spans", "clean_text")
    terms, places = disclosing_terms(docs.select(F.col("doc_id").cast("long"), "text"), threshold, least_contexts)
    own = places.join(terms, "term").groupBy("doc_id").agg(F.collect_list(F.struct("term", "disclosure")).alias("_terms"))
    own = sizing.broadcast_if_small(own.withColumnRenamed("doc_id", "_doc"), MAX_BROADCAST_TERMS)
    joined = kept.join(own, F.col("doc_id").cast("long") == F.col("_doc"), "left")
    entry = lambda m, kind, disclosure: F.struct(m["start"].alias("start"), F.lit(KINDS.index(kind)).alias("kind"), m["end"].alias("end"),
                                                 m["value"].alias("value"), disclosure.cast("double").alias("disclosure"))
    of_kind = lambda kind: F.coalesce(F.transform(identifiers(F.col("text"), kind), lambda m: entry(m, kind, F.lit(1.0))), F.array())
    base = F.concat(*map(of_kind, PATTERNS))
    listed = F.array_join(F.transform("_terms", lambda t: t["term"]), "|")
    pattern = F.concat(F.lit(r"(?iu)(?<![\p{L}\p{M}])(?:"), listed, F.lit(r")(?![\p{L}\p{M}])"))
    told = lambda value: F.array_max(F.transform(F.filter("_terms", lambda t: t["term"] == F.lower(value)), lambda t: t["disclosure"]))
    words = F.when(F.col("_terms").isNotNull(), F.transform(located(F.col("text"), pattern), lambda m: entry(m, "term", told(m["value"]))))
    marked = joined.withColumn("_base", base).withColumn("_words", F.coalesce(words, F.array()))
    free = F.filter("_words", lambda w: ~F.exists("_base", lambda b: (b["start"] < w["end"]) & (w["start"] < b["end"])))
    spans = marked.withColumn("spans", F.array_sort(F.concat("_base", free)))
    return spans.withColumn("clean_text", cleaned(remove)).select(*kept.columns, "spans", "clean_text")


def cleaned(remove: float) -> Column:
    """text with what stands for each span in its place; a span that overlaps an earlier one only extends what is left out."""
    labels = F.array(*[F.lit(f"[{kind}]") for kind in PATTERNS])
    shown = lambda s: F.when(s["kind"] < len(PATTERNS), F.get(labels, s["kind"])).when(s["disclosure"] >= remove, "[removed]").otherwise(
        F.concat(F.left(s["value"], F.lit(1)), F.lit(".")))
    start = F.struct(F.lit("").alias("text"), F.lit(0).alias("end"))
    between = lambda a, s: F.substring("text", a["end"] + 1, F.greatest(s["start"] - a["end"], F.lit(0)))
    step = lambda a, s: F.struct(
        F.when(s["start"] >= a["end"], F.concat(a["text"], between(a, s), shown(s))).otherwise(a["text"]).alias("text"),
        F.greatest(a["end"], s["end"]).alias("end"))
    whole = F.aggregate("spans", start, step, lambda a: F.concat(a["text"], F.substring("text", a["end"] + 1, F.length("text"))))
    return F.when(F.size("spans") > 0, whole).otherwise(F.col("text"))
