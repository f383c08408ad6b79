"""Streaming jobs over delivered news: dedup intake, running keyword counts and continuous scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pillarlens import schemas, session
from pillarlens.functions import calendar, text
from pillarlens.operators import bayes, scores, sizing, tokens
from pillarlens.schemas import COUNTERS
from pillarlens.streaming import runner


def run_news_dedup(spark: SparkSession, landing: str, out: str, checkpoint: str, files_per_batch: int = 1) -> DataFrame:
    """Append each article once, on its first delivery; later copies are dropped by keyed state."""
    runner.use_rocksdb_state(spark)
    stream = runner.file_stream(spark, landing, schemas.NEWS_NOUNS, files_per_batch)
    writer = stream.dropDuplicates(["article_id"]).writeStream.format("parquet").option("path", out).outputMode("append")
    runner.run_until_caught_up(writer, checkpoint)
    return spark.read.schema(schemas.NEWS_NOUNS).parquet(out)


COUNTS_SCHEMA = "corp string, time string, pillar string, n bigint"


def larger_totals(previous: DataFrame, changed: DataFrame) -> DataFrame:
    """previous with the totals of changed in place of its own: running totals only grow, so the larger one is the later.

    changed is read once, which matters where it is a micro-batch: each reading repeats the work on its state."""
    return previous.unionByName(changed).groupBy("corp", "time", "pillar").agg(F.max("n").alias("n"))


def run_pillar_term_counts(
    spark: SparkSession, landing: str, lexicon: DataFrame, out: str, checkpoint: str, files_per_batch: int = 1
) -> DataFrame:
    """Running keyword occurrences per (corp, time, pillar); repeated deliveries count once.

    The streaming aggregate emits the new totals of the keys a micro-batch touched; each batch writes
    a snapshot of the whole (small) count table with those keys replaced."""
    runner.use_rocksdb_state(spark)
    terms = sizing.broadcast_if_small(tokens.lexicon_terms(lexicon))
    stream = runner.file_stream(spark, landing, schemas.NEWS_NOUNS, files_per_batch)
    arts = stream.where(F.col("summary").isNotNull()).select("article_id", "corp", "time", "summary").dropDuplicates(["article_id"])
    occ = arts.select("corp", "time", F.explode(text.tokens("summary")).alias("term"))
    counts = occ.join(terms, "term").groupBy("corp", "time", "pillar").agg(F.count("*").alias("n"))
    snapshots = runner.Snapshots(out, COUNTS_SCHEMA)

    def merge(batch: DataFrame, batch_id: int) -> None:
        def update(previous: DataFrame | None) -> DataFrame:
            changed = batch.select("corp", "time", "pillar", "n")
            return changed if previous is None else larger_totals(previous, changed)

        snapshots.write(batch.sparkSession, batch_id, update)

    runner.run_until_caught_up(counts.writeStream.outputMode("update").foreachBatch(merge), checkpoint)
    snap = snapshots.read(spark)
    if snap is None:
        snap = spark.createDataFrame([], COUNTS_SCHEMA)
    return snap.where(F.col("n") > 0)


# One row per change of a summary's kept copy: the new copy and what its text counts, and the month of the one it replaces.
KEEPERS = (
    "corp string, digest binary, article_id long, time string, valid boolean, prediction int, e long, s long, g long, "
    "old_time string, old_valid boolean"
)
PILLARS = ["e", "s", "g"]
SCORE_SNAPSHOT = "corp string, time string, " + ", ".join(f"{c} long" for c in COUNTERS)


def scored_summaries(news: DataFrame, margin: float, margins: list[float], flags: DataFrame) -> DataFrame:
    """Per company and summary of news: its smallest article_id, with the prediction and keyword counts of its text.

    A delivered file is often a single block, which one task reads. So articles are dealt out by id before their texts are
    split, and all cores share that work. A row delivered several times adds up to a multiple of its counts, which its
    number of copies divides out."""
    valid = F.col("time").isNotNull() & F.col("news").isNotNull() & F.col("title").isNotNull() & (F.col("summary") != "")
    dealt = news.where(F.col("summary").isNotNull() & F.col("corp").isNotNull()).select(
        "corp", "article_id", "time", valid.alias("valid"), "summary"
    ).repartition("article_id")
    rows = dealt.select(
        "corp", F.unhex(F.sha2("summary", 256)).alias("digest"), "article_id", "time", "valid", text.tokens("summary").alias("tokens")
    )
    keys = ["corp", "digest", "article_id", "time", "valid", "prediction"]
    terms = rows.withColumn("prediction", bayes.prediction(margin, F.lit(margins), text.token_buckets(rows.columns))).select(*keys, F.posexplode_outer("tokens").alias("pos", "term"))
    found = terms.join(flags, "term", "left")
    copies = F.count_if(F.coalesce(F.col("pos"), F.lit(0)) == 0)
    counted = found.groupBy(*keys).agg(*[(F.coalesce(F.sum(p), F.lit(0)) / copies).cast("long").alias(p) for p in PILLARS])
    first = counted.groupBy("corp", "digest").agg(F.min(F.struct(*keys[2:], *PILLARS)).alias("k"))
    return first.select("corp", "digest", "k.*")


def changed_keepers(arrived: DataFrame, known: DataFrame | None) -> DataFrame:
    """The arrived summaries that are new or come with a smaller article_id than known ones, beside the month these counted in."""
    if known is None:
        return arrived.withColumns({"old_time": F.lit(None).cast("string"), "old_valid": F.lit(False)})
    # Only rows of summaries that arrived again go on from the join; a summary's latest change has its smallest id.
    again = known.select("corp", "digest", "article_id", "time", "valid").join(arrived.select("corp", "digest"), ["corp", "digest"])
    old = again.groupBy("corp", "digest").agg(F.min(F.struct("article_id", "time", "valid")).alias("old"))
    both = arrived.join(old, ["corp", "digest"], "left").where(F.col("old").isNull() | (F.col("article_id") < F.col("old.article_id")))
    return both.withColumns({"old_time": F.col("old.time"), "old_valid": F.coalesce("old.valid", F.lit(False))}).drop("old")


def counter_changes(changes: DataFrame) -> DataFrame:
    """What changed keepers add to each month's counters, and take off the month that they counted in before."""
    months = F.array(F.struct(F.col("time"), F.col("valid"), F.lit(1).alias("n")), F.struct(F.col("old_time").alias("time"), F.col("old_valid").alias("valid"), F.lit(-1).alias("n")))
    moves = changes.select("corp", "prediction", *PILLARS, F.explode(months).alias("m")).where("m.valid")
    sums = [F.sum(F.when(F.col("prediction") == cls, F.col(flag) * F.col("m.n")).otherwise(0)).cast("long").alias(name)
            for name, (flag, cls) in scores.COUNTER_SPEC.items()]
    return moves.groupBy("corp", F.col("m.time").alias("time")).agg(*sums)


def run_monthly_scores(
    spark: SparkSession, landing: str, model: DataFrame, lexicon: DataFrame, out: str, checkpoint: str,
    files_per_batch: int = 1,
) -> None:
    """Continuous E/S/G counters per (corp, month) over a news stream, late rows included.

    Each micro-batch is merged by key with what earlier ones left: out/keepers logs, per company and summary, the kept
    copy and its counts, so a smaller article_id arriving later moves them to its own month without the text. A batch
    writes only the summaries that it changes, under its own id, and folds the difference into a snapshot of the score
    table (company x month sized). Replaying a batch therefore repeats the same writes."""
    pi0, pi1 = bayes.class_priors(model)
    margins = bayes.bucket_margins(model, None, []).first()["margins"]
    flags = sizing.broadcast_if_small(tokens.lexicon_flags(tokens.lexicon_terms(lexicon)))
    stream = runner.file_stream(spark, landing, schemas.NEWS_NOUNS, files_per_batch)
    snapshots = runner.Snapshots(f"{out}/scores", SCORE_SNAPSHOT)

    def merge(batch: DataFrame, batch_id: int) -> None:
        session_of_batch = batch.sparkSession
        log, own = f"{out}/keepers", f"{out}/keepers/batch={batch_id}"
        known = None
        if batch_id and session.path_exists(session_of_batch, log):
            known = session_of_batch.read.schema(f"{KEEPERS}, batch long").parquet(log).where(F.col("batch") < batch_id)
        changed_keepers(scored_summaries(batch, pi1 - pi0, margins, flags), known).write.mode("overwrite").parquet(own)
        changes = counter_changes(session_of_batch.read.schema(KEEPERS).parquet(own))

        def update(previous: DataFrame | None) -> DataFrame:
            rows = changes if previous is None else previous.unionByName(changes)
            return rows.groupBy("corp", "time").agg(*[F.sum(c).cast("long").alias(c) for c in COUNTERS])

        snapshots.write(session_of_batch, batch_id, update)

    runner.run_until_caught_up(stream.writeStream.foreachBatch(merge), checkpoint)


def read_monthly_scores(spark: SparkSession, out: str, companies: DataFrame,
                        first: str = calendar.FIRST_MONTH, last: str = calendar.LAST_MONTH) -> DataFrame:
    """The continuous score table as score rows for every company and calendar month."""
    snap = runner.Snapshots(f"{out}/scores", SCORE_SNAPSHOT).read(spark)
    grid = scores.company_months(companies, first, last)
    if snap is None:
        snap = spark.createDataFrame([], SCORE_SNAPSHOT)
    out_df = grid.join(snap, ["corp", "time"], "left").fillna(0, subset=COUNTERS)
    return out_df.select("corp", calendar.year_of("time").alias("year"), calendar.month_of("time").alias("month"), *COUNTERS)
