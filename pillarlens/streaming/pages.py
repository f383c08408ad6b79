"""Streaming crawl intake: stored pages become result items as they arrive, and items become the article table.

Each page is parsed once, when it arrives, and its items are stored under their company and micro-batch. A later page can
show that a window's results ended earlier, or bring an earlier copy of a snippet, so after each run the articles of the
companies that it brought pages for are decided again, and no others. Pages may arrive in any order, and offsets may be
missing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pillarlens import schemas, session
from pillarlens.operators import pages
from pillarlens.streaming import runner

ARTICLE_TABLE = (
    "page_id long, item_pos int, corp string, time string, ds string, start int, news string, title string, summary string"
)
ARTICLE_COLUMNS = [c.split()[0] for c in ARTICLE_TABLE.split(", ")]


def store_items(batch: DataFrame, batch_id: int, path: str) -> None:
    """Parse a micro-batch of pages and store its items by company; replaying the batch replaces its own files only."""
    items = pages.parse_pages(batch).withColumn("batch", F.lit(batch_id).cast("long"))
    items.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("corp", "batch").parquet(path)


def update_articles(spark: SparkSession, out: str) -> None:
    """Decide the articles of every company with items newer than the last update, replacing these companies' files.

    out/decided names the last micro-batch that the article table covers. A run that stops before it is written leaves
    its companies to the next one, which decides them again with the same result."""
    items = spark.read.schema(f"{pages.ITEM_SCHEMA}, batch long").parquet(f"{out}/items")
    decided = f"{out}/decided"
    last = spark.read.schema("batch long").parquet(decided).agg(F.max("batch")).first()[0] if session.path_exists(spark, decided) else -1
    new = items.where(F.col("batch") > last).select("corp", "batch")
    newest = new.agg(F.max("batch")).first()[0]
    if newest is None:
        return
    # The companies are the partitions to read: there are few, and items of the others are not opened.
    touched = F.broadcast(new.select("corp").distinct())
    own = items.drop("batch").join(touched, "corp", "left_semi")
    first_fetches = pages.usable_pages(own.withColumn("status", F.lit(200)))
    found = pages.crawled_articles(own.join(first_fetches, "page_id", "left_semi")).select(*ARTICLE_COLUMNS)
    # A row without page marks each decided company, so that one left without articles loses its old ones.
    marks = touched.select(*[F.col("corp") if c == "corp" else F.lit(None).alias(c) for c in ARTICLE_COLUMNS])
    rows = found.unionByName(marks)
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("corp").parquet(f"{out}/articles")
    spark.createDataFrame([(newest,)], "batch long").write.mode("append").parquet(decided)


def run_extract_articles(spark: SparkSession, landing: str, out: str, checkpoint: str, files_per_batch: int = 1) -> DataFrame:
    """Take in the pages that have arrived and bring the article table under out up to date."""
    stream = runner.file_stream(spark, landing, schemas.SEARCH_PAGES, files_per_batch)
    sink = stream.writeStream.foreachBatch(lambda batch, batch_id: store_items(batch, batch_id, f"{out}/items"))
    runner.run_until_caught_up(sink, checkpoint)
    if not session.path_exists(spark, f"{out}/items"):
        return spark.createDataFrame([], ARTICLE_TABLE)
    update_articles(spark, out)
    return spark.read.schema(ARTICLE_TABLE).parquet(f"{out}/articles").where(F.col("page_id").isNotNull()).select(*ARTICLE_COLUMNS)
