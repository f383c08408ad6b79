"""Groups of documents whose sets of five-word shingles overlap by three quarters or more.

1. Documents with the same set become one; its MinHash signature has 32 coordinates.
2. Documents are posted under coordinate values that others share. A pair that agrees on at least `matches` coordinates
   also meets under the rarest ones, so each document is posted only there (the prefix), never under common passages.
3. Collisions are counted within each list, skipping documents that the list already connects.
4. Documents connected in this way form a candidate group, in which full shingle sets are compared.

Lists and groups beyond a fixed size are cut into parts that share one document, the lead. Copies of one text are linked
through it, so their work grows with their number. Only documents that this leaves apart from the lead meet all the
others, two parts at a time. Tasks are bounded in size and emit fewer links than they have documents, never all pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pillarlens import session
from pillarlens.llm import wordhash
from pillarlens.llm.components import connected_components
from pillarlens.operators import sizing

COORDINATES = 32
# Documents of similarity 0.75 agree on 24 of 32 coordinates on average, and on fewer than 12 once in 676,000 pairs.
MATCHES = 12
# Documents and shingles compared at a time in one list or group, on average.
BLOCK = 1024
BLOCK_SHINGLES = 4_000_000
MAX_BROADCAST_IDS = 1_000_000
_SEEDS = wordhash.mix(np.arange(1, COORDINATES + 1, dtype=np.uint64))


def sketches(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, digest of the shingle set, and its MinHash signature (both null without words)."""
    session.ship_package(docs.sparkSession)
    schema = "doc_id long, n_shingles long, digest binary, signature array<long>"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi in wordhash.chunks(batch.column(1)):
                sets = list(wordhash.shingle_sets(batch.column(1).slice(lo, hi - lo)))
                sizes = np.array([len(s) for s in sets])
                filled = np.flatnonzero(sizes)
                digests: list = [None] * len(sets)
                lists: list = [None] * len(sets)
                if len(filled):
                    every = np.concatenate(sets)
                    at = np.concatenate([[0], np.cumsum(sizes[filled])[:-1]])
                    low = np.stack([np.minimum.reduceat(wordhash.mix(every ^ s), at) for s in _SEEDS], 1).view(np.int64)
                    for i, row in zip(filled, low, strict=True):
                        digests[i] = hashlib.blake2b(sets[i].tobytes(), digest_size=16).digest()
                        lists[i] = row
                columns = [batch.column(0).slice(lo, hi - lo), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary())]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(lists, pa.list_(pa.int64()))], schema_names(schema))

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)


def schema_names(schema: str) -> list[str]:
    return [part.split()[0] for part in schema.split(", ")]


def linked(rows: DataFrame, link: Callable[[pa.Table], Iterator[tuple[np.ndarray, np.ndarray]]]) -> DataFrame:
    """(node, component) over the links that `link` finds among rows with the same key.

    rows hold key, parts (how many to cut the key's documents into), lead (one of these documents), doc_id and what link reads."""
    own = "cast(pmod(xxhash64(doc_id), parts) as int)"
    first = rows.withColumn("block", F.explode(F.expr(f"if(doc_id = lead, sequence(0, parts - 1), array({own}))")))
    found = connected_components(link_groups(first, link))
    large = rows.filter("parts > 1")
    placed = (
        large.select("key", "parts", "lead", "doc_id")
        .join(found.select(F.col("node").alias("doc_id"), "component"), "doc_id", "left")
        .join(found.select(F.col("node").alias("lead"), F.col("component").alias("led")), "lead", "left")
        .select("key", "parts", "doc_id", F.expr("coalesce(component, doc_id) != coalesce(led, lead)").alias("apart"))
    )
    path = session.work_path(rows.sparkSession, "parts")
    placed.write.parquet(path)
    placed = rows.sparkSession.read.schema(placed.schema).parquet(path)
    share = F.avg(F.col("apart").cast("int"))
    open_keys = placed.groupBy("key").agg(F.ceil(share * F.max("parts")).cast("int").alias("far"), F.ceil((1 - share) * F.max("parts")).cast("int").alias("near"))
    open_keys = open_keys.filter("far > 0")
    if open_keys.isEmpty():
        return found
    own = "cast(if(apart, pmod(xxhash64(doc_id), far), far + pmod(xxhash64(doc_id), near)) as int)"
    others = "filter(sequence(0, if(apart, far + near, far) - 1), p -> p != own)"
    pairs = F.expr(f"transform({others}, p -> least(p, own) * (far + near) + greatest(p, own))")
    met = placed.drop("parts").join(open_keys, "key").withColumn("own", F.expr(own)).select("key", "doc_id", F.explode(pairs).alias("block"))
    more = link_groups(large.join(met, ["key", "doc_id"]), link)
    return connected_components(more.unionByName(found.select(F.col("node").alias("a"), F.col("component").alias("b"))))


def link_groups(rows: DataFrame, link: Callable[[pa.Table], Iterator[tuple[np.ndarray, np.ndarray]]]) -> DataFrame:
    """Links (a, b) that `link` finds in each group of rows with the same (key, block)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        last = None

        def emit() -> Iterator[pa.RecordBatch]:
            found = list(link(pa.Table.from_batches(held)))
            if found:
                a, b = (np.concatenate(side) for side in zip(*found, strict=True))
                yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

        for batch in batches:
            if not batch.num_rows:
                continue
            keys = np.stack([batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1)])
            cuts = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1), batch.num_rows]
            for lo, hi in zip(cuts, cuts[1:], strict=False):
                if held and last != tuple(keys[:, lo]):
                    yield from emit()
                    held = []
                last = tuple(keys[:, lo])
                held.append(batch.slice(lo, hi - lo))
        if held:
            yield from emit()

    rows = rows.select("key", "block", *[c for c in rows.columns if c not in ("key", "block", "parts", "lead")])
    return rows.repartition("key", "block").sortWithinPartitions("key", "block").mapInArrow(run, "a long, b long")


def spread(n: int, alike: Callable[[int, np.ndarray], np.ndarray]) -> Iterator[tuple[int, np.ndarray]]:
    """Walk n documents from link to link; alike(i, rest) marks those of rest that i links to.

    Documents already reached are skipped, so a group of copies takes few comparisons."""
    rest = np.arange(n)
    while len(rest) > 1:
        stack, rest = [rest[0]], rest[1:]
        while stack and len(rest):
            i = stack.pop()
            hit = alike(i, rest)
            if hit.any():
                yield i, rest[hit]
                stack += rest[hit].tolist()
                rest = rest[~hit]


def colliding(table: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Documents of one list connected by pairs that agree on at least MATCHES coordinates."""
    docs = table.column("doc_id").to_numpy()
    shared = table.column("shared").combine_chunks()
    row = np.repeat(np.arange(len(docs)), np.diff(shared.offsets.to_numpy()))
    values = np.zeros((len(docs), COORDINATES), np.int64)
    entry = shared.flatten()
    values[row, entry.field("at").to_numpy()] = entry.field("value").to_numpy()

    def alike(i: int, rest: np.ndarray) -> np.ndarray:
        return ((values[rest] == values[i]) & (values[i] != 0)).sum(axis=1) >= MATCHES

    for i, others in spread(len(docs), alike):
        yield np.full(len(others), docs[i]), docs[others]


def overlapping(table: pa.Table, percent: int = 75) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Documents of one group connected by full shingle sets with 100 * intersection >= percent * union."""
    docs = table.column("doc_id").to_numpy()
    texts = table.column("text")
    sets = [s for part in texts.chunks for lo, hi in wordhash.chunks(part) for s in wordhash.shingle_sets(part.slice(lo, hi - lo))]
    sizes = np.array([len(s) for s in sets])
    at = np.concatenate([[0], np.cumsum(sizes)])
    distinct, numbers = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(len(docs)), sizes)
    mark = np.zeros(len(distinct), bool)
    left = (None, numbers, owner)

    def alike(i: int, rest: np.ndarray) -> np.ndarray:
        nonlocal left
        if left[0] is None or len(left[0]) != len(rest):
            wanted = np.zeros(len(docs), bool)
            wanted[rest] = True
            keep = wanted[left[2]]
            left = (rest, left[1][keep], left[2][keep])
        own = numbers[at[i] : at[i + 1]]
        mark[own] = True
        common = np.bincount(left[2][mark[left[1]]], minlength=len(docs))[rest]
        mark[own] = False
        return 100 * common >= percent * (sizes[i] + sizes[rest] - common)

    for i, others in spread(len(docs), alike):
        yield np.full(len(others), docs[i]), docs[others]


def candidate_groups(sets: DataFrame) -> DataFrame:
    """(node, component) that connects all pairs of sets (doc_id, signature) agreeing on MATCHES coordinates or more."""
    values = sets.select("doc_id", F.posexplode("signature").alias("at", "value"))
    common = values.groupBy("value").agg(F.count("*").alias("n"), F.min("doc_id").alias("lead")).filter("n > 1")
    entries = F.array_sort(F.collect_list(F.struct("n", "value", "at", "lead")))
    shared = values.join(common, "value").groupBy("doc_id").agg(entries.alias("shared")).filter(F.size("shared") >= MATCHES)
    path = session.work_path(sets.sparkSession, "shared")
    shared.write.parquet(path)
    shared = sets.sparkSession.read.schema(shared.schema).parquet(path)
    # Values of one document only come first in order of rarity and can't collide; what is left of the prefix is posted.
    prefix = F.expr(f"slice(shared, 1, size(shared) - {MATCHES - 1})")
    posted = shared.select("doc_id", "shared", F.explode(prefix).alias("post"))
    parts = F.ceil(F.col("post.n") / BLOCK).cast("int").alias("parts")
    return linked(posted.select(F.col("post.value").alias("key"), parts, "post.lead", "doc_id", "shared"), colliding)


def near_duplicates(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for each row of docs (doc_id, text).

    Words are lower-cased in A-Z and separated by ASCII white space; a text of one to four words has its whole sequence
    as its one shingle. component_id is the smallest doc_id reachable over links of similarity 0.75 or more, and kept
    marks it. A null text or one without words has no shingles, links to nothing and is kept. Rows with equal doc_id are
    kept or dropped together."""
    spark = docs.sparkSession
    path = session.work_path(spark, "sketches")
    sketches(docs).write.parquet(path)
    known = spark.read.schema("doc_id long, n_shingles long, digest binary, signature array<long>").parquet(path)
    sets = known.filter("digest is not null").groupBy("digest").agg(F.min("doc_id").alias("doc_id"), F.first("signature").alias("signature"))
    groups = candidate_groups(sets)
    sizes = known.groupBy(F.col("doc_id").alias("node")).agg(F.sum("n_shingles").alias("shingles"))
    parts = F.ceil(F.greatest(F.count("*") / BLOCK, F.sum("shingles") / BLOCK_SHINGLES)).cast("int").alias("parts")
    sized = groups.join(groups.join(sizes, "node").groupBy("component").agg(parts), "component")
    members = sized.select(F.col("node").alias("doc_id"), F.col("component").alias("key"), F.col("component").alias("lead"), "parts")
    texts = docs.select(F.col("doc_id").cast("long"), "text").join(sizing.broadcast_if_small(members, MAX_BROADCAST_IDS), "doc_id")
    alike = linked(texts, overlapping)
    classes = (
        known.filter("digest is not null").groupBy("digest").agg(F.min("doc_id").alias("node"))
        .join(alike, "node", "left").select("digest", F.coalesce("component", "node").alias("component_id"))
    )
    return known.join(classes, "digest", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"),
    ).withColumn("kept", F.expr("doc_id = component_id"))
