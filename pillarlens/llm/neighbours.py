"""Nearest vectors by multiprobe hashing with p-stable projections, ranked by exact Euclidean distance.

Each of several tables cuts random projections into steps and calls a combination of steps a bucket. A query visits its
own bucket and then those beside it, in the order in which they are likely to hold its neighbours. The buckets of all
tables give the candidates, whose distances are computed exactly.

Queries go to the vectors in blocks of bounded size. Each task keeps only the best k per query of its own vectors, so
neither a common vector nor a crowded bucket gathers anywhere.
"""

from __future__ import annotations

import heapq
import itertools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pillarlens import session

TABLES, PROJECTIONS, PROBES = 8, 10, 40
# Bucket width in median distances to the tenth neighbour within a sample of SAMPLE_ROWS vectors.
WIDTH = 3.0
SAMPLE_ROWS = 2000
# Queries sent to all tasks at a time: with their buckets about 12 MB.
QUERY_BLOCK = 4096


class Tables(NamedTuple):
    width: float

    def keys(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bucket key per vector and table, and how far into its step each projection lies (0 to 1)."""
        rng = np.random.default_rng(vectors.shape[1])
        directions = rng.normal(size=(vectors.shape[1], TABLES * PROJECTIONS)) / self.width
        place = vectors @ directions + rng.uniform(size=TABLES * PROJECTIONS)
        step = np.floor(place)
        parts = step.astype(np.int64).reshape(-1, TABLES, PROJECTIONS) * _FACTORS
        return parts.sum(axis=2), (place - step).reshape(-1, TABLES, PROJECTIONS)


_FACTORS = np.random.default_rng(3).integers(1, 2**62, PROJECTIONS) * 2 + 1


def probe_offsets(inside: np.ndarray, probes: int = PROBES) -> np.ndarray:
    """Key offsets of the buckets to visit in one table, most promising first, from a query's place inside its bucket.

    Moving down one step along a projection costs the squared distance to the lower edge, moving up that to the upper."""
    cost = np.concatenate([inside**2, (1 - inside) ** 2])
    order = np.argsort(cost)
    moves = np.concatenate([-_FACTORS, _FACTORS])[order]
    axis, cost = order % len(inside), cost[order]
    offsets, heap = [0], [(cost[0], (0,))]
    while heap and len(offsets) < probes:
        total, chosen = heapq.heappop(heap)
        if len({axis[i] for i in chosen}) == len(chosen):
            offsets.append(int(moves[list(chosen)].sum()))
        last = chosen[-1]
        if last + 1 < len(cost):
            heapq.heappush(heap, (total - cost[last] + cost[last + 1], (*chosen[:-1], last + 1)))
            heapq.heappush(heap, (total + cost[last + 1], (*chosen, last + 1)))
    return np.array(offsets + [0] * (probes - len(offsets)))


def usable(vectors: DataFrame) -> DataFrame:
    """(vec_id, embedding) without vectors that are null, empty, zero, or hold a null or non-finite component."""
    whole = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).filter(
        whole & F.exists("embedding", lambda x: x != 0)
    )


def as_matrices(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and vectors of a batch, by number of dimensions."""
    ids, column = batch.column(0).to_numpy(), batch.column(1)
    sizes = np.diff(column.offsets.to_numpy())
    flat = column.flatten().to_numpy()
    row = np.repeat(sizes, sizes)
    for d in np.unique(sizes):
        yield ids[sizes == d], flat[row == d].reshape(-1, d)


def bucket_width(vectors: DataFrame, sample_rows: int = SAMPLE_ROWS) -> float:
    rows = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample_rows).collect()
    common = max((len(r.embedding) for r in rows), default=0)
    x = np.array([r.embedding for r in rows if len(r.embedding) == common])
    if len(x) < 2:
        return 1.0
    squares = (x**2).sum(axis=1)
    distance = np.sqrt(np.maximum(squares[:, None] + squares - 2 * x @ x.T, 0))
    return float(WIDTH * np.median(np.partition(distance, min(10, len(x) - 1), axis=1)[:, min(10, len(x) - 1)])) or 1.0


FOUND = "query_id long, vec_id long, score double"


def nearest(queries: DataFrame, vectors: DataFrame, k: int = 10) -> DataFrame:
    """(query_id, rank, vec_id, score): the k nearest vectors found for each query, score being their Euclidean distance.

    Both inputs have vec_id and embedding. A vector with the query's own id is no candidate; ties go to the smaller id.
    Only vectors with the query's number of dimensions are compared. Those that are null, zero or hold a null or
    non-finite component take no part. A query for which the buckets hold fewer than k vectors is compared with all.
    Rows that repeat a vec_id are candidates of their own, and one query."""
    spark = vectors.sparkSession
    session.ship_package(spark)
    vectors, queries = usable(vectors), usable(queries).dropDuplicates(["vec_id"])
    tables = Tables(bucket_width(vectors))

    def visits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, x in as_matrices(batch):
                keys, inside = tables.keys(x)
                every = [np.concatenate([keys[i, t] + probe_offsets(inside[i, t]) for t in range(TABLES)]) for i in range(len(x))]
                yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(list(x)), pa.array(every)], ["vec_id", "embedding", "keys"])

    asked = session.work_path(spark, "queries")
    numbered = queries.mapInArrow(visits, "vec_id long, embedding array<double>, keys array<long>")
    numbered.write.parquet(asked)
    asked = spark.read.schema("vec_id long, embedding array<double>, keys array<long>").parquet(asked)
    found = session.work_path(spark, "neighbours")
    search(asked, vectors, tables, k, found)
    best = top(spark.read.schema(FOUND).parquet(found), k)
    full = best.groupBy("query_id").agg(F.count("*").alias("n")).filter(F.col("n") >= k)
    short = asked.join(full, asked.vec_id == full.query_id, "left_anti").withColumn("keys", F.lit(None).cast("array<long>"))
    again = session.work_path(spark, "neighbours")
    search(short, vectors, tables, k, again)
    second = spark.read.schema(FOUND).parquet(again)
    return top(best.select("query_id", "vec_id", "score").join(full, "query_id", "left_semi").unionByName(second), k)


def search(asked: DataFrame, vectors: DataFrame, tables: Tables, k: int, path: str) -> None:
    """Write each task's k nearest vectors for every query to path; a query without keys is compared with all vectors."""
    spark = vectors.sparkSession
    spark.createDataFrame([], FOUND).write.parquet(path)
    rows = asked.toLocalIterator()
    while block := list(itertools.islice(rows, QUERY_BLOCK)):
        ids = np.array([r.vec_id for r in block])
        visited = [None if r["keys"] is None else np.array(r["keys"]).reshape(TABLES, -1) for r in block]
        shared = spark.sparkContext.broadcast((ids, [np.array(r.embedding) for r in block], visited))
        vectors.mapInArrow(best_of_task(shared, tables, k), FOUND).write.mode("append").parquet(path)
        shared.unpersist()


def best_of_task(shared: Broadcast, tables: Tables, k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_ids, queries, visited = shared.value
        best = [(np.zeros(0), np.zeros(0, np.int64))] * len(query_ids)
        for batch in batches:
            for ids, x in as_matrices(batch):
                buckets = [np.unique(column, return_inverse=True) for column in tables.keys(x)[0].T]
                for i, (query, keys) in enumerate(zip(queries, visited, strict=True)):
                    if len(query) != x.shape[1]:
                        continue
                    near = ids != query_ids[i]
                    if keys is not None:
                        near &= np.any([np.isin(names, own)[of] for (names, of), own in zip(buckets, keys, strict=True)], axis=0)
                    distance = np.sqrt(((x[near] - query) ** 2).sum(axis=1))
                    score, vec = np.concatenate([best[i][0], distance]), np.concatenate([best[i][1], ids[near]])
                    if len(score) > k:
                        close = np.flatnonzero(score <= np.partition(score, k - 1)[k - 1])
                        close = close[np.lexsort((vec[close], score[close]))[:k]]
                        score, vec = score[close], vec[close]
                    best[i] = score, vec
        owner = np.repeat(query_ids, [len(score) for score, _ in best])
        columns = [owner, np.concatenate([vec for _, vec in best]), np.concatenate([score for score, _ in best])]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["query_id", "vec_id", "score"])

    return run


def top(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
