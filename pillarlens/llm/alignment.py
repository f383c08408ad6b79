"""How two tokenizers cut the same texts: groups of tokens that cover the same bytes, and how usual each pairing of ids is.

Pairings are counted over the whole corpus outside memory. Tasks write (pair, document) records as sorted runs, split by
the second tokenizer's id and compressed with zstd. A k-way heap merge adds up each pair over all runs. It sees all pairs of
one second-side id in a row, so that id's highest count is known as soon as the next id begins. The counts then meet the
runs again, which pass on to each document what its pairings add up to.

Words between single spaces are cut alike wherever they stand, so a worker aligns each of them once and keeps the result.
"""

from __future__ import annotations

import hashlib
import heapq
import itertools
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pillarlens import session
from pillarlens.llm import vocabulary, wordhash

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"
# Runs are split by second-side id into so many parts.
PARTS = 8
# Links of one run (a block of documents), pairs of one row of it, and runs merged at a time.
BLOCK_LINKS, ROW_PAIRS, FAN_IN = 1 << 20, 8192, 256
# Blocks that one task looks up in the counts of a part.
BLOCKS_PER_TASK = 128
# Links of words that a worker keeps; it then starts anew.
KEPT_LINKS = 4_000_000
DOC_BITS, BLOCK_BITS = 20, 24

SPILLED = (
    "row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, groups string, "
    "part int, block long, first long, keys binary, totals binary, holders binary"
)
COUNTS = "part int, run long, first long, keys binary, totals binary, best binary"


def packed(values: np.ndarray) -> bytes:
    return zstandard.compress(np.ascontiguousarray(values), 1)


def unpacked(data: bytes, kind: type = np.int64) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data), kind)


def packed_keys(keys: np.ndarray) -> bytes:
    return packed(np.diff(keys, prepend=0))


def unpacked_keys(data: bytes) -> np.ndarray:
    return np.cumsum(unpacked(data))


class Aligner:
    """Aligned units of text (words, or whole texts that can't be cut into words), numbered from 0.

    A link's key orders pairs by part, then second-side id, then first-side id."""

    def __init__(self, content: str, model: bytes):
        self.first = vocabulary.Encoder(content)
        self.second = sentencepiece.SentencePieceProcessor(model_proto=model)
        n = self.second.get_piece_size()
        pieces = [self.second.id_to_piece(i) for i in range(n)]
        self.pieces = [bytes([int(p[3:5], 16)]) if self.second.is_byte(i) else p.replace(SPACE, " ").encode() for i, p in enumerate(pieces)]
        self.cuts_at_spaces = all(SPACE not in p.lstrip(SPACE) for p in pieces)
        ids = self.first.ids
        self.span = max(ids.values()) + 1
        self.sizes_a, self.sizes_b = np.zeros(self.span, np.int64), np.array(list(map(len, self.pieces)))
        for token, i in ids.items():
            self.sizes_a[i] = len(token)
        self.per_part = -(-n // PARTS)
        # Each id in decimal digits, with room for the mark after it.
        width = len(str(max(self.span, n)))
        self.digits = np.zeros((max(self.span, n), width + 1), np.uint8)
        self.n_digits = np.array([len(str(i)) for i in range(len(self.digits))])
        for i in range(len(self.digits)):
            self.digits[i, : self.n_digits[i]] = list(str(i).encode())
        self.clear()

    def clear(self) -> None:
        self.known: dict[str, int] = {}
        self.groups: list[bytes] = []
        self.counts = [np.zeros((0, 3), np.int64)]
        self.links = [np.zeros(0, np.int64)]
        self.n_links = 0

    def pair(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The first-side and second-side ids of link keys."""
        side = keys // self.span
        return keys % self.span, side % self.per_part * PARTS + side // self.per_part

    def add(self, texts: list[str]) -> np.ndarray:
        """Align texts that aren't empty; each one's number, or -1 where the tokens' bytes aren't those of the text."""
        if not texts:
            return np.zeros(0, np.int64)
        spaced = [" " + t for t in texts]
        a = list(map(self.first.ordinary, spaced))
        b = self.second.encode(texts, num_threads=1)
        piece = self.pieces.__getitem__
        right = np.array([b"".join(map(piece, ids)) == t.encode() for ids, t in zip(b, spaced, strict=True)])
        a, b = ([ids for ids, ok in zip(side, right, strict=True) if ok] for side in (a, b))
        numbers = np.where(right, np.cumsum(right) - 1 + len(self.groups), -1)
        if not a:
            return numbers
        n_a, n_b = (np.fromiter(map(len, side), np.int64, len(side)) for side in (a, b))
        ids_a, ids_b = (np.fromiter(itertools.chain.from_iterable(side), np.int64) for side in (a, b))
        ends_a, ends_b = np.cumsum(self.sizes_a[ids_a]), np.cumsum(self.sizes_b[ids_b])
        at = np.searchsorted(ends_b, ends_a)
        last_a = np.flatnonzero(ends_b[at] == ends_a)
        last_b = at[last_a]
        text = np.searchsorted(np.cumsum(n_a), last_a, "right")
        n_groups = np.bincount(text, minlength=len(a))
        side = ids_b[last_b]
        self.links.append((side % PARTS * self.per_part + side // PARTS) * self.span + ids_a[last_a])
        self.n_links += len(side)
        self.counts.append(np.stack([n_a, n_b, n_groups], 1))
        self.groups += self._written(ids_a, ids_b, last_a, last_b, np.cumsum(n_groups) - 1)
        return numbers

    def _written(self, ids_a, ids_b, last_a, last_b, last_group) -> list[bytes]:
        """Each text's groups as `a1,a2|b1;a3|b2,b3`."""
        marks_a, marks_b = np.full(len(ids_a), ord(",")), np.full(len(ids_b), ord(","))
        marks_a[last_a], marks_b[last_b] = ord("|"), ord(";")
        group_a, group_b = (np.repeat(np.arange(len(x)), np.diff(x, prepend=-1)) for x in (last_a, last_b))
        place_a = np.arange(len(ids_a)) + np.concatenate([[0], last_b + 1])[group_a]
        place_b = np.arange(len(ids_b)) + (last_a + 1)[group_b]
        ids = np.empty(len(ids_a) + len(ids_b), np.int64)
        marks = np.empty(len(ids), np.uint8)
        ids[place_a], ids[place_b], marks[place_a], marks[place_b] = ids_a, ids_b, marks_a, marks_b
        table, sizes = self.digits[ids], self.n_digits[ids]
        table[np.arange(len(ids)), sizes] = marks
        flat = table[np.arange(table.shape[1]) <= sizes[:, None]].tobytes()
        ends = np.cumsum(sizes + 1)[place_b[last_b[last_group]]].tolist()
        return [flat[lo : hi - 1] for lo, hi in zip([0, *ends], ends, strict=False)]

    def units(self, texts: list[str | None]) -> list[list[int]]:
        """The numbers of each text's units; none for a null or empty text, or one whose bytes a tokenizer changes."""
        parts = [t.split(" ") if t else [] for t in texts]
        if self.cuts_at_spaces:
            new = sorted(set().union(*parts) - self.known.keys())
            whole = [w for w in new if not vocabulary.joins_next(w)]
            self.known.update(dict.fromkeys(new, -1))
            self.known.update(zip(whole, self.add(whole).tolist(), strict=True))
            found = [list(map(self.known.__getitem__, p)) for p in parts]
        else:
            found = [[-1] if p else [] for p in parts]
        odd = [i for i, units in enumerate(found) if units and min(units) < 0]
        for i, number in zip(odd, self.add([texts[i] for i in odd]).tolist(), strict=True):
            found[i] = [number] if number >= 0 else []
        return found


def spill(docs: DataFrame, vocabulary_file: str | None, model_file: str | None, with_groups: bool) -> DataFrame:
    """One row per document, and rows of the runs that hold the documents' links; both in one written table."""
    spark = docs.sparkSession
    session.ship_package(spark)
    with open(model_file or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as f:
        shared = spark.sparkContext.broadcast((vocabulary.read_vocabulary(vocabulary_file), f.read()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(*shared.value)
        block, held, n_docs = TaskContext.get().partitionId() << BLOCK_BITS, [], 0
        for batch in batches:
            for lo, hi in wordhash.chunks(batch.column(1)):
                if sum(map(len, held)) >= BLOCK_LINKS or n_docs + hi - lo > 1 << DOC_BITS:
                    yield from run_rows(aligner, block, held)
                    block, held, n_docs = block + 1, [], 0
                found = aligner.units(batch.column(1).slice(lo, hi - lo).to_pylist())
                counts, links = np.concatenate(aligner.counts), np.concatenate(aligner.links)
                aligner.counts, aligner.links = [counts], [links]
                sizes = np.fromiter(map(len, found), np.int64, len(found))
                unit = np.fromiter(itertools.chain.from_iterable(found), np.int64)
                doc = np.repeat(np.arange(hi - lo), sizes)
                n = counts[unit, 2]
                begin = (np.cumsum(counts[:, 2]) - counts[:, 2])[unit]
                at = np.arange(n.sum()) + np.repeat(begin - np.cumsum(n) + n, n)
                held.append((links[at] << DOC_BITS) + np.repeat(doc + n_docs, n))
                sums = [np.bincount(doc, counts[unit, i], hi - lo).astype(np.int64) for i in range(3)]
                written = [b";".join(map(aligner.groups.__getitem__, units)) for units in found]
                digests = [hashlib.sha256(w).hexdigest() if w else "" for w in written]
                texts = [w.decode() for w in written] if with_groups else None
                rows = (block << DOC_BITS) + n_docs + np.arange(hi - lo)
                yield filled(row=rows, doc_id=batch.column(0).slice(lo, hi - lo), n_a=sums[0], n_b=sums[1], n_groups=sums[2],
                             n_links=sums[2], groups_sha256=digests, groups=texts)
                n_docs += hi - lo
                if aligner.n_links > KEPT_LINKS:
                    aligner.clear()
        yield from run_rows(aligner, block, held)

    path = session.work_path(spark, "alignment-runs")
    docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, SPILLED).write.parquet(path)
    return spark.read.schema(SPILLED).parquet(path)


def filled(schema: str = SPILLED, **columns) -> pa.RecordBatch:
    """A batch with the given columns; those left out are null."""
    kinds = {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "binary": pa.binary()}
    size = len(next(iter(columns.values())))
    fields = [part.split() for part in schema.split(", ")]
    made = [pa.nulls(size, kinds[kind]) if columns.get(name) is None else pa.array(columns[name], kinds[kind]) if not isinstance(columns[name], pa.Array) else columns[name]
            for name, kind in fields]
    return pa.RecordBatch.from_arrays(made, [name for name, _ in fields])


def run_rows(aligner: Aligner, block: int, held: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """The run of a block of documents: per row some pairs in order, how often each is linked, and in which documents."""
    records, times = np.unique(np.concatenate([np.zeros(0, np.int64), *held]), return_counts=True)
    if not len(records):
        return
    keys = records >> DOC_BITS
    begins = np.flatnonzero(np.diff(keys, prepend=-1))
    part = keys[begins] // (aligner.per_part * aligner.span)
    cuts = np.union1d(np.flatnonzero(np.diff(part, prepend=-1)), np.arange(0, len(begins), ROW_PAIRS))
    bounds = np.append(begins, len(records))
    for lo, hi in zip(cuts, [*cuts[1:], len(begins)], strict=True):
        here = slice(bounds[lo], bounds[hi])
        holders = np.concatenate([np.diff(bounds[lo : hi + 1]), records[here] & ((1 << DOC_BITS) - 1), times[here]]).astype(np.int32)
        yield filled(part=[part[lo]], block=[block], first=[keys[bounds[lo]]], keys=[packed_keys(keys[begins[lo:hi]])],
                     totals=[packed(np.add.reduceat(times[here], begins[lo:hi] - bounds[lo]))], holders=[packed(holders)])


def added(keys: np.ndarray, totals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Equal keys as one, in order, with the sum of their totals."""
    order = np.argsort(keys, kind="stable")
    keys, totals = keys[order], totals[order]
    begins = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[begins], np.add.reduceat(totals, begins) if len(begins) else totals


def merged(rows: Iterator[tuple[int, bytes, bytes]]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Merge run rows (first key, keys, totals), sorted by first key, into sorted pairs with their sums.

    The heap holds opened rows by their next key. Once a row begins at some key, all smaller ones are complete."""
    heap: list[tuple[int, int, np.ndarray, np.ndarray]] = []
    held = 0

    def below(bound: int) -> tuple[np.ndarray, np.ndarray]:
        nonlocal held
        taken = [(np.zeros(0, np.int64),) * 2]
        while heap and heap[0][0] < bound:
            _, number, keys, totals = heapq.heappop(heap)
            n = int(np.searchsorted(keys, bound))
            taken.append((keys[:n], totals[:n]))
            held -= n
            if n < len(keys):
                heapq.heappush(heap, (int(keys[n]), number, keys[n:], totals[n:]))
        return added(*(np.concatenate(x) for x in zip(*taken, strict=True)))

    for number, (first, keys, totals) in enumerate(rows):
        if held > FAN_IN * ROW_PAIRS // 4:
            yield below(first)
        keys, totals = unpacked_keys(keys), unpacked(totals)
        heapq.heappush(heap, (int(keys[0]), number, keys, totals))
        held += len(keys)
    yield below(1 << 62)


def with_best(pairs: Iterator[tuple[np.ndarray, np.ndarray]], span: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Pairs in order with whether each has the highest total of its second-side id; an id's pairs wait for its last one."""
    keys = totals = np.zeros(0, np.int64)
    for more, counts in itertools.chain(pairs, [(None, None)]):
        if more is not None:
            keys, totals = np.concatenate([keys, more]), np.concatenate([totals, counts])
        if not len(keys):
            continue
        side = keys // span
        done = len(keys) if more is None else int(np.searchsorted(side, side[-1]))
        if done:
            begins = np.flatnonzero(np.diff(side[:done], prepend=-1))
            top = np.repeat(np.maximum.reduceat(totals[:done], begins), np.diff(np.append(begins, done)))
            yield keys[:done], totals[:done], totals[:done] == top
        keys, totals = keys[done:], totals[done:]


def count_pairs(runs: DataFrame, span: int) -> DataFrame:
    """Rows of pairs in order with their totals over all runs (part, block, first, keys, totals), and marks on each id's best.

    At most about FAN_IN runs are merged at a time; more take several levels of merging, each a written table."""
    spark = runs.sparkSession
    rows = runs.select("part", F.col("block").alias("run"), "first", "keys", "totals")
    left = rows.groupBy("part").agg(F.countDistinct("run").alias("n")).agg(F.max("n")).first()[0] or 0
    while True:
        left = -(-left // FAN_IN)

        def run(batches: Iterator[pa.RecordBatch], last: bool = left <= 1) -> Iterator[pa.RecordBatch]:
            every = (r for b in batches for r in zip(*(c.to_pylist() for c in b.columns), strict=True))
            for (part, group), own in itertools.groupby(every, lambda r: r[:2]):
                pairs = merged((first, keys, totals) for _, _, first, keys, totals in own)
                for keys, totals, best in with_best(pairs, span) if last else ((k, t, t > 0) for k, t in pairs):
                    for lo in range(0, len(keys), ROW_PAIRS):
                        cut = slice(lo, lo + ROW_PAIRS)
                        yield filled(COUNTS, part=[part], run=[group], first=[keys[lo]], keys=[packed_keys(keys[cut])],
                                     totals=[packed(totals[cut])], best=[packed(best[cut])])

        grouped = rows.withColumn("run", F.pmod(F.xxhash64("run"), F.lit(max(left, 1))))
        sorted_rows = grouped.repartition(PARTS * max(left, 1), "part", "run").sortWithinPartitions("part", "run", "first")
        path = session.work_path(spark, "pair-counts")
        sorted_rows.mapInArrow(run, COUNTS).write.parquet(path)
        counts = spark.read.schema(COUNTS).parquet(path)
        if left <= 1:
            return counts
        rows = counts.drop("best")


def document_sums(runs: DataFrame, counts: DataFrame) -> DataFrame:
    """(row, n_best, count_sum): what the links of each document add up to, in one row per document and part at most."""
    tasks = -(-runs.select("block").distinct().count() // BLOCKS_PER_TASK) or 1
    nothing = F.lit(None).cast("binary")
    asked = runs.select("part", F.pmod(F.xxhash64("block"), F.lit(tasks)).alias("task"), "block", "first", "keys", "holders", nothing.alias("totals"), nothing.alias("best"))
    known = counts.select("part", F.explode(F.expr(f"sequence(0L, {tasks - 1}L)")).alias("task"), F.lit(-1).cast("long").alias("block"),
                          "first", "keys", nothing.alias("holders"), "totals", "best")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        every = (r for b in batches for r in zip(*(c.to_pylist() for c in b.columns), strict=True))
        for _, group in itertools.groupby(every, lambda r: r[:2]):
            table: list[tuple] = []
            lookup = None
            for block, rows in itertools.groupby(group, lambda r: r[2]):
                if block < 0:
                    table = [(unpacked_keys(r[4]), unpacked(r[6]), unpacked(r[7], bool)) for r in rows]
                    lookup = [np.concatenate(x) for x in zip(*table, strict=True)]
                    continue
                found = [np.zeros((0, 3), np.int64)]
                for r in rows:
                    keys, holders = unpacked_keys(r[4]), unpacked(r[5], np.int32).astype(np.int64)
                    at = np.searchsorted(lookup[0], keys)
                    sizes, rest = holders[: len(keys)], holders[len(keys) :]
                    doc, times = rest[: len(rest) // 2], rest[len(rest) // 2 :]
                    found.append(np.stack([doc, times * np.repeat(lookup[2][at], sizes), times * np.repeat(lookup[1][at], sizes)], 1))
                doc, best, total = np.concatenate(found).T
                order = np.argsort(doc, kind="stable")
                begins = np.flatnonzero(np.diff(doc[order], prepend=-1))
                sums = [np.add.reduceat(x[order], begins) for x in (best, total)]
                yield filled("row long, n_best long, count_sum long", row=(block << DOC_BITS) + doc[order][begins], n_best=sums[0], count_sum=sums[1])

    rows = asked.unionByName(known).repartition(PARTS * tasks, "part", "task").sortWithinPartitions("part", "task", "block", "first")
    return rows.mapInArrow(run, "row long, n_best long, count_sum long").groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))


def align_tokenizers(docs: DataFrame, vocabulary_file: str | None = None, model_file: str | None = None, with_groups: bool = False) -> DataFrame:
    """Per row of docs (doc_id, text): doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256, groups.

    A is a byte-level BPE vocabulary, B a SentencePiece model; both cut a space and the text. Groups end where tokens of both
    do, and the two tokens that end there are linked. count_sum adds up, over a document's links, how many links of the
    corpus join the same two ids; n_best counts links whose ids are joined more often than (or as often as) any other
    pair with the same B id. groups lists each group's ids as `a1,a2|b1;a3|b2,b3` (null unless with_groups), and
    groups_sha256 is its digest. A null or empty text, or one whose bytes a tokenizer changes, has no tokens: counts of 0
    and ''. Rows with an equal doc_id are counted as documents of their own; other columns of docs are left out."""
    spilled = spill(docs, vocabulary_file, model_file, with_groups)
    runs = spilled.filter("part is not null")
    span = max(vocabulary.Encoder(vocabulary.read_vocabulary(vocabulary_file)).ids.values()) + 1
    sums = document_sums(runs, count_pairs(runs, span))
    kept = spilled.filter("part is null").select("row", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "groups")
    return kept.join(sums, "row", "left").fillna(0, ["n_best", "count_sum"]).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256", "groups"
    )
