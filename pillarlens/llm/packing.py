"""Pack documents into training sequences of a fixed number of tokens, with little padding and few cuts.

Each task keeps a fixed number of open windows. The end of a document goes into the window that it fills best; when
none has room, the fullest is completed with the document's next tokens and emitted. Windows still open at the end of
a task are merged with those of neighbouring tasks. Memory per task doesn't depend on the input's size.
"""

from __future__ import annotations

import zlib
from array import array
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pillarlens import session
from pillarlens.llm import vocabulary

PIECE = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, ids binary"
)
# Tasks whose open windows are merged together: 16 tasks x 64 windows x 1024 tokens are 4 MB of ids.
MERGED_TASKS = 16
# A gap of fewer tokens is left as padding instead of cutting a document for it.
LEAST_CUT = 16


class Packer:
    """Open windows of one task. A piece is (doc_id, start, ids as bytes, doc_tokens)."""

    def __init__(self, length: int, open_windows: int):
        self.length, self.limit = length, open_windows
        self.windows: list[list[tuple]] = []
        self.gaps: list[int] = []

    def add(self, doc_id: int, ids: bytes) -> Iterator[list[tuple]]:
        """Place a document; yields the windows that this completes."""
        total, start, full = len(ids) // 4, 0, self.length
        while total - start >= full:
            yield [(doc_id, start, ids[4 * start : 4 * (start + full)], total)]
            start += full
        while start < total:
            need = total - start
            fitting = [g for g in self.gaps if g >= need]
            if fitting:
                at = self.gaps.index(min(fitting))
            elif len(self.gaps) < self.limit:
                at = len(self.gaps)
                self.windows.append([])
                self.gaps.append(full)
            else:
                at = self.gaps.index(min(self.gaps))
                need = self.gaps[at] if self.gaps[at] >= LEAST_CUT else 0
            if need:
                self.windows[at].append((doc_id, start, ids[4 * start : 4 * (start + need)], total))
                start += need
            self.gaps[at] -= need
            if self.gaps[at] == 0 or need == 0:
                yield self.windows.pop(at)
                self.gaps.pop(at)


def joined(windows: list[list[tuple]], length: int) -> Iterator[list[tuple]]:
    """The pieces of partly filled windows, fullest first, in sequences that are all full but the last."""
    sequence, room = [], length
    for window in sorted(windows, key=lambda w: -sum(len(p[2]) for p in w)):
        for doc_id, start, ids, total in window:
            while ids:
                part, ids = ids[: 4 * room], ids[4 * room :]
                sequence.append((doc_id, start, part, total))
                start, room = start + len(part) // 4, room - len(part) // 4
                if not room:
                    yield sequence
                    sequence, room = [], length
    if sequence:
        yield sequence


def rows(window: list[tuple], sequence_id: int, with_ids: bool) -> Iterator[tuple]:
    offset = 0
    for doc_id, start, ids, total in window:
        n = len(ids) // 4
        yield doc_id, start, n, zlib.crc32(ids), total, sequence_id, offset, ids if with_ids else None
        offset += n


def pack(
    docs: DataFrame,
    vocabulary_file: str | None = None,
    length: int = 1024,
    open_windows: int = 64,
    end_id: int = 0,
    with_ids: bool = True,
) -> DataFrame:
    """One row per piece: document ids [start, start + length) lie at `offset` of sequence `sequence_id`.

    A document is its text's token ids and then end_id; a null or empty text is end_id alone. Every id lies in exactly
    one piece. `ids` holds a piece's ids as little-endian 32-bit integers (null unless with_ids), `ids_crc32` their
    checksum. Sequences have no gaps; one that has fewer than `length` ids is to be padded at its end. Rows with equal
    doc_id are packed as documents of their own. An empty table gives no rows."""
    spark = docs.sparkSession
    session.ship_package(spark)
    shared = spark.sparkContext.broadcast(vocabulary.read_vocabulary(vocabulary_file))
    schema = f"{PIECE}, task int"
    columns = [part.split()[0] for part in schema.split(", ")]
    end = array("I", [end_id]).tobytes()

    def batch_of(found: list[tuple]) -> pa.RecordBatch:
        kinds = [pa.int64()] * 7 + [pa.binary(), pa.int32()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), kinds, strict=True)], columns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = id_bytes(vocabulary.Encoder(shared.value))
        task = TaskContext.get().partitionId()
        packer, sequence_id, found = Packer(length, open_windows), task << 32, []
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                for window in packer.add(doc_id, encode(text.as_py()) + end):
                    found += [(*r, None) for r in rows(window, sequence_id, with_ids)]
                    sequence_id += 1
                if len(found) >= 5000:
                    yield batch_of(found)
                    found = []
        for window in packer.windows:
            found += [(*r, task) for r in rows(window, sequence_id, True)]
            sequence_id += 1
        if found:
            yield batch_of(found)

    def merge(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["sequence_id", "offset"])
        windows: dict[int, list[tuple]] = {}
        for r in group.itertuples():
            windows.setdefault(r.sequence_id, []).append((r.doc_id, r.start, bytes(r.ids), r.doc_tokens))
        first = ((1 << 24) + int(key[0])) << 32
        made = [r for i, w in enumerate(joined([*windows.values()], length)) for r in rows(w, first + i, with_ids)]
        return pd.DataFrame(made, columns=columns[:-1])

    path = session.work_path(spark, "packed")
    docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema).write.parquet(path)
    packed = spark.read.schema(schema).parquet(path)
    left = packed.filter("task is not null").groupBy(F.expr(f"task div {MERGED_TASKS}")).applyInPandas(merge, PIECE)
    return packed.filter("task is null").drop("task").unionByName(left)


def id_bytes(encoder: vocabulary.Encoder):
    """A function from a text to its token ids as little-endian 32-bit integers."""

    def encode(text: str) -> bytes:
        return array("I", encoder.ordinary(text)).tobytes()

    cached = vocabulary.WordCache(lambda word: encode(" " + word))

    def part(text: str) -> bytes:
        if text in encoder.special:
            return array("I", [encoder.special[text]]).tobytes()
        first, *rest = text.split(" ")
        if not vocabulary.joins_next(first):
            try:
                return encode(first) + b"".join(map(cached.__getitem__, rest))
            except TypeError:
                pass
        return encode(text)

    return lambda text: b"".join(map(part, encoder.parts(text))) if text else b""
