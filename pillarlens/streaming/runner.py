"""Starting streams, and small result tables kept as one snapshot per micro-batch."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keyed state that grows with the data belongs in RocksDB, off the JVM heap.

    A micro-batch saves its changes instead of the whole state, and writes keys without looking them up to count rows."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    spark.conf.set("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")
    spark.conf.set("spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows", "false")


def file_stream(spark: SparkSession, folder: str, schema: T.StructType | str, files_per_batch: int = 1) -> DataFrame:
    """Parquet files of a landing folder as a stream, oldest first, a few files per micro-batch."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(folder)


def run_until_caught_up(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process everything available now in micro-batches, then stop; progress is kept in checkpoint."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark._jsc.hadoopConfiguration())


class Snapshots:
    """A small result table kept as one folder per micro-batch under root.

    Only the last two snapshots are of use: the latest, and the one that a replayed batch starts from. Older ones that
    this object wrote are removed as it goes on."""

    def __init__(self, root: str, schema: str):
        self.root, self.schema = root, schema
        self._written: list[int] = []

    def batches(self, spark: SparkSession) -> list[int]:
        """Batch ids of the complete snapshots, ascending."""
        p, fs = _fs(spark, self.root)
        if not fs.exists(p):
            return []
        found = [st.getPath() for st in fs.listStatus(p) if st.isDirectory() and st.getPath().getName().startswith("batch=")]
        return sorted(int(f.getName().split("=", 1)[1]) for f in found if fs.exists(f.suffix("/_SUCCESS")))

    def read(self, spark: SparkSession, before: int | None = None) -> DataFrame | None:
        """The latest snapshot (with a batch id below ``before`` when given), or None."""
        ids = [b for b in self.batches(spark) if before is None or b < before]
        return spark.read.schema(self.schema).parquet(f"{self.root}/batch={ids[-1]}") if ids else None

    def write(self, spark: SparkSession, batch_id: int, update: Callable[[DataFrame | None], DataFrame]) -> None:
        """Write snapshot batch_id as update(previous snapshot). Replaying a batch id rewrites the same snapshot."""
        p, fs = _fs(spark, f"{self.root}/batch={batch_id}")
        new = not fs.exists(p)
        update(self.read(spark, before=batch_id)).write.mode("overwrite").parquet(f"{self.root}/batch={batch_id}")
        if new:
            self._written.append(batch_id)
        while len(self._written) > 2:
            p, fs = _fs(spark, f"{self.root}/batch={self._written.pop(0)}")
            fs.delete(p, True)
