"""Structured Streaming versions of the intake and scoring jobs.

Every job reads a folder of Parquet files as a stream, keeps its progress in a checkpoint folder and
writes either an exactly-once append-only file sink or per-batch snapshots of a small result table, so
a stopped job restarted on the same checkpoint neither loses nor repeats input. Keyed state lives in
Spark's state store (RocksDB), partitioned across executors like any shuffle."""
