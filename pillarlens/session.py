"""Session settings and shared work folders.

Jobs that write intermediate or output tables need a folder every executor can reach. On a cluster that
is the shared folder named by ``spark.checkpoint.dir``; it is only set here when the session has none,
as in a local run or a test.
"""

from __future__ import annotations

import logging
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(app: str = "pillarlens", master: str | None = None, **conf: str) -> SparkSession:
    """A session with the settings the jobs assume (UTC, adaptive execution, dynamic overwrite)."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULT_CONF, **conf}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_base(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set to a fresh local folder only when unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local[") and sc.master != "local":
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    local = tempfile.mkdtemp(prefix="pillarlens-checkpoint-")
    log.warning("spark.checkpoint.dir is unset; using local folder %s", local)
    sc.setCheckpointDir(local)
    return (sc.getCheckpointDir() or local).rstrip("/")


def work_path(spark: SparkSession, name: str, fresh: bool = True) -> str:
    """A folder under the shared checkpoint folder for a job's tables; a new one per call when fresh."""
    base = checkpoint_base(spark)
    leaf = f"{name}-{uuid.uuid4().hex[:12]}" if fresh else name
    return f"{base}/pillarlens/{leaf}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether path exists in the file system it names. Any other trouble with it is raised, not taken for absence."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target)


_shipped: dict[int, str] = {}


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers, once per SparkContext.

    Operators that run Python in tasks (page parsing, noun extraction, streaming state) call this;
    it zips the installed package and adds it with ``addPyFile``, as ``--py-files`` would."""
    import zipfile

    sc = spark.sparkContext
    key = id(sc._jsc) if sc._jsc is not None else id(sc)
    if key in _shipped or "pillarlens" in sc.getConf().get("spark.submit.pyFiles", ""):
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    out_dir = tempfile.mkdtemp(prefix="pillarlens-pyfiles-")
    archive = os.path.join(out_dir, "pillarlens.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _dirs, files in os.walk(pkg_dir):
            for f in files:
                if f.endswith(".py") or f.endswith(".sql"):
                    full = os.path.join(root, f)
                    zf.write(full, os.path.join("pillarlens", os.path.relpath(full, pkg_dir)))
    sc.addPyFile(archive)
    _shipped[key] = archive
