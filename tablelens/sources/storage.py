"""Where the library stores what it writes, and how it names table versions.

Stored tables (cleaned versions, layouts, stream sinks and checkpoints) live under one
shared root. On a cluster that root is the folder the cluster names in
``spark.checkpoint.dir``; the library only chooses its own folder when that setting is
unset and Spark runs in local mode, as in tests and on a laptop.
"""

from __future__ import annotations

import tempfile

import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_LOCAL_ROOTS: dict[str, str] = {}


def storage_root(spark: SparkSession) -> str:
    """Return the shared folder for stored tables and checkpoints.

    Reads ``spark.checkpoint.dir`` from the session. When it is unset and the master is
    local, a fresh folder is made once per application and registered as the checkpoint
    directory, so ``DataFrame.checkpoint()`` works too. On a cluster an unset setting is
    an error: a machine-local folder would not be visible to other executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _LOCAL_ROOTS:
        return _LOCAL_ROOTS[app]
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    root = tempfile.mkdtemp(prefix="tablelens-")
    sc.setCheckpointDir(root + "/checkpoints")
    _LOCAL_ROOTS[app] = root
    return root


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on the file system that holds it (local, HDFS, object store)."""
    p, fs = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is a folder on the file system that holds it."""
    p, fs = _hadoop_path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder of intermediate data. Only for folders that the caller itself made just before."""
    p, fs = _hadoop_path(spark, path)
    fs.delete(p, True)


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` committed (its ``_SUCCESS`` marker exists)."""
    return path_exists(spark, path.rstrip("/") + "/_SUCCESS")


def source_version(spark: SparkSession, df: DataFrame, step: str) -> str:
    """Name the version of the data behind ``df`` as transformed by ``step``.

    The name hashes the step with the path, size and modification time of every input
    file, so a new or rewritten input file gives a new version while re-running on the
    same files gives the same one. File statistics are read by the ``binaryFile`` source
    without reading file contents and folded on the executors into one row.
    """
    files = sorted(df.inputFiles())
    h = xxhash.xxh64(step.encode("utf-8"))
    if files:
        stats = (
            spark.read.format("binaryFile")
            .load(files)
            .agg(
                F.count(F.lit(1)).alias("n"),
                F.bit_xor(F.xxhash64("path", "modificationTime", "length")).alias("x"),
            )
            .first()
        )
        h.update(f"{stats['n']}:{stats['x']}".encode("utf-8"))
    return h.hexdigest()


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly under ``path``; empty when ``path`` does not exist."""
    p, fs = _hadoop_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())
