"""Session helpers: where jobs may write their tables.

Jobs that must persist a table (a resolved catalog, a container, a stream's
checkpoint) write under the shared folder the cluster names in
``spark.checkpoint.dir``.  When a session has no such setting, the folder
becomes ``_checkpoints`` under the session's warehouse directory, which a
cluster keeps on shared storage too; it is never a machine-local temp folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder configured for this session."""
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.conf.get("spark.checkpoint.dir", None)
        except Exception:
            root = None
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = f"{warehouse.rstrip('/')}/_checkpoints"
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_table_path(spark: SparkSession, label: str) -> str:
    """A fresh, unique location for a table written by one run of a job."""
    return f"{checkpoint_root(spark)}/tessera/{label}-{uuid.uuid4().hex}"


def store(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once as a new Parquet table and return a reader of it.

    A lost executor then costs no recomputation, and all readers see the same rows.
    """
    path = new_table_path(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def finished_folders(spark: SparkSession, pattern: str) -> list[str]:
    """Folders matching ``pattern`` whose write ran to its end, by Spark's success marker."""
    marker = spark._jvm.org.apache.hadoop.fs.Path(f"{pattern}/_SUCCESS")
    found = marker.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(marker)
    return sorted(f.getPath().getParent().toString() for f in found or [])


def complete_copy(spark: SparkSession, path: str) -> DataFrame | None:
    """What ``written_once`` has completed under ``path``, if anything."""
    found = finished_folders(spark, f"{path}/*")
    return spark.read.parquet(found[0]) if found else None


def written_once(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` under ``path`` unless a complete copy is there already, and read it.

    Every attempt writes a folder of its own, and only one that carries Spark's
    success marker is read, so a run that stopped midway leaves nothing behind
    that a later one would trust.
    """
    if complete_copy(spark, path) is None:
        df.write.parquet(f"{path}/{uuid.uuid4().hex}")
    return complete_copy(spark, path)


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` use the configured shared folder."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))


ROWS_PER_BATCH = 1_000
_BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"
_SPARK_DEFAULT = "10000"


def use_small_batches(spark: SparkSession) -> None:
    """Send rows that hold whole texts or vectors to Python in small batches.

    Workers and executors keep the memory of their largest batch, and 10,000
    such rows, Spark's default, take hundreds of megabytes.  A session with
    another batch size keeps its own.
    """
    if spark.conf.get(_BATCH_SETTING) == _SPARK_DEFAULT:
        spark.conf.set(_BATCH_SETTING, str(ROWS_PER_BATCH))


_SHIPPED: set[int] = set()


def ship_library(spark: SparkSession) -> None:
    """Make this package importable in the session's Python workers.

    Operators that run pandas code on executors reference module functions,
    which workers import by name.  This zips the installed package and adds it
    with ``SparkContext.addPyFile``, as ``spark-submit --py-files`` would; it
    runs once per SparkContext.
    """
    import os
    import tempfile
    import zipfile

    sc = spark.sparkContext
    if id(sc) in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    root = os.path.dirname(package_dir)
    archive = os.path.join(tempfile.mkdtemp(prefix="tessera-lib-"), "tessera.zip")
    with zipfile.ZipFile(archive, "w") as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, root))
    sc.addPyFile(archive)
    _SHIPPED.add(id(sc))
