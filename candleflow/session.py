"""Session settings every job relies on."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC.

    Candle times are epoch seconds and every calendar part in this library is a
    UTC part; most helpers compute days without the session zone, but dates
    rendered from ``TIMESTAMP`` columns still follow it.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs that keep state (stream checkpoints, sink tables, lineage cuts) put it
    below this folder. It must be a shared file system on a cluster, so the
    library never invents one: callers (or tests) set it when it is unset.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        # A local-mode session has one machine: a fresh local folder is shared
        # by construction. It is set once, so later jobs reuse it.
        import tempfile

        root = tempfile.mkdtemp(prefix="run-")
        spark.conf.set("spark.checkpoint.dir", root)
    if root and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(SparkSession.builder.config('spark.checkpoint.dir', ...))"
        )
    return root


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh sub-folder of the checkpoint root for one run of one job."""
    root = checkpoint_root(spark)
    return os.path.join(root, f"{name}-{uuid.uuid4().hex[:12]}")


def computed_once(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a fresh work folder and read from there, for frames that several jobs use."""
    folder = new_work_dir(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def ship_code() -> None:
    """Let Python workers run this package's functions without installing it.

    Functions handed to ``applyInPandas`` and friends are pickled by value, so
    executors need only PySpark, pandas and NumPy. Deployments that install the
    package on every node (or pass it with ``--py-files``) lose nothing.
    """
    import sys

    from pyspark import cloudpickle

    pkg = sys.modules[__name__.split(".")[0]]
    try:
        cloudpickle.register_pickle_by_value(pkg)
    except ValueError:
        pass


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS, object store)."""
    p, fs = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def make_dirs(spark: SparkSession, path: str) -> None:
    p, fs = _hadoop_path(spark, path)
    fs.mkdirs(p)
