"""Session-level helpers: table loading and the shared work folder.

Jobs that must write (exports, maintained tables, stream sinks, checkpoints) write below the folder the cluster
names in ``spark.checkpoint.dir``. That folder is shared by all executors, so written output survives the loss of
any one of them. The helpers change no session setting, except that a local-mode session without a
checkpoint folder is given a fresh one.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Load one landed table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, asked of the path's own file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    A local-mode session without one gets a fresh folder of its own; on a cluster this raises when none is
    named, since a machine-local folder is not shared by the executors.
    """
    root = None
    try:
        root = spark.sparkContext.getCheckpointDir()
    except Exception:
        root = None
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root and spark.sparkContext.master.startswith("local"):
        # A local session runs on one machine, so a fresh folder of its own is shared by all its tasks.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="feedframe-"))
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs that write need a folder shared by the cluster "
            "(set it on the cluster, or call SparkContext.setCheckpointDir)"
        )
    return root.rstrip("/")


def work_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder for one run of ``job`` below the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/feedframe/{job}-{uuid.uuid4().hex[:12]}"


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's configured shuffle width, used as the default number of range buckets."""
    value = spark.conf.get("spark.sql.shuffle.partitions", "200")
    try:
        return max(1, int(value))
    except ValueError:
        return 200
