"""Run folders under the cluster's shared checkpoint directory.

Jobs that write intermediate tables, stream checkpoints or report outputs
without an explicit destination take a fresh folder under the directory the
session names in ``spark.checkpoint.dir`` (set on the cluster to shared
storage that survives the loss of any executor). A machine-local temporary
folder would vanish with its executor, so one is only taken when the
session runs on a single machine (a ``local`` master) and names no folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint directory; an error if none is set."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root and spark.sparkContext.master.startswith("local"):
        # A single-machine session: its own disk is the only storage there is.
        root = tempfile.mkdtemp(prefix="sessionlytics-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "no shared checkpoint directory: set spark.checkpoint.dir "
            "(or call sparkContext.setCheckpointDir) to a folder on shared storage"
        )
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder path under the shared checkpoint directory."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on any Hadoop file system the session can reach."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(conf).exists(hpath)


def delete_path(spark: SparkSession, path: str) -> None:
    """Remove a folder this library wrote earlier in the same run."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


def list_dirs(spark: SparkSession, path: str) -> list[tuple[str, bool]]:
    """Sub-folders of ``path`` as (name, has a _SUCCESS marker); empty if none."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(conf)
    if not fs.exists(hpath):
        return []
    out = []
    for st in fs.listStatus(hpath):
        if st.isDirectory():
            p = st.getPath()
            out.append((p.getName(), fs.exists(jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS"))))
    return out


def reliable_checkpoint(df):
    """Materialise ``df`` in the shared checkpoint directory and cut its
    lineage, so later stages (and retries after a lost executor) read the
    stored rows instead of recomputing them.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df, purpose: str):
    """Write ``df`` once as Parquet to a new run folder and read it back, so that
    each later job reads only the columns it needs.
    """
    path = new_run_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, on any Hadoop file system."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def join_small(big, small, on, how: str = "inner"):
    """Join ``big`` with a side expected to be small.

    The small side is written as Parquet first, so it is computed once and Spark
    knows its size in bytes when it chooses between broadcasting and shuffling.
    """
    return big.join(stored(small, "small-side"), on, how)
