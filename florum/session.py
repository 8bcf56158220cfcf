"""Session helpers: building a session and finding shared working folders."""

from __future__ import annotations

import hashlib
import os
import tempfile
import time
import uuid

from pyspark.sql import SparkSession

# Settings every florum session wants: adaptive execution re-plans shuffles at
# run time (coalescing small partitions, splitting skewed ones) and UTC keeps
# timestamps independent of the machine's zone.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def keep_state_on_disk(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB, on disk and checkpointed, so that it can outgrow memory."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass",
                   "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")


def local_session(cores: int | str = "*", shuffle_partitions: int = 8,
                  app_name: str = "florum", driver_memory: str = "8g") -> SparkSession:
    """A local session for development and tests (never used by the jobs themselves)."""
    builder = (SparkSession.builder.master(f"local[{cores}]").appName(app_name)
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.driver.memory", driver_memory))
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set (to storage every executor can reach).  In a
    local session without it, a fresh folder is created and registered, which is
    only acceptable because local mode has a single machine.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = sc.getCheckpointDir()
        if root:
            # getCheckpointDir returns <dir>/<app uuid>; keep outputs beside it.
            root = os.path.dirname(root.rstrip("/"))
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="florum-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared checkpoint folder for one output."""
    return f"{checkpoint_root(spark)}/florum/{name}-{uuid.uuid4().hex[:12]}"


def job_path(spark: SparkSession, name: str, data_dir: str) -> str:
    """The folder that belongs to job ``name`` over ``data_dir``, the same in every run."""
    return f"{checkpoint_root(spark)}/florum/jobs/{name}-{hashlib.md5(data_dir.encode()).hexdigest()[:12]}"


def next_version(spark: SparkSession, name: str, data_dir: str) -> str:
    """A new version folder for the output of a job; once complete it replaces earlier ones.

    Earlier versions are left alone, so a reader that still has one open is not disturbed.
    """
    return f"{job_path(spark, name, data_dir)}/version-{time.time_ns():020d}-{uuid.uuid4().hex[:6]}"


def mark_complete(spark: SparkSession, path: str) -> None:
    """Mark an output of several parts, such as a saved model, as complete once all of it is written."""
    marker = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    marker.getFileSystem(spark._jsc.hadoopConfiguration()).create(marker, True).close()


def latest_version(spark: SparkSession, name: str, data_dir: str) -> str | None:
    """The newest complete output of a job, or None before its first complete run."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(job_path(spark, name, data_dir))
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(folder):
        return None
    versions = sorted(s.getPath().toString() for s in files.listStatus(folder))
    done = [v for v in versions if files.exists(spark._jvm.org.apache.hadoop.fs.Path(f"{v}/_SUCCESS"))]
    return done[-1] if done else None
