"""Session helpers: where jobs keep intermediate tables.

Jobs cut long lineage by writing to the shared folder the cluster names in
``spark.checkpoint.dir``.  On a cluster that setting must be present; in a
local session without it, a private folder is created and registered.
"""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if not conf:
        conf = sc.getConf().get("spark.checkpoint.dir", None)
    if not conf:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder shared by all executors")
        conf = tempfile.mkdtemp(prefix="hirelytics-ckpt-")
    sc.setCheckpointDir(conf)
    return sc.getCheckpointDir() or conf


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh folder name under the shared checkpoint folder."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{label}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of ``df`` by writing it as a Parquet table in the
    shared checkpoint folder and reading it back, so that a lost executor
    recomputes from the saved copy rather than from the sources.  One write
    job (a reliable checkpoint needs two), and later scans read compressed
    columns with pruning."""
    spark = df.sparkSession
    path = scratch_path(spark, "stage")
    df.write.mode("errorifexists").parquet(path)
    # The schema is known, so reading back needs no footer inference.
    return spark.read.schema(df.schema).parquet(path)


def stopped_after(spark: SparkSession, seconds: float, group: str, job: Callable[[], None]) -> bool:
    """Run ``job``, but refuse all Spark work of the job group ``group`` after so many seconds,
    wherever it then is.  Returns whether it was stopped."""
    context, stopped = spark.sparkContext, threading.Event()

    def stop() -> None:
        stopped.set()
        context._jsc.sc().cancelJobGroupAndFutureJobs(group)

    timer = threading.Timer(seconds, stop)
    timer.start()
    try:
        job()
    except Exception:
        if not stopped.is_set():
            raise
        return True
    finally:
        timer.cancel()
    return False
