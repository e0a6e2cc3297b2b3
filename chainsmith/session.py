"""Session settings and the shared folder used for staged data.

Jobs that cut lineage or stage a table before replacing another write under
the folder named by ``spark.checkpoint.dir``.  On a cluster that folder is on
shared storage, so a lost executor never takes staged data with it.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark.sql import SparkSession
from pyspark.util import inheritable_thread_target

# Settings every job relies on: UTC times, adaptive execution with skew-join
# splitting, and dynamic partition overwrite so a rerun replaces only the
# partitions (landing runs, block ranges) it writes.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.ansi.enabled": "true",
    # Rows may hold whole texts or replies: a batch handed to Python is bounded by its bytes, not only by its rows.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    # Nodes may repeat a key in an object; that is still JSON, and the last value counts.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Tables hold a folder for each run: a task lists many of them, as by default each of thousands gets a task of its own.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
}


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set the runtime settings the jobs assume (all are session-level)."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for staged tables: the session's ``spark.checkpoint.dir``."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder on shared storage"
        )
    return path.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, never reused folder under the shared folder, for one job's output."""
    return f"{shared_dir(spark)}/chainsmith/{name}-{uuid.uuid4().hex}"


def side_by_side(spark: SparkSession, job: Callable[[str], Any], tables: Iterable[str]) -> dict[str, Any]:
    """Run ``job`` for several tables at once and return its results by table.

    Each starts its Spark jobs from a thread of its own: while one is planned or committed, the others keep the executors
    busy.  All have ended when this returns; the first failure is raised.
    """
    names = list(tables)
    with ThreadPoolExecutor(len(names)) as pool:
        running = {name: pool.submit(inheritable_thread_target(spark)(job), name) for name in names}
    return {name: run.result() for name, run in running.items()}


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` write under the session's ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir(spark))


def checkpoint_if_configured(df):
    """Cut lineage with a reliable checkpoint when the session names a shared checkpoint folder.

    Without one the frame is returned as it is and recomputed where it is reused.
    """
    spark = df.sparkSession
    if spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir():
        ensure_checkpoint_dir(spark)
        return df.checkpoint(eager=True)
    return df
