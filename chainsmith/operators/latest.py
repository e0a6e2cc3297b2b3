"""Last write wins: keep one record per landing key, from the latest-started run.

Runs are ordered by ``started_at`` from ``index_runs``, ties by the larger
``run_id``.  Rows of one run with the same key are copies of one record (a
landing file picked up twice), so any of them may stand for it.

``row_number() == 1`` over the key lets Spark place a partial group limit
before the shuffle: every map task forwards at most one row per key, so a key
landed by very many runs never piles up in one reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainsmith.operators.joins import sized_broadcast


def with_run_order(df: DataFrame, runs: DataFrame) -> DataFrame:
    """Attach each row's run ``started_at`` (null for a run missing from ``runs``).

    ``runs`` has one narrow row per run and is broadcast behind a row-count
    check, so the landed rows are not shuffled on run_id.
    """
    order = runs.select("run_id", F.col("started_at").alias("_run_started_at"))
    return df.join(sized_broadcast(order), "run_id", "left")


def latest_per_key(df: DataFrame, runs: DataFrame, key: str | list[str], prefer: str | None = None) -> DataFrame:
    """One row per key value: the one from the latest-started run (ties: larger run_id).

    Within one run, the row with the largest value in the column ``prefer``
    wins.  The result keeps the input's columns (run_id included).
    """
    keys = [key] if isinstance(key, str) else list(key)
    ordered = with_run_order(df, runs)
    order = [F.col("_run_started_at").desc_nulls_last(), F.col("run_id").desc_nulls_last()]
    if prefer is not None:
        order.append(F.col(prefer).desc_nulls_last())
    w = Window.partitionBy(*keys).orderBy(*order)
    return (
        ordered.withColumn("_rank", F.row_number().over(w))
        .where(F.col("_rank") == 1)
        .drop("_rank", "_run_started_at")
    )
