"""Joins against small per-run tables, broadcast only behind a size check.

Run-level tables (one row per indexing run) grow with the data.  While such a
side has at most ``MAX_BROADCAST_ROWS`` rows it is broadcast, so the large
side is never shuffled on ``run_id`` (where one run may hold a large share of
all rows).  Beyond that bound the join is left to Spark: a sort-merge join
whose skewed partitions adaptive execution splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# About 50 bytes per narrow row in the broadcast hash table: a bound of a few tens of MB.
MAX_BROADCAST_ROWS = 500_000


def sized_broadcast(small: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``small`` marked for broadcast when its row count is within ``max_rows``; unchanged otherwise."""
    return F.broadcast(small) if small.limit(max_rows + 1).count() <= max_rows else small


def join_runs(df: DataFrame, runs: DataFrame, columns: list[str], how: str = "left") -> DataFrame:
    """Join run attributes (``columns`` of ``runs``) onto ``df`` by run_id."""
    return df.join(sized_broadcast(runs.select("run_id", *columns)), "run_id", how)
