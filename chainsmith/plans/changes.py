"""What a load changed: the records it added or replaced in the warehouse, so that tables built on them can follow."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainsmith.operators.joins import sized_broadcast
from chainsmith.operators.latest import latest_per_key
from chainsmith.plans.warehouse import lower_median_start, runs_split
from chainsmith.schemas import LANDING_KEY, columns
from chainsmith.sources import tables

ENTITIES = ("blocks", "transactions", "receipts")


def changed_records(landed: DataFrame, runs: DataFrame, known_runs: DataFrame, entity: str) -> DataFrame:
    """Records that a warehouse built from ``known_runs`` lacks or holds with other values, against one of all runs.

    Only a record that a further run landed can differ, so the old records are looked up for those keys alone.
    """
    key, cols = LANDING_KEY[entity], columns(entity)
    known = sized_broadcast(known_runs.select("run_id"))
    new = latest_per_key(landed, runs, key).join(known, "run_id", "left_anti")
    rivals = landed.join(known, "run_id", "left_semi").join(new.select(key), key, "left_semi")
    old = latest_per_key(rivals, runs, key).select(key, F.struct(*(F.col(f"`{c}`") for c in cols)).alias("_old"))
    in_block = ("hash", "number") if entity == "blocks" else ("block_hash", "block_number")
    same = F.struct(*(F.col(f"`{c}`") for c in cols)).eqNullSafe(F.col("_old"))
    return new.join(old, key, "left").where(~same).select(
        F.lit(entity).alias("table_name"),
        F.col(key).cast("string").alias("record_key"),
        F.when(F.col("_old").isNull(), "added").otherwise("replaced").alias("change"),
        F.col(in_block[0]).alias("block_hash"),
        F.col(in_block[1]).alias("block_number"),
        F.col("_old")[in_block[0]].alias("old_block_hash"),
    )


def load_changes(spark: SparkSession, root: str, cut=None) -> DataFrame:
    """Records of the three tables that the runs started after ``cut`` added or replaced.

    By default half of the runs that landed blocks, the earlier ones, count as loaded before.
    """
    runs = tables.runs(spark, root)
    if cut is None:
        cut = lower_median_start(runs, tables.landed(spark, root, "blocks"))
    known = runs.limit(0) if cut is None else runs_split(runs, cut)[0]
    return reduce(DataFrame.unionByName, (changed_records(tables.landed(spark, root, e), runs, known, e) for e in ENTITIES))


def _changes_sql(entity: str) -> str:
    key = LANDING_KEY[entity]
    block_hash, number = ("hash", "number") if entity == "blocks" else ("block_hash", "block_number")
    differs = " OR ".join(f'n."{c}" IS DISTINCT FROM o."{c}"' for c in columns(entity))
    latest = f"""SELECT l.* FROM landed_{entity} l LEFT JOIN index_runs r USING (run_id) {{}}
  QUALIFY row_number() OVER (PARTITION BY l."{key}" ORDER BY r.started_at DESC NULLS LAST, l.run_id DESC) = 1"""
    return f"""SELECT '{entity}' AS table_name, n."{key}"::VARCHAR AS record_key,
       CASE WHEN o."{key}" IS NULL THEN 'added' ELSE 'replaced' END AS change,
       n.{block_hash} AS block_hash, n.{number} AS block_number, o.{block_hash} AS old_block_hash
FROM ({latest.format("")}) n LEFT JOIN ({latest.format("WHERE r.started_at <= (SELECT cut FROM cut)")}) o ON n."{key}" = o."{key}"
WHERE o."{key}" IS NULL OR {differs}"""


# DuckDB statement of the expected result.
CHANGED_RECORDS_SQL = f"""WITH cut AS (
  SELECT quantile_disc(r.started_at, 0.5) AS cut
  FROM (SELECT DISTINCT run_id FROM landed_blocks) p JOIN index_runs r USING (run_id))
{" UNION ALL ".join(_changes_sql(entity) for entity in ENTITIES)}"""
