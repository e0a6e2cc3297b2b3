"""Warehouse loads from landed runs: full refresh, high-water append, key upsert.

``current`` is the warehouse view of one entity: every landed row takes part,
the latest-started run wins per landing key.  The full-refresh jobs store it
as sorted tables; every analytic job reads the same definition.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainsmith.operators.joins import sized_broadcast
from chainsmith.operators.latest import latest_per_key
from chainsmith.plans import sql_fragments as _sql
from chainsmith.schemas import INVOCATION_COLUMN, LANDING_KEY, columns
from chainsmith.sources import tables
from chainsmith.sources import warehouse as wh

WAREHOUSE_DATABASE = "chainsmith_warehouse"


def current_from(landed: DataFrame, runs: DataFrame, entity: str) -> DataFrame:
    """Latest record per landing key, entity columns only."""
    return latest_per_key(landed, runs, LANDING_KEY[entity]).select(*columns(entity))


# Session setting naming a database that holds full-refresh tables; analytics then read those.
STORED_WAREHOUSE_CONF = "chainsmith.warehouse.database"


def current(spark: SparkSession, root: str, entity: str) -> DataFrame:
    """The warehouse view of ``entity``.

    When the session names a warehouse database (``chainsmith.warehouse.database``)
    holding the entity's full-refresh table, that sorted table is read, so
    analytics do not redo last-write-wins over every landed run; otherwise the
    view is computed from the landed runs under ``root``.
    """
    database = spark.conf.get(STORED_WAREHOUSE_CONF, None)
    if database:
        table = wh.qualified(database, entity)
        if wh.table_exists(spark, table):
            return wh.read_table(spark, entity, table).select(*columns(entity))
    return current_from(tables.landed(spark, root, entity), tables.runs(spark, root), entity)


def stamped(df: DataFrame, invocation_id: str) -> DataFrame:
    """Append the load's invocation id as the last column (one literal per load)."""
    return df.withColumn(INVOCATION_COLUMN, F.lit(invocation_id))


def full_refresh(spark: SparkSession, root: str, entity: str, invocation_id: str, database: str) -> DataFrame:
    """Rebuild the entity's warehouse table from all landed runs and return the stored table."""
    wh.ensure_database(spark, database)
    table = wh.qualified(database, entity)
    rebuilt = current_from(tables.landed(spark, root, entity), tables.runs(spark, root), entity)
    wh.replace_table(stamped(rebuilt, invocation_id), entity, table)
    return wh.read_table(spark, entity, table)


def full_refresh_blocks(spark: SparkSession, root: str, invocation_id: str = "load-1") -> DataFrame:
    return full_refresh(spark, root, "blocks", invocation_id, WAREHOUSE_DATABASE)


def full_refresh_transactions(spark: SparkSession, root: str, invocation_id: str = "load-1") -> DataFrame:
    return full_refresh(spark, root, "transactions", invocation_id, WAREHOUSE_DATABASE)


def full_refresh_receipts(spark: SparkSession, root: str, invocation_id: str = "load-1") -> DataFrame:
    return full_refresh(spark, root, "receipts", invocation_id, WAREHOUSE_DATABASE)


def lower_median_start(runs: DataFrame, landed: DataFrame):
    """The lower median ``started_at`` of runs present in ``landed`` (one scalar)."""
    present = landed.select("run_id").distinct().join(runs.select("run_id", "started_at"), "run_id")
    lower_median = F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY unix_micros(started_at))")
    micros = present.agg(lower_median.alias("m")).first()["m"]
    return None if micros is None else spark_timestamp_from_micros(micros)


def spark_timestamp_from_micros(micros: int):
    import datetime as _dt

    return _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc) + _dt.timedelta(microseconds=int(micros))


def runs_split(runs: DataFrame, cut) -> tuple[DataFrame, DataFrame]:
    """Runs started at or before ``cut``, and runs started after it."""
    before = runs.where(F.col("started_at") <= F.lit(cut))
    after = runs.where(F.col("started_at") > F.lit(cut))
    return before, after


def _landed_of(landed: DataFrame, some_runs: DataFrame) -> DataFrame:
    return landed.join(sized_broadcast(some_runs.select("run_id")), "run_id", "left_semi")


def rows_after_high_water(source: DataFrame, target: DataFrame | None) -> DataFrame:
    """Source rows strictly newer than the target's latest block time; all rows for an empty target.

    The high-water mark is one scalar, collected so that the filter is a
    literal that reaches the scan.
    """
    if target is None:
        return source
    high = target.agg(F.max("datetime").alias("m")).first()["m"]
    if high is None:
        return source
    return source.where(F.col("datetime") > F.lit(high))


def load_after_high_water(spark: SparkSession, source: DataFrame, table: str, entity: str = "blocks") -> DataFrame:
    """Load into the stored ``table`` only rows newer than its latest block time; returns those rows.

    Blocks are appended.  A newer transaction or receipt replaces the stored row with its key.
    """
    target = wh.read_table(spark, entity, table) if wh.table_exists(spark, table) else None
    rows = rows_after_high_water(source, target)
    if entity == "blocks":
        wh.append_rows(rows, entity, table)
    else:
        wh.upsert_table(rows, entity, table, LANDING_KEY[entity])
    return rows


def record_list(frames: dict[str, DataFrame], *more: str) -> DataFrame:
    """One row per record of several tables: table name, key as text, block hash, number and time."""
    parts = []
    for entity, df in frames.items():
        in_block = ("hash", "number") if entity == "blocks" else ("block_hash", "block_number")
        parts.append(
            df.select(
                F.lit(entity).alias("table_name"),
                F.col(LANDING_KEY[entity]).cast("string").alias("record_key"),
                F.col(in_block[0]).alias("block_hash"),
                F.col(in_block[1]).alias("block_number"),
                "datetime",
                *more,
            )
        )
    return reduce(DataFrame.unionByName, parts)


def incremental_load_transactions_receipts(
    spark: SparkSession, root: str, cut=None, invocation_id: str = "load-2", database: str = "chainsmith_incremental"
) -> DataFrame:
    """Load transactions and receipts newer than those of the runs started by ``cut``; lists the loaded rows."""
    runs = tables.runs(spark, root)
    if cut is None:
        cut = lower_median_start(runs, tables.landed(spark, root, "transactions"))
    wh.ensure_database(spark, database)
    loaded = {}
    for entity in ("transactions", "receipts"):
        landed, table = tables.landed(spark, root, entity), wh.qualified(database, entity)
        before = landed.limit(0) if cut is None else _landed_of(landed, runs_split(runs, cut)[0])
        wh.replace_table(stamped(current_from(before, runs, entity), "load-1"), entity, table)
        source = stamped(current_from(landed, runs, entity), invocation_id)
        loaded[entity] = load_after_high_water(spark, source, table, entity)
    return record_list(loaded, INVOCATION_COLUMN)


INCREMENTAL_COLUMNS = ["number", "hash", "datetime", "gas_used", "base_fee_per_gas", "parent_hash", "transaction_hashes"]


def incremental_load_high_water(spark: SparkSession, root: str, cut=None, invocation_id: str = "load-2") -> DataFrame:
    """Blocks a high-water incremental load appends to a warehouse built from runs started by ``cut``."""
    runs = tables.runs(spark, root)
    landed = tables.landed(spark, root, "blocks")
    if cut is None:
        cut = lower_median_start(runs, landed)
    before, _ = runs_split(runs, cut)
    target = current_from(_landed_of(landed, before), runs, "blocks")
    source = current_from(landed, runs, "blocks")
    rows = rows_after_high_water(source, target)
    return stamped(rows, invocation_id).select(*INCREMENTAL_COLUMNS, INVOCATION_COLUMN)


UPSERT_COLUMNS = ["number", "hash", "datetime", "gas_used", "parent_hash", "transaction_hashes"]


def upsert_load_by_key(spark: SparkSession, root: str, cut=None, key: str = "hash") -> DataFrame:
    """Blocks of runs started after ``cut`` merged by ``key`` into the warehouse built from earlier runs."""
    runs = tables.runs(spark, root)
    landed = tables.landed(spark, root, "blocks")
    if cut is None:
        cut = lower_median_start(runs, landed)
    before, after = runs_split(runs, cut)
    target = stamped(current_from(_landed_of(landed, before), runs, "blocks"), "load-1")
    source = stamped(current_from(_landed_of(landed, after), runs, "blocks"), "load-2")
    return wh.merge_by_key(target, source, key).select(*UPSERT_COLUMNS, INVOCATION_COLUMN)


# DuckDB statements of the expected results (inputs registered as views under their table names).
def _refresh_sql(entity: str, table: str, key: str) -> str:
    cols = ", ".join(f'"{c}"' for c in columns(entity))
    return f"""WITH {_sql.latest_per_key_cte("cur", table, key)}
SELECT {cols}, 'load-1' AS _invocation_id FROM cur"""


REFRESHED_BLOCKS_SQL = _refresh_sql("blocks", "landed_blocks", "number")
REFRESHED_TRANSACTIONS_SQL = _refresh_sql("transactions", "landed_transactions", "hash")
REFRESHED_RECEIPTS_SQL = _refresh_sql("receipts", "landed_receipts", "transaction_hash")

_CUT_CTE = """cut AS (
  SELECT quantile_disc(r.started_at, 0.5) AS cut
  FROM (SELECT DISTINCT run_id FROM landed_blocks) p JOIN index_runs r USING (run_id))"""

_TARGET_CTE = """target AS (
  SELECT l.* FROM landed_blocks l JOIN index_runs r USING (run_id), cut
  WHERE r.started_at <= cut.cut
  QUALIFY row_number() OVER (PARTITION BY l.number ORDER BY r.started_at DESC, l.run_id DESC) = 1)"""

_INCREMENTAL_COLS = ", ".join(f'"{c}"' for c in INCREMENTAL_COLUMNS)
_UPSERT_COLS = ", ".join(f'"{c}"' for c in UPSERT_COLUMNS)

HIGH_WATER_APPEND_SQL = f"""WITH {_CUT_CTE}, {_TARGET_CTE},
{_sql.latest_per_key_cte("source", "landed_blocks", "number")},
mark AS (SELECT max(datetime) AS m FROM target)
SELECT {_INCREMENTAL_COLS}, 'load-2' AS _invocation_id FROM source, mark
WHERE mark.m IS NULL OR source.datetime > mark.m"""

KEY_UPSERT_MERGE_SQL = f"""WITH {_CUT_CTE}, {_TARGET_CTE},
source AS (
  SELECT l.* FROM landed_blocks l JOIN index_runs r USING (run_id), cut
  WHERE r.started_at > cut.cut
  QUALIFY row_number() OVER (PARTITION BY l.number ORDER BY r.started_at DESC, l.run_id DESC) = 1)
SELECT {_UPSERT_COLS}, 'load-2' AS _invocation_id FROM source
UNION ALL
SELECT {_UPSERT_COLS}, 'load-1' FROM target WHERE hash NOT IN (SELECT hash FROM source)"""

_TARGETS = {"transactions": ("landed_transactions", "hash"), "receipts": ("landed_receipts", "transaction_hash")}
NEWER_RECORDS_SQL = " UNION ALL ".join(
    f"""SELECT * FROM (WITH cut AS (
  SELECT quantile_disc(r.started_at, 0.5) AS cut
  FROM (SELECT DISTINCT run_id FROM landed_transactions) p JOIN index_runs r USING (run_id)),
target AS (
  SELECT l.datetime FROM {table} l JOIN index_runs r USING (run_id), cut WHERE r.started_at <= cut.cut
  QUALIFY row_number() OVER (PARTITION BY l."{key}" ORDER BY r.started_at DESC, l.run_id DESC) = 1),
{_sql.latest_per_key_cte("source", table, key)}
SELECT '{entity}' AS table_name, "{key}" AS record_key, block_hash, block_number, datetime, 'load-2' AS _invocation_id
FROM source WHERE datetime > coalesce((SELECT max(datetime) FROM target), '-infinity'::TIMESTAMPTZ))"""
    for entity, (table, key) in _TARGETS.items()
)
