"""Warehouse tables: sorted Parquet tables in the Spark catalog, partitioned by block range.

* ``replace_table`` rebuilds a table as a whole (full refresh).
* ``append_rows`` appends without touching stored rows (high-water loads).
* ``upsert_table`` merges incoming rows by key as a keyed table: the merged
  rows of the affected block ranges are staged first, then only those ranges
  are swapped in, and ranges left empty are dropped.

Rows are range-partitioned and sorted on the entity's sort key before every
write, so Parquet min/max statistics skip row groups for block-range filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainsmith.schemas import INVOCATION_COLUMN, SORT_KEY, columns
from chainsmith.session import shared_dir
from chainsmith.sources.keyed_store import number_range, replace_keys

# Blocks per storage partition; a rewrite of a few blocks touches one such range.
BLOCK_RANGE_SIZE = 100_000
RANGE_COLUMN = "block_range"
TABLE_NAMES = {"blocks": "raw_blocks", "transactions": "raw_transactions", "receipts": "raw_receipts"}


def ensure_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    """Create the warehouse database, by default under the shared folder."""
    if location is None:
        location = f"{shared_dir(spark)}/chainsmith/warehouse/{database}.db"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")


def qualified(database: str, entity: str) -> str:
    return f"`{database}`.`{TABLE_NAMES[entity]}`"


def _number_column(entity: str) -> str:
    return SORT_KEY[entity][0]


def with_range(df: DataFrame, entity: str) -> DataFrame:
    number = F.col(_number_column(entity))
    return df.withColumn(RANGE_COLUMN, F.floor(number / F.lit(BLOCK_RANGE_SIZE)).cast("long"))


def _sorted_for_write(df: DataFrame, entity: str) -> DataFrame:
    key = list(SORT_KEY[entity])
    ranged = with_range(df, entity)
    return ranged.repartitionByRange(*key).sortWithinPartitions(RANGE_COLUMN, *key)


def table_columns(entity: str) -> list[str]:
    return columns(entity) + [INVOCATION_COLUMN]


def replace_table(df: DataFrame, entity: str, table: str) -> None:
    """Replace ``table`` as a whole with ``df`` (entity columns plus ``_invocation_id``)."""
    (
        _sorted_for_write(df.select(*table_columns(entity)), entity)
        .write.mode("overwrite")
        .partitionBy(RANGE_COLUMN)
        .format("parquet")
        .saveAsTable(table)
    )


def read_table(spark: SparkSession, entity: str, table: str) -> DataFrame:
    return spark.table(table).select(*table_columns(entity))


def table_exists(spark: SparkSession, table: str) -> bool:
    return spark.catalog.tableExists(table.replace("`", ""))


def append_rows(df: DataFrame, entity: str, table: str) -> None:
    """Append rows; creates the table when it does not exist yet."""
    spark = df.sparkSession
    rows = _sorted_for_write(df.select(*table_columns(entity)), entity)
    if table_exists(spark, table):
        rows.select(*spark.table(table).columns).write.insertInto(table)
    else:
        rows.write.mode("append").partitionBy(RANGE_COLUMN).format("parquet").saveAsTable(table)


def merge_by_key(target: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """Every source row, plus each target row whose key value the source lacks."""
    kept = target.join(source.select(key).distinct(), key, "left_anti")
    return source.unionByName(kept)


def upsert_table(source: DataFrame, entity: str, table: str, key: str) -> None:
    """Merge ``source`` into ``table`` by ``key``, rewriting only the block ranges it touches."""
    rows = source.select(*table_columns(entity))
    in_range, order = number_range(_number_column(entity)), list(SORT_KEY[entity])
    replace_keys(source.sparkSession, table, rows, rows.select(key), [key], in_range, RANGE_COLUMN, order)
