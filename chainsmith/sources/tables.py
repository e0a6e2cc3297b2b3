"""Reading the input tables: saved replies, runs and landed records (Parquet).

Every reader returns a lazy scan; Catalyst prunes the columns a job does not
use and pushes its filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

INPUT_TABLES = (
    "index_runs",
    "block_replies",
    "receipt_replies",
    "landed_blocks",
    "landed_transactions",
    "landed_receipts",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One input table under ``root`` (a folder holding ``<name>.parquet``)."""
    return spark.read.parquet(table_path(root, name))


def runs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "index_runs")


def block_replies(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "block_replies")


def receipt_replies(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "receipt_replies")


def landed(spark: SparkSession, root: str, entity: str) -> DataFrame:
    """Landed records of ``entity`` ('blocks', 'transactions' or 'receipts'), every run."""
    return read_table(spark, root, f"landed_{entity}")
