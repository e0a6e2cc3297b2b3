"""Landing jobs: land typed records as JSON Lines per run and read them back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chainsmith.session import scratch_path
from chainsmith.sources import landing, tables

ROUND_TRIP_COLUMNS = ["run_id", "transaction_hash", "block_number", "status", "logs", "contract_address", "to", "datetime"]


def land_and_read(spark: SparkSession, records: DataFrame, entity: str, root: str) -> DataFrame:
    """Land ``records`` under ``root`` as JSON Lines, one folder per run, and read every folder back."""
    landing.land(records, entity, root)
    return landing.read_landing(spark, [f"{root.rstrip('/')}/{entity}"], entity, "lines")


def landing_round_trip_receipts(spark: SparkSession, root: str) -> DataFrame:
    """Landed receipts written as JSON Lines (logs as JSON objects) and read back unchanged."""
    records = tables.landed(spark, root, "receipts")
    folder = scratch_path(spark, "landing-receipts")
    return land_and_read(spark, records, "receipts", folder).select(*ROUND_TRIP_COLUMNS)


# DuckDB statement of the expected result: the round trip returns the landed rows unchanged.
LANDED_RECEIPTS_ROUND_TRIP_SQL = """SELECT run_id, transaction_hash, block_number, status, logs, contract_address, "to", datetime
FROM landed_receipts"""
