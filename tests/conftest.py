"""Shared fixtures: one local Spark session, DuckDB views over the input tables, row comparison."""

from __future__ import annotations

import datetime as dt
import json
import os
import sys
import tempfile
import time
from decimal import Decimal
from pathlib import Path

import pytest

REPO = Path(__file__).resolve().parents[1]
os.environ["TZ"] = "UTC"
time.tzset()
# Python workers must import the package too.
os.environ["PYTHONPATH"] = os.pathsep.join([str(REPO), os.environ.get("PYTHONPATH", "")]).rstrip(os.pathsep)
if str(REPO) not in sys.path:
    sys.path.insert(0, str(REPO))

INPUT_TABLES = ["index_runs", "block_replies", "receipt_replies", "landed_blocks", "landed_transactions", "landed_receipts", "node_answers"]


def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    from chainsmith.session import apply_recommended_conf

    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("chainsmith-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
        .config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    apply_recommended_conf(session)
    yield session
    session.stop()


def duck(folder: Path):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in INPUT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(value, column: str):
    if value is None:
        return None
    if isinstance(value, Decimal):
        return int(value) if value == value.to_integral_value() else float(value)
    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=dt.timezone.utc)
        return value.astimezone(dt.timezone.utc).isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, column) for v in value)
    if isinstance(value, str) and column in ("logs", "body", "request_body"):
        return json.dumps(json.loads(value), sort_keys=True)
    if isinstance(value, int) and not isinstance(value, bool):
        return int(value)
    return value


def normalize(rows, columns):
    out = []
    for r in rows:
        out.append(tuple(_norm(v, c) for v, c in zip(r, columns)))
    return sorted(out, key=repr)


def assert_same_rows(spark_df, con, sql: str):
    """The Spark result and the DuckDB statement hold the same rows (as a multiset, column by position)."""
    columns = spark_df.columns
    got = normalize([tuple(r) for r in spark_df.collect()], columns)
    want = normalize(con.execute(sql).fetchall(), columns)
    assert len(got) == len(want), f"{len(got)} rows from Spark, {len(want)} from SQL"
    for g, w in zip(got, want):
        assert g == w, f"\nspark: {g}\nsql:   {w}"
