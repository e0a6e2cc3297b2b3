"""Index ranges of blocks from their nodes in one job: call the node, save the replies, type and land the records.

Each command is an indexing run: an endpoint, a first number and a count.  All commands are worked on at once, with a
limit on the calls to one endpoint.  The node is called once for all outputs: everything is derived from the saved
replies, so a job that failed halfway can be finished with ``index_replies`` without asking again.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chainsmith.functions import rpc
from chainsmith.operators.joins import sized_broadcast
from chainsmith.operators.ranges import expand_ranges
from chainsmith.plans import sql_fragments as _sql
from chainsmith.plans.index_job import IndexOutputs, index_replies
from chainsmith.plans.warehouse import record_list
from chainsmith.sources import rpc_fetch
from chainsmith.sources.landing import read_landing

ENTITIES = ("blocks", "transactions", "receipts")
SAVED_SCHEMA = T.StructType([T.StructField("reply_id", T.LongType()), *rpc_fetch.REPLY_SCHEMA])


def call_requests(commands: DataFrame) -> DataFrame:
    """The two calls for each number that the commands (``run_id``, ``endpoint``, ``start_number``, ``block_count``) ask for."""
    methods = F.explode(F.array(*map(F.lit, rpc.METHODS))).alias("method")
    return expand_ranges(commands, ["endpoint"]).select("*", methods).withColumn("body", rpc.request_body("method", "number"))


def index_from_node(
    spark: SparkSession,
    commands: DataFrame,
    out_root: str,
    fetch: Callable[[DataFrame], DataFrame] | None = None,
    calls_per_endpoint: int = 4,
) -> DataFrame:
    """Index all ``commands`` (also with ``started_at``) into ``out_root``; lists the records landed for them.

    ``fetch`` turns requests into replies, over HTTP by default.  Next to the replies, ``out_root`` gets the outputs of
    ``index_replies``: typed tables, landing folders, rejected numbers with stage and reason, and counts per run.  A
    command that accepts nothing leaves the others alone, and one that is given again replaces its own outputs.
    """
    if fetch is None:
        def fetch(requests: DataFrame) -> DataFrame:
            return rpc_fetch.fetch_replies(requests, calls_per_endpoint=calls_per_endpoint)

    out = IndexOutputs(out_root)
    replies = fetch(call_requests(commands)).withColumn("reply_id", F.monotonically_increasing_id())
    saved = out.table(f"replies/{uuid.uuid4().hex}")  # a folder for each job, so that all replies ever got stay readable
    replies.write.parquet(saved)
    replies = spark.read.schema(SAVED_SCHEMA).parquet(saved)
    by_method = [replies.where(F.col("method") == method) for method in rpc.METHODS]
    index_replies(spark, *by_method, commands, out_root)
    asked = sized_broadcast(commands.select("run_id").distinct())
    landed = {e: read_landing(spark, [f"{out.landing}/{e}"], e, "lines").join(asked, "run_id", "left_semi") for e in ENTITIES}
    return record_list(landed, "run_id").select("run_id", "table_name", "record_key", "block_hash", "block_number", "datetime")


def index_blocks(
    spark: SparkSession, endpoint: str, out_root: str, start_number: int = 1, block_count: int = 1, run_id: int = 1, **options
) -> DataFrame:
    """Index one range of blocks from one node, by default its block 1; ``options`` are those of :func:`index_from_node`."""
    command = spark.range(1).select(
        F.lit(run_id).cast("long").alias("run_id"), F.lit(endpoint).alias("endpoint"), F.current_timestamp().alias("started_at"),
        F.lit(start_number).cast("long").alias("start_number"), F.lit(block_count).cast("long").alias("block_count"),
    )
    return index_from_node(spark, command, out_root, **options)


def _last_sql(entity: str, rows: str, key: str, block_hash: str, number: str) -> str:
    return f"""SELECT run_id, '{entity}' AS table_name, {key}::VARCHAR AS record_key, {block_hash} AS block_hash, {number} AS block_number, datetime
FROM {rows} QUALIFY row_number() OVER (PARTITION BY run_id, {key} ORDER BY requested_number DESC, place DESC) = 1"""


# DuckDB: the typed records of accepted numbers with their place, for statements that start with the paired replies.
PLACED_RECORDS_CTES = f"""tx_rows AS (
  SELECT a.run_id, a.requested_number, u.i AS place, {_sql.typed("u.t", "transactions")}
  FROM accepted a, (SELECT unnest(json_extract(a.block_result, '$.transactions[*]')) AS t, generate_subscripts(json_extract(a.block_result, '$.transactions[*]'), 1) AS i) u),
rc_rows AS (
  SELECT a.run_id, a.requested_number, u.i AS place, {_sql.typed("u.r", "receipts")}
  FROM accepted a, (SELECT unnest(json_extract(a.receipts_result, '$[*]')) AS r, generate_subscripts(json_extract(a.receipts_result, '$[*]'), 1) AS i) u),
placed_blocks AS (SELECT *, 0 AS place FROM accepted_blocks),
placed_transactions AS ({_sql.with_time("tx_rows")}),
placed_receipts AS ({_sql.with_time("rc_rows")})"""

# DuckDB statement of the expected result, with the saved replies as the node's answers.
LANDED_FROM_NODE_SQL = f"""WITH asked AS (
  SELECT run_id, unnest(range(start_number, start_number + block_count)) AS n FROM index_runs WHERE block_count > 0),
{_sql.PAIRED_CTES.replace("accepted AS (SELECT * FROM paired WHERE", "accepted AS (SELECT paired.* FROM paired JOIN asked ON asked.run_id = paired.run_id AND asked.n = paired.requested_number WHERE")},
{PLACED_RECORDS_CTES}
{_last_sql("blocks", "placed_blocks", "number", "hash", "number")}
UNION ALL {_last_sql("transactions", "placed_transactions", "hash", "block_hash", "block_number")}
UNION ALL {_last_sql("receipts", "placed_receipts", "transaction_hash", "block_hash", "block_number")}"""
