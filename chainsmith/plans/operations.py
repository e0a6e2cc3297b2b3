"""Node and run operations: how each endpoint fails, how fast it answers, whether retries help."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chainsmith.operators import replies as rp
from chainsmith.operators.joins import sized_broadcast
from chainsmith.plans import sql_fragments as _sql
from chainsmith.plans.indexing import classified_replies, paired_replies
from chainsmith.sources import tables

# Rank accuracy of the latency and gas price sketches: 1 / 10000 of the group size.
PERCENTILE_ACCURACY = 10_000


def _endpoints(spark: SparkSession, root: str) -> DataFrame:
    return sized_broadcast(tables.runs(spark, root).select("run_id", "endpoint"))


def rpc_error_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Reply outcomes per endpoint and call, retries included, with each outcome's share."""
    replies = classified_replies(spark, root).select("run_id", "source", "outcome")
    counts = replies.join(_endpoints(spark, root), "run_id", "left").groupBy("endpoint", "source", "outcome").agg(
        F.count("*").alias("n")
    )
    total = F.sum("n").over(Window.partitionBy("endpoint", "source"))
    return counts.withColumn("share", F.col("n") / total)


def rpc_latency_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile latency per endpoint and call (mergeable sketches)."""
    replies = classified_replies(spark, root).select("run_id", "source", "elapsed_ms")
    q = F.percentile_approx("elapsed_ms", [0.5, 0.9, 0.99], PERCENTILE_ACCURACY)
    out = replies.join(_endpoints(spark, root), "run_id", "left").groupBy("endpoint", "source").agg(
        F.count("*").alias("n"), q.alias("q")
    )
    return out.select("endpoint", "source", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def retry_report(spark: SparkSession, root: str) -> DataFrame:
    """Calls repeated within a run, with first and last outcome and whether the retry recovered."""
    replies = classified_replies(spark, root).select("source", "run_id", "requested_number", "received_at", "reply_id", "outcome")
    order = F.struct("received_at", "reply_id")
    out = (
        replies.groupBy("source", "run_id", "requested_number")
        .agg(
            F.count("*").alias("attempts"),
            F.min_by("outcome", order).alias("first_outcome"),
            F.max_by("outcome", order).alias("last_outcome"),
        )
        .where(F.col("attempts") > 1)
    )
    return out.withColumn("recovered", F.col("last_outcome") == rp.OK)


def run_rejection_rates(spark: SparkSession, root: str) -> DataFrame:
    """Per endpoint: runs, requested and rejected numbers, split by failing stage."""
    paired = paired_replies(spark, root)
    block_failed = F.col("block_reason").isNotNull()
    receipts_failed = ~block_failed & F.col("receipts_reason").isNotNull()
    per_run = paired.groupBy("run_id").agg(
        F.count("*").alias("requested"),
        F.count_if(block_failed).alias("rejected_block"),
        F.count_if(receipts_failed).alias("rejected_receipts"),
    )
    out = per_run.join(_endpoints(spark, root), "run_id", "left").groupBy("endpoint").agg(
        F.count("*").alias("runs"),
        F.sum("requested").cast("long").alias("requested"),
        F.sum(F.col("rejected_block") + F.col("rejected_receipts")).cast("long").alias("rejected"),
        F.sum("rejected_block").cast("long").alias("rejected_block"),
        F.sum("rejected_receipts").cast("long").alias("rejected_receipts"),
    )
    share = F.when(F.col("requested") == 0, F.lit(0.0)).otherwise(F.col("rejected") / F.col("requested"))
    return out.withColumn("rejected_share", share.cast("double"))


# DuckDB statements of the expected results (inputs registered as views under their table names).
_REPLIES = f"""replies AS (
  SELECT 'block' AS source, reply_id, run_id, requested_number, received_at, elapsed_ms, {_sql.outcome()} AS outcome
  FROM block_replies
  UNION ALL
  SELECT 'receipts', reply_id, run_id, requested_number, received_at, elapsed_ms, {_sql.outcome()} FROM receipt_replies)"""

OUTCOME_SHARES_SQL = f"""WITH {_REPLIES},
c AS (SELECT r.endpoint, p.source, p.outcome, count(*) AS n FROM replies p LEFT JOIN index_runs r USING (run_id) GROUP BY ALL)
SELECT endpoint, source, outcome, n, n::DOUBLE / sum(n) OVER (PARTITION BY endpoint, source) AS share FROM c"""

REPEATED_CALLS_SQL = f"""WITH {_REPLIES}
SELECT source, run_id, requested_number, count(*) AS attempts,
       arg_min(outcome, (received_at, reply_id)) AS first_outcome, arg_max(outcome, (received_at, reply_id)) AS last_outcome,
       arg_max(outcome, (received_at, reply_id)) = 'ok' AS recovered
FROM replies GROUP BY source, run_id, requested_number HAVING count(*) > 1"""

ENDPOINT_REJECTIONS_SQL = f"""WITH {_sql.PAIRED_CTES},
per_run AS (
  SELECT run_id, count(*) AS requested, count(*) FILTER (WHERE block_reason IS NOT NULL) AS rb,
         count(*) FILTER (WHERE block_reason IS NULL AND receipts_reason IS NOT NULL) AS rr
  FROM paired GROUP BY run_id)
SELECT r.endpoint, count(*) AS runs, sum(requested)::BIGINT AS requested, sum(rb + rr)::BIGINT AS rejected,
       sum(rb)::BIGINT AS rejected_block, sum(rr)::BIGINT AS rejected_receipts,
       CASE WHEN sum(requested) = 0 THEN 0.0 ELSE sum(rb + rr)::DOUBLE / sum(requested) END AS rejected_share
FROM per_run p LEFT JOIN index_runs r USING (run_id) GROUP BY r.endpoint"""


def run_durations(spark: SparkSession, root: str) -> DataFrame:
    """Per indexing run: requested blocks, seconds from start to finish, and blocks per second.

    Unfinished runs have null duration and rate; a zero-length run has a null rate.
    """
    runs = tables.runs(spark, root)
    seconds = (F.unix_micros("finished_at") - F.unix_micros("started_at")) / 1_000_000
    return runs.select(
        "run_id",
        "endpoint",
        F.col("block_count").alias("requested"),
        seconds.cast("double").alias("duration_seconds"),
        F.when(seconds > 0, F.col("block_count") / seconds).cast("double").alias("blocks_per_second"),
    )


RUN_DURATIONS_SQL = """SELECT run_id, endpoint, block_count AS requested,
       (epoch_us(finished_at) - epoch_us(started_at)) / 1000000.0 AS duration_seconds,
       CASE WHEN epoch_us(finished_at) - epoch_us(started_at) > 0
            THEN block_count / ((epoch_us(finished_at) - epoch_us(started_at)) / 1000000.0) END AS blocks_per_second
FROM index_runs"""
