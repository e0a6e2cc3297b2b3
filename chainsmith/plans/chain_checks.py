"""Consistency checks across the chain tables and runs: reorgs, orphans, gaps, links and lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chainsmith.functions import rpc
from chainsmith.operators import ranges
from chainsmith.operators import replies as rp
from chainsmith.operators.joins import sized_broadcast
from chainsmith.plans import sql_fragments as _sql
from chainsmith.plans.indexing import paired_replies
from chainsmith.plans.warehouse import current
from chainsmith.sources import tables


def accepted_blocks(spark: SparkSession, root: str) -> DataFrame:
    return rp.typed_blocks(rp.accepted(paired_replies(spark, root)))


def reorg_report(spark: SparkSession, root: str) -> DataFrame:
    """Block numbers seen with more than one hash across landed records and newly indexed replies."""
    runs = tables.runs(spark, root).select("run_id", "started_at")
    seen = (
        tables.landed(spark, root, "blocks")
        .select("run_id", "number", "hash")
        .unionByName(accepted_blocks(spark, root).select("run_id", "number", "hash"))
        .join(sized_broadcast(runs), "run_id", "left")
    )
    order = F.struct(F.col("started_at"), F.col("run_id"), F.col("hash"))
    # Reduce to one row per (number, hash) first: a hash seen by many runs shuffles once.
    per_hash = seen.groupBy("number", "hash").agg(
        F.max(order).alias("last_order"), F.min("started_at").alias("first_seen"), F.max("started_at").alias("last_seen")
    )
    return (
        per_hash.groupBy("number")
        .agg(
            F.count("*").alias("n_hashes"),
            F.sort_array(F.collect_list("hash")).alias("hashes"),
            F.max_by("hash", "last_order").alias("latest_hash"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
        .where(F.col("n_hashes") >= 2)
    )


def orphaned_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Warehouse transactions whose block hash is no current block's hash."""
    blocks = current(spark, root, "blocks").select("number", "hash")
    txs = current(spark, root, "transactions").select("hash", "block_hash", "block_number")
    orphans = txs.join(blocks.select(F.col("hash").alias("block_hash")), "block_hash", "left_anti")
    by_number = blocks.select(F.col("number").alias("block_number"), F.col("hash").alias("current_block_hash"))
    return orphans.join(by_number, "block_number", "left").select("hash", "block_hash", "block_number", "current_block_hash")


def receipt_transaction_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Transactions without a receipt, receipts without a transaction, and pairs in different blocks."""
    txs = current(spark, root, "transactions").select("hash", F.col("block_hash").alias("tx_block_hash"))
    rcs = current(spark, root, "receipts").select(
        F.col("transaction_hash").alias("hash"), F.col("block_hash").alias("receipt_block_hash")
    )
    both = txs.withColumn("_t", F.lit(True)).join(rcs.withColumn("_r", F.lit(True)), "hash", "full_outer")
    problem = (
        F.when(F.col("_r").isNull(), F.lit("no_receipt"))
        .when(F.col("_t").isNull(), F.lit("no_transaction"))
        .when(~F.col("tx_block_hash").eqNullSafe(F.col("receipt_block_hash")), F.lit("block_differs"))
    )
    return both.select("hash", problem.alias("problem"), "tx_block_hash", "receipt_block_hash").where(
        F.col("problem").isNotNull()
    )


def block_gas_check(spark: SparkSession, root: str) -> DataFrame:
    """Each block's gas used against its receipts' summed gas and largest cumulative gas."""
    blocks = current(spark, root, "blocks").select("number", "hash", "gas_used")
    per_block = (
        current(spark, root, "receipts")
        .groupBy(F.col("block_hash").alias("hash"))
        .agg(
            F.count("*").alias("n_receipts"),
            F.sum("gas_used").alias("receipts_gas"),
            F.max("cumulative_gas_used").alias("max_cumulative"),
        )
    )
    out = blocks.join(per_block, "hash", "left").select(
        "number",
        "hash",
        "gas_used",
        F.coalesce(F.col("n_receipts"), F.lit(0)).cast("long").alias("n_receipts"),
        F.coalesce(F.col("receipts_gas"), F.lit(0)).cast("decimal(38,0)").alias("receipts_gas"),
        F.coalesce(F.col("max_cumulative"), F.lit(0)).cast("decimal(20,0)").alias("max_cumulative"),
    )
    consistent = (F.col("gas_used") == F.col("receipts_gas")) & (F.col("receipts_gas") == F.col("max_cumulative"))
    return out.withColumn("consistent", consistent)


def transaction_count_check(spark: SparkSession, root: str) -> DataFrame:
    """Each block's listed transaction hashes against the transactions stored for it."""
    blocks = current(spark, root, "blocks").select("number", "hash", "transaction_hashes")
    txs = current(spark, root, "transactions").select("hash", "block_hash")
    listed = blocks.select(F.col("hash").alias("block_hash"), F.explode("transaction_hashes").alias("tx_hash"))
    missing = (
        listed.join(txs.select(F.col("hash").alias("tx_hash")), "tx_hash", "left_anti")
        .groupBy("block_hash")
        .agg(F.count("*").alias("missing"))
    )
    stored = txs.groupBy("block_hash").agg(F.count("*").alias("stored"))
    extra = (
        txs.join(
            listed.withColumnRenamed("tx_hash", "hash"),
            ["block_hash", "hash"],
            "left_anti",
        )
        .groupBy("block_hash")
        .agg(F.count("*").alias("extra"))
    )
    out = (
        blocks.withColumnRenamed("hash", "block_hash")
        .join(stored, "block_hash", "left")
        .join(missing, "block_hash", "left")
        .join(extra, "block_hash", "left")
        .select(
            "number",
            F.col("block_hash").alias("hash"),
            F.size("transaction_hashes").alias("listed"),
            F.coalesce(F.col("stored"), F.lit(0)).cast("long").alias("stored"),
            F.coalesce(F.col("missing"), F.lit(0)).cast("long").alias("missing"),
            F.coalesce(F.col("extra"), F.lit(0)).cast("long").alias("extra"),
        )
    )
    return out.withColumn("complete", (F.col("missing") == 0) & (F.col("extra") == 0))


def delivered_numbers(spark: SparkSession, root: str) -> DataFrame:
    """Distinct block numbers landed by any run or accepted from any run's replies (as long)."""
    landed = tables.landed(spark, root, "blocks").select(F.col("number").cast("long").alias("number"))
    indexed = accepted_blocks(spark, root).select(F.col("number").cast("long").alias("number"))
    return landed.unionByName(indexed).distinct()


def chain_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Maximal stretches of requested block numbers that no run delivered."""
    asked = ranges.expand_ranges(tables.runs(spark, root)).select("number").distinct()
    undelivered = asked.join(delivered_numbers(spark, root), "number", "left_anti")
    return ranges.stretches(undelivered).select(
        F.col("s").alias("gap_start"), F.col("e").alias("gap_end"), (F.col("e") - F.col("s") + 1).alias("missing")
    )


def parent_link_breaks(spark: SparkSession, root: str) -> DataFrame:
    """Blocks whose parent hash differs from the stored hash of the previous number."""
    blocks = current(spark, root, "blocks").select("number", "hash", "parent_hash")
    prev = blocks.select((F.col("number") + 1).cast("decimal(20,0)").alias("number"), F.col("hash").alias("previous_hash"))
    return (
        blocks.join(prev, "number")
        .where(F.col("parent_hash") != F.col("previous_hash"))
        .select("number", "hash", "parent_hash", "previous_hash")
    )


def fallback_time_rows(spark: SparkSession, root: str) -> DataFrame:
    """Landed transactions whose block number matched no block of their run (they took a fallback time)."""
    txs = tables.landed(spark, root, "transactions").select("run_id", "hash", "block_number", "block_hash", "datetime")
    blocks = tables.landed(spark, root, "blocks").select("run_id", "number", "hash", "datetime")
    same_number = blocks.select("run_id", F.col("number").alias("block_number")).distinct()
    misses = txs.join(same_number, ["run_id", "block_number"], "left_anti").dropDuplicates(["run_id", "hash"])
    own = blocks.groupBy("run_id", F.col("hash").alias("block_hash")).agg(F.min("datetime").alias("own_block_time"))
    out = misses.join(own, ["run_id", "block_hash"], "left")
    shift = F.unix_seconds("datetime") - F.unix_seconds("own_block_time")
    return out.select("run_id", "hash", "block_number", "block_hash", "datetime", "own_block_time", shift.alias("shift"))


def late_landed_rows(spark: SparkSession, root: str) -> DataFrame:
    """Per landing run, blocks a high-water load would drop as not newer than earlier runs' blocks.

    The running maximum over runs in start order is a two-level prefix scan:
    within each UTC day of start (one window partition per day), then over
    the per-day maxima (one row per day), so no task holds every run.
    """
    runs = tables.runs(spark, root).select("run_id", "started_at")
    landed = tables.landed(spark, root, "blocks").select("run_id", "number", "datetime").distinct()
    per_run = landed.groupBy("run_id").agg(F.max("datetime").alias("newest")).join(sized_broadcast(runs), "run_id", "left")
    per_run = per_run.withColumn("_day", F.floor(F.unix_seconds("started_at") / 86400))
    earlier = Window.partitionBy("_day").orderBy(F.col("started_at").asc_nulls_first(), "run_id").rowsBetween(
        Window.unboundedPreceding, -1
    )
    per_run = per_run.withColumn("_in_day", F.max("newest").over(earlier))
    days = per_run.groupBy("_day").agg(F.max("newest").alias("_day_max"))
    # One row per day: a small ordered scan.
    before_day = Window.orderBy(F.col("_day").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumn("_before_day", F.max("_day_max").over(before_day)).select("_day", "_before_day")
    marks = per_run.join(days, per_run["_day"].eqNullSafe(days["_day"])).select(
        "run_id",
        "started_at",
        F.when(F.col("_in_day").isNull(), F.col("_before_day"))
        .when(F.col("_before_day").isNull(), F.col("_in_day"))
        .otherwise(F.greatest("_in_day", "_before_day"))
        .alias("max_before"),
    )
    counted = landed.join(sized_broadcast(marks), "run_id").groupBy("run_id", "started_at", "max_before").agg(
        F.count_distinct("number").alias("blocks"),
        F.count_distinct(F.when(F.col("datetime") <= F.col("max_before"), F.col("number"))).alias("late_blocks"),
    )
    return counted.select("run_id", "started_at", "blocks", "max_before", "late_blocks")


def backfill_lateness(spark: SparkSession, root: str) -> DataFrame:
    """Per landing run, seconds between its newest block and its start; over a day marks a backfill."""
    runs = tables.runs(spark, root).select("run_id", "started_at")
    newest = tables.landed(spark, root, "blocks").groupBy("run_id").agg(F.max("datetime").alias("newest_block_time"))
    out = newest.join(runs, "run_id", "left")
    lag = F.floor((F.unix_micros("started_at") - F.unix_micros("newest_block_time")) / 1_000_000).cast("long")
    return out.select("run_id", "started_at", "newest_block_time", lag.alias("lag_seconds")).withColumn(
        "backfill", F.col("lag_seconds") > 86400
    )


def build_rpc_requests(spark: SparkSession, root: str) -> DataFrame:
    """Both JSON-RPC request bodies for every number of every run's range."""
    numbers = ranges.expand_ranges(tables.runs(spark, root))
    methods = F.explode(F.array(*[F.lit(m) for m in rpc.METHODS])).alias("method")
    with_method = numbers.select("run_id", "number", methods)
    return with_method.select("run_id", "number", "method", rpc.request_body("method", "number").alias("body"))


def restart_unfinished_runs(spark: SparkSession, root: str) -> DataFrame:
    """For runs that stopped early, the undelivered numbers of their range with their block request."""
    stopped = tables.runs(spark, root).where(F.col("finished_at").isNull())
    numbers = ranges.expand_ranges(stopped)
    todo = numbers.join(delivered_numbers(spark, root), "number", "left_anti")
    return todo.select("run_id", "number", rpc.request_body(F.lit(rpc.GET_BLOCK), "number").alias("request_body"))


def reindex_plan(spark: SparkSession, root: str) -> DataFrame:
    """Rejected numbers that no run ever delivered, with their last rejection."""
    runs = tables.runs(spark, root).select("run_id", "started_at")
    rejected = rp.rejections(paired_replies(spark, root)).withColumnRenamed("requested_number", "number")
    never = rejected.join(delivered_numbers(spark, root), "number", "left_anti").join(sized_broadcast(runs), "run_id", "left")
    order = F.struct(F.col("started_at"), F.col("run_id"))
    last = F.max_by(F.struct("run_id", "stage", "reason"), order)
    return never.groupBy("number").agg(F.count_distinct("run_id").alias("attempts"), last.alias("last")).select(
        "number",
        "attempts",
        F.col("last.run_id").alias("last_run_id"),
        F.col("last.stage").alias("last_stage"),
        F.col("last.reason").alias("last_reason"),
    )


# DuckDB statements of the expected results (inputs registered as views under their table names).
_ACCEPTED = _sql.PAIRED_CTES

REORGED_NUMBERS_SQL = f"""WITH {_ACCEPTED},
seen AS (
  SELECT run_id, number, hash FROM landed_blocks
  UNION ALL SELECT run_id, number, hash FROM accepted_blocks),
s AS (SELECT seen.*, r.started_at FROM seen LEFT JOIN index_runs r USING (run_id))
SELECT number, count(DISTINCT hash) AS n_hashes, list_sort(list_distinct(list(hash))) AS hashes,
       arg_max(hash, (started_at, run_id, hash)) AS latest_hash, min(started_at) AS first_seen, max(started_at) AS last_seen
FROM s GROUP BY number HAVING count(DISTINCT hash) >= 2"""

ORPHANED_TRANSACTIONS_SQL = f"""WITH {_sql.CURRENT_CTES}
SELECT t.hash, t.block_hash, t.block_number, b.hash AS current_block_hash
FROM cur_txs t LEFT JOIN cur_blocks b ON b.number = t.block_number
WHERE t.block_hash NOT IN (SELECT hash FROM cur_blocks)"""

UNPAIRED_TRANSACTIONS_SQL = f"""WITH {_sql.CURRENT_CTES}
SELECT coalesce(t.hash, r.transaction_hash) AS hash,
       CASE WHEN r.transaction_hash IS NULL THEN 'no_receipt' WHEN t.hash IS NULL THEN 'no_transaction'
            ELSE 'block_differs' END AS problem,
       t.block_hash AS tx_block_hash, r.block_hash AS receipt_block_hash
FROM cur_txs t FULL OUTER JOIN cur_receipts r ON t.hash = r.transaction_hash
WHERE t.hash IS NULL OR r.transaction_hash IS NULL OR t.block_hash IS DISTINCT FROM r.block_hash"""

BLOCK_GAS_TOTALS_SQL = f"""WITH {_sql.CURRENT_CTES},
g AS (SELECT block_hash, count(*) AS n, sum(gas_used) AS s, max(cumulative_gas_used) AS m FROM cur_receipts GROUP BY block_hash)
SELECT b.number, b.hash, b.gas_used, coalesce(g.n, 0) AS n_receipts, coalesce(g.s, 0)::DECIMAL(38,0) AS receipts_gas,
       coalesce(g.m, 0)::DECIMAL(20,0) AS max_cumulative,
       b.gas_used = coalesce(g.s, 0) AND coalesce(g.s, 0) = coalesce(g.m, 0) AS consistent
FROM cur_blocks b LEFT JOIN g ON g.block_hash = b.hash"""

LISTED_TRANSACTION_COUNTS_SQL = f"""WITH {_sql.CURRENT_CTES},
listed AS (SELECT b.hash AS block_hash, unnest(b.transaction_hashes) AS tx_hash FROM cur_blocks b),
missing AS (SELECT block_hash, count(*) AS n FROM listed WHERE tx_hash NOT IN (SELECT hash FROM cur_txs) GROUP BY block_hash),
stored AS (SELECT block_hash, count(*) AS n FROM cur_txs GROUP BY block_hash),
extra AS (
  SELECT t.block_hash, count(*) AS n FROM cur_txs t
  WHERE NOT EXISTS (SELECT 1 FROM listed l WHERE l.block_hash = t.block_hash AND l.tx_hash = t.hash)
  GROUP BY t.block_hash)
SELECT b.number, b.hash, len(b.transaction_hashes)::INTEGER AS listed, coalesce(s.n, 0) AS stored,
       coalesce(m.n, 0) AS missing, coalesce(e.n, 0) AS extra, coalesce(m.n, 0) = 0 AND coalesce(e.n, 0) = 0 AS complete
FROM cur_blocks b LEFT JOIN stored s ON s.block_hash = b.hash LEFT JOIN missing m ON m.block_hash = b.hash
LEFT JOIN extra e ON e.block_hash = b.hash"""

_DELIVERED = """delivered AS (
  SELECT number::BIGINT AS number FROM landed_blocks UNION SELECT number::BIGINT FROM accepted_blocks)"""

UNDELIVERED_STRETCHES_SQL = f"""WITH {_ACCEPTED}, {_DELIVERED},
asked AS (SELECT DISTINCT unnest(range(start_number, start_number + block_count)) AS n FROM index_runs WHERE block_count > 0),
todo AS (SELECT n FROM asked WHERE n NOT IN (SELECT number FROM delivered)),
g AS (SELECT n, n - row_number() OVER (ORDER BY n) AS grp FROM todo)
SELECT min(n) AS gap_start, max(n) AS gap_end, max(n) - min(n) + 1 AS missing FROM g GROUP BY grp"""

PARENT_MISMATCHES_SQL = f"""WITH {_sql.CURRENT_CTES}
SELECT b.number, b.hash, b.parent_hash, p.hash AS previous_hash
FROM cur_blocks b JOIN cur_blocks p ON p.number = b.number - 1 WHERE p.hash <> b.parent_hash"""

FALLBACK_TIMED_TRANSACTIONS_SQL = """WITH t AS (SELECT DISTINCT run_id, hash, block_number, block_hash, datetime FROM landed_transactions),
miss AS (SELECT * FROM t WHERE NOT EXISTS (
  SELECT 1 FROM landed_blocks b WHERE b.run_id = t.run_id AND b.number = t.block_number)),
own AS (SELECT run_id, hash, min(datetime) AS own_block_time FROM landed_blocks GROUP BY run_id, hash)
SELECT m.run_id, m.hash, m.block_number, m.block_hash, m.datetime, o.own_block_time,
       (epoch(m.datetime) - epoch(o.own_block_time))::BIGINT AS shift
FROM miss m LEFT JOIN own o ON o.run_id = m.run_id AND o.hash = m.block_hash"""

LATE_BLOCKS_PER_RUN_SQL = """WITH l AS (SELECT DISTINCT run_id, number, datetime FROM landed_blocks),
per_run AS (SELECT l.run_id, r.started_at, max(l.datetime) AS newest FROM l LEFT JOIN index_runs r USING (run_id) GROUP BY ALL),
marks AS (SELECT run_id, started_at, max(newest) OVER (ORDER BY started_at NULLS FIRST, run_id
          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_before FROM per_run)
SELECT m.run_id, m.started_at, count(DISTINCT l.number) AS blocks, m.max_before,
       count(DISTINCT l.number) FILTER (WHERE l.datetime <= m.max_before) AS late_blocks
FROM marks m JOIN l USING (run_id) GROUP BY m.run_id, m.started_at, m.max_before"""

RUN_LAG_SQL = """SELECT l.run_id, r.started_at, max(l.datetime) AS newest_block_time,
  floor((epoch_us(r.started_at) - epoch_us(max(l.datetime))) / 1000000)::BIGINT AS lag_seconds,
  floor((epoch_us(r.started_at) - epoch_us(max(l.datetime))) / 1000000) > 86400 AS backfill
FROM landed_blocks l LEFT JOIN index_runs r USING (run_id) GROUP BY l.run_id, r.started_at"""

RPC_REQUEST_BODIES_SQL = """SELECT run_id, n AS number, m AS method,
  CASE WHEN m = 'eth_getBlockByNumber'
       THEN '{"jsonrpc":"2.0","id":1,"method":"' || m || '","params":["0x' || lower(printf('%x', n)) || '",true]}'
       ELSE '{"jsonrpc":"2.0","id":1,"method":"' || m || '","params":["0x' || lower(printf('%x', n)) || '"]}' END AS body
FROM index_runs, unnest(range(start_number, start_number + block_count)) AS u(n),
     unnest(['eth_getBlockByNumber', 'eth_getBlockReceipts']) AS v(m)
WHERE block_count > 0"""

RESTART_NUMBERS_SQL = f"""WITH {_ACCEPTED}, {_DELIVERED}
SELECT run_id, n AS number,
  '{{"jsonrpc":"2.0","id":1,"method":"eth_getBlockByNumber","params":["0x' || lower(printf('%x', n)) || '",true]}}' AS request_body
FROM index_runs, unnest(range(start_number, start_number + block_count)) AS u(n)
WHERE finished_at IS NULL AND block_count > 0 AND n NOT IN (SELECT number FROM delivered)"""

NEVER_DELIVERED_REJECTIONS_SQL = f"""WITH {_ACCEPTED}, {_DELIVERED},
rej AS (
  SELECT p.run_id, p.requested_number AS number,
         CASE WHEN block_reason IS NOT NULL THEN 'block' ELSE 'receipts' END AS stage,
         coalesce(block_reason, receipts_reason) AS reason, r.started_at
  FROM paired p LEFT JOIN index_runs r USING (run_id)
  WHERE block_reason IS NOT NULL OR receipts_reason IS NOT NULL)
SELECT number, count(DISTINCT run_id) AS attempts, arg_max(run_id, (started_at, run_id)) AS last_run_id,
       arg_max(stage, (started_at, run_id)) AS last_stage, arg_max(reason, (started_at, run_id)) AS last_reason
FROM rej WHERE number NOT IN (SELECT number FROM delivered) GROUP BY number"""
