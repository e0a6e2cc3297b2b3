"""Chain activity analytics over the warehouse: daily and hourly roll-ups, addresses, contracts, logs.

Wide inputs are pre-aggregated per block or per address before any join, so
shuffles carry one row per group rather than one per transaction.  A hot
address (one contract is the recipient of a large share of all calls) is
combined map-side by the partial aggregation before its shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chainsmith.functions import jsonvalue as jv
from chainsmith.plans import sql_fragments as _sql
from chainsmith.plans.operations import PERCENTILE_ACCURACY
from chainsmith.plans.warehouse import current

WIDE = "decimal(38,0)"


def utc_day(col: str = "datetime"):
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(F.col(col)) / 86400).cast("int"))


def utc_hour(col: str = "datetime"):
    """A timestamp truncated to its UTC hour, whatever the session time zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(F.col(col)) / 3600) * 3600)


def _day(col: str = "datetime"):
    return utc_day(col).alias("day")


def chain_activity_by_day(blocks: DataFrame, txs: DataFrame, receipts: DataFrame) -> DataFrame:
    """Per UTC day of block time: blocks, empty blocks, transactions, gas, fees and failed receipts.

    A transaction or receipt counts when its block_hash is a current block's hash.
    """
    tx_per_block = txs.groupBy(F.col("block_hash").alias("hash")).agg(F.count("*").alias("_txs"))
    rc_per_block = receipts.groupBy(F.col("block_hash").alias("hash")).agg(
        F.sum(F.col("gas_used") * F.col("effective_gas_price")).alias("_fees"),
        F.count_if(~F.col("status")).alias("_failed"),
    )
    joined = (
        blocks.select("hash", "datetime", "gas_used", "transaction_hashes")
        .join(tx_per_block, "hash", "left")
        .join(rc_per_block, "hash", "left")
    )
    return joined.groupBy(_day()).agg(
        F.count("*").alias("blocks"),
        F.count_if(F.size("transaction_hashes") == 0).alias("empty_blocks"),
        F.coalesce(F.sum("_txs"), F.lit(0)).cast("long").alias("transactions"),
        F.coalesce(F.sum("gas_used"), F.lit(0)).cast(WIDE).alias("gas_used"),
        F.coalesce(F.sum("_fees"), F.lit(0)).cast(WIDE).alias("fees_wei"),
        F.coalesce(F.sum("_failed"), F.lit(0)).cast("long").alias("failed"),
    )


def daily_chain_activity(spark: SparkSession, root: str) -> DataFrame:
    return chain_activity_by_day(
        current(spark, root, "blocks"), current(spark, root, "transactions"), current(spark, root, "receipts")
    )


def _ranked(df: DataFrame, order: list, n: int) -> DataFrame:
    """Top n by ``order`` with rank 1..n; the rank window only ever sees n rows."""
    top = df.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def _calls_with_status(spark: SparkSession, root: str) -> DataFrame:
    txs = current(spark, root, "transactions").select("hash", "from", "to")
    status = current(spark, root, "receipts").select(F.col("transaction_hash").alias("hash"), "status")
    return txs.join(status, "hash", "left")


def top_contracts_by_calls(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """The most called recipient addresses with distinct callers and failed calls."""
    calls = _calls_with_status(spark, root).where(F.col("to").isNotNull())
    per_to = calls.groupBy(F.col("to").alias("to_address")).agg(
        F.count("*").alias("calls"),
        F.count_distinct("from").alias("distinct_senders"),
        F.count_if(F.col("status") == F.lit(False)).alias("failed"),
    )
    top = _ranked(per_to, [F.col("calls").desc(), F.col("to_address").asc()], n)
    return top.select("rank", "to_address", "calls", "distinct_senders", "failed")


def top_senders(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """The addresses sending the most transactions, with value sent and contracts created."""
    txs = current(spark, root, "transactions")
    per_from = txs.groupBy(F.col("from").alias("from_address")).agg(
        F.count("*").alias("transactions"),
        F.coalesce(F.sum("value"), F.lit(0)).cast(WIDE).alias("total_value"),
        F.count_if(F.col("to").isNull()).alias("creations"),
    )
    top = _ranked(per_from, [F.col("transactions").desc(), F.col("from_address").asc()], n)
    return top.select("rank", "from_address", "transactions", "total_value", "creations")


def _address_roles(txs: DataFrame) -> DataFrame:
    """One row per (transaction, role) with a non-null address: role 'from' or 'to'."""
    roles = F.array(
        F.struct(F.col("from").alias("address"), F.lit("from").alias("role")),
        F.struct(F.col("to").alias("address"), F.lit("to").alias("role")),
    )
    return txs.select("datetime", F.explode(roles).alias("r")).select("r.address", "r.role", "datetime").where(
        F.col("address").isNotNull()
    )


def address_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per address: transactions sent and received, first and last active time."""
    roles = _address_roles(current(spark, root, "transactions"))
    return roles.groupBy("address").agg(
        F.count_if(F.col("role") == "from").alias("sent"),
        F.count_if(F.col("role") == "to").alias("received"),
        F.min("datetime").alias("first_seen"),
        F.max("datetime").alias("last_seen"),
    )


def address_first_seen(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC day: distinct active addresses and addresses seen for the first time."""
    roles = _address_roles(current(spark, root, "transactions")).select("address", _day())
    per_address_day = roles.distinct()
    active = per_address_day.groupBy("day").agg(F.count("*").alias("active"))
    new = (
        per_address_day.groupBy("address")
        .agg(F.min("day").alias("day"))
        .groupBy("day")
        .agg(F.count("*").alias("new"))
    )
    return active.join(new, "day", "left").select("day", "active", F.coalesce(F.col("new"), F.lit(0)).alias("new"))


def contract_creations(spark: SparkSession, root: str) -> DataFrame:
    """Contract-creating transactions with the created address, outcome and calldata size."""
    txs = current(spark, root, "transactions").where(F.col("to").isNull())
    rcs = current(spark, root, "receipts").select(F.col("transaction_hash").alias("hash"), "contract_address", "status")
    body = F.regexp_replace(F.col("input"), "^0x", "")
    return txs.join(rcs, "hash", "left").select(
        "hash",
        "from",
        "block_number",
        "datetime",
        "contract_address",
        "status",
        F.floor(F.length(body) / 2).cast("long").alias("input_bytes"),
    )


def failed_rate_by_contract(spark: SparkSession, root: str) -> DataFrame:
    """Per recipient address: calls, calls with a receipt, failed calls and the failed share."""
    calls = _calls_with_status(spark, root).where(F.col("to").isNotNull())
    out = calls.groupBy(F.col("to").alias("to_address")).agg(
        F.count("*").alias("calls"),
        F.count_if(F.col("status").isNotNull()).alias("with_receipt"),
        F.count_if(F.col("status") == F.lit(False)).alias("failed"),
    )
    share = F.when(F.col("with_receipt") == 0, F.lit(None)).otherwise(F.col("failed") / F.col("with_receipt"))
    return out.withColumn("failed_share", share.cast("double"))


def miner_share(spark: SparkSession, root: str) -> DataFrame:
    """Per block producer: blocks made, share of all current blocks, first and last number."""
    blocks = current(spark, root, "blocks")
    per_miner = blocks.groupBy("miner").agg(
        F.count("*").alias("blocks"), F.min("number").alias("first_number"), F.max("number").alias("last_number")
    )
    # The total is one scalar, collected so that the share is a division by a literal.
    total = blocks.count()
    share = F.col("blocks") / F.lit(total) if total else F.lit(None)
    return per_miner.select("miner", "blocks", share.cast("double").alias("share"), "first_number", "last_number")


def block_time_intervals(spark: SparkSession, root: str) -> DataFrame:
    """How many consecutive-number block pairs lie each number of seconds apart."""
    blocks = current(spark, root, "blocks").select("number", "datetime")
    prev = blocks.select((F.col("number") + 1).cast("decimal(20,0)").alias("number"), F.col("datetime").alias("_prev"))
    pairs = blocks.join(prev, "number")
    interval = (F.unix_seconds("datetime") - F.unix_seconds("_prev")).alias("interval_seconds")
    return pairs.groupBy(interval).agg(F.count("*").alias("n"))


def logs_of(receipts: DataFrame) -> DataFrame:
    """One row per event log: position, emitting address, topics, topic0, data and logIndex text."""
    exploded = receipts.select("transaction_hash", "block_number", F.posexplode("logs").alias("position", "_log"))
    v = jv.parse(F.col("_log"))
    topics = F.try_variant_get(v, "$.topics", "array<string>")
    return exploded.select(
        "transaction_hash",
        F.col("position").cast("int").alias("position"),
        "block_number",
        jv.text(jv.field(v, "address")).alias("address"),
        F.try_element_at(topics, F.lit(1)).alias("topic0"),
        topics.alias("topics"),
        jv.text(jv.field(v, "data")).alias("data"),
        jv.text(jv.field(v, "logIndex")).alias("log_index"),
    )


def explode_logs(spark: SparkSession, root: str) -> DataFrame:
    return logs_of(current(spark, root, "receipts"))


def log_event_counts(spark: SparkSession, root: str) -> DataFrame:
    """Event logs per emitting contract and event signature, with distinct transactions."""
    logs = explode_logs(spark, root)
    return logs.groupBy("address", "topic0").agg(
        F.count("*").alias("logs"), F.count_distinct("transaction_hash").alias("transactions")
    )


def gas_price_percentiles_daily(spark: SparkSession, root: str) -> DataFrame:
    """Approximate daily median, 90th and 99th percentile gas price (values taken from the data)."""
    txs = current(spark, root, "transactions")
    q = F.percentile_approx("gas_price", [0.5, 0.9, 0.99], PERCENTILE_ACCURACY)
    out = txs.groupBy(_day()).agg(F.count("*").alias("n"), q.alias("q"))
    return out.select(
        "day",
        "n",
        F.col("q")[0].cast("decimal(20,0)").alias("p50"),
        F.col("q")[1].cast("decimal(20,0)").alias("p90"),
        F.col("q")[2].cast("decimal(20,0)").alias("p99"),
    )


# HyperLogLog++ relative standard errors of the distinct-count estimates.
SENDERS_RSD = 0.01
ADDRESSES_RSD = 0.01


def approx_distinct_senders_daily(spark: SparkSession, root: str) -> DataFrame:
    """Exact transactions and estimated distinct senders per UTC day."""
    txs = current(spark, root, "transactions")
    out = txs.groupBy(_day()).agg(
        F.count("*").alias("transactions"), F.approx_count_distinct("from", SENDERS_RSD).alias("senders")
    )
    return out.withColumn("senders", F.least(F.col("senders"), F.col("transactions")))


def approx_distinct_addresses(spark: SparkSession, root: str) -> DataFrame:
    """Exact transaction count and estimated distinct senders and recipients, in one pass."""
    txs = current(spark, root, "transactions")
    roles = F.array(
        F.struct(F.col("from").alias("address"), F.lit(1).alias("is_tx")),
        F.struct(F.col("to").alias("address"), F.lit(0).alias("is_tx")),
    )
    exploded = txs.select(F.explode(roles).alias("r")).select("r.*")
    return exploded.agg(
        F.sum("is_tx").cast("long").alias("transactions"),
        F.approx_count_distinct("address", ADDRESSES_RSD).alias("addresses"),
    )


# Values the frequency sketch keeps count of: estimates are off by at most N / 4600.
HEAVY_HITTER_COUNTERS = 10_000


def approx_top_contracts(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """Approximate top recipients by calls, from a frequency sketch of bounded size."""
    txs = current(spark, root, "transactions").where(F.col("to").isNotNull())
    # All counted values are ranked, so that ties go to the smaller address.
    counted = F.expr(f"approx_top_k(`to`, {HEAVY_HITTER_COUNTERS}, {HEAVY_HITTER_COUNTERS})")
    estimates = txs.agg(counted.alias("found")).select(F.inline("found").alias("to_address", "calls"))
    top = _ranked(estimates, [F.col("calls").desc(), F.col("to_address").asc()], n)
    return top.select("rank", "to_address", "calls")


def hourly_gas_utilization(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC hour: blocks, gas used, gas limit and utilization."""
    blocks = current(spark, root, "blocks")
    out = blocks.groupBy(utc_hour().alias("hour")).agg(
        F.count("*").alias("blocks"),
        F.sum("gas_used").cast(WIDE).alias("gas_used"),
        F.sum("gas_limit").cast(WIDE).alias("gas_limit"),
    )
    util = F.when(F.col("gas_limit") == 0, F.lit(None)).otherwise(
        F.col("gas_used").cast("double") / F.col("gas_limit").cast("double")
    )
    return out.withColumn("utilization", util.cast("double"))


# DuckDB statements of the expected results (inputs registered as views under their table names).
_DAY = "(datetime AT TIME ZONE 'UTC')::DATE"

DAILY_ACTIVITY_SQL = f"""WITH {_sql.CURRENT_CTES},
t AS (SELECT block_hash, count(*) AS n FROM cur_txs GROUP BY block_hash),
r AS (SELECT block_hash, sum(gas_used * effective_gas_price) AS fees, count(*) FILTER (WHERE NOT status) AS failed
      FROM cur_receipts GROUP BY block_hash)
SELECT (b.datetime AT TIME ZONE 'UTC')::DATE AS day, count(*) AS blocks,
       count(*) FILTER (WHERE len(b.transaction_hashes) = 0) AS empty_blocks,
       coalesce(sum(t.n), 0)::BIGINT AS transactions, coalesce(sum(b.gas_used), 0)::DECIMAL(38,0) AS gas_used,
       coalesce(sum(r.fees), 0)::DECIMAL(38,0) AS fees_wei, coalesce(sum(r.failed), 0)::BIGINT AS failed
FROM cur_blocks b LEFT JOIN t ON t.block_hash = b.hash LEFT JOIN r ON r.block_hash = b.hash GROUP BY 1"""

_CALLS = f"""{_sql.CURRENT_CTES},
calls AS (SELECT t.hash, t."from", t."to", r.status FROM cur_txs t LEFT JOIN cur_receipts r ON r.transaction_hash = t.hash)"""

TOP_CALLED_ADDRESSES_SQL = f"""WITH {_CALLS},
g AS (SELECT "to" AS to_address, count(*) AS calls, count(DISTINCT "from") AS distinct_senders,
             count(*) FILTER (WHERE status = false) AS failed FROM calls WHERE "to" IS NOT NULL GROUP BY 1)
SELECT (row_number() OVER (ORDER BY calls DESC, to_address ASC))::INTEGER AS rank, to_address, calls, distinct_senders, failed
FROM g ORDER BY calls DESC, to_address ASC LIMIT 20"""

TOP_SENDING_ADDRESSES_SQL = f"""WITH {_sql.CURRENT_CTES},
g AS (SELECT "from" AS from_address, count(*) AS transactions, coalesce(sum(value), 0)::DECIMAL(38,0) AS total_value,
             count(*) FILTER (WHERE "to" IS NULL) AS creations FROM cur_txs GROUP BY 1)
SELECT (row_number() OVER (ORDER BY transactions DESC, from_address ASC))::INTEGER AS rank, from_address, transactions,
       total_value, creations
FROM g ORDER BY transactions DESC, from_address ASC LIMIT 20"""

_ROLES = f"""{_sql.CURRENT_CTES},
roles AS (SELECT "from" AS address, 'from' AS role, datetime FROM cur_txs WHERE "from" IS NOT NULL
          UNION ALL SELECT "to", 'to', datetime FROM cur_txs WHERE "to" IS NOT NULL)"""

ADDRESS_TOTALS_SQL = f"""WITH {_ROLES}
SELECT address, count(*) FILTER (WHERE role = 'from') AS sent, count(*) FILTER (WHERE role = 'to') AS received,
       min(datetime) AS first_seen, max(datetime) AS last_seen FROM roles GROUP BY address"""

DAILY_NEW_ADDRESSES_SQL = f"""WITH {_ROLES},
d AS (SELECT DISTINCT address, {_DAY} AS day FROM roles),
firsts AS (SELECT address, min(day) AS day FROM d GROUP BY address)
SELECT a.day, a.active, coalesce(n.new, 0) AS new
FROM (SELECT day, count(*) AS active FROM d GROUP BY day) a
LEFT JOIN (SELECT day, count(*) AS new FROM firsts GROUP BY day) n USING (day)"""

CREATED_CONTRACTS_SQL = f"""WITH {_sql.CURRENT_CTES}
SELECT t.hash, t."from", t.block_number, t.datetime, r.contract_address, r.status,
       (length(regexp_replace(t.input, '^0x', '')) // 2)::BIGINT AS input_bytes
FROM cur_txs t LEFT JOIN cur_receipts r ON r.transaction_hash = t.hash WHERE t."to" IS NULL"""

FAILED_SHARE_BY_RECIPIENT_SQL = f"""WITH {_CALLS}
SELECT "to" AS to_address, count(*) AS calls, count(status) AS with_receipt,
       count(*) FILTER (WHERE status = false) AS failed,
       CASE WHEN count(status) = 0 THEN NULL ELSE (count(*) FILTER (WHERE status = false))::DOUBLE / count(status) END AS failed_share
FROM calls WHERE "to" IS NOT NULL GROUP BY 1"""

PRODUCER_SHARES_SQL = f"""WITH {_sql.CURRENT_CTES}
SELECT miner, count(*) AS blocks, count(*)::DOUBLE / (SELECT count(*) FROM cur_blocks) AS share,
       min(number) AS first_number, max(number) AS last_number FROM cur_blocks GROUP BY miner"""

INTERVAL_HISTOGRAM_SQL = f"""WITH {_sql.CURRENT_CTES}
SELECT (epoch(b.datetime) - epoch(p.datetime))::BIGINT AS interval_seconds, count(*) AS n
FROM cur_blocks b JOIN cur_blocks p ON p.number = b.number - 1 GROUP BY 1"""

_LOGS = f"""{_sql.CURRENT_CTES},
logs AS (
  SELECT r.transaction_hash, (u.i - 1)::INTEGER AS position, r.block_number, r.logs[u.i] AS log
  FROM cur_receipts r, unnest(range(1, len(r.logs) + 1)) AS u(i))"""

LOG_ROWS_SQL = f"""WITH {_LOGS}
SELECT transaction_hash, position, block_number, json_extract_string(log, '$.address') AS address,
       json_extract_string(log, '$.topics[0]') AS topic0,
       list_transform(json_extract(log, '$.topics[*]'), lambda x: json_extract_string(x, '$')) AS topics,
       json_extract_string(log, '$.data') AS data, json_extract_string(log, '$.logIndex') AS log_index
FROM logs"""

LOG_SIGNATURE_COUNTS_SQL = f"""WITH {_LOGS}
SELECT json_extract_string(log, '$.address') AS address, json_extract_string(log, '$.topics[0]') AS topic0,
       count(*) AS logs, count(DISTINCT transaction_hash) AS transactions FROM logs GROUP BY 1, 2"""

HOURLY_GAS_SQL = f"""WITH {_sql.CURRENT_CTES}
SELECT date_trunc('hour', datetime AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour, count(*) AS blocks,
       sum(gas_used)::DECIMAL(38,0) AS gas_used, sum(gas_limit)::DECIMAL(38,0) AS gas_limit,
       CASE WHEN sum(gas_limit) = 0 THEN NULL ELSE sum(gas_used)::DOUBLE / sum(gas_limit)::DOUBLE END AS utilization
FROM cur_blocks GROUP BY 1"""


def base_fee_burn_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC day: blocks, blocks without a base fee, and wei burned (base fee times gas used)."""
    blocks = current(spark, root, "blocks")
    burned = F.coalesce(F.col("base_fee_per_gas"), F.lit(0)) * F.col("gas_used")
    return blocks.groupBy(_day()).agg(
        F.count("*").alias("blocks"),
        F.count_if(F.col("base_fee_per_gas").isNull()).alias("blocks_without_base_fee"),
        F.coalesce(F.sum(burned), F.lit(0)).cast(WIDE).alias("burned_wei"),
    )


BASE_FEE_BURN_SQL = f"""WITH {_sql.CURRENT_CTES}
SELECT (datetime AT TIME ZONE 'UTC')::DATE AS day, count(*) AS blocks,
       count(*) FILTER (WHERE base_fee_per_gas IS NULL) AS blocks_without_base_fee,
       coalesce(sum(coalesce(base_fee_per_gas, 0) * gas_used), 0)::DECIMAL(38,0) AS burned_wei
FROM cur_blocks GROUP BY 1"""
