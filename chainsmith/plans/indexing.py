"""Indexing jobs over saved replies: typed outputs, rejections, per-run reports and reply audits.

Each public function takes a SparkSession and the folder holding the input
tables and returns a lazy DataFrame.  ``index_replies`` in
``chainsmith.plans.index_job`` is the job that writes all outputs at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainsmith.functions import hexcodec as hx
from chainsmith.functions import jsonvalue as jv
from chainsmith.operators import replies as rp
from chainsmith.plans import sql_fragments as _sql
from chainsmith.schemas import known_wire_names
from chainsmith.sources import tables


def paired_replies(spark: SparkSession, root: str) -> DataFrame:
    return rp.pair_replies(tables.block_replies(spark, root), tables.receipt_replies(spark, root))


def index_range(spark: SparkSession, root: str) -> DataFrame:
    """Typed accepted blocks, one row per accepted (run_id, number)."""
    return rp.typed_blocks(rp.accepted(paired_replies(spark, root)))


def index_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Typed transactions of accepted blocks, each with its block's time."""
    acc = rp.accepted(paired_replies(spark, root))
    return rp.typed_transactions(acc)


def index_receipts(spark: SparkSession, root: str) -> DataFrame:
    """Typed receipts of accepted blocks, logs as compact JSON text, each with its block's time."""
    acc = rp.accepted(paired_replies(spark, root))
    return rp.typed_receipts(acc)


def rejected_blocks(spark: SparkSession, root: str) -> DataFrame:
    """Every requested number a run did not accept, with the failing call and the reason."""
    return rp.rejections(paired_replies(spark, root))


def summarize_runs(paired: DataFrame) -> DataFrame:
    """Per run: requested, accepted and rejected numbers, transactions and receipts kept."""
    ok = F.col("block_reason").isNull() & F.col("receipts_reason").isNull()
    txs = F.size(rp.result_transactions())
    rcs = F.size(rp.result_receipts())
    return paired.groupBy("run_id").agg(
        F.count("*").alias("requested"),
        F.count_if(ok).alias("accepted_blocks"),
        (F.count("*") - F.count_if(ok)).alias("rejected"),
        F.coalesce(F.sum(F.when(ok, txs)), F.lit(0)).cast("long").alias("transactions"),
        F.coalesce(F.sum(F.when(ok, rcs)), F.lit(0)).cast("long").alias("receipts"),
    )


def run_summary(spark: SparkSession, root: str) -> DataFrame:
    return summarize_runs(paired_replies(spark, root))


def reconcile_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per run and entity, wire record counts of accepted numbers against typed row counts."""
    paired = paired_replies(spark, root)
    acc = rp.accepted(paired)
    original = summarize_runs(paired).select(
        "run_id",
        F.col("accepted_blocks").alias("o_blocks"),
        F.col("transactions").alias("o_transactions"),
        F.col("accepted_blocks").alias("o_receipt_sets"),
    )
    blocks = rp.typed_blocks(acc)
    t_blocks = blocks.groupBy("run_id").agg(F.count("*").alias("t_blocks"))
    # The time lookup never adds or drops rows, so typed rows are counted before it.
    t_txs = rp.transaction_rows(acc).groupBy("run_id").agg(F.count("*").alias("t_transactions"))
    t_sets = (
        acc.where(rp.result_receipts().isNotNull())
        .select("run_id", "requested_number")
        .distinct()
        .groupBy("run_id")
        .agg(F.count("*").alias("t_receipt_sets"))
    )
    joined = original.join(t_blocks, "run_id", "left").join(t_txs, "run_id", "left").join(t_sets, "run_id", "left")
    entities = []
    for entity in ("blocks", "transactions", "receipt_sets"):
        entities.append(
            F.struct(
                F.lit(entity).alias("entity"),
                F.col(f"o_{entity}").cast("long").alias("original"),
                F.coalesce(F.col(f"t_{entity}"), F.lit(0)).cast("long").alias("transformed"),
            )
        )
    out = joined.select("run_id", F.explode(F.array(*entities)).alias("e")).select("run_id", "e.*")
    return out.withColumn("matched", F.col("original") == F.col("transformed"))


def classified_replies(spark: SparkSession, root: str) -> DataFrame:
    """Every reply row of both tables with source ('block' / 'receipts'), outcome and parsed result."""
    cols = ["reply_id", "run_id", "requested_number", "received_at", "elapsed_ms", "body", "error"]
    b = rp.classify(tables.block_replies(spark, root).select(*cols)).withColumn("source", F.lit("block"))
    r = rp.classify(tables.receipt_replies(spark, root).select(*cols)).withColumn("source", F.lit("receipts"))
    return b.unionByName(r)


def unwrap_replies(spark: SparkSession, root: str) -> DataFrame:
    """Outcome of every saved reply, retries included."""
    return classified_replies(spark, root).select("source", "reply_id", "run_id", "requested_number", "outcome")


AUDITED_QUANTITIES = ("blockNumber", "chainId", "gas", "gasPrice", "nonce", "transactionIndex", "type", "value")
QUANTITY_OUTCOMES = ("ok", "overflow", "invalid", "missing")


def quantity_decode_audit(spark: SparkSession, root: str) -> DataFrame:
    """How each transaction quantity field decodes, over every usable block reply (retries included).

    One global aggregate of conditional counts (map-side combined), then unpivoted.
    """
    ok_blocks = rp.classify(tables.block_replies(spark, root).select("body", "error")).where(F.col("outcome") == rp.OK)
    txs = ok_blocks.select(F.explode(rp.result_transactions("result", "items")).alias("tx"))

    def outcome(name: str):
        value = jv.field(F.col("tx"), name)
        return (
            F.when(jv.is_absent_or_null(value), F.lit("missing"))
            .when(~jv.is_string(value), F.lit("invalid"))
            .otherwise(hx.quantity_outcome(jv.text(value)))
        )

    per_tx = txs.select(*[outcome(n).alias(n) for n in AUDITED_QUANTITIES])
    counts = per_tx.agg(
        *[F.count_if(F.col(n) == o).alias(f"{n}|{o}") for n in AUDITED_QUANTITIES for o in QUANTITY_OUTCOMES]
    )
    stacked = counts.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(n).alias("field"), F.lit(o).alias("outcome"), F.col(f"`{n}|{o}`").alias("n"))
                    for n in AUDITED_QUANTITIES
                    for o in QUANTITY_OUTCOMES
                ]
            )
        ).alias("s")
    ).select("s.*")
    return stacked.where(F.col("n") > 0)


def _object_keys(obj) -> F.Column:
    return F.map_keys(F.try_variant_get(obj, "$", "map<string,variant>"))


def unknown_reply_fields(spark: SparkSession, root: str) -> DataFrame:
    """Field names nodes send that the fixed schemas drop, per object kind, with a sample reply."""
    cols = ["reply_id", "body", "error"]
    b = rp.classify(tables.block_replies(spark, root).select(*cols)).where(F.col("outcome") == rp.OK)
    r = rp.classify(tables.receipt_replies(spark, root).select(*cols)).where(F.col("outcome") == rp.OK)
    block_keys = b.select("reply_id", F.lit("block").alias("kind"), F.explode(F.coalesce("large_keys", _object_keys(F.col("result")))).alias("field"))
    tx_objs = b.select("reply_id", F.explode(rp.result_transactions("result", "items")).alias("o"))
    tx_keys = tx_objs.select("reply_id", F.lit("transaction").alias("kind"), F.explode(_object_keys(F.col("o"))).alias("field"))
    rc_objs = r.select("reply_id", F.explode(rp.result_receipts("result", "items")).alias("o"))
    rc_keys = rc_objs.select("reply_id", F.lit("receipt").alias("kind"), F.explode(_object_keys(F.col("o"))).alias("field"))
    known = (
        (F.col("kind") == "block") & F.col("field").isin(known_wire_names("blocks"))
        | (F.col("kind") == "transaction") & F.col("field").isin(known_wire_names("transactions"))
        | (F.col("kind") == "receipt") & F.col("field").isin(known_wire_names("receipts"))
    )
    keys = block_keys.unionByName(tx_keys).unionByName(rc_keys).where(~known)
    return keys.groupBy("kind", "field").agg(F.count("*").alias("n"), F.min("reply_id").alias("sample_reply_id"))


def value_overflow_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Indexed transactions whose wire value is 2^64 wei or more (stored as zero), with the exact value."""
    acc = rp.accepted(paired_replies(spark, root))
    txs = acc.select("run_id", F.explode(rp.result_transactions()).alias("tx"))
    wired = txs.select(
        "run_id",
        jv.text(jv.field(F.col("tx"), "hash")).alias("hash"),
        jv.text(jv.field(F.col("tx"), "value")).alias("wire_value"),
    )
    over = wired.where(hx.quantity_outcome(F.col("wire_value")) == "overflow")
    return over.select("run_id", "hash", "wire_value", hx.exact_decimal_text(F.col("wire_value")).alias("value_digits"))


# DuckDB statements of the expected results for the jobs above (inputs registered as views under their table names).

_BLOCK_COLS = ", ".join(f'"{c}"' for c in ["run_id"] + [f.column for f in _sql.ENTITY_FIELDS["blocks"]])
_TX_COLS = ", ".join(f'"{f.column}"' for f in _sql.ENTITY_FIELDS["transactions"])
_RC_COLS = ", ".join(f'"{f.column}"' for f in _sql.ENTITY_FIELDS["receipts"])

ACCEPTED_BLOCKS_SQL = f"""WITH {_sql.PAIRED_CTES}
SELECT {_BLOCK_COLS} FROM accepted_blocks"""

INDEXED_TRANSACTIONS_SQL = f"""WITH {_sql.PAIRED_CTES},
tx_rows AS (
  SELECT a.run_id, {_sql.typed('t', 'transactions')}
  FROM accepted a, unnest(json_extract(a.block_result, '$.transactions[*]')) AS u(t))
SELECT run_id, {_TX_COLS} FROM ({_sql.with_time('tx_rows')})"""

INDEXED_RECEIPTS_SQL = f"""WITH {_sql.PAIRED_CTES},
rc_rows AS (
  SELECT a.run_id, {_sql.typed('r', 'receipts')}
  FROM accepted a, unnest(json_extract(a.receipts_result, '$[*]')) AS u(r))
SELECT run_id, {_RC_COLS} FROM ({_sql.with_time('rc_rows')})"""

REJECTED_NUMBERS_SQL = f"""WITH {_sql.PAIRED_CTES}
SELECT run_id, requested_number,
       CASE WHEN block_reason IS NOT NULL THEN 'block' ELSE 'receipts' END AS stage,
       coalesce(block_reason, receipts_reason) AS reason
FROM paired WHERE block_reason IS NOT NULL OR receipts_reason IS NOT NULL"""

RUN_SUMMARY_SQL = f"""WITH {_sql.PAIRED_CTES},
j AS (SELECT *, block_reason IS NULL AND receipts_reason IS NULL AS ok FROM paired)
SELECT run_id, count(*) AS requested, count(*) FILTER (WHERE ok) AS accepted_blocks,
       count(*) - count(*) FILTER (WHERE ok) AS rejected,
       coalesce(sum(json_array_length(block_result, '$.transactions')) FILTER (WHERE ok), 0)::BIGINT AS transactions,
       coalesce(sum(json_array_length(receipts_result)) FILTER (WHERE ok), 0)::BIGINT AS receipts
FROM j GROUP BY run_id"""

RECONCILED_COUNTS_SQL = f"""WITH {_sql.PAIRED_CTES},
runs_seen AS (SELECT DISTINCT run_id FROM paired),
orig AS (
  SELECT run_id, count(*) AS blocks, coalesce(sum(json_array_length(block_result, '$.transactions')), 0) AS transactions,
         count(*) AS receipt_sets
  FROM accepted GROUP BY run_id),
typed_blocks AS (SELECT run_id, count(*) AS n FROM accepted_blocks GROUP BY run_id),
typed_txs AS (
  SELECT a.run_id, count(*) AS n FROM accepted a, unnest(json_extract(a.block_result, '$.transactions[*]')) AS u(t)
  GROUP BY a.run_id),
typed_sets AS (SELECT run_id, count(DISTINCT requested_number) AS n FROM accepted WHERE json_type(receipts_result) = 'ARRAY' GROUP BY run_id),
e AS (
  SELECT s.run_id, 'blocks' AS entity, coalesce(o.blocks, 0) AS original, coalesce(b.n, 0) AS transformed
  FROM runs_seen s LEFT JOIN orig o USING (run_id) LEFT JOIN typed_blocks b USING (run_id)
  UNION ALL
  SELECT s.run_id, 'transactions', coalesce(o.transactions, 0), coalesce(t.n, 0)
  FROM runs_seen s LEFT JOIN orig o USING (run_id) LEFT JOIN typed_txs t USING (run_id)
  UNION ALL
  SELECT s.run_id, 'receipt_sets', coalesce(o.receipt_sets, 0), coalesce(r.n, 0)
  FROM runs_seen s LEFT JOIN orig o USING (run_id) LEFT JOIN typed_sets r USING (run_id))
SELECT run_id, entity, original::BIGINT AS original, transformed::BIGINT AS transformed, original = transformed AS matched FROM e"""

REPLY_OUTCOMES_SQL = f"""
SELECT 'block' AS source, reply_id, run_id, requested_number, {_sql.outcome()} AS outcome FROM block_replies
UNION ALL
SELECT 'receipts', reply_id, run_id, requested_number, {_sql.outcome()} FROM receipt_replies"""

_AUDIT_FIELDS = ", ".join(f"'{n}'" for n in AUDITED_QUANTITIES)
QUANTITY_OUTCOME_COUNTS_SQL = f"""WITH ok_blocks AS (
  SELECT json_extract(body, '$.result') AS result FROM block_replies WHERE {_sql.outcome()} = 'ok'),
txs AS (SELECT t FROM ok_blocks, unnest(json_extract(result, '$.transactions[*]')) AS u(t)
        WHERE json_type(result, '$.transactions') = 'ARRAY'),
cells AS (SELECT f AS field, json_type(t, '$."' || f || '"') AS kind, json_extract_string(t, '$."' || f || '"') AS s
          FROM txs, unnest([{_AUDIT_FIELDS}]) AS v(f))
SELECT field,
  CASE WHEN kind IS NULL OR kind = 'NULL' THEN 'missing'
       WHEN kind <> 'VARCHAR' OR NOT regexp_matches(s, '^(0x)?\\+?[0-9a-fA-F]+$') THEN 'invalid'
       WHEN length({_sql.hex_digits('s')}) > 16 THEN 'overflow'
       ELSE 'ok' END AS outcome,
  count(*) AS n
FROM cells GROUP BY ALL"""

_KNOWN = {e: ", ".join(f"'{w}'" for w in known_wire_names(e)) for e in ("blocks", "transactions", "receipts")}
UNKNOWN_FIELD_COUNTS_SQL = f"""WITH b AS (
  SELECT reply_id, json_extract(body, '$.result') AS result FROM block_replies WHERE {_sql.outcome()} = 'ok'),
r AS (SELECT reply_id, json_extract(body, '$.result') AS result FROM receipt_replies WHERE {_sql.outcome()} = 'ok'),
k AS (
  SELECT reply_id, 'block' AS kind, unnest(json_keys(result)) AS field FROM b WHERE json_type(result) = 'OBJECT'
  UNION ALL
  SELECT reply_id, 'transaction', unnest(json_keys(t)) FROM b, unnest(json_extract(result, '$.transactions[*]')) AS u(t)
  WHERE json_type(result, '$.transactions') = 'ARRAY' AND json_type(t) = 'OBJECT'
  UNION ALL
  SELECT reply_id, 'receipt', unnest(json_keys(o)) FROM r, unnest(json_extract(result, '$[*]')) AS u(o)
  WHERE json_type(result) = 'ARRAY' AND json_type(o) = 'OBJECT')
SELECT kind, field, count(*) AS n, min(reply_id) AS sample_reply_id FROM k
WHERE NOT ((kind = 'block' AND field IN ({_KNOWN['blocks']}))
        OR (kind = 'transaction' AND field IN ({_KNOWN['transactions']}))
        OR (kind = 'receipt' AND field IN ({_KNOWN['receipts']})))
GROUP BY kind, field"""

OVERFLOWED_VALUES_SQL = f"""WITH {_sql.PAIRED_CTES},
w AS (SELECT a.run_id, json_extract_string(t, '$.hash') AS hash, json_extract_string(t, '$.value') AS wire_value
      FROM accepted a, unnest(json_extract(a.block_result, '$.transactions[*]')) AS u(t))
SELECT run_id, hash, wire_value, (('0x' || {_sql.hex_digits('wire_value')})::UHUGEINT)::VARCHAR AS value_digits
FROM w WHERE regexp_matches(wire_value, '^(0x)?\\+?[0-9a-fA-F]+$') AND length({_sql.hex_digits('wire_value')}) > 16"""



