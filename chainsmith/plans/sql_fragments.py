"""Shared pieces of the DuckDB statements of the expected results that test the jobs.

The expected-result statements restate each job's result in plain SQL over the
input tables, independently of the Spark code, so tests can compare the two.
"""

from __future__ import annotations

from chainsmith.schemas import ENTITY_FIELDS, LOGS, QTY, STATUS, TEXT, TEXT_LIST, TIME, TX_LIST, wire_fields


def hex_digits(x: str) -> str:
    return f"ltrim(regexp_replace({x}, '^(0x)?\\+?', ''), '0')"


def decode(x: str) -> str:
    """DuckDB: hex quantity text to decimal(20,0) with the indexer's rules."""
    d = hex_digits(x)
    return (
        f"(CASE WHEN {x} IS NULL THEN NULL "
        f"WHEN NOT regexp_matches({x}, '^(0x)?\\+?[0-9a-fA-F]+$') THEN 0 "
        f"WHEN length({d}) > 16 THEN 0 "
        f"WHEN {d} = '' THEN 0 "
        f"ELSE ('0x' || {d})::UBIGINT END)::DECIMAL(20,0)"
    )


def block_time(x: str) -> str:
    q = decode(x)
    return f"(CASE WHEN {q} IS NULL THEN NULL WHEN {q} <= 4294967295 THEN to_timestamp({q}::BIGINT) ELSE to_timestamp(0) END)"


def is_str(obj: str, wire: str) -> str:
    return f"coalesce(json_type({obj}, '$.\"{wire}\"') = 'VARCHAR', false)"


def field_ok(obj: str, wire: str, kind: str, optional: bool) -> str:
    t = f"json_type({obj}, '$.\"{wire}\"')"
    if kind in (TEXT, QTY, TIME, STATUS):
        ok = is_str(obj, wire)
    elif kind == TEXT_LIST:
        ok = f"coalesce({t} = 'ARRAY', false)"
    elif kind == TX_LIST:
        inner = " AND ".join(field_ok("t", f.wire, f.kind, f.optional) for f in wire_fields("transactions"))
        ok = (
            f"(coalesce({t} = 'ARRAY', false) AND coalesce(list_bool_and(list_transform("
            f"json_extract({obj}, '$.\"{wire}\"[*]'), lambda t: {inner})), true))"
        )
    elif kind == LOGS:
        ok = f"coalesce({t} = 'ARRAY', false)"
    else:
        raise ValueError(kind)
    if optional:
        ok = f"({t} IS NULL OR {t} = 'NULL' OR {ok})"
    return ok


def all_ok(obj: str, entity: str) -> str:
    return " AND ".join(field_ok(obj, f.wire, f.kind, f.optional) for f in wire_fields(entity))


def typed(obj: str, entity: str) -> str:
    cols = []
    for f in ENTITY_FIELDS[entity]:
        if f.wire is None:
            continue
        s = f"json_extract_string({obj}, '$.\"{f.wire}\"')"
        if f.kind == TEXT:
            e = s
        elif f.kind == QTY:
            e = decode(s)
        elif f.kind == TIME:
            e = block_time(s)
        elif f.kind == STATUS:
            e = f"({decode(s)} = 1)"
        elif f.kind == TEXT_LIST:
            e = f"list_transform(json_extract({obj}, '$.\"{f.wire}\"[*]'), lambda u: coalesce(json_extract_string(u, '$'), json(u)::VARCHAR))"
        elif f.kind == TX_LIST:
            e = f"list_transform(json_extract({obj}, '$.\"{f.wire}\"[*]'), lambda t: json_extract_string(t, '$.hash'))"
        elif f.kind == LOGS:
            e = f"list_transform(json_extract({obj}, '$.\"{f.wire}\"[*]'), lambda l: json(l)::VARCHAR)"
        else:
            raise ValueError(f.kind)
        cols.append(f'{e} AS "{f.column}"')
    return ", ".join(cols)


def outcome(body: str = "body", error: str = "error") -> str:
    return (
        f"CASE WHEN {error} IS NOT NULL OR {body} IS NULL THEN 'transport' "
        f"WHEN NOT coalesce(json_valid({body}), false) THEN 'not_json' "
        f"WHEN json_type({body}) <> 'OBJECT' OR json_type({body}, '$.result') IS NULL THEN 'rpc_error' "
        f"WHEN json_type({body}, '$.result') = 'NULL' THEN 'null_result' "
        f"ELSE 'ok' END"
    )


# Counted replies, verdicts and accepted numbers, as CTEs ending in `paired` and `accepted`.
PAIRED_CTES = f"""
classified_b AS (
  SELECT run_id, requested_number, reply_id, received_at, {outcome()} AS outcome,
         CASE WHEN {outcome()} = 'ok' THEN json_extract(body, '$.result') END AS result
  FROM block_replies),
counted_b AS (
  SELECT * FROM classified_b
  QUALIFY row_number() OVER (PARTITION BY run_id, requested_number ORDER BY received_at DESC, reply_id DESC) = 1),
classified_r AS (
  SELECT run_id, requested_number, reply_id, received_at, {outcome()} AS outcome,
         CASE WHEN {outcome()} = 'ok' THEN json_extract(body, '$.result') END AS result
  FROM receipt_replies),
counted_r AS (
  SELECT * FROM classified_r
  QUALIFY row_number() OVER (PARTITION BY run_id, requested_number ORDER BY received_at DESC, reply_id DESC) = 1),
judged_b AS (
  SELECT run_id, requested_number, result AS block_result,
         CASE WHEN outcome <> 'ok' THEN outcome WHEN NOT ({all_ok('result', 'blocks')}) THEN 'invalid' END AS block_reason
  FROM counted_b),
judged_r AS (
  SELECT run_id, requested_number, result AS receipts_result,
         CASE WHEN outcome <> 'ok' THEN outcome
              WHEN NOT (coalesce(json_type(result) = 'ARRAY', false)
                        AND coalesce(list_bool_and(list_transform(json_extract(result, '$[*]'), lambda r: {all_ok('r', 'receipts')})), true))
              THEN 'invalid' END AS receipts_reason
  FROM counted_r),
paired AS (
  SELECT coalesce(b.run_id, r.run_id) AS run_id, coalesce(b.requested_number, r.requested_number) AS requested_number,
         CASE WHEN b.run_id IS NULL THEN 'missing' ELSE b.block_reason END AS block_reason,
         CASE WHEN r.run_id IS NULL THEN 'missing' ELSE r.receipts_reason END AS receipts_reason,
         b.block_result, r.receipts_result
  FROM judged_b b FULL OUTER JOIN judged_r r ON b.run_id = r.run_id AND b.requested_number = r.requested_number),
accepted AS (SELECT * FROM paired WHERE block_reason IS NULL AND receipts_reason IS NULL),
accepted_blocks AS (SELECT run_id, requested_number, {typed('block_result', 'blocks')} FROM accepted),
run_first AS (SELECT run_id, arg_min(datetime, number) AS first_time FROM accepted_blocks GROUP BY run_id)
"""


def with_time(rows_cte: str) -> str:
    """Select rows of ``rows_cte`` with the time of their run's block of the same number, else the run's first."""
    return f"""
SELECT t.*, coalesce(
    (SELECT min(b.datetime) FROM accepted_blocks b WHERE b.run_id = t.run_id AND b.number = t.block_number),
    (SELECT f.first_time FROM run_first f WHERE f.run_id = t.run_id)) AS datetime
FROM {rows_cte} t"""


def latest_per_key_cte(name: str, table: str, key: str) -> str:
    """CTE ``name``: one row per key of ``table``, from the latest-started run (ties larger run_id)."""
    return f"""{name} AS (
  SELECT l.* FROM {table} l LEFT JOIN index_runs r USING (run_id)
  QUALIFY row_number() OVER (PARTITION BY l."{key}" ORDER BY r.started_at DESC NULLS LAST, l.run_id DESC) = 1)"""


CURRENT_CTES = ",\n".join(
    [
        latest_per_key_cte("cur_blocks", "landed_blocks", "number"),
        latest_per_key_cte("cur_txs", "landed_transactions", "hash"),
        latest_per_key_cte("cur_receipts", "landed_receipts", "transaction_hash"),
    ]
)
