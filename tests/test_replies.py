"""Reply acceptance, rejection reasons, typing and block-time lookup on small made-up replies.

Every reply body below is invented for the test; none comes from a real node.
"""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pytest

from chainsmith.operators import replies as rp

T0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def tx(block_number: int, i: int, **over):
    obj = {
        "blockHash": f"0xb{block_number}", "blockNumber": hex(block_number), "chainId": "0xbde3", "from": f"0xf{i}",
        "gas": "0x5208", "gasPrice": "0x7", "hash": f"0xt{block_number}_{i}", "input": "0x", "nonce": hex(i),
        "r": "0xr", "s": "0xs", "to": f"0xc{i}", "transactionIndex": hex(i), "type": "0x2", "v": "0x1", "value": "0x10",
        "maxFeePerGas": "0x9",
    }
    obj.update(over)
    return {k: v for k, v in obj.items() if v is not ...}


def block(number: int, txs: list, **over):
    obj = {
        "baseFeePerGas": "0x7", "difficulty": "0x2", "extraData": "0x", "gasLimit": "0x3a2c940", "gasUsed": "0x5208",
        "hash": f"0xb{number}", "logsBloom": "0x0", "miner": "0xm", "mixHash": "0x0", "nonce": "0x0", "number": hex(number),
        "parentHash": f"0xb{number - 1}", "receiptsRoot": "0x1", "sha3Uncles": "0x2", "size": "0x100", "stateRoot": "0x3",
        "timestamp": hex(1_700_000_000 + 2 * number), "totalDifficulty": "0x10", "transactions": txs,
        "transactionsRoot": "0x4", "uncles": [],
    }
    obj.update(over)
    return {k: v for k, v in obj.items() if v is not ...}


def receipt(block_number: int, i: int, **over):
    obj = {
        "blockHash": f"0xb{block_number}", "blockNumber": hex(block_number), "contractAddress": None,
        "cumulativeGasUsed": hex(21000 * (i + 1)), "effectiveGasPrice": "0x7", "from": f"0xf{i}", "gasUsed": "0x5208",
        "logs": [{"topics": ["0xaa"], "address": "0xc", "data": "0x"}], "logsBloom": "0x0", "status": "0x1", "to": f"0xc{i}",
        "transactionHash": f"0xt{block_number}_{i}", "transactionIndex": hex(i), "type": "0x2",
    }
    obj.update(over)
    return {k: v for k, v in obj.items() if v is not ...}


def ok(result) -> str:
    return json.dumps({"jsonrpc": "2.0", "id": 1, "result": result})


def reply_frame(spark, rows):
    """rows: (reply_id, run_id, requested_number, body, error, seconds_after_t0)."""
    data = [(r, run, n, body, err, 1.0, T0 + dt.timedelta(seconds=s)) for r, run, n, body, err, s in rows]
    return spark.createDataFrame(
        data, "reply_id long, run_id long, requested_number long, body string, error string, elapsed_ms double, received_at timestamp"
    )


@pytest.fixture(scope="module")
def scenario(spark):
    b = [
        (1, 1, 10, ok(block(10, [tx(10, 0), tx(10, 1)])), None, 0),
        (2, 1, 11, ok(block(11, [])), None, 0),  # empty block
        (3, 1, 12, json.dumps({"jsonrpc": "2.0", "id": 1, "error": {"code": -1, "message": "x"}}), None, 0),
        (4, 1, 13, ok(None), None, 0),
        (5, 1, 14, "<html>429</html>", None, 0),
        (6, 1, 15, None, "connection reset", 0),
        (7, 1, 16, ok(block(16, [tx(16, 0, chainId=...)])), None, 0),  # legacy transaction without chainId
        (8, 1, 17, ok(block(17, [], gasUsed=5)), None, 0),  # quantity sent as a JSON number
        (9, 1, 18, ok(block(18, [], baseFeePerGas=...)), None, 0),  # no base fee
        (10, 1, 19, ok(block(19, [tx(999, 0)])), None, 0),  # transaction naming another block number
        (11, 1, 20, None, "timeout", 0),
        (12, 1, 20, ok(block(20, [tx(20, 0, value="0x10000000000000000")])), None, 5),  # retry recovers
        (13, 1, 21, ok(block(21, [])), None, 0),
        (14, 1, 21, None, "timeout", 5),  # a later failed retry replaces the good reply
        (15, 1, 22, "", None, 0),
        (16, 1, 23, ok(block(23, [])), None, 0),
        (17, 1, 25, None, "refused", 0),
    ]
    r = [
        (1, 1, 10, ok([receipt(10, 0), receipt(10, 1, status="0x0", contractAddress="0xnew", to=None)]), None, 0),
        (2, 1, 11, ok([]), None, 0),
        (3, 1, 12, ok([]), None, 0),
        (4, 1, 13, ok([]), None, 0),
        (5, 1, 14, ok([]), None, 0),
        (6, 1, 15, ok([]), None, 0),
        (7, 1, 16, ok([receipt(16, 0)]), None, 0),
        (8, 1, 17, ok([]), None, 0),
        (9, 1, 18, ok([]), None, 0),
        (10, 1, 19, ok([receipt(999, 0)]), None, 0),
        (11, 1, 20, ok([receipt(20, 0)]), None, 0),
        (12, 1, 21, ok([]), None, 0),
        (13, 1, 22, ok([]), None, 0),
        (14, 1, 23, ok([receipt(23, 0, status=..., root="0x1")]), None, 0),  # receipt with root instead of status
        (15, 1, 24, ok([]), None, 0),  # no block reply at all
        (16, 1, 25, None, "refused", 0),  # both calls fail
    ]
    paired = rp.pair_replies(reply_frame(spark, b), reply_frame(spark, r))
    return paired.cache()


def test_acceptance_and_reasons(scenario):
    rej = {(r.requested_number): (r.stage, r.reason) for r in rp.rejections(scenario).collect()}
    assert rej == {
        12: ("block", "rpc_error"),
        13: ("block", "null_result"),
        14: ("block", "not_json"),
        15: ("block", "transport"),
        16: ("block", "invalid"),
        17: ("block", "invalid"),
        21: ("block", "transport"),
        22: ("block", "not_json"),
        23: ("receipts", "invalid"),
        24: ("block", "missing"),
        25: ("block", "transport"),
    }
    accepted = sorted(r.requested_number for r in rp.accepted(scenario).select("requested_number").collect())
    assert accepted == [10, 11, 18, 19, 20]


def test_typed_blocks(scenario):
    blocks = {r.number: r for r in rp.typed_blocks(rp.accepted(scenario)).collect()}
    assert blocks[Decimal(11)].transaction_hashes == []
    assert blocks[Decimal(10)].transaction_hashes == ["0xt10_0", "0xt10_1"]
    assert blocks[Decimal(18)].base_fee_per_gas is None
    assert blocks[Decimal(10)].gas_limit == Decimal(61000000)
    assert blocks[Decimal(10)].datetime.replace(tzinfo=dt.timezone.utc) == dt.datetime.fromtimestamp(1_700_000_020, dt.timezone.utc)


def test_typed_transactions_and_time_fallback(scenario):
    acc = rp.accepted(scenario)
    txs = {r.hash: r for r in rp.typed_transactions(acc).collect()}
    assert set(txs) == {"0xt10_0", "0xt10_1", "0xt999_0", "0xt20_0"}
    first_block_time = dt.datetime.fromtimestamp(1_700_000_020, dt.timezone.utc)  # block 10, the run's smallest
    assert txs["0xt999_0"].datetime.replace(tzinfo=dt.timezone.utc) == first_block_time
    assert txs["0xt20_0"].value == Decimal(0)  # 2^64 wei overflows to zero
    assert txs["0xt10_1"].datetime.replace(tzinfo=dt.timezone.utc) == first_block_time


def test_typed_receipts(scenario):
    acc = rp.accepted(scenario)
    rcs = {r.transaction_hash: r for r in rp.typed_receipts(acc).collect()}
    assert rcs["0xt10_1"].status is False and rcs["0xt10_1"].contract_address == "0xnew" and rcs["0xt10_1"].to is None
    assert rcs["0xt10_0"].status is True
    assert rcs["0xt10_0"].logs == ['{"address":"0xc","data":"0x","topics":["0xaa"]}']


@pytest.mark.parametrize("rows", [rp.transaction_rows, rp.receipt_rows])
def test_elements_do_not_carry_their_whole_block(scenario, rows):
    plan = rows(rp.accepted(scenario))._jdf.queryExecution().executedPlan().toString()
    explodes = [line for line in plan.splitlines() if "Generate posexplode" in line]
    assert explodes and not any("_result" in line for line in explodes)


def test_partition_count_does_not_change_results(spark, scenario):
    acc = rp.accepted(scenario)
    base = sorted(map(tuple, rp.typed_transactions(acc).collect()))
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        again = sorted(map(tuple, rp.typed_transactions(rp.accepted(scenario.repartition(5))).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert base == again
