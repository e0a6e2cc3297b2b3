"""Replies beyond the size that one parsed value can hold; all bodies are made up for the test."""

from __future__ import annotations

import json

from chainsmith.functions import jsonvalue as jv
from chainsmith.operators import replies as rp
from tests.test_replies import block, ok, receipt, reply_frame, tx

FILLER = "ab" * 500_000


def test_large_replies_are_judged_like_small_ones(spark):
    receipts = [receipt(1, i, logsBloom=FILLER) for i in range(40)]
    calldata = "0x" + FILLER * 25  # one string of 25 million characters
    bodies = {
        1: (ok(block(1, [tx(1, i) for i in range(40)])), ok(receipts)),
        2: (ok(block(2, [tx(2, 0, input=calldata, accessList=[])], baseFeePerGas=..., mixDigest="0x")), ok([receipt(2, 0)])),
        3: (ok(block(3, [])), ok(receipts) + " trailing"),
        4: (ok(block(4, [])), ok(receipts) + ",1"),
        5: (ok(block(5, [tx(5, 0, input=calldata, gas=5)])), ok([])),
        6: (ok(block(6, [], extraData=calldata, gasUsed=...)), ok([])),
        7: (json.dumps({"error": calldata}), ok([])),
        8: (json.dumps({"result": None, "note": calldata}), ok([])),
        9: (ok(block(9, [])), ok({"not": "a list", "but": calldata})),
        10: (ok(calldata), ok([])),
        11: (json.dumps([calldata]), ok([])),
    }
    assert sum(len(body) > jv.LARGE_TEXT for pair in bodies.values() for body in pair) == 11
    frames = [reply_frame(spark, [(n, 1, n, pair[k], None, 0) for n, pair in bodies.items()]) for k in (0, 1)]
    paired = rp.pair_replies(*frames).cache()
    assert {r.requested_number: (r.stage, r.reason) for r in rp.rejections(paired).collect()} == {
        3: ("receipts", "not_json"), 4: ("receipts", "not_json"), 5: ("block", "invalid"), 6: ("block", "invalid"),
        7: ("block", "rpc_error"), 8: ("block", "null_result"), 9: ("receipts", "invalid"), 10: ("block", "invalid"),
        11: ("block", "rpc_error"),
    }
    accepted = rp.accepted(paired)
    blocks = {int(r.number): r for r in rp.typed_blocks(accepted).collect()}
    assert len(blocks[1].transaction_hashes) == 40 and blocks[2].transaction_hashes == ["0xt2_0"]
    assert blocks[2].base_fee_per_gas is None and blocks[2].uncles == []
    sizes = {r[0]: r[1] for r in rp.typed_transactions(accepted).selectExpr("hash", "length(input)").collect()}
    assert sizes["0xt2_0"] == len(calldata) and len(sizes) == 41
    assert rp.typed_receipts(accepted).selectExpr("sum(length(logs_bloom))").first()[0] == 40 * len(FILLER) + 3
    keys = rp.classify(frames[0]).where("requested_number = 2").first().large_keys
    assert "mixDigest" in keys and "transactions" in keys
    paired.unpersist()
