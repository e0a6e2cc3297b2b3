"""Reply bodies, node URLs and landing folders at the edges of their rules."""

from __future__ import annotations

import json

from chainsmith.operators.replies import classify
from chainsmith.schemas import columns

# Invented reply bodies with their outcomes.
BODIES = {
    '{"result":{"a":1}}': "ok",
    ' {"result":1}\n': "ok",
    '{"result":1} trailing': "not_json",
    '{"result":1},{"result":2}': "not_json",
    '{"result":1}{"result":2}': "not_json",
    '{"id":1,"id":2,"result":1}': "ok",
    '{"result":null}': "null_result",
    '{"error":{}}': "rpc_error",
    "": "not_json",
    "<html>": "not_json",
}


def test_a_body_is_exactly_one_json_value(spark):
    frame = spark.createDataFrame([(b, None) for b in BODIES], "body string, error string")
    assert {r.body: r.outcome for r in classify(frame).select("body", "outcome").collect()} == BODIES
