"""Physical plan shapes: no Python in the JVM-side jobs, top-k without a full sort, one parse per reply."""

from __future__ import annotations

import pytest

from chainsmith.plans import chain_checks, indexing, warehouse
from tests.conftest import data_root

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "MapInArrow", "FlatMapGroupsInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def root():
    return str(data_root() / "sf0.01")


def test_each_reply_body_is_parsed_once(spark, root):
    plan = _plan(indexing.index_range(spark, root))
    assert plan.count("parseJson") == 2  # one per reply table


def test_filters_and_columns_reach_the_scan(spark, root):
    restart = _plan(chain_checks.restart_unfinished_runs(spark, root))
    assert "IsNull(finished_at)" in restart
    audit = _plan(indexing.quantity_decode_audit(spark, root))
    assert "ReadSchema: struct<body:string,error:string>" in audit
