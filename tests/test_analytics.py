"""Approximate aggregates within their stated error, and chain-graph jobs against brute force."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import Decimal

import pytest

from chainsmith.operators import chain_graph as cg
from chainsmith.plans import activity, chain_graph, operations
from tests.conftest import data_root, duck


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return data_root() / request.param


def _rank_ok(values: list, chosen, q: float) -> bool:
    """chosen occurs in values and some position of it lies within 0.01 * n of q * n."""
    values = sorted(values)
    n = len(values)
    positions = [i + 1 for i, v in enumerate(values) if v == chosen]
    return bool(positions) and any(abs(p - q * n) <= 0.01 * n + 1 for p in positions)


def test_latency_percentiles(spark, folder):
    con = duck(folder)
    exact = defaultdict(list)
    for endpoint, source, ms in con.execute(
        "SELECT r.endpoint, x.source, x.elapsed_ms FROM (SELECT 'block' AS source, run_id, elapsed_ms FROM block_replies "
        "UNION ALL SELECT 'receipts', run_id, elapsed_ms FROM receipt_replies) x LEFT JOIN index_runs r USING (run_id)"
    ).fetchall():
        exact[(endpoint, source)].append(ms)
    rows = operations.rpc_latency_percentiles(spark, str(folder)).collect()
    assert {(r.endpoint, r.source) for r in rows} == set(exact)
    for r in rows:
        values = exact[(r.endpoint, r.source)]
        assert r.n == len(values)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(values, v, q)


def test_gas_price_percentiles(spark, folder):
    txs = activity.current(spark, str(folder), "transactions").select("datetime", "gas_price").collect()
    by_day = defaultdict(list)
    for t in txs:
        by_day[t.datetime.replace(tzinfo=dt.timezone.utc).date()].append(t.gas_price)
    for r in activity.gas_price_percentiles_daily(spark, str(folder)).collect():
        values = by_day[r.day]
        assert r.n == len(values)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(values, v, q)


def test_distinct_estimates(spark, folder):
    txs = activity.current(spark, str(folder), "transactions").select("datetime", "from", "to").collect()
    senders = defaultdict(set)
    counts = defaultdict(int)
    everyone = set()
    for t in txs:
        day = t.datetime.replace(tzinfo=dt.timezone.utc).date()
        senders[day].add(t["from"])
        counts[day] += 1
        everyone.update(a for a in (t["from"], t["to"]) if a is not None)
    for r in activity.approx_distinct_senders_daily(spark, str(folder)).collect():
        assert r.transactions == counts[r.day]
        assert abs(r.senders - len(senders[r.day])) <= 0.05 * len(senders[r.day])
        assert 0 <= r.senders <= r.transactions
    total = activity.approx_distinct_addresses(spark, str(folder)).first()
    assert total.transactions == len(txs)
    assert abs(total.addresses - len(everyone)) <= 0.03 * len(everyone)


def test_heavy_hitters(spark, folder):
    txs = activity.current(spark, str(folder), "transactions").select("to").collect()
    n = len(txs)
    exact = defaultdict(int)
    for t in txs:
        if t.to is not None:
            exact[t.to] += 1
    top = activity.approx_top_contracts(spark, str(folder)).orderBy("rank").collect()
    assert len(top) == min(20, len(exact))
    for r in top:
        assert abs(r.calls - exact[r.to_address]) <= 0.001 * n
    twentieth = sorted(exact.values(), reverse=True)[min(20, len(exact)) - 1]
    must = {a for a, c in exact.items() if c >= twentieth + 0.002 * n}
    assert must <= {r.to_address for r in top}
    assert [r.rank for r in top] == list(range(1, len(top) + 1))


def test_heavy_hitters_need_no_python_workers(spark, folder):
    plan = activity.approx_top_contracts(spark, str(folder))._jdf.queryExecution().toString()
    assert "approx_top_k" in plan and "MapInPandas" not in plan


def _brute_canonical(nodes):
    """Walk every head's ancestry; per number pick the highest head (ties by smaller head hash)."""
    by_hash = {h: (n, p) for h, n, p in nodes}
    parents_of = {p for _, _, p in nodes if p in by_hash}
    heads = [h for h in by_hash if h not in parents_of]
    best = {}
    for head in heads:
        head_n = by_hash[head][0]
        cur, seen = head, set()
        while cur in by_hash and cur not in seen:
            seen.add(cur)
            n, p = by_hash[cur]
            key = (-head_n, head)
            if n not in best or key < best[n][0]:
                best[n] = (key, cur, head, head_n - n)
            cur = p
    return {n: (b[1], b[2], b[3]) for n, b in best.items()}


def _brute_segments(nodes):
    by_hash = {h: (n, p) for h, n, p in nodes}
    parent = {h: h for h in by_hash}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for h, (_, p) in by_hash.items():
        if p in by_hash:
            parent[find(h)] = find(p)
    groups = defaultdict(list)
    for h in by_hash:
        groups[find(h)].append(h)
    out = set()
    for members in groups.values():
        numbers = [by_hash[m][0] for m in members]
        root = min(members, key=lambda m: (by_hash[m][0], m))
        per_number = defaultdict(int)
        for x in numbers:
            per_number[x] += 1
        out.add((root, min(numbers), max(numbers), len(members), sum(1 for c in per_number.values() if c > 1)))
    return out


def _nodes(spark, folder):
    return [tuple(r) for r in chain_graph.seen_blocks(spark, str(folder)).select("hash", "number", "parent_hash").collect()]


def test_canonical_chain_matches_brute_force(spark, folder):
    want = _brute_canonical(_nodes(spark, folder))
    got = {r.number: (r.hash, r.head_hash, r.depth) for r in chain_graph.canonical_chain(spark, str(folder)).collect()}
    assert got == want


def test_chain_segments_match_brute_force(spark, folder):
    want = _brute_segments(_nodes(spark, folder))
    got = {tuple(r) for r in chain_graph.chain_segments(spark, str(folder)).collect()}
    assert got == want


def test_forked_chain(spark):
    # A made-up fork: main chain a0..a5, a side branch b3..b4 off a2, and a detached pair c7..c8.
    rows = [(f"a{i}", i, f"a{i - 1}") for i in range(6)] + [("b3", 3, "a2"), ("b4", 4, "b3"), ("c7", 7, "zz"), ("c8", 8, "c7")]
    nodes = spark.createDataFrame([(h, Decimal(n), p) for h, n, p in rows], "hash string, number decimal(20,0), parent_hash string")
    got = {int(r.number): (r.hash, r.head_hash, int(r.depth)) for r in cg.canonical_by_number(nodes).collect()}
    want = _brute_canonical([(h, n, p) for h, n, p in rows])
    assert got == {int(k): (v[0], v[1], int(v[2])) for k, v in want.items()}
    segs = {(r[0], int(r[1]), int(r[2]), r[3], r[4]) for r in cg.segments(nodes).collect()}
    assert segs == {(r, int(a), int(b), n, f) for r, a, b, n, f in _brute_segments(rows)}
