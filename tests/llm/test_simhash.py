"""Fingerprints and near-duplicate groups against their plain definitions."""

from __future__ import annotations

import random
import re

import pyarrow as pa
import pytest
import xxhash

from chainsmith.llm.components import smallest_reachable
from chainsmith.llm.simhash import _compare, close_links, simhash_groups


def fingerprint(text: str | None) -> int:
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(fingerprints: dict[int, int], max_bits: int = 3) -> dict[int, int]:
    parent = {i: i for i in fingerprints}

    def top(i):
        while parent[i] != i:
            i = parent[i]
        return i

    ids = list(fingerprints)
    for a in ids:
        for b in ids:
            if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_bits:
                x, y = sorted((top(a), top(b)))
                parent[y] = x
    return {i: top(i) for i in ids}


def test_groups_equal_brute_force(spark):
    rnd = random.Random(3)
    vocabulary = [f"w{k}é" for k in range(300)]
    rows = []
    for base in range(30):
        words = rnd.choices(vocabulary, k=rnd.choice([1, 2, 3, 40, 400]))
        for _ in range(rnd.choice([1, 2, 6])):
            copy = list(words)
            if len(copy) > 10:
                copy[rnd.randrange(len(copy))] = "Changed"
            rows.append((len(rows) + 100, rnd.choice([" ", "\n", " \t "]).join(copy), "en", base))
    rows += [(1, None, "en", 0), (2, "", "en", 0), (3, " \n ", "en", 0), (4, "w " * 30_000, "en", 0), (90, "w " * 30_000, "en", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string, bits int")
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash_groups(docs).collect()}
    prints = {r[0]: fingerprint(r[1]) for r in rows}
    wanted = groups(prints)
    assert got == {i: (f"{prints[i]:016x}", wanted[i]) for i in prints}


def test_crowded_keys_are_split_without_losing_links(spark):
    rnd = random.Random(5)
    centre = rnd.getrandbits(64)
    bits = {centre}
    while len(bits) < 500:
        x = rnd.choice(sorted(bits)[:50])
        for b in rnd.sample(range(64), rnd.choice([1, 2, 3, 9])):
            x ^= 1 << b
        bits.add(x)
    nodes = dict(enumerate(sorted(bits)))
    frame = spark.createDataFrame([(i, b - 2**64 if b >= 2**63 else b) for i, b in nodes.items()], "node long, bits long")
    found = {r.node: r.component for r in smallest_reachable(close_links(frame, at_once=20)).collect()}
    assert {i: found.get(i, i) for i in nodes} == groups(nodes)


@pytest.mark.parametrize("last", [1, 2, 3])
def test_large_key_that_ends_in_the_next_batch(last):
    def batch(rows):
        return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*rows)], ["mask", "key", "bits", "node"])

    crowded = [(1, 0, 2 * k, k) for k in range(6 + last)]
    batches = [batch(crowded[:6]), batch([*crowded[6:], (1, 1, 1, 100), (1, 1, 3, 101), (3, 0, 4, 102)])]
    rows = [r for out in _compare(3, 5)(batches) for r in out.to_pylist()]
    assert [r["a"] for r in rows if r["b"] is None] == list(range(6 + last))
    assert [{r["a"], r["b"]} for r in rows if r["b"] is not None] == [{100, 101}]


@pytest.mark.parametrize("length", [2, 70])
def test_components_of_chains(spark, length):
    links = [(i, i + 1) for i in range(length)] + [(500, 501), (501, 501), (None, 7)]
    random.Random(1).shuffle(links)
    found = {r.node: r.component for r in smallest_reachable(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(1, length + 1)}, 501: 500}


def test_empty_table(spark):
    assert simhash_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0
