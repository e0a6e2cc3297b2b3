"""Merkle manifests against a plain recursive version."""

from __future__ import annotations

import hashlib
from collections import defaultdict

from pyspark.sql import functions as F

from chainsmith.llm.manifest import FANOUT, folded_root, merkle_manifest, proof_digest, row_digest

COLUMNS = ["doc_id", "source", "text"]
SCHEMA = "doc_id long, source string, text string, digest string, position string"


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_leaf(*values) -> str:
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def climb(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """The root above the nodes, and each node's siblings from the bottom up."""
    if len(nodes) == 1:
        return nodes[0], [[]]
    runs = [nodes[i : i + FANOUT] for i in range(0, len(nodes), FANOUT)]
    root, upper = climb([sha(*run) for run in runs])
    return root, [run[:k] + run[k + 1 :] + upper[i] for i, run in enumerate(runs) for k in range(len(run))]


def plain_manifest(rows: list[tuple], leaf=lambda row: plain_leaf(*row[:3])) -> list[tuple]:
    groups = defaultdict(list)
    for row in rows:
        groups[row[1]].append((row[0], leaf(row)))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {}
    for name in names:
        groups[name].sort(key=lambda n: (n[0] is not None, n[0] or 0, n[1]))
        trees[name] = climb([digest for _, digest in groups[name]])
    root, upper = climb([trees[name][0] for name in names])
    return [
        (doc_id, digest, trees[name][0], root, sha(*proof, *upper[i]))
        for i, name in enumerate(names)
        for (doc_id, digest), proof in zip(groups[name], trees[name][1])
    ]


def test_manifest_of_groups_of_many_sizes(spark):
    sizes = {"big": 100, "nine": 9, "ten": 10, "one": 1, "two": 2, "": 4, None: 5, "Zürich": 28, "-": 1}
    rows = [(i * 7 % 131, source, f"text {i}\n", "x", "y") for source, n in sizes.items() for i in range(n)]
    rows += [(None, "nine", None, "x", "y"), (3, "ten", "other text with the same key", "x", "y"), rows[0], rows[0], (None, None, None, None, None)]
    frame = spark.createDataFrame(rows, SCHEMA)
    changed = F.when(F.col("doc_id") % 2 == 0, F.lit("changed")).otherwise(F.col("text"))
    seen = row_digest(F.col("doc_id"), F.col("source"), changed)
    manifest = merkle_manifest(frame, COLUMNS, carry={"seen": seen}).withColumn("folded", folded_root(F.col("seen"), F.col("proof")))
    got = manifest.select("doc_id", "leaf", "subroot", "root", proof_digest(F.col("proof")), "folded").collect()
    assert sorted((tuple(r)[:5] for r in got), key=repr) == sorted(plain_manifest(rows), key=repr)
    assert all((r.folded == r.root) == (r.doc_id is None or r.doc_id % 2 == 1) for r in got)


def test_small_tables(spark):
    assert merkle_manifest(spark.createDataFrame([], SCHEMA), COLUMNS).count() == 0
    alone = merkle_manifest(spark.createDataFrame([(1, "a", "b", None, None)], SCHEMA), COLUMNS).first()
    assert alone.leaf == alone.subroot == alone.root == plain_leaf(1, "a", "b") and alone.proof == []
