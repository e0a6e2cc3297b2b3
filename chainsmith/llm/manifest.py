"""Merkle manifest of a dataset: one digest for all rows, and for each row a proof that it belongs to it.

Rows are the leaves.  Within a group they are ordered by their key, and every ``FANOUT`` consecutive nodes become one
parent, until a single node, the group's root, is left.  The groups' roots, ordered by group, become the root of the
dataset in the same way.

A level is built with a slot pivot: conditional aggregates spread the children of a parent into ``FANOUT`` columns,
whose concatenation is hashed.  The way back down joins each node to its parent's row, where the columns other than its
own slot are its siblings.  Joins and aggregates are keyed by group and position, so a group that holds most rows is
spread over all tasks.  Each level is kept in a reliable checkpoint; the next has a third of its rows.

Rows without a group come first, and so do rows without a key within their group.  Rows with the same key are ordered
by their digest, so the result doesn't depend on the order of the input; rows that are equal in all digested columns
get proofs of their own.  A table without rows has no manifest.  Other columns of the table have no influence.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainsmith.llm.tables import settle
from chainsmith.operators.joins import sized_broadcast

FANOUT = 3
SLOTS = [f"slot_{k}" for k in range(FANOUT)]
NODE = ["tree", "position"]
PATH_TYPE = "array<struct<before:string,after:string>>"
# monotonically_increasing_id has the partition in its upper bits and the row's place there in the lower 33.
_ROW_BITS = 33


def digest(*parts: Column) -> Column:
    """Lower-case hex SHA-256 of the concatenated parts, of which nulls count as empty."""
    return F.sha2(F.concat(*(F.coalesce(p, F.lit("")) for p in parts)), 256)


def row_digest(*values: Column) -> Column:
    """Digest of a row's values: each with its length in bytes, so that no two different rows read alike; null is ``-``."""
    texts = [v.cast("string") for v in values]
    return digest(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts))


def _numbered(nodes: DataFrame, order: list[str]) -> DataFrame:
    """``nodes`` with their ``position`` in their ``tree``, from 0, and the tree's number of nodes as ``size``.

    The rows are sorted over all tasks; only the row counts of trees in partitions are put together to find out where
    a partition's rows begin.
    """
    at = F.monotonically_increasing_id()
    placed = settle(nodes.orderBy("tree", *order).withColumn("_at", at)).withColumn("_part", F.shiftright("_at", _ROW_BITS))
    stretches = placed.groupBy("tree", "_part").agg(F.count("*").alias("_n"), F.min("_at").alias("_first"))
    tree = Window.partitionBy("tree")
    before = F.sum("_n").over(tree.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    stretches = stretches.select(
        "tree", "_part", (F.coalesce(before, F.lit(0)) - F.col("_first")).alias("_shift"), F.sum("_n").over(tree).alias("size")
    )
    return (
        placed.join(sized_broadcast(stretches), ["tree", "_part"])
        .withColumn("position", F.col("_at") + F.col("_shift"))
        .drop("_at", "_part", "_shift")
    )


def _parents(nodes: DataFrame) -> DataFrame:
    """The next level: nodes that aren't alone in their tree, pivoted into their parents' slots and hashed."""
    slot = F.col("position") % FANOUT
    children = [F.max(F.when(slot == k, F.col("digest"))).alias(name) for k, name in enumerate(SLOTS)]
    return (
        nodes.where("size > 1")
        .groupBy("tree", F.floor(F.col("position") / FANOUT).cast("long").alias("position"))
        .agg(F.ceil(F.max("size") / FANOUT).cast("long").alias("size"), *children)
        .withColumn("digest", digest(*map(F.col, SLOTS)))
    )


def _levels(leaves: DataFrame) -> list[DataFrame]:
    """The leaves and all levels above them."""
    levels, size = [leaves], leaves.agg(F.max("size")).first()[0] or 1
    while size > 1:
        levels.append(settle(_parents(levels[-1])))
        size = -(-size // FANOUT)
    return levels


def _roots(levels: list[DataFrame]) -> DataFrame:
    """Each tree's root, with the level on which it stands."""
    tops = [df.where("size = 1").select("tree", "digest", F.lit(k).alias("level")) for k, df in enumerate(levels)]
    return reduce(DataFrame.unionByName, tops)


def _with_proofs(levels: list[DataFrame], roots: DataFrame, keep: list[str]) -> DataFrame:
    """The leaves with the columns ``keep`` of their tree's row in ``roots``, and their ``proof``.

    ``roots`` has the tree, its level, and the proof of its root; the siblings on the way down are put before that.
    """
    above = None
    for level in range(len(levels) - 1, -1, -1):
        # A tree that ends on this level hangs its root from a parent without slots.
        tops = roots.where(F.col("level") == level).select(
            "tree", F.lit(0).cast("long").alias("position"), "proof", *keep, *(F.lit(None).cast("string").alias(s) for s in SLOTS)
        )
        parents = tops if above is None else tops.unionByName(above.select(*tops.columns))
        parents = parents.withColumnsRenamed({"position": "_parent", "proof": "_upper", **{s: f"_{s}" for s in SLOTS}})
        nodes = levels[level].withColumn("_parent", F.floor(F.col("position") / FANOUT).cast("long"))
        slot = F.col("position") % FANOUT

        def others(is_other) -> Column:
            return F.concat(*(F.when(is_other(k), F.coalesce(f"_{s}", F.lit(""))).otherwise("") for k, s in enumerate(SLOTS)))

        siblings = F.struct(others(lambda k: slot > k).alias("before"), others(lambda k: slot < k).alias("after"))
        proof = F.when(F.col("size") == 1, F.col("_upper")).otherwise(F.concat(F.array(siblings), "_upper"))
        joined = nodes.join(parents, ["tree", "_parent"]).withColumn("proof", proof)
        above = joined.drop("_parent", "_upper", *(f"_{s}" for s in SLOTS))
    return above


def merkle_manifest(
    rows: DataFrame, columns: list[str], key: str = "doc_id", group: str = "source", carry: dict[str, Column] | None = None
) -> DataFrame:
    """The manifest: for each row its key, ``leaf``, ``subroot`` (of its group), ``root`` and ``proof``.

    ``columns`` are the columns that a leaf covers, in order.  ``proof`` lists, from the leaf up, the digests before and
    after the own node among its parent's children.  ``carry`` names further columns for the result, computed from
    ``rows``.
    """
    extra = {f"_carried_{k}": c for k, c in enumerate((carry or {}).values())}
    # Sorts before every named group when the group is null.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("-"))
    leaves = rows.select(
        tree.alias("tree"), F.col(key).alias("_key"), row_digest(*map(F.col, columns)).alias("digest"),
        *(c.alias(name) for name, c in extra.items()),
    )
    levels = _levels(settle(_numbered(settle(leaves), ["_key", "digest"])))
    subroots = settle(_roots(levels))
    # The roots of all groups are the leaves of one more tree.
    upper = _levels(settle(_numbered(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("group"), "level", "digest"), ["group"])))
    top = _roots(upper).select("tree", "level", F.col("digest").alias("root"), F.array().cast(PATH_TYPE).alias("proof"))
    placed = _with_proofs(upper, top, ["root"])
    roots = settle(placed.select(F.col("group").alias("tree"), "level", F.col("digest").alias("subroot"), "root", "proof"))
    return _with_proofs(levels, roots, ["subroot", "root"]).select(
        F.col("_key").alias(key), F.col("digest").alias("leaf"), "subroot", "root", "proof",
        *(F.col(name).alias(wanted) for name, wanted in zip(extra, carry or {})),
    )


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf's digest and a proof; the manifest's own root only for an unchanged row."""
    return F.aggregate(proof, leaf, lambda node, siblings: digest(siblings["before"], node, siblings["after"]))


def proof_digest(proof: Column) -> Column:
    """One digest for a whole proof: of all siblings from the leaf up, left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda s: F.concat(s["before"], s["after"])), ""), 256)
