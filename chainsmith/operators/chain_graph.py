"""Parent-link graph of blocks: segments (connected groups) and the best chain per number.

Each block has at most one parent (the block whose hash is its parent_hash),
so the blocks form a forest.  Both jobs use pointer jumping: every iteration
doubles the distance each block's pointer spans, so a chain of length L takes
about log2(L) rounds of one join and one aggregate each, never L rounds.
Every round's state is checkpointed to cut the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainsmith.session import ensure_checkpoint_dir

MAX_ROUNDS = 64  # 2^64 exceeds any chain; also stops on a parent cycle


def block_nodes(sightings: DataFrame) -> DataFrame:
    """One node per hash: (hash, number, parent_hash); a hash seen with different fields keeps the smallest."""
    best = F.min(F.struct("number", "parent_hash"))
    return sightings.groupBy("hash").agg(best.alias("b")).select("hash", "b.number", "b.parent_hash")


def _parents(nodes: DataFrame) -> DataFrame:
    """(hash, parent) where the parent is a known node; null parent otherwise."""
    known = nodes.select(F.col("hash").alias("parent_hash"), F.lit(True).alias("_known"))
    return nodes.join(known, "parent_hash", "left").select(
        "hash", F.when(F.col("_known"), F.col("parent_hash")).alias("parent")
    )


def _checkpoint(df: DataFrame) -> DataFrame:
    """Reliable checkpoint into the shared folder (survives lost executors)."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def roots(nodes: DataFrame) -> DataFrame:
    """(hash, root): the ancestor reached by following parent links until none is known."""
    state = _checkpoint(_parents(nodes).select("hash", F.coalesce("parent", "hash").alias("ptr")))
    for _ in range(MAX_ROUNDS):
        hop = state.select(F.col("hash").alias("ptr"), F.col("ptr").alias("next"))
        joined = state.join(hop, "ptr", "left")
        if joined.where(F.col("next") != F.col("ptr")).limit(1).count() == 0:
            break
        state = _checkpoint(joined.select("hash", F.coalesce("next", "ptr").alias("ptr")))
    return state.select("hash", F.col("ptr").alias("root"))


def best_head_below(nodes: DataFrame) -> DataFrame:
    """(hash, head_key) where head_key is the best chain head among the block's descendants (itself included).

    Heads are blocks that are no block's parent.  The best head has the
    largest number, ties by the smaller hash; keys are ``struct(-number, hash)``
    so that ``min`` picks it.  Round k passes each block's best label up to its
    2^k-th ancestor, and the ancestor pointers are squared.
    """
    parents = _parents(nodes)
    child_of = parents.where(F.col("parent").isNotNull()).select(F.col("parent").alias("hash")).distinct()
    heads = nodes.join(child_of, "hash", "left_anti").select(
        "hash", F.struct((-F.col("number")).alias("neg_number"), F.col("hash").alias("head_hash")).alias("label")
    )
    state = parents.join(heads, "hash", "left").select("hash", F.col("parent").alias("jump"), "label")
    state = _checkpoint(state)
    for _ in range(MAX_ROUNDS):
        if state.where(F.col("jump").isNotNull()).limit(1).count() == 0:
            break
        passed = (
            state.where(F.col("jump").isNotNull() & F.col("label").isNotNull())
            .groupBy(F.col("jump").alias("hash"))
            .agg(F.min("label").alias("_up"))
        )
        hop = state.select(F.col("hash").alias("jump"), F.col("jump").alias("_next"))
        state = (
            state.join(passed, "hash", "left")
            .join(hop, "jump", "left")
            .select(
                "hash",
                F.col("_next").alias("jump"),
                F.when(F.col("label").isNull(), F.col("_up"))
                .when(F.col("_up").isNull(), F.col("label"))
                .otherwise(F.least("label", "_up"))
                .alias("label"),
            )
        )
        state = _checkpoint(state)
    return state.select("hash", F.col("label").alias("head_key"))


def canonical_by_number(nodes: DataFrame) -> DataFrame:
    """Per number, the block on the best chain covering it, its head and its depth below the head."""
    labelled = nodes.join(best_head_below(nodes), "hash")
    pick = F.min(F.struct(F.col("head_key"), F.col("hash")))
    per_number = labelled.groupBy("number").agg(pick.alias("p"))
    head_number = -F.col("p.head_key.neg_number")
    return per_number.select(
        "number",
        F.col("p.hash").alias("hash"),
        F.col("p.head_key.head_hash").alias("head_hash"),
        (head_number - F.col("number")).cast("decimal(21,0)").alias("depth"),
    )


def segments(nodes: DataFrame) -> DataFrame:
    """Connected groups of blocks by parent links: root hash, number span, size and forked numbers."""
    grouped = nodes.join(roots(nodes), "hash")
    per_number = grouped.groupBy("root", "number").agg(F.count("*").alias("_n"))
    forks = per_number.groupBy("root").agg(F.count_if(F.col("_n") > 1).alias("forked_numbers"))
    summary = grouped.groupBy("root").agg(
        F.min(F.struct("number", "hash")).alias("_first"),
        F.min("number").alias("first_number"),
        F.max("number").alias("last_number"),
        F.count("*").alias("blocks"),
    )
    return summary.join(forks, "root").select(
        F.col("_first.hash").alias("root_hash"), "first_number", "last_number", "blocks", "forked_numbers"
    )
