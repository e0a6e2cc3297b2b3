"""Near-duplicate documents by SimHash fingerprints and pigeonhole blocks.

A fingerprint has 64 bits, one per bit of the XXH64 hashes of a text's word
shingles: 1 where more than half of the hashes have a 1.  Two fingerprints that
differ in at most ``max_bits`` bits are linked.  If the bits are cut into more
blocks than that, the two agree on all the other blocks, so fingerprints are
joined on every such choice of whole blocks and then compared bit by bit.

Equal fingerprints are one node.  A join key that still gathers many different
fingerprints is split again by blocks of the bits it leaves open, as often as
needed, so no task compares a large group pair by pair and no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainsmith.llm.components import smallest_reachable
from chainsmith.llm.tables import read_table, settle
from chainsmith.llm.words import NOT_SPACE, Texts, pieces

HASH_SEED = 42
BLOCKS = 6
# A join key with more different fingerprints than this is split again.
COMPARED_AT_ONCE = 1024


def fingerprints(texts: Texts, shingle_words: int) -> np.ndarray:
    """The SimHash fingerprint of each text; a text without words has fingerprint zero."""
    inside = NOT_SPACE[texts.data]
    kept = inside.copy()
    kept[1:] |= inside[:-1]  # of the white space after a word, one byte stays
    data = np.where(inside, texts.data, 32).astype(np.uint8)[kept]
    sizes = np.concatenate(([0], np.cumsum(kept)))[texts.bounds]
    starts, ends, first = Texts(data, sizes).words()
    counts = np.diff(first)
    out = np.zeros(len(counts), np.uint64)
    if not len(starts):
        return out
    last = np.arange(len(starts)) + shingle_words - 1
    stop = np.repeat(first[1:], counts)
    begins = (last < stop) | (np.arange(len(starts)) == np.repeat(first[:-1], counts))
    raw, digest = data.tobytes(), xxhash.xxh64_intdigest
    spans = zip(starts[begins].tolist(), ends[np.minimum(last, stop - 1)[begins]].tolist())
    hashes = np.fromiter((digest(raw[a:b], HASH_SEED) for a, b in spans), np.uint64, int(begins.sum()))
    bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    shingles = np.maximum(counts - shingle_words + 1, 1)[counts > 0]
    ones = np.add.reduceat(bits, np.cumsum(shingles) - shingles, axis=0, dtype=np.int32)
    major = np.packbits(2 * ones > shingles[:, None], axis=1, bitorder="little")
    out[counts > 0] = major.view("<u8").ravel()
    return out


def simhash_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id`` and the fingerprint of its whole text as a signed 64-bit number (null text: as if empty)."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in pieces(batches):
            bits = pa.array(fingerprints(texts, shingle_words).view(np.int64))
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), bits], ["doc_id", "bits"])

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id bigint, bits bigint"
    )


def finer_masks(mask: int, blocks: int, max_bits: int) -> list[int]:
    """Masks that fix all but ``max_bits`` of ``blocks`` blocks of the bits that ``mask`` leaves open."""
    free = [b for b in range(64) if not mask >> b & 1]
    parts = [free[k * len(free) // blocks : (k + 1) * len(free) // blocks] for k in range(blocks)]
    return [mask | sum(1 << b for part in kept for b in part) for kept in combinations(parts, blocks - max_bits)]


def _signed(value: int) -> int:
    return value - 2**64 if value >= 2**63 else value


def _local_links(bits: np.ndarray, nodes: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """For fingerprints under one key, a link from each node to the smallest node it reaches among them."""
    near = np.bitwise_count(bits[:, None] ^ bits[None, :]) <= max_bits
    label = nodes.copy()
    while True:
        lower = np.where(near, label[None, :], np.iinfo(np.int64).max).min(1)
        if np.array_equal(lower, label):
            return nodes[label < nodes], label[label < nodes]
        label = lower


def _compare(max_bits: int, at_once: int):
    """Compares the fingerprints of each key, over rows sorted by key; keys with too many come back for splitting."""
    names = ["a", "b", "mask", "bits"]

    def out(a, b, mask, bits) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (a, b, mask, bits)], names)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = np.zeros((0, 4), np.int64)  # mask, key, bits, node of a key that may go on in the next batch
        large = None  # the key whose rows are passed on for splitting

        def keys(rows: np.ndarray, over: bool) -> Iterator[pa.RecordBatch]:
            nonlocal rest, large
            cuts = np.flatnonzero((rows[1:, :2] != rows[:-1, :2]).any(1)) + 1
            starts, ends = np.concatenate(([0], cuts)), np.concatenate((cuts, [len(rows)]))
            sizes = ends - starts
            compared = sizes > 2
            compared[-1] = True
            # However few rows it has here, a key that is being passed on goes on being so.
            compared[0] |= large == tuple(rows[0, :2])
            pairs = starts[(sizes == 2) & ~compared]
            close = pairs[np.bitwise_count((rows[pairs, 2] ^ rows[pairs + 1, 2]).view(np.uint64)) <= max_bits]
            found = [(rows[close, 3], rows[close + 1, 3])]
            for k in np.flatnonzero(compared).tolist():
                group = rows[starts[k] : ends[k]]
                if large == tuple(group[0, :2]) or len(group) > at_once:
                    large = tuple(group[0, :2])
                    yield out(group[:, 3], [None] * len(group), group[:, 0], group[:, 2])
                elif k == len(sizes) - 1 and not over:
                    rest = group
                elif len(group) > 1:
                    found.append(_local_links(group[:, 2].view(np.uint64), group[:, 3], max_bits))
            a, b = (np.concatenate(x) for x in zip(*found))
            if len(a):
                yield out(a, b, [None] * len(a), [None] * len(a))

        for batch in batches:
            rows = np.stack([batch.column(k).to_numpy() for k in ("mask", "key", "bits", "node")], 1)
            rows, rest = np.concatenate((rest, rows)), rest[:0]
            if len(rows):
                yield from keys(rows, False)
        if len(rest):
            yield from keys(rest, True)

    return run


def close_links(nodes: DataFrame, max_bits: int = 3, blocks: int = BLOCKS, at_once: int = COMPARED_AT_ONCE) -> DataFrame:
    """Links ``a``, ``b`` that connect all ``nodes`` (``node``, distinct ``bits``) reachable over close fingerprints."""
    spark = nodes.sparkSession
    open_rows, links, masks = nodes.select("node", "bits", F.lit(0).cast("bigint").alias("mask")), None, [0]
    while True:
        finer = [(_signed(m), _signed(f)) for m in masks for f in finer_masks(m, blocks, max_bits)]
        if masks == [0]:
            spread = open_rows.select("node", "bits", F.explode(F.array(*(F.lit(f) for _, f in finer))).alias("mask"))
        else:  # at most a few thousand masks, whatever the data
            table = spark.createDataFrame(finer, "mask bigint, finer bigint")
            spread = open_rows.join(F.broadcast(table), "mask").select("node", "bits", F.col("finer").alias("mask"))
        keyed = spread.select("mask", F.col("bits").bitwiseAND(F.col("mask")).alias("key"), "bits", "node")
        compared = settle(
            keyed.repartition("mask", "key")
            .sortWithinPartitions("mask", "key")
            .mapInArrow(_compare(max_bits, at_once), "a bigint, b bigint, mask bigint, bits bigint")
        )
        found = compared.where("b is not null").select("a", "b")
        links = found if links is None else links.unionByName(found)
        open_rows = compared.where("b is null").select(F.col("a").alias("node"), "bits", "mask").distinct()
        masks = [r[0] % 2**64 for r in open_rows.select("mask").distinct().collect()]
        if not masks:
            return links


def simhash_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``.

    ``component_id`` is the smallest doc_id reachable over links between fingerprints, the row's own included.
    Texts without words link with each other like any others.  Rows without a doc_id get a fingerprint, and the
    group of their fingerprint if other rows have it.
    """
    marked = settle(simhash_fingerprints(docs, shingle_words))
    nodes = marked.groupBy("bits").agg(F.min("doc_id").alias("node")).where("node is not null")
    groups = smallest_reachable(close_links(nodes, max_bits))
    named = nodes.join(groups, "node", "left").select("bits", F.coalesce("component", "node").alias("component_id"))
    return marked.join(named, "bits", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash_groups(read_table(spark, root, "documents"))
