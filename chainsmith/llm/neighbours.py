"""Nearest neighbours by inner product, from balanced posting lists.

Centroids come from a bounded sample, halved again and again into parts of equal
size, so the lists built on them stay balanced.  A vector is put on the list of
its nearest centroid and, near a border, on those of others at nearly the same
distance, which a graph that links each centroid with the ones around it finds.
A query is searched in two steps.  It first reads the lists around its nearest
centroid, which give it a score to beat.  Then it reads all other lists whose
centroid the graph finds within a ratio of the nearest, however many there are, and
they return only vectors that reach that score, ties included.  Lists next to each
other are compared together, so a query is sent once for several.

One more coordinate makes all vectors equally long, so that the nearest by
distance are those with the largest inner product.  Equal vectors are searched
once.  Lists are cut into blocks of bounded size, so a crowded region is spread
over many tasks.

Vectors that are null, all zero or hold a null or non-finite component take no
part, neither as queries nor as results.  Shorter vectors count as filled up with
zeros.  Where fewer candidates exist, all are returned.  Repeated rows count once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from chainsmith.llm.tables import read_table, settle

# At most about this many vectors are drawn to place the centroids.
SAMPLE_ROWS = 100_000
LIST_VECTORS = 400
# A vector joins the lists whose centroid is at most this many times as far as its nearest.
COPY_RATIO = 1.02
# In its second step a query reads the lists whose centroid is at most this many times as far as the nearest.
SEARCH_RATIO = 1.3
GRAPH_LINKS = 32
# Centroids kept in sight while searching the graph to put a vector on its lists.
LIST_BEAM = 12
LISTS_TOGETHER = 8
BLOCK_VECTORS = 20_000


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows of doubles, filled up with zeros to ``width``."""
    sizes = column.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    out = np.zeros((len(column), width))
    out[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def balanced_centroids(points: np.ndarray, most: int, rng: np.random.Generator) -> np.ndarray:
    """Means of parts of equal size, from halving the points until a part has at most ``most``."""
    if len(points) <= most:
        return points.mean(0, keepdims=True)
    a, b = points[rng.choice(len(points), 2, replace=False)]
    for _ in range(5):
        order = np.argsort(points @ (a - b))
        half = len(points) // 2
        a, b = points[order[half:]].mean(0), points[order[:half]].mean(0)
    return np.concatenate([balanced_centroids(points[part], most, rng) for part in (order[half:], order[:half])])


@dataclass(frozen=True)
class CentroidGraph:
    """Centroids with links to those around them."""

    points: np.ndarray
    links: np.ndarray
    entries: np.ndarray

    @staticmethod
    def build(points: np.ndarray) -> CentroidGraph:
        squares = (points**2).sum(1)
        links = np.zeros((len(points), min(GRAPH_LINKS, len(points))), np.int64)
        for k in range(0, len(points), 1024):
            distance = squares - 2 * points[k : k + 1024] @ points.T
            links[k : k + 1024] = np.argpartition(distance, links.shape[1] - 1, 1)[:, : links.shape[1]]
        return CentroidGraph(points.astype(np.float32), links, np.unique(np.linspace(0, len(points) - 1, LIST_BEAM).astype(np.int64)))

    def _distances(self, queries: np.ndarray, at: np.ndarray) -> np.ndarray:
        found = self.points[at]
        found -= queries[:, None, :]
        return np.einsum("qcd,qcd->qc", found, found)

    def within(self, queries: np.ndarray, ratio: float) -> tuple[np.ndarray, np.ndarray]:
        """Query and centroid of all pairs at most ``ratio`` times as far apart as the query and its nearest centroid.

        The search starts at the nearest centroids and follows the links of all that are near enough.
        """
        near, distance = self.search(queries, LIST_BEAM)
        limit = (distance[:, 0] * ratio) ** 2
        queries, size = queries.astype(np.float32), len(self.points)
        row, at = np.nonzero(distance <= distance[:, :1] * ratio)
        at = near[row, at]
        seen = np.zeros((len(queries), size), bool)
        seen[row, at] = True
        found = [(row, at)]
        while len(row):
            row, at = np.repeat(row, self.links.shape[1]), self.links[at].ravel()
            new = ~seen[row, at]
            row, at = np.divmod(np.unique(row[new] * size + at[new]), size)
            seen[row, at] = True
            near_enough = np.concatenate(
                [((self.points[at[k : k + 65536]] - queries[row[k : k + 65536]]) ** 2).sum(1) for k in range(0, len(row), 65536)]
                or [np.zeros(0)]
            ) <= limit[row]
            row, at = row[near_enough], at[near_enough]
            found.append((row, at))
        return tuple(map(np.concatenate, zip(*found)))

    def search(self, queries: np.ndarray, beam_width: int) -> tuple[np.ndarray, np.ndarray]:
        """Near centroids of each query and their distances, nearest first; places that stay empty are infinitely far."""
        queries = queries.astype(np.float32)
        rows = np.arange(len(queries))
        beam = np.repeat(self.entries[None, :], len(queries), 0)
        distance = self._distances(queries, beam)
        expanded = np.zeros(beam.shape, bool)
        while True:
            ahead = np.where(expanded | np.isinf(distance), np.inf, distance)
            best = ahead.argmin(1)
            going = np.flatnonzero(np.isfinite(ahead[rows, best]))
            if not len(going):
                order = distance.argsort(1)
                return np.take_along_axis(beam, order, 1), np.sqrt(np.take_along_axis(distance, order, 1))
            expanded[going, best[going]] = True
            more = self.links[beam[going, best[going]]]
            known = (more[:, :, None] == beam[going][:, None, :]).any(2)
            far = np.where(known, np.inf, self._distances(queries[going], more))
            all_ids = np.concatenate((beam[going], more), 1)
            all_far = np.concatenate((distance[going], far), 1)
            done = np.concatenate((expanded[going], np.zeros(more.shape, bool)), 1)
            width = min(beam_width, all_ids.shape[1])
            kept = np.argpartition(all_far, width - 1, 1)[:, :width]
            if beam.shape[1] < width:  # entries were fewer than the beam is wide
                grow = width - beam.shape[1]
                beam, distance = np.pad(beam, ((0, 0), (0, grow))), np.pad(distance, ((0, 0), (0, grow)), constant_values=np.inf)
                expanded = np.pad(expanded, ((0, 0), (0, grow)))
            beam[going], distance[going], expanded[going] = (np.take_along_axis(x, kept, 1) for x in (all_ids, all_far, done))


def _usable(vector: str) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_neighbours(vectors: DataFrame, is_query: Column, count: int = 20) -> DataFrame:
    """The ``count`` vectors of largest inner product found for each query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` tells which of them are queries.  A query is no result of
    its own.  Scores are exact, in double precision; ties go to the smaller vec_id.  An id with several vectors is
    returned once, with its best score.
    """
    spark = vectors.sparkSession
    usable = vectors.where(_usable("embedding") & F.col("vec_id").isNotNull()).select(
        F.col("vec_id").cast("bigint"), F.col("embedding").cast("array<double>"), F.coalesce(is_query, F.lit(False)).alias("is_query")
    )
    # Of equal vectors only the first ids can be results, and a query may be one of them.
    alike = Window.partitionBy("embedding").orderBy("vec_id")
    firsts = usable.withColumn("_n", F.dense_rank().over(alike)).where(F.col("_n") <= count + 1)
    asked = usable.where("is_query").select("embedding", F.col("vec_id").alias("query_id")).distinct()
    distinct = settle(
        firsts.groupBy("embedding").agg(F.min("vec_id").alias("node"), F.collect_set("vec_id").alias("ids"))
        .join(asked.select("embedding").distinct().withColumn("asked", F.lit(True)), "embedding", "left")
    )
    squares = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x * x)
    total, width, longest = distinct.agg(F.count("*"), F.max(F.size("embedding")), F.max(squares)).first()
    share = min(1.0, SAMPLE_ROWS / max(1, total))
    sample = distinct.where(F.pmod(F.xxhash64("node"), F.lit(1 << 30)) < int(share * (1 << 30))).select("embedding").toArrow()

    def lengthened(rows: np.ndarray) -> np.ndarray:
        rest = np.sqrt(np.maximum(0, longest - (rows**2).sum(1)))
        return np.concatenate((rows, rest[:, None]), 1)

    points = lengthened(matrix(sample["embedding"].combine_chunks(), width or 0)) if total else np.zeros((1, 1))
    most = max(8, round(LIST_VECTORS * len(points) / max(1, total)))
    graph = spark.sparkContext.broadcast(CentroidGraph.build(balanced_centroids(points, most, np.random.default_rng(1))))

    def with_border(found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        near, distance = graph.value.search(lengthened(found), LIST_BEAM)
        row, at = np.nonzero(distance <= distance[:, :1] * COPY_RATIO)
        return row, near[row, at] // LISTS_TOGETHER

    def nearest(found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        near, _ = graph.value.search(np.pad(found, ((0, 0), (0, 1))), LIST_BEAM)
        return np.arange(len(found)), near[:, 0] // LISTS_TOGETHER

    def others(found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        row, at = graph.value.within(np.pad(found, ((0, 0), (0, 1))), SEARCH_RATIO)
        other = at // LISTS_TOGETHER != nearest(found)[1][row]
        return row[other], at[other] // LISTS_TOGETHER

    def on_lists(rows: DataFrame, choose: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]) -> DataFrame:
        """Each row once for every group of lists that ``choose`` finds for its vector."""

        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            size = len(graph.value.points)
            step = max(1, min(256, (1 << 18) // size))
            for batch in batches:
                for k in range(0, len(batch), step):
                    part = batch.slice(k, step)
                    row, ids = choose(matrix(part.column("embedding"), width))
                    row, ids = np.divmod(np.unique(row * size + ids), size)
                    taken = part.take(pa.array(row))
                    yield pa.RecordBatch.from_arrays([pa.array(ids), *taken.columns], ["list", *taken.schema.names])

        return settle(rows.mapInArrow(run, StructType([StructField("list", LongType()), *rows.schema.fields])))

    postings = on_lists(distinct.select("node", "embedding"), with_border)

    def blocks(rows: DataFrame, name: str) -> DataFrame:
        # A row for each list: their number is bounded by the sample.
        return rows.groupBy("list").agg(F.ceil(F.count("*") / BLOCK_VECTORS).alias(name))

    keys = ["list", "of_vectors", "of_queries"]

    def compare(found: pa.Table, asked: pa.Table) -> pa.Table:
        if not len(found) or not len(asked):
            return pa.table({"query": pa.array([], pa.int64()), "node": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        ids, vectors = found["node"].to_numpy(), matrix(found["embedding"].combine_chunks(), width)
        order = np.argsort(ids)
        ids, vectors = ids[order], vectors[order]
        queries, of = matrix(asked["embedding"].combine_chunks(), width), asked["node"].to_numpy()
        least = asked["least"].to_numpy()[:, None]
        out = []
        for k in range(0, len(queries), 512):
            scores = queries[k : k + 512] @ vectors.T
            most = min(count + 1, len(ids))
            row, at = np.nonzero(scores >= np.maximum(np.partition(scores, -most, 1)[:, -most, None], least[k : k + 512]))
            order = np.lexsort((at, -scores[row, at], row))
            row, at = row[order], at[order]
            best = np.arange(len(row)) - np.searchsorted(row, row) < most
            row, at = row[best], at[best]
            out.append((of[k : k + 512][row], ids[at], scores[row, at]))
        return pa.table(dict(zip(("query", "node", "score"), map(np.concatenate, zip(*out)))))

    def compared(wanted: DataFrame) -> DataFrame:
        """The best vectors on each list for the queries sent there, if they reach the queries' ``least`` score."""
        cut = settle(blocks(postings, "of_vectors").join(blocks(wanted, "of_queries"), "list"))

        def dealt(rows: DataFrame, own: str, other: str) -> DataFrame:
            """Rows in their own block of a list, once for each block of the other side."""
            mine = F.pmod(F.xxhash64("node"), own).alias(own)
            theirs = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(other) - 1)).alias(other)
            return rows.join(F.broadcast(cut), "list").select(*rows.columns, mine, theirs)

        return (
            dealt(postings, "of_vectors", "of_queries").groupBy(*keys)
            .cogroup(dealt(wanted, "of_queries", "of_vectors").groupBy(*keys))
            .applyInArrow(compare, "query bigint, node bigint, score double")
        )

    by_score = Window.partitionBy("query").orderBy(F.desc("score"), "node")
    queries = distinct.where("asked").select("node", "embedding")
    first = settle(compared(on_lists(queries.withColumn("least", F.lit(float("-inf"))), nearest)))
    # The query itself is among those found.  Products may differ in their last bits from list to list.
    last = first.withColumn("_n", F.row_number().over(by_score)).where(F.col("_n") == count + 1)
    to_beat = last.select(F.col("query").alias("node"), (F.col("score") - F.abs("score") * 1e-12).alias("least"))
    bounded = queries.join(to_beat, "node", "left").withColumn("least", F.coalesce("least", F.lit(float("-inf"))))
    best = (
        first.unionByName(compared(on_lists(bounded, others))).groupBy("query", "node").agg(F.max("score").alias("score"))
        .withColumn("_n", F.row_number().over(by_score)).where(F.col("_n") <= count + 1).drop("_n")
    )
    named = best.join(distinct.select("node", "ids"), "node").select("query", "score", "ids")
    of_query = distinct.where("asked").select("embedding", F.col("node").alias("query")).join(asked, "embedding").select("query", "query_id")
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        of_query.join(named, "query").select("query_id", "score", F.explode("ids").alias("vec_id")).where("vec_id != query_id")
        .groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
        .withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= count)
        .select("query_id", "rank", "vec_id", "score")
    )


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest of all embeddings for every twentieth one."""
    return nearest_neighbours(read_table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0)
