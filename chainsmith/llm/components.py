"""Connected components of a link table, by alternating star operations.

Every round rehangs each node's neighbours onto the smallest node near it, first
the larger neighbours and then the smaller ones, until only stars around the
smallest node of each component remain.  The number of rounds grows with the
logarithm of the longest chain.  All steps are joins and map-side combined
minima; each round is checkpointed, so a lost executor costs one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainsmith.llm.tables import settle


def _state(links: DataFrame) -> tuple[int, int]:
    row = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
    return row[0], int(row[1] or 0)


def smallest_reachable(links: DataFrame) -> DataFrame:
    """Per node with a link to a smaller one in its component: ``node`` and ``component`` (its smallest node).

    ``links`` has the columns ``a`` and ``b``; direction, repeats, loops and links with a null don't matter.  The
    smallest node of a component and nodes without links have no row.
    """
    links = settle(
        links.where("a != b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct()
    )
    before, now = None, _state(links)
    while now != before and now[0]:
        both = links.select(F.col("high").alias("u"), F.col("low").alias("v")).unionByName(
            links.select(F.col("low").alias("u"), F.col("high").alias("v"))
        )
        nearest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(nearest, "u").select(F.col("v").alias("high"), F.col("m").alias("low")).distinct()
        least = large.groupBy("high").agg(F.min("low").alias("m"))
        small = large.join(least, "high").where("low != m").select(F.col("low").alias("high"), F.col("m").alias("low"))
        links = settle(small.unionByName(least.select("high", F.col("m").alias("low"))).distinct())
        before, now = now, _state(links)
    return links.select(F.col("high").alias("node"), F.col("low").alias("component"))
