"""Chain structure jobs: the canonical chain and the linked segments of all seen blocks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chainsmith.operators import chain_graph as cg
from chainsmith.plans.chain_checks import accepted_blocks
from chainsmith.plans.sql_fragments import PAIRED_CTES as _PAIRED
from chainsmith.sources import tables


def seen_blocks(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (hash, number, parent_hash) over landed records and blocks accepted from replies."""
    cols = ["hash", "number", "parent_hash"]
    landed = tables.landed(spark, root, "blocks").select(*cols)
    indexed = accepted_blocks(spark, root).select(*cols)
    return cg.block_nodes(landed.unionByName(indexed))


def canonical_chain(spark: SparkSession, root: str) -> DataFrame:
    """Per block number, the block on the best chain (highest head, ties by smaller head hash)."""
    return cg.canonical_by_number(seen_blocks(spark, root))


def chain_segments(spark: SparkSession, root: str) -> DataFrame:
    """Connected groups of seen blocks by parent links, with coverage and forks."""
    return cg.segments(seen_blocks(spark, root))


# DuckDB statements of the expected results (inputs registered as views under their table names).

_NODES = f"""{_PAIRED},
seen AS (SELECT hash, number, parent_hash FROM landed_blocks
         UNION ALL SELECT hash, number, parent_hash FROM accepted_blocks),
nodes AS (SELECT DISTINCT ON (hash) hash, number, parent_hash FROM seen ORDER BY hash, number, parent_hash),
linked AS (SELECT n.hash, n.number, CASE WHEN n.parent_hash IN (SELECT hash FROM nodes) THEN n.parent_hash END AS parent
           FROM nodes n)"""

BEST_CHAIN_SQL = f"""WITH RECURSIVE {_NODES},
heads AS (SELECT hash, number FROM linked WHERE hash NOT IN (SELECT parent FROM linked WHERE parent IS NOT NULL)),
chain(head_hash, head_number, hash, number, parent) AS (
  SELECT h.hash, h.number, l.hash, l.number, l.parent FROM heads h JOIN linked l ON l.hash = h.hash
  UNION
  SELECT c.head_hash, c.head_number, l.hash, l.number, l.parent FROM chain c JOIN linked l ON l.hash = c.parent)
SELECT number, arg_min(hash, (-head_number, head_hash)) AS hash, min_by(head_hash, (-head_number, head_hash)) AS head_hash,
       (min_by(head_number, (-head_number, head_hash)) - number)::DECIMAL(21,0) AS depth
FROM chain GROUP BY number"""

LINKED_SEGMENTS_SQL = f"""WITH RECURSIVE {_NODES},
up(hash, cur) AS (
  SELECT hash, hash FROM linked
  UNION
  SELECT u.hash, l.parent FROM up u JOIN linked l ON l.hash = u.cur WHERE l.parent IS NOT NULL),
roots AS (SELECT u.hash, u.cur AS root FROM up u JOIN linked l ON l.hash = u.cur WHERE l.parent IS NULL),
g AS (SELECT r.root, l.hash, l.number FROM roots r JOIN linked l USING (hash)),
forks AS (SELECT root, count(*) FILTER (WHERE c > 1) AS forked_numbers
          FROM (SELECT root, number, count(*) AS c FROM g GROUP BY root, number) GROUP BY root)
SELECT arg_min(g.hash, (g.number, g.hash)) AS root_hash, min(g.number) AS first_number, max(g.number) AS last_number,
       count(*) AS blocks, any_value(f.forked_numbers) AS forked_numbers
FROM g JOIN forks f USING (root) GROUP BY g.root"""
