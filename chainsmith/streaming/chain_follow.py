"""Follow a node's chain head as a stream: index each new block and re-index blocks replaced by reorgs.

The stream's input is head observations ``(endpoint, head_number,
observed_at)``, one row per poll of a node.  Each micro-batch
(``foreachBatch``):

1. plans requests per endpoint: every number above the highest one asked for so
   far up to the newest observed head, the ``recheck`` numbers just below, where
   a reorg shows first, and every number whose earlier fetch gave no block;
2. fetches both calls per number through a fetch function (executors, one
   connection per task) and judges the replies with the indexing operators;
3. walks back while a fetched block's parent hash differs from the followed
   block below it, in spans that double, so a reorg of any depth is re-indexed;
4. replaces the followed block of every accepted number with its transactions and
   receipts, and records each number whose hash changed as a reorg (old and new hash).

An endpoint is followed from just below the first head seen; indexing runs fetch what lies before.

Followed state lives in keyed tables, so a replayed batch re-fetches and
rewrites the same numbers; the checkpoint records which polls were consumed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from chainsmith.functions import rpc
from chainsmith.operators import replies as rp
from chainsmith.operators.joins import sized_broadcast
from chainsmith.operators.ranges import expand_ranges
from chainsmith.schemas import columns
from chainsmith.session import ensure_checkpoint_dir
from chainsmith.sources import keyed_store as ks
from chainsmith.sources import rpc_fetch
from chainsmith.sources.warehouse import ensure_database

HEAD_SCHEMA = T.StructType(
    [
        T.StructField("endpoint", T.StringType()),
        T.StructField("head_number", T.LongType()),
        T.StructField("observed_at", T.TimestampType()),
    ]
)
RECHECK = 8  # numbers below the previous head fetched again on every poll
FOLLOW_KEY = ["endpoint", "number"]
ANSWER_KEY = ["endpoint", "requested_number"]
BY_NUMBER = ks.number_range("number")


def name(database: str, table: str) -> str:
    return f"`{database}`.`{table}`"


def _requests(numbers: DataFrame) -> DataFrame:
    methods = F.explode(F.array(*[F.lit(m) for m in rpc.METHODS])).alias("method")
    return numbers.select("endpoint", "number", methods).withColumn("body", rpc.request_body("method", "number"))


def _span_numbers(spans: DataFrame) -> DataFrame:
    """(endpoint, number) for each endpoint's span of ``start`` to ``end``, both included."""
    ranges = spans.select(
        F.col("endpoint").alias("run_id"), F.col("start").alias("start_number"), (F.col("end") - F.col("start") + 1).alias("block_count")
    )
    return expand_ranges(ranges.where("block_count > 0"), keep=[]).withColumnRenamed("run_id", "endpoint")


def plan_requests(spark: SparkSession, heads: DataFrame, database: str, recheck: int = RECHECK) -> DataFrame:
    """(endpoint, number, method, body) for the numbers this poll batch must fetch."""
    newest = heads.groupBy("endpoint").agg(F.max("head_number").alias("end"), F.min("head_number").alias("first"))
    asked, unanswered = name(database, "asked_heads"), name(database, "unanswered_numbers")
    if ks.exists(spark, asked):
        newest = newest.join(ks.read(spark, asked), "endpoint", "left")
    else:
        newest = newest.withColumn("top", F.lit(None).cast("long"))
    start = F.greatest(F.coalesce("top", "first") - recheck + 1, F.lit(0)).alias("start")
    numbers = _span_numbers(newest.select("endpoint", start, "end")).select("endpoint", "number")
    if ks.exists(spark, unanswered):
        again = ks.read(spark, unanswered).join(newest.select("endpoint", "end"), "endpoint").where("number <= end")
        numbers = numbers.unionByName(again.select("endpoint", "number")).distinct()
    return _requests(numbers)


def default_fetch(requests: DataFrame) -> DataFrame:
    """Fetch over HTTP from each request's endpoint."""
    return rpc_fetch.fetch_replies(requests.withColumn("run_id", F.lit(0).cast("long")))


def _accepted(requests: DataFrame, heads: DataFrame, fetch: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Endpoint, number and results of the accepted answers to ``requests``, which tell ``fetch`` the time of the last poll."""
    polled = heads.groupBy("endpoint").agg(F.max("observed_at").alias("observed_at"))
    # Replies pair per endpoint: the endpoint's hash stands in for the run key.
    replies = (
        fetch(requests.join(sized_broadcast(polled), "endpoint"))
        .withColumn("reply_id", F.monotonically_increasing_id())
        .withColumn("run_id", F.xxhash64("endpoint"))
        .checkpoint(eager=True)
    )
    paired = rp.pair_replies(
        replies.where(F.col("method") == rpc.GET_BLOCK), replies.where(F.col("method") == rpc.GET_RECEIPTS)
    )
    ids = polled.select("endpoint", F.xxhash64("endpoint").alias("run_id"))
    return rp.accepted(paired).join(sized_broadcast(ids), "run_id").checkpoint(eager=True)


def _blocks(accepted: DataFrame) -> DataFrame:
    names = ("number", "hash", "parent_hash", "datetime", "gas_used", "transaction_hashes")
    return accepted.select("endpoint", *rp.typed_block_fields(*names)).select("endpoint", *names)


def _records(accepted: DataFrame, entity: str) -> DataFrame:
    """Typed transactions or receipts with the endpoint and number of their block."""
    rows = {"transactions": rp.transaction_rows, "receipts": rp.receipt_rows}[entity](accepted, [*ANSWER_KEY])
    blocks = accepted.select("run_id", *rp.typed_block_fields("number", "datetime"))
    timed = rp.attach_block_time(rows, blocks, [f"`{c}`" for c in columns(entity)], [*ANSWER_KEY])
    return timed.drop("run_id").withColumnRenamed("requested_number", "number")


def _broken_links(fetched: DataFrame, followed: str, asked: DataFrame, span: int) -> DataFrame:
    """Spans below fetched blocks whose parent is not the followed block there and was not asked for yet."""
    parent = F.col("number").cast("long") - 1
    links = fetched.select("endpoint", parent.alias("number"), "parent_hash").join(asked, FOLLOW_KEY, "left_anti")
    links = links.checkpoint(eager=True)
    stored = ks.read_keys(links.sparkSession, followed, links, FOLLOW_KEY, BY_NUMBER)
    stored = stored.select("endpoint", F.col("number").cast("long").alias("number"), "hash")
    broken = links.join(stored, FOLLOW_KEY).where("hash != parent_hash")
    return broken.select("endpoint", F.greatest(F.col("number") - span + 1, F.lit(0)).alias("start"), F.col("number").alias("end"))


def apply_polls(
    spark: SparkSession,
    heads: DataFrame,
    epoch_id: int,
    database: str,
    fetch: Callable[[DataFrame], DataFrame],
    recheck: int = RECHECK,
) -> None:
    """Fold one batch of head polls into the followed tables."""
    if heads.isEmpty():
        return
    table, epoch = name(database, "followed_blocks"), F.lit(epoch_id).cast("long")
    requests = plan_requests(spark, heads, database, recheck).checkpoint(eager=True)
    asked = requests.select(*FOLLOW_KEY).distinct()
    new_tops = heads.groupBy("endpoint").agg(F.max("head_number").alias("top"))
    accepted = _accepted(requests, heads, fetch)
    fetched = _blocks(accepted).withColumn("deeper_than_window", F.lit(False)).checkpoint(eager=True)
    if ks.exists(spark, table):
        ks.finish_swap(spark, table)
        span = recheck
        while not (spans := _broken_links(fetched, table, asked, span).checkpoint(eager=True)).isEmpty():
            below = _span_numbers(spans).select(*FOLLOW_KEY).distinct().join(asked, FOLLOW_KEY, "left_anti")
            below = below.checkpoint(eager=True)
            deeper = _accepted(_requests(below), heads, fetch)
            accepted = accepted.unionByName(deeper)
            fetched = fetched.unionByName(_blocks(deeper).withColumn("deeper_than_window", F.lit(True))).checkpoint(eager=True)
            asked = asked.unionByName(below).checkpoint(eager=True)
            span *= 2
        before = ks.read_keys(spark, table, fetched, FOLLOW_KEY, BY_NUMBER)
        changed = fetched.alias("n").join(before.alias("o"), FOLLOW_KEY).where(F.col("n.hash") != F.col("o.hash"))
        reorgs = changed.select(
            "endpoint", "number", F.col("o.hash").alias("old_hash"), F.col("n.hash").alias("new_hash"), "deeper_than_window"
        ).withColumn("seen_in", epoch).checkpoint(eager=True)
        ks.replace_keys(spark, name(database, "reorgs"), reorgs, reorgs.select("endpoint", "number", "seen_in"),
                        ["endpoint", "number", "seen_in"], BY_NUMBER)
    indexed = accepted.select("endpoint", F.col("requested_number").alias("number"))
    for entity in ("transactions", "receipts"):
        rows = _records(accepted, entity).checkpoint(eager=True)
        ks.replace_keys(spark, name(database, f"followed_{entity}"), rows, indexed, FOLLOW_KEY, BY_NUMBER)
    blocks = fetched.drop("deeper_than_window").withColumn("fetched_in", epoch)
    ks.replace_keys(spark, table, blocks, blocks.select(*FOLLOW_KEY), FOLLOW_KEY, BY_NUMBER)
    answered = fetched.select("endpoint", F.col("number").cast("long").alias("number"))
    ks.replace_keys(spark, name(database, "unanswered_numbers"), asked.join(answered, FOLLOW_KEY, "left_anti"), asked,
                    FOLLOW_KEY, BY_NUMBER)
    # Written last: until then a replayed batch asks for the same numbers again.
    tops = name(database, "asked_heads")
    if ks.exists(spark, tops):
        new_tops = new_tops.unionByName(ks.read(spark, tops)).groupBy("endpoint").agg(F.max("top").alias("top"))
    new_tops = new_tops.checkpoint(eager=True)
    ks.replace_keys(spark, tops, new_tops, new_tops, ["endpoint"], lambda: F.lit(0).cast("long"))


def start(
    spark: SparkSession,
    heads_folder: str,
    database: str,
    checkpoint: str,
    *,
    fetch: Callable[[DataFrame], DataFrame] = default_fetch,
    polls_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start following the head polls saved under ``heads_folder`` (JSON Lines)."""
    ensure_checkpoint_dir(spark)
    ensure_database(spark, database)
    reader = spark.readStream.schema(HEAD_SCHEMA)
    if polls_per_batch:
        reader = reader.option("maxFilesPerTrigger", polls_per_batch)
    heads = reader.json(heads_folder)

    def each_batch(batch: DataFrame, epoch_id: int) -> None:
        apply_polls(batch.sparkSession, batch, epoch_id, database, fetch)

    writer = heads.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def followed_blocks(spark: SparkSession, database: str) -> DataFrame:
    return ks.read(spark, name(database, "followed_blocks"))
