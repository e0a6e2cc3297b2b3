"""Parse block and receipt replies as a stream into accepted, typed blocks, surviving restarts.

Replies arrive as Parquet files in two folders (block calls, receipt calls)
and are read with Spark's file source; both streams feed one query.  Each
micro-batch (``foreachBatch``):

1. merges its replies into ``latest_replies``, the reply that counts per
   (source, run_id, requested_number): a later retry replaces an earlier one;
2. re-judges every (run_id, requested_number) the batch touched from those
   counted replies, and replaces that number's rows in ``verdicts``,
   ``blocks``, ``transactions`` and ``receipts``;
3. re-derives transaction and receipt times that depend on other blocks of
   the same run (a block number pointing outside its block, or the run's
   first-block fallback), for the runs the batch touched;
4. refreshes per-run rejection counts and per-endpoint chain heads.

Every step rewrites stored rows from stored state, so replaying a batch after
a failure changes nothing, and the final tables equal the batch indexing job
whatever the batch sizes.  No event-time watermark: late replies still count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from chainsmith.operators import replies as rp
from chainsmith.schemas import wire_fields
from chainsmith.session import ensure_checkpoint_dir
from chainsmith.sources import keyed_store as ks
from chainsmith.sources.warehouse import ensure_database

REPLY_SCHEMA = T.StructType(
    [
        T.StructField("reply_id", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("requested_number", T.LongType()),
        T.StructField("body", T.StringType()),
        T.StructField("error", T.StringType()),
        T.StructField("elapsed_ms", T.DoubleType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)
PAIR = ["run_id", "requested_number"]
REPLY_STORE_KEY = ["source", "run_id", "requested_number"]
BY_REQUEST = ks.number_range("requested_number")
BY_RUN = ks.number_range("run_id")


def name(database: str, table: str) -> str:
    return f"`{database}`.`{table}`"


def _latest_per(df: DataFrame, key: list[str]) -> DataFrame:
    w = Window.partitionBy(*key).orderBy(F.col("received_at").desc(), F.col("reply_id").desc())
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def _merge_replies(spark: SparkSession, batch: DataFrame, database: str) -> None:
    store = name(database, "latest_replies")
    incoming = _latest_per(batch, REPLY_STORE_KEY)
    if ks.exists(spark, store):
        stored = ks.read_keys(spark, store, batch, REPLY_STORE_KEY, BY_REQUEST)
        incoming = _latest_per(incoming.unionByName(stored.select(*incoming.columns)), REPLY_STORE_KEY)
    ks.replace_keys(spark, store, incoming, batch.select(*REPLY_STORE_KEY), REPLY_STORE_KEY, BY_REQUEST)


def _time_rows(rows: DataFrame, cols: list[str]) -> DataFrame:
    """Rows in their own block get its time now; others wait for the per-run pass."""
    same = F.col("block_number") == F.col("_own_number")
    return rows.withColumn("datetime", F.when(same, F.col("_own_time"))).select(
        "run_id", "requested_number", "_own_number", *cols, "datetime"
    )


def _refresh_foreign_times(spark: SparkSession, database: str, runs_touched: DataFrame, entity: str) -> None:
    """Re-derive times of rows whose block number is not their own block's, for the touched runs."""
    table = name(database, entity)
    if not ks.exists(spark, table):
        return
    blocks = ks.read(spark, name(database, "blocks")).join(runs_touched, "run_id", "left_semi")
    stored = ks.read(spark, table).join(runs_touched, "run_id", "left_semi")
    foreign = stored.where(~(F.col("block_number") == F.col("_own_number")) | F.col("_own_number").isNull())
    if foreign.limit(1).count() == 0:
        return
    key = "hash" if entity == "transactions" else "transaction_hash"
    cols = [f.column for f in wire_fields(entity)]
    lookup = foreign.drop("datetime").withColumn("_own_time", F.lit(None).cast("timestamp"))
    fixed = rp.attach_block_time(lookup, blocks, [*cols, "datetime"], keep=["requested_number", "_own_number"])
    fixed = fixed.checkpoint(eager=True)
    ks.replace_keys(spark, table, fixed, fixed.select("run_id", key), ["run_id", key], BY_REQUEST)


def _refresh_run_counts(spark: SparkSession, database: str, runs_touched: DataFrame) -> None:
    verdicts = ks.read(spark, name(database, "verdicts")).join(runs_touched, "run_id", "left_semi")
    counts = verdicts.groupBy("run_id").agg(
        F.count("*").alias("requested"),
        F.count_if(F.col("stage") == "block").alias("rejected_block"),
        F.count_if(F.col("stage") == "receipts").alias("rejected_receipts"),
    )
    ks.replace_keys(spark, name(database, "run_counts"), counts, runs_touched, ["run_id"], BY_RUN)


def _refresh_heads(spark: SparkSession, database: str, runs_touched: DataFrame, runs: DataFrame) -> None:
    """Per-run head summaries for touched runs, then per-endpoint heads for their endpoints."""
    blocks = ks.read(spark, name(database, "blocks")).join(runs_touched, "run_id", "left_semi")
    per_run = blocks.groupBy("run_id").agg(
        F.count("*").alias("accepted"),
        F.max_by(F.struct("number", "hash", "datetime"), "number").alias("top"),
    )
    per_run = per_run.select("run_id", "accepted", "top.number", "top.hash", "top.datetime")
    ks.replace_keys(spark, name(database, "run_heads"), per_run, runs_touched, ["run_id"], BY_RUN)
    endpoints = runs.join(runs_touched, "run_id", "left_semi").select("endpoint").distinct()
    all_heads = ks.read(spark, name(database, "run_heads")).join(runs.select("run_id", "endpoint", "started_at"), "run_id")
    mine = all_heads.join(endpoints, "endpoint", "left_semi")
    order = F.struct(F.col("number"), F.col("started_at"), F.col("run_id"))
    heads = mine.groupBy("endpoint").agg(
        F.max_by(F.struct("number", "hash", "datetime"), order).alias("h"), F.sum("accepted").cast("long").alias("accepted")
    )
    heads = heads.where(F.col("accepted") > 0).select(
        "endpoint",
        F.col("h.number").alias("head_number"),
        F.col("h.hash").alias("head_hash"),
        F.col("h.datetime").alias("head_time"),
        "accepted",
    )
    ks.replace_keys(spark, name(database, "endpoint_heads"), heads, endpoints, ["endpoint"], lambda: F.lit(0).cast("long"))


def apply_replies(spark: SparkSession, batch: DataFrame, runs: DataFrame, database: str) -> None:
    """Fold one micro-batch of replies into the stored state and outputs."""
    if batch.limit(1).count() == 0:
        return
    _merge_replies(spark, batch, database)
    pairs = batch.select(*PAIR).distinct().checkpoint(eager=True)
    latest = ks.read_keys(spark, name(database, "latest_replies"), pairs, PAIR, BY_REQUEST)
    paired = rp.pair_replies(
        latest.where(F.col("source") == "block").drop("source"),
        latest.where(F.col("source") == "receipts").drop("source"),
    ).checkpoint(eager=True)

    # One verdict per number: stage and reason are null for an accepted number.
    verdicts = paired.select(*PAIR).join(rp.rejections(paired), PAIR, "left")
    ks.replace_keys(spark, name(database, "verdicts"), verdicts, pairs, PAIR, BY_REQUEST)

    acc = rp.accepted(paired)
    blocks = rp.typed_rows(acc, ["run_id", "requested_number"], "block_result", "blocks")
    ks.replace_keys(spark, name(database, "blocks"), blocks, pairs, PAIR, BY_REQUEST)
    tx_cols = [f.column for f in wire_fields("transactions")]
    rc_cols = [f.column for f in wire_fields("receipts")]
    txs = _time_rows(rp.transaction_rows(acc, keep=["requested_number"]), tx_cols)
    rcs = _time_rows(rp.receipt_rows(acc, keep=["requested_number"]), rc_cols)
    ks.replace_keys(spark, name(database, "transactions"), txs, pairs, PAIR, BY_REQUEST)
    ks.replace_keys(spark, name(database, "receipts"), rcs, pairs, PAIR, BY_REQUEST)

    runs_touched = pairs.select("run_id").distinct().checkpoint(eager=True)
    _refresh_foreign_times(spark, database, runs_touched, "transactions")
    _refresh_foreign_times(spark, database, runs_touched, "receipts")
    _refresh_run_counts(spark, database, runs_touched)
    _refresh_heads(spark, database, runs_touched, runs)


def reply_stream(spark: SparkSession, block_folder: str, receipt_folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Both reply folders as one stream, tagged with the call they answer."""

    def read(folder: str, source: str) -> DataFrame:
        reader = spark.readStream.schema(REPLY_SCHEMA)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return reader.parquet(folder).withColumn("source", F.lit(source))

    return read(block_folder, "block").unionByName(read(receipt_folder, "receipts"))


def start(
    spark: SparkSession,
    block_folder: str,
    receipt_folder: str,
    runs: DataFrame,
    database: str,
    checkpoint: str,
    *,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the reply stream; with ``available_now`` it stops after the replies already saved."""
    ensure_checkpoint_dir(spark)
    ensure_database(spark, database)
    stream = reply_stream(spark, block_folder, receipt_folder, files_per_batch)

    def each_batch(batch: DataFrame, epoch_id: int) -> None:
        apply_replies(batch.sparkSession, batch, runs, database)

    writer = stream.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def accepted_blocks(spark: SparkSession, database: str) -> DataFrame:
    """The stream's accepted blocks, one row per (run_id, number)."""
    return ks.read(spark, name(database, "blocks")).drop("requested_number")


def rejected(spark: SparkSession, database: str) -> DataFrame:
    """Numbers the stream did not accept, with stage and reason, as rejected_blocks lists them."""
    return ks.read(spark, name(database, "verdicts")).where(F.col("stage").isNotNull())


def run_counts(spark: SparkSession, database: str) -> DataFrame:
    return ks.read(spark, name(database, "run_counts"))


def endpoint_heads(spark: SparkSession, database: str) -> DataFrame:
    return ks.read(spark, name(database, "endpoint_heads"))
