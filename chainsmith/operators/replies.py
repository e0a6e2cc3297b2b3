"""Saved JSON-RPC replies to accepted, typed blocks, transactions and receipts.

Flow per indexing run and block number:

1. ``classify`` parses each reply body once and names its outcome
   (transport failure, non-JSON, RPC error, null result, ok).
2. ``counted`` keeps the latest reply per (run_id, requested_number): a retry
   replaces the verdict of the call before it.
3. ``pair_replies`` validates the counted block and receipt results and joins
   them; a block is accepted only when both calls succeeded and parsed.  A
   number that fails lands nowhere, and ``rejections`` says why.
4. ``typed_blocks``, ``typed_transactions`` and ``typed_receipts`` decode the
   accepted results; transactions and receipts take their block's time.

The two reply tables are both hash-partitioned on (run_id, requested_number)
by the retry window, so the pairing join reuses that partitioning and adds no
shuffle of its own.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainsmith.functions import hexcodec as hx
from chainsmith.functions import jsonvalue as jv
from chainsmith.operators.joins import sized_broadcast
from chainsmith.schemas import (
    LANDING_KEY,
    LOGS,
    QTY,
    STATUS,
    TEXT,
    TEXT_LIST,
    TIME,
    TX_LIST,
    Field,
    wire_fields,
)

REPLY_KEY = ["run_id", "requested_number"]
# Where a typed record stood: the number asked for, and its place in the reply.
PLACE = ["requested_number", "_pos"]

# Reply outcomes, in the order they are tested.
TRANSPORT = "transport"
NOT_JSON = "not_json"
RPC_ERROR = "rpc_error"
NULL_RESULT = "null_result"
OK = "ok"
# Verdicts beyond the reply outcome.
INVALID = "invalid"
MISSING = "missing"


def classify(replies: DataFrame) -> DataFrame:
    """Add ``outcome``, the parsed ``result`` (variant) and ``items`` to each reply row.

    The body is parsed exactly once per row: the parsed value comes out of a
    generator, whose expression the optimizer neither copies into the checks
    above it nor draws conclusions from.

    A reply may have any size.  A large one is read in parts: ``items`` holds
    its receipts or transactions, and ``result`` only the other fields.  For
    all others ``items`` is null; ``result_items`` gives the elements of both.
    """
    body = F.col("body")
    large = jv.is_large(body)
    head = [f.wire for f in wire_fields("blocks") if f.kind != TX_LIST]
    value = F.struct(
        F.when(~large, jv.parse_marked(body)).alias("whole"),
        F.when(large, jv.member_of_large(body, "result", "transactions", head)).alias("parts"),
    )
    parsed = replies.withColumn("_value", F.explode(F.array(value))).withColumn(
        "_result", F.variant_get("_value.whole", "$[0].result", "variant")
    )
    v, result, parts = F.col("_value.whole"), F.col("_result"), F.col("_value.parts")
    outcome = (
        F.when(F.col("error").isNotNull() | body.isNull(), F.lit(TRANSPORT))
        .when(~F.coalesce(parts["single"], jv.is_single(v)), F.lit(NOT_JSON))
        .when(~F.coalesce(parts["present"], result.isNotNull()), F.lit(RPC_ERROR))
        .when(F.coalesce(parts["is_null"], F.is_variant_null(result)), F.lit(NULL_RESULT))
        .otherwise(F.lit(OK))
    )
    # A large result that is no object has no other fields; the placeholder is neither an object nor an array.
    result = F.coalesce(result, parts["head"], F.parse_json(F.lit("false")))
    return (
        parsed.withColumn("outcome", outcome)
        .withColumn("result", F.when(F.col("outcome") == OK, result))
        .withColumn("items", F.when(F.col("outcome") == OK, parts["items"]))
        .withColumn("large_keys", parts["keys"])
        .drop("_value", "_result")
    )


def result_transactions(result: str = "block_result", items: str = "block_items") -> Column:
    """The transactions of a block result, whatever its size; null when it has no such array."""
    return F.coalesce(F.col(items), F.try_variant_get(F.col(result), "$.transactions", "array<variant>"))


def result_receipts(result: str = "receipts_result", items: str = "receipts_items") -> Column:
    """The receipts of a receipts result, whatever its size; null when it is no array."""
    return F.coalesce(F.col(items), jv.as_array(F.col(result)))


def counted(replies: DataFrame) -> DataFrame:
    """The reply that counts per (run_id, requested_number): latest received_at, then larger reply_id.

    ``row_number() == 1`` lets Spark insert a partial group limit before the
    shuffle, so retried calls are thinned on the map side.
    """
    w = Window.partitionBy(*REPLY_KEY).orderBy(F.col("received_at").desc(), F.col("reply_id").desc())
    return replies.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def _wire_ok(obj: Column, f: Field) -> Column:
    """Shape check of one wire field of an object."""
    value = jv.field(obj, f.wire)
    if f.kind in (TEXT, QTY, TIME, STATUS):
        ok = jv.is_string(value)
    elif f.kind == TEXT_LIST:
        ok = jv.is_array(value)
    elif f.kind == LOGS:
        ok = jv.is_array(value)
    else:
        raise ValueError(f.kind)
    if f.optional:
        ok = jv.is_absent_or_null(value) | ok
    return ok


def _all_ok(obj: Column, entity: str) -> Column:
    return reduce(lambda a, b: a & b, (_wire_ok(obj, f) for f in wire_fields(entity) if f.kind != TX_LIST))


def transaction_ok(tx: Column) -> Column:
    return _all_ok(tx, "transactions")


def receipt_ok(receipt: Column) -> Column:
    return _all_ok(receipt, "receipts")


def block_result_ok(result: Column, transactions: Column) -> Column:
    """Every block field present with the right JSON kind, and every embedded transaction valid."""
    return _all_ok(result, "blocks") & F.coalesce(F.forall(transactions, transaction_ok), F.lit(False))


def receipts_result_ok(receipts: Column) -> Column:
    """The receipts result is an array of valid receipt objects (an empty array is valid)."""
    return F.coalesce(F.forall(receipts, receipt_ok), F.lit(False))


def _verdict(outcome: Column, valid: Column) -> Column:
    """Null when the reply is usable, else the reason it is not."""
    return (
        F.when(outcome.isNull(), F.lit(MISSING))
        .when(outcome != OK, outcome)
        .when(~valid, F.lit(INVALID))
    )


def pair_replies(block_replies: DataFrame, receipt_replies: DataFrame) -> DataFrame:
    """One row per (run_id, requested_number) seen in either table, with both verdicts.

    Columns: run_id, requested_number, block_result, receipts_result (variants,
    null unless usable), block_items, receipts_items (the elements of large
    results), block_reason, receipts_reason (null when usable).
    Both tables are hash-partitioned once on (run_id, requested_number); the
    retry window and the pairing join reuse that partitioning, so the bodies
    cross the network once.  Each body is parsed once, right after that
    shuffle and below the window, so every check above the window reads the
    parsed column instead of parsing again.
    """
    cols = [*REPLY_KEY, "reply_id", "received_at", "body", "error"]
    parts = int(block_replies.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    b = counted(classify(block_replies.select(*cols).repartition(parts, *REPLY_KEY)).drop("body", "error"))
    b = b.select(
        *REPLY_KEY,
        _verdict(F.col("outcome"), block_result_ok(F.col("result"), result_transactions("result", "items"))).alias("block_reason"),
        F.col("result").alias("block_result"),
        F.col("items").alias("block_items"),
    )
    r = counted(classify(receipt_replies.select(*cols).repartition(parts, *REPLY_KEY)).drop("body", "error"))
    r = r.select(
        *REPLY_KEY,
        _verdict(F.col("outcome"), receipts_result_ok(result_receipts("result", "items"))).alias("receipts_reason"),
        F.col("result").alias("receipts_result"),
        F.col("items").alias("receipts_items"),
    )
    paired = b.join(r, REPLY_KEY, "full_outer")
    return paired.select(
        *REPLY_KEY,
        F.coalesce(F.col("block_reason"), F.when(F.col("block_result").isNull(), F.lit(MISSING))).alias(
            "block_reason"
        ),
        F.coalesce(F.col("receipts_reason"), F.when(F.col("receipts_result").isNull(), F.lit(MISSING))).alias(
            "receipts_reason"
        ),
        "block_result",
        "block_items",
        "receipts_result",
        "receipts_items",
    )


def accepted(paired: DataFrame) -> DataFrame:
    return paired.where(F.col("block_reason").isNull() & F.col("receipts_reason").isNull())


def rejections(paired: DataFrame) -> DataFrame:
    """(run_id, requested_number, stage, reason) for every number not accepted; a block failure wins."""
    rejected = paired.where(F.col("block_reason").isNotNull() | F.col("receipts_reason").isNotNull())
    block_failed = F.col("block_reason").isNotNull()
    return rejected.select(
        *REPLY_KEY,
        F.when(block_failed, F.lit("block")).otherwise(F.lit("receipts")).alias("stage"),
        F.when(block_failed, F.col("block_reason")).otherwise(F.col("receipts_reason")).alias("reason"),
    )


def wire_value(obj: Column, f: Field) -> Column:
    """One wire field of a validated object: a list in its table type, anything else as the text that was sent.

    Validation has already proven every scalar field a JSON string (or an
    absent / null optional), so the string is read directly.
    """
    if f.kind in (TEXT, QTY, TIME, STATUS):
        return F.try_variant_get(obj, "$." + f.wire, "string")
    if f.kind == TEXT_LIST:
        # Strings are copied; any other element is kept as its JSON text.
        return F.transform(
            jv.as_array(jv.field(obj, f.wire)), lambda x: F.coalesce(F.try_variant_get(x, "$", "string"), F.to_json(x))
        )
    if f.kind == TX_LIST:
        return F.transform(result_transactions(), lambda t: F.try_variant_get(t, "$.hash", "string"))
    if f.kind == LOGS:
        return F.transform(jv.as_array(jv.field(obj, f.wire)), lambda x: jv.compact_text(x))
    raise ValueError(f.kind)


def decoded(value: Column, f: Field) -> Column:
    """A field read by ``wire_value`` in its table type."""
    decode = {QTY: hx.decode_quantity, TIME: hx.decode_block_time, STATUS: hx.decode_status}.get(f.kind)
    return decode(value) if decode else value


def typed_rows(rows: DataFrame, keep: list[str], obj: str, entity: str) -> DataFrame:
    """The columns ``keep``, and the typed fields of the object in the column ``obj``.

    Every look into an object copies it as a whole, and decoding looks at its text several times.  So each field is
    read once, in a step of its own.
    """
    fields = wire_fields(entity)
    read = rows.select(*keep, *(wire_value(F.col(obj), f).alias(f.column) for f in fields))
    return read.select(*keep, *(decoded(F.col(f.column), f).alias(f.column) for f in fields))


def typed_blocks(accepted_pairs: DataFrame, with_place: bool = False) -> DataFrame:
    """One typed block per accepted (run_id, number), in table column order, with run_id first."""
    rows = accepted_pairs.withColumn("_pos", F.lit(0)) if with_place else accepted_pairs
    return typed_rows(rows, ["run_id", *(PLACE if with_place else [])], "block_result", "blocks")


def typed_block_fields(*names: str) -> list[Column]:
    """Some columns of the typed block, read from ``block_result``."""
    return [decoded(wire_value(F.col("block_result"), f), f).alias(f.column) for f in wire_fields("blocks") if f.column in names]


def _exploded(accepted_pairs: DataFrame, array: Column, keep: list[str], outer: bool = False) -> DataFrame:
    """Elements of a result array, each tagged with its block's run, number and time.

    With ``outer``, a block whose array is empty still yields one row with a
    null element, so that the block's number and time stay visible.
    """
    block = F.col("block_result")
    explode = F.posexplode_outer if outer else F.posexplode
    # What the elements need of their block is read before they are taken apart: no element carries the whole block.
    blocks = accepted_pairs.select(
        "run_id",
        *keep,
        F.try_variant_get(block, "$.number", "string").alias("_number"),
        F.try_variant_get(block, "$.timestamp", "string").alias("_time"),
        array.alias("_objects"),
    )
    timed = blocks.select(
        "run_id", *keep, hx.decode_quantity("_number").alias("_own_number"), hx.decode_block_time("_time").alias("_own_time"), "_objects"
    )
    return timed.select("run_id", *keep, "_own_number", "_own_time", explode("_objects").alias("_pos", "_obj"))


def attach_block_time(rows: DataFrame, blocks: DataFrame, columns: list[str], keep: list[str] | None = None) -> DataFrame:
    """Give each row the time of its run's accepted block whose number equals ``block_number``.

    Nearly every row sits inside the block it names, so its own block's time is
    used without a join; only rows naming another number are joined to the
    run's block times, and a miss falls back to the run's block with the
    smallest number.  The join sides are narrow (run_id, number, datetime).
    """
    same = F.col("block_number") == F.col("_own_number")
    own = rows.where(same).withColumn("datetime", F.col("_own_time"))
    other = rows.where(~same | F.col("block_number").isNull() | F.col("_own_number").isNull())
    times = blocks.select("run_id", F.col("number").alias("block_number"), F.col("datetime").alias("_match_time"))
    times = times.groupBy("run_id", "block_number").agg(F.min("_match_time").alias("_match_time"))
    first = blocks.groupBy("run_id").agg(F.min_by("datetime", "number").alias("_first_time"))
    other = (
        other.join(times, ["run_id", "block_number"], "left")
        .join(first, "run_id", "left")
        .withColumn("datetime", F.coalesce(F.col("_match_time"), F.col("_first_time")))
    )
    keep = keep or []
    return own.select("run_id", *keep, *columns).unionByName(other.select("run_id", *keep, *columns))


def transaction_rows(accepted_pairs: DataFrame, keep: list[str] | None = None, outer: bool = False) -> DataFrame:
    """Typed transactions before the time lookup, with their own block's number and time."""
    keep = keep or []
    exploded = _exploded(accepted_pairs, result_transactions(), keep, outer)
    return typed_rows(exploded, ["run_id", *keep, "_own_number", "_own_time", "_pos"], "_obj", "transactions")


def receipt_rows(accepted_pairs: DataFrame, keep: list[str] | None = None, outer: bool = False) -> DataFrame:
    """Typed receipts before the time lookup, with their own block's number and time."""
    keep = keep or []
    exploded = _exploded(accepted_pairs, result_receipts(), keep, outer)
    return typed_rows(exploded, ["run_id", *keep, "_own_number", "_own_time", "_pos"], "_obj", "receipts")


def _timed(rows: DataFrame, entity: str, blocks: DataFrame | None, keep: list[str]) -> DataFrame:
    """Attach block times to exploded rows that were checkpointed once.

    The rows carry their own block's number and time, and empty blocks keep a
    placeholder row, so the run's block times come from the same rows and no
    reply body is parsed twice.
    """
    from chainsmith.session import checkpoint_if_configured

    rows = checkpoint_if_configured(rows)
    if blocks is None:
        blocks = rows.select("run_id", F.col("_own_number").alias("number"), F.col("_own_time").alias("datetime")).distinct()
    cols = [f.column for f in wire_fields(entity)] + ["datetime"]
    return attach_block_time(rows.where(F.col("_pos").isNotNull()), blocks, cols, keep)


def typed_transactions(accepted_pairs: DataFrame, blocks: DataFrame | None = None, with_place: bool = False) -> DataFrame:
    """Every transaction of an accepted block, typed, with its block's time."""
    rows = transaction_rows(accepted_pairs, PLACE[:1], outer=blocks is None)
    return _timed(rows, "transactions", blocks, PLACE if with_place else [])


def typed_receipts(accepted_pairs: DataFrame, blocks: DataFrame | None = None, with_place: bool = False) -> DataFrame:
    """Every receipt of an accepted block, typed, logs as compact JSON text, with its block's time."""
    rows = receipt_rows(accepted_pairs, PLACE[:1], outer=blocks is None)
    return _timed(rows, "receipts", blocks, PLACE if with_place else [])


def last_per_key(rows: DataFrame, entity: str) -> DataFrame:
    """Typed records with their place, of which a later one of the same run replaces an earlier one with its key.

    Repeated keys are rare, so only keys and places are moved between tasks to find the replaced records.
    """
    key = ["run_id", LANDING_KEY[entity]]
    order = Window.partitionBy(*key).orderBy(*(F.desc(c) for c in PLACE))
    replaced = rows.select(*key, *PLACE).withColumn("_rank", F.row_number().over(order)).where("_rank > 1").drop("_rank")
    return rows.join(sized_broadcast(replaced), ["run_id", *PLACE], "left_anti").drop(*PLACE)
