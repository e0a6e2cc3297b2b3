"""One field specification per entity; every wire and table schema derives from it.

A node sends camelCase JSON with every scalar as a string (quantities as hex).
The typed tables use snake_case names, ``decimal(20,0)`` for unsigned 64-bit
quantities, ``timestamp`` for block time and ``array<string>`` for lists.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

QUANTITY = T.DecimalType(20, 0)

# Field kinds.
TEXT = "text"  # string copied verbatim
QTY = "quantity"  # hex string decoded to unsigned 64-bit
TIME = "time"  # hex Unix seconds decoded to a UTC timestamp
STATUS = "status"  # hex string, true exactly when it decodes to 1
TEXT_LIST = "text_list"  # JSON array of strings
TX_LIST = "tx_list"  # JSON array of transaction objects, typed to their hashes
LOGS = "logs"  # JSON array of opaque objects, kept as compact JSON text
DERIVED_TIME = "derived_time"  # not on the wire: the block time looked up by number


@dataclass(frozen=True)
class Field:
    column: str
    wire: str | None
    kind: str
    optional: bool = False

    @property
    def spark_type(self) -> T.DataType:
        if self.kind in (QTY,):
            return QUANTITY
        if self.kind in (TIME, DERIVED_TIME):
            return T.TimestampType()
        if self.kind == STATUS:
            return T.BooleanType()
        if self.kind in (TEXT_LIST, TX_LIST, LOGS):
            return T.ArrayType(T.StringType())
        return T.StringType()


# Block fields in table order.
BLOCK_FIELDS = (
    Field("base_fee_per_gas", "baseFeePerGas", QTY, optional=True),
    Field("difficulty", "difficulty", QTY),
    Field("extra_data", "extraData", TEXT),
    Field("gas_limit", "gasLimit", QTY),
    Field("gas_used", "gasUsed", QTY),
    Field("hash", "hash", TEXT),
    Field("logs_bloom", "logsBloom", TEXT),
    Field("miner", "miner", TEXT),
    Field("mix_hash", "mixHash", TEXT),
    Field("nonce", "nonce", TEXT),
    Field("number", "number", QTY),
    Field("parent_hash", "parentHash", TEXT),
    Field("receipts_root", "receiptsRoot", TEXT),
    Field("sha3_uncles", "sha3Uncles", TEXT),
    Field("size", "size", QTY),
    Field("state_root", "stateRoot", TEXT),
    Field("datetime", "timestamp", TIME),
    Field("total_difficulty", "totalDifficulty", QTY),
    Field("transaction_hashes", "transactions", TX_LIST),
    Field("transactions_root", "transactionsRoot", TEXT),
    Field("uncles", "uncles", TEXT_LIST),
)

# Transaction fields in table order; datetime comes from the block lookup.
TRANSACTION_FIELDS = (
    Field("block_hash", "blockHash", TEXT),
    Field("block_number", "blockNumber", QTY),
    Field("chain_id", "chainId", QTY),
    Field("from", "from", TEXT),
    Field("gas", "gas", QTY),
    Field("gas_price", "gasPrice", QTY),
    Field("hash", "hash", TEXT),
    Field("input", "input", TEXT),
    Field("nonce", "nonce", QTY),
    Field("r", "r", TEXT),
    Field("s", "s", TEXT),
    Field("to", "to", TEXT, optional=True),
    Field("transaction_index", "transactionIndex", QTY),
    Field("tx_type", "type", QTY),
    Field("v", "v", TEXT),
    Field("value", "value", QTY),
    Field("datetime", None, DERIVED_TIME),
)

# Receipt fields in table order; datetime comes from the block lookup.
RECEIPT_FIELDS = (
    Field("block_hash", "blockHash", TEXT),
    Field("block_number", "blockNumber", QTY),
    Field("contract_address", "contractAddress", TEXT, optional=True),
    Field("cumulative_gas_used", "cumulativeGasUsed", QTY),
    Field("effective_gas_price", "effectiveGasPrice", QTY),
    Field("from", "from", TEXT),
    Field("gas_used", "gasUsed", QTY),
    Field("logs", "logs", LOGS),
    Field("logs_bloom", "logsBloom", TEXT),
    Field("status", "status", STATUS),
    Field("to", "to", TEXT, optional=True),
    Field("transaction_hash", "transactionHash", TEXT),
    Field("transaction_index", "transactionIndex", QTY),
    Field("tx_type", "type", QTY),
    Field("datetime", None, DERIVED_TIME),
)

ENTITY_FIELDS = {
    "blocks": BLOCK_FIELDS,
    "transactions": TRANSACTION_FIELDS,
    "receipts": RECEIPT_FIELDS,
}

# Landing key (the record a later write replaces) and storage sort key per entity.
LANDING_KEY = {"blocks": "number", "transactions": "hash", "receipts": "transaction_hash"}
SORT_KEY = {
    "blocks": ("number", "hash"),
    "transactions": ("block_number", "hash"),
    "receipts": ("block_number", "transaction_hash"),
}

INVOCATION_COLUMN = "_invocation_id"


def columns(entity: str) -> list[str]:
    return [f.column for f in ENTITY_FIELDS[entity]]


def wire_fields(entity: str) -> list[Field]:
    return [f for f in ENTITY_FIELDS[entity] if f.wire is not None]


def known_wire_names(entity: str) -> list[str]:
    return [f.wire for f in wire_fields(entity)]


def table_schema(entity: str, *, with_run_id: bool = False, with_invocation: bool = False) -> T.StructType:
    """The typed table schema; nullability is enforced by checks, not by the type."""
    fields = [T.StructField(f.column, f.spark_type, True) for f in ENTITY_FIELDS[entity]]
    if with_run_id:
        fields.insert(0, T.StructField("run_id", T.LongType(), True))
    if with_invocation:
        fields.append(T.StructField(INVOCATION_COLUMN, T.StringType(), True))
    return T.StructType(fields)


def required_columns(entity: str) -> list[str]:
    return [f.column for f in ENTITY_FIELDS[entity] if not f.optional]
