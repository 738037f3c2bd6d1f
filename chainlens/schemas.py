"""Declared schemas of the input and stored tables.

Inputs are always read with these schemas, so a file with a drifted layout
fails at the scan instead of producing silently different types.
"""

from pyspark.sql.types import (
    ArrayType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

WEI = DecimalType(38, 0)
ETH = DecimalType(38, 18)


def _struct(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


LOGS = _struct(
    ("block_number", LongType()),
    ("transaction_hash", StringType()),
    ("log_index", IntegerType()),
    ("address", StringType()),
    ("topics", ArrayType(StringType())),
    ("data", StringType()),
)

BLOCKS = _struct(("block_number", LongType()), ("timestamp", LongType()))

PRODUCTS = _struct(
    ("product_id", IntegerType()),
    ("name", StringType()),
    ("base_price_wei", WEI),
)

CALLS = _struct(
    ("block_number", LongType()),
    ("tx_index", IntegerType()),
    ("transaction_hash", StringType()),
    ("sender", StringType()),
    ("method", StringType()),
    ("product_id", LongType()),
    ("quantity", LongType()),
    ("value_wei", WEI),
)

POLLS = _struct(
    ("instance", StringType()),
    ("run_id", LongType()),
    ("poll_ts", TimestampNTZType()),
    ("chain_head", LongType()),
    ("from_block", LongType()),
    ("to_block", LongType()),
    ("events_found", LongType()),
    ("fetch_seconds", DoubleType()),
    ("write_seconds", DoubleType()),
)

SAMPLES = _struct(
    ("metric", StringType()),
    ("job", StringType()),
    ("instance", StringType()),
    ("le", DoubleType()),
    ("ts", TimestampNTZType()),
    ("value", DoubleType()),
)

RAW_LOGS = _struct(
    ("id", LongType()),
    ("block_number", LongType()),
    ("transaction_hash", StringType()),
    ("log_index", IntegerType()),
    ("contract_address", StringType()),
    ("topics", ArrayType(StringType())),
    ("data", StringType()),
    ("block_timestamp", TimestampNTZType()),
    ("indexed_at", TimestampNTZType()),
)

PURCHASES = _struct(
    ("id", LongType()),
    ("buyer_address", StringType()),
    ("product_id", IntegerType()),
    ("price_wei", WEI),
    ("quantity", IntegerType()),
    ("event_timestamp", TimestampNTZType()),
    ("block_number", LongType()),
    ("transaction_hash", StringType()),
    ("log_index", IntegerType()),
    ("indexed_at", TimestampNTZType()),
)

REJECTED_LOGS = _struct(
    ("block_number", LongType()),
    ("transaction_hash", StringType()),
    ("log_index", IntegerType()),
    ("address", StringType()),
    ("topics", ArrayType(StringType())),
    ("data", StringType()),
    ("reason", StringType()),
)

BUYER_SUMMARY = _struct(
    ("buyer_address", StringType()),
    ("purchase_count", LongType()),
    ("total_items", LongType()),
    ("total_spent_wei", WEI),
    ("total_spent_eth", ETH),
    ("first_purchase", TimestampNTZType()),
    ("last_purchase", TimestampNTZType()),
)

#: Sums of a part's purchases: a row for each hour, product and buyer. ``kind`` says which; the other two are null.
SALES_SUMS = _struct(
    ("stored_in", LongType()),
    ("kind", StringType()),
    ("hour", TimestampNTZType()),
    ("product_id", IntegerType()),
    ("buyer_address", StringType()),
    ("purchases", LongType()),
    ("items", LongType()),
    ("wei", WEI),
    ("first_purchase", TimestampNTZType()),
    ("last_purchase", TimestampNTZType()),
)

#: Where the stored copy of an event lies.
EVENT_KEYS = _struct(
    ("transaction_hash", StringType()),
    ("log_index", IntegerType()),
    ("block_number", LongType()),
    ("data", StringType()),
)

#: The balance ledger, with what accepted orders paid and what the store took of it.
STORED_LEDGER = _struct(
    ("transaction_hash", StringType()),
    ("block_number", LongType()),
    ("tx_index", IntegerType()),
    ("method", StringType()),
    ("outcome", StringType()),
    ("withdrawn_wei", WEI),
    ("balance_after_wei", WEI),
    ("paid_wei", WEI),
    ("taken_wei", WEI),
)

#: One row for each part of the ledger.
LEDGER_PARTS = _struct(
    ("ledger_part", LongType()),
    ("calls", LongType()),
    ("orders", LongType()),
    ("opening_wei", WEI),
    ("gross_wei", WEI),
    ("added_wei", WEI),
    ("withdrawn_wei", WEI),
    ("closing_wei", WEI),
    ("first_withdrawal", _struct(("block_number", LongType()), ("tx_index", IntegerType()), ("transaction_hash", StringType()))),
)

CLOSED_MONTHS = _struct(
    ("month", DateType()),
    ("product_id", LongType()),
    ("sales", LongType()),
    ("items", LongType()),
    ("gross_wei", WEI),
    ("refund_wei", WEI),
    ("net_wei", WEI),
    ("calls_only", LongType()),
    ("logs_only", LongType()),
)

INGEST_PROGRESS = _struct(
    ("stream", StringType()),
    ("batch_id", LongType()),
    ("rows_read", LongType()),
    ("rows_stored", LongType()),
    ("rows_rejected", LongType()),
    ("committed_at", TimestampNTZType()),
)

#: A node's recorded answers: the request's method and parameters, and the answer as received.
NODE_RESPONSES = _struct(
    ("response_id", LongType()),
    ("method", StringType()),
    ("params", StringType()),
    ("body", StringType()),
)

#: Logs found in a node's answers, named by answer and place in it.
NODE_LOGS = StructType([*LOGS.fields, *_struct(("response_id", LongType()), ("place", IntegerType())).fields])

#: Block headers found in a node's answers.
NODE_HEADERS = StructType([*BLOCKS.fields, StructField("response_id", LongType(), True)])

INPUT_SCHEMAS = {
    "logs": LOGS,
    "blocks": BLOCKS,
    "products": PRODUCTS,
    "calls": CALLS,
    "polls": POLLS,
    "samples": SAMPLES,
    "node_responses": NODE_RESPONSES,
}
