"""From archived event logs to the raw_logs, purchases and rejected_logs tables.

The store's ``PurchaseMade`` event carries the buyer and product id as indexed
topics and three 32-byte words of data: amount paid (wei), quantity and the
block's Unix time. Decoding is one projection of built-in expressions; the only
Python step is the EIP-55 checksum of the buyer address.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainlens.constants import PURCHASE_TOPIC, STORE_ADDRESS
from chainlens.functions import columns as C
from chainlens.functions.keccak import checksum_udf
from chainlens.operators.sequence import numbered
from chainlens.schemas import WEI

KEY = ["transaction_hash", "log_index"]
ADDRESS = r"^0x[0-9a-f]{40}\z"
LOG_COLUMNS = ["block_number", "transaction_hash", "log_index", "address", "topics", "data"]

# Quarantine reasons, in the order they are tested.
MISSING_TX_HASH = "missing_tx_hash"
SHORT_TOPICS = "short_topics"
BAD_DATA = "bad_data"
OUT_OF_RANGE = "out_of_range"
MISSING_HEADER = "missing_header"
#: Data of three or more words, the first below 2^128 and the second below 2^31.
SOUND_DATA = r"^0x0{32}[0-9a-fA-F]{32}0{56}[0-7][0-9a-fA-F]{71,}\z"


def run_time(at: _dt.datetime | None = None) -> Column:
    """One ingestion timestamp (UTC, no zone) for every row a run writes."""
    at = at or _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    return F.lit(at.replace(microsecond=at.microsecond)).cast("timestamp_ntz")


def filter_logs(
    logs: DataFrame,
    address: str = STORE_ADDRESS,
    topic0: str = PURCHASE_TOPIC,
    from_block: int | None = None,
    to_block: int | None = None,
) -> DataFrame:
    """Logs of one contract and event type in an inclusive block range, repeats kept.

    Address and topic compare ignoring case; an empty topic list never matches.
    The block range is a plain column predicate, so it reaches the Parquet scan.
    """
    cond = (F.lower(F.col("address")) == F.lit(address.lower())) & (
        F.lower(F.get(F.col("topics"), 0)) == F.lit(topic0.lower())
    )
    if from_block is not None:
        cond = (F.col("block_number") >= F.lit(from_block)) & cond
    if to_block is not None:
        cond = (F.col("block_number") <= F.lit(to_block)) & cond
    return logs.where(F.coalesce(cond, F.lit(False)))


def store_logs(logs: DataFrame, from_block: int | None = None, to_block: int | None = None) -> DataFrame:
    """The store contract's purchase-event logs."""
    return filter_logs(logs, STORE_ADDRESS, PURCHASE_TOPIC, from_block, to_block)


def block_headers(blocks: DataFrame) -> DataFrame:
    """One header per block number (repeated header rows are identical)."""
    return blocks.groupBy("block_number").agg(F.first("timestamp").alias("block_time_s"))


def with_header(logs: DataFrame, blocks: DataFrame) -> DataFrame:
    """Attach ``block_time_s`` (Unix seconds) and ``has_header`` to each log row."""
    headers = block_headers(blocks).withColumn("has_header", F.lit(True))
    joined = logs.join(headers, "block_number", "left")
    return joined.withColumn("has_header", F.coalesce(F.col("has_header"), F.lit(False)))


def _decoded_columns() -> dict[str, Column]:
    topics, data = F.col("topics"), F.col("data")
    price_w, qty_w, time_w = C.data_word(data, 0), C.data_word(data, 1), C.data_word(data, 2)
    product_topic = F.get(topics, 2)
    return {
        "buyer_lower": C.topic_to_address(F.get(topics, 1)),
        "product_id": C.quantity_to_int(product_topic),
        "price_wei": C.word_to_wei(price_w),
        "quantity": C.word_to_int(qty_w),
        "event_timestamp": C.word_to_long(time_w),
    }


def _decoded(logs: DataFrame) -> DataFrame:
    """Add the fields of a purchase event to logs; they mean something only where ``fault_reason`` is null."""
    fields = logs.select("*", *[value.alias(name) for name, value in _decoded_columns().items()])
    # A step of its own, so that the word is read once and not in each of the comparisons.
    return fields.withColumn("event_timestamp", C.from_epoch("event_timestamp"))


def fault_reason(has_header: Column) -> Column:
    """First reason a store log cannot be decoded, or null when it can."""
    amounts = F.col("data").rlike(SOUND_DATA) & C.hex_below_wei_limit(C.data_word("data", 0))
    in_range = F.coalesce(amounts, F.lit(False)) & C.quantity_id_below_2_31(F.get("topics", 2))
    # Nearly all logs are sound, which one look at their data shows. Only the others are searched for the fault.
    return (
        F.when(F.col("transaction_hash").isNotNull() & in_range & has_header, F.lit(None))
        .when(F.col("transaction_hash").isNull(), F.lit(MISSING_TX_HASH))
        .when(F.coalesce(F.size("topics"), F.lit(0)) < 3, F.lit(SHORT_TOPICS))
        .when(~C.is_hex_data("data", 3), F.lit(BAD_DATA))
        .when(~in_range, F.lit(OUT_OF_RANGE))
        .otherwise(F.lit(MISSING_HEADER))
    )


def classify_store_logs(store: DataFrame, blocks: DataFrame) -> DataFrame:
    """Store logs with header time, decoded fields and ``reason`` (null if decodable)."""
    joined = with_header(store, blocks)
    return _decoded(joined).withColumn("reason", fault_reason(F.col("has_header")))


def rejected_logs(logs: DataFrame, blocks: DataFrame) -> DataFrame:
    """Store purchase logs that cannot be decoded, each with its first failing reason.

    Every failing input row is reported, repeats included.
    """
    classified = classify_store_logs(store_logs(logs), blocks)
    return classified.where(F.col("reason").isNotNull()).select(*LOG_COLUMNS, "reason")


SALE = ["buyer_lower", "product_id", "price_wei", "quantity", "event_timestamp"]
HEADED = ["address", "topics", "block_time_s"]


def first_copies(classified: DataFrame, tasks: int) -> DataFrame:
    """The first copy of each event key that has a header (``raw``) and that can be decoded (``sale``), in one pass.

    The rows are dealt to ``tasks`` tasks by key first: few keys repeat, so grouping before that would not save any.
    Both are mostly the same copy, so a sale's data is left out where it is that of ``raw`` (see ``first_sales``).
    """
    copy = lambda payload: F.struct("block_number", "data", *payload)
    headed = classified.where(F.col("transaction_hash").isNotNull() & F.col("has_header"))
    copies = headed.repartition(tasks, *KEY).groupBy(*KEY).agg(
        F.min(copy(HEADED)).alias("raw"), F.min(F.when(F.col("reason").isNull(), copy(SALE))).alias("sale")
    )
    return copies.withColumn("sale", F.col("sale").withField("data", F.nullif("sale.data", "raw.data")))


def first_sales(copies: DataFrame) -> DataFrame:
    """The copies of ``first_copies`` that can be decoded, with their data."""
    sales = copies.where(F.col("sale").isNotNull())
    return sales.select(*KEY, F.coalesce("sale.data", "raw.data").alias("data"), "sale.block_number", *[f"sale.{name}" for name in SALE])


def _first_copy(df: DataFrame, payload: list[str]) -> DataFrame:
    """One row per event key: the copy with the smallest block_number, then data.

    A hash aggregate on the key (map-side partial, then one shuffle); keys are
    near-unique, so no key is hot.
    """
    best = F.min(F.struct("block_number", "data", *payload)).alias("_best")
    kept = df.groupBy(*KEY).agg(best)
    return kept.select(*KEY, "_best.*")


def decode_purchases(
    logs: DataFrame,
    blocks: DataFrame,
    indexed_at: Column | None = None,
    from_block: int | None = None,
    to_block: int | None = None,
    with_ids: bool = True,
    id_start: int = 0,
    checksums: bool = True,
) -> DataFrame:
    """The purchases table: one typed row per decodable store purchase event.

    ``id`` numbers rows densely from ``id_start + 1`` in (block_number,
    log_index, transaction_hash) order; ``with_ids=False`` skips that step for
    reports that do not show ids. ``checksums=False`` leaves buyer addresses in
    lower case: reports that group by buyer need no Python then, or only for their
    result (see ``with_checksums``).
    """
    classified = classify_store_logs(store_logs(logs, from_block, to_block), blocks)
    ok = classified.where(F.col("reason").isNull())
    return purchases_from_decoded(ok, indexed_at, with_ids, id_start, checksums=checksums)


def purchases_from_decoded(
    ok: DataFrame,
    indexed_at: Column | None = None,
    with_ids: bool = True,
    id_start: int = 0,
    with_data: bool = False,
    checksums: bool = True,
) -> DataFrame:
    """Shape decodable, decoded log rows into the purchases table (one row per key).

    ``with_data`` adds the log's data, which decides between copies in one block.
    """
    return purchases_from_copies(_first_copy(ok, SALE), indexed_at, with_ids, id_start, with_data, checksums)


def purchases_from_copies(
    kept: DataFrame,
    indexed_at: Column | None = None,
    with_ids: bool = True,
    id_start: int = 0,
    with_data: bool = False,
    checksums: bool = True,
) -> DataFrame:
    """As ``purchases_from_decoded``, of rows that have one copy per key."""
    buyer = F.col("buyer_lower")
    purchases = kept.select(
        (checksum_udf()(buyer) if checksums else F.when(buyer.rlike(ADDRESS), buyer)).alias("buyer_address"),
        "product_id",
        F.col("price_wei").cast(WEI).alias("price_wei"),
        "quantity",
        "event_timestamp",
        "block_number",
        "transaction_hash",
        "log_index",
        (indexed_at if indexed_at is not None else run_time()).alias("indexed_at"),
        *(["data"] if with_data else []),
    )
    if with_ids:
        purchases = numbered(purchases, ["block_number", "log_index", "transaction_hash"], id_start)
    else:
        purchases = purchases.withColumn("id", F.lit(None).cast("bigint"))
    return purchases.select(
        "id",
        "buyer_address",
        "product_id",
        "price_wei",
        "quantity",
        "event_timestamp",
        "block_number",
        "transaction_hash",
        "log_index",
        "indexed_at",
        *(["data"] if with_data else []),
    )


def with_checksums(buyers: DataFrame) -> DataFrame:
    """Turn lower-case buyer addresses into their EIP-55 form."""
    return buyers.withColumn("buyer_address", checksum_udf()(F.col("buyer_address")))


def raw_logs(
    logs: DataFrame,
    blocks: DataFrame,
    indexed_at: Column | None = None,
    from_block: int | None = None,
    to_block: int | None = None,
    id_start: int = 0,
) -> DataFrame:
    """The raw_logs table: each store purchase log kept once per key, with block time.

    Logs without a transaction hash or a block header are left out; rows that
    fail only the data, topic or range checks are kept (and also quarantined).
    """
    shaped = raw_logs_from_headed(with_header(store_logs(logs, from_block, to_block), blocks), indexed_at)
    with_id = numbered(shaped, ["block_number", "log_index", "transaction_hash"], id_start)
    return with_id.select("id", *shaped.columns)


def raw_logs_from_headed(headed: DataFrame, indexed_at: Column | None = None) -> DataFrame:
    """The raw_logs rows, without ids, of store logs that have their header attached."""
    stored = headed.where(F.col("transaction_hash").isNotNull() & F.col("has_header"))
    return raw_logs_from_copies(_first_copy(stored, HEADED), indexed_at)


def raw_logs_from_copies(kept: DataFrame, indexed_at: Column | None = None) -> DataFrame:
    """As ``raw_logs_from_headed``, of rows that have one copy per key."""
    return kept.select(
        "block_number",
        "transaction_hash",
        "log_index",
        F.lower("address").alias("contract_address"),
        "topics",
        F.when(F.col("data").isNull() | (F.col("data") == "0x"), F.lit("")).otherwise(F.col("data")).alias(
            "data"
        ),
        C.from_epoch("block_time_s").alias("block_timestamp"),
        (indexed_at if indexed_at is not None else run_time()).alias("indexed_at"),
    )


def decode_raw_logs(raw: DataFrame) -> DataFrame:
    """Decode stored raw_logs rows (their header exists by construction).

    Returns the decodable rows with the purchases payload columns, one per key.
    """
    as_logs = raw.select(
        "block_number",
        "transaction_hash",
        "log_index",
        F.col("contract_address").alias("address"),
        "topics",
        F.when(F.col("data") == "", F.lit(None)).otherwise(F.col("data")).alias("data"),
    )
    return _decoded(as_logs).where(fault_reason(F.lit(True)).isNull())


def block_timestamps(logs: DataFrame, blocks: DataFrame) -> DataFrame:
    """Header time of each block holding a store purchase log (null without a header)."""
    blocks_with_logs = store_logs(logs).select("block_number").distinct()
    headers = block_headers(blocks)
    return blocks_with_logs.join(headers, "block_number", "left").select(
        "block_number", C.from_epoch("block_time_s").alias("block_timestamp")
    )


def checksum_addresses(logs: DataFrame) -> DataFrame:
    """EIP-55 form of every distinct buyer address in the store's purchase logs.

    The distinct set is computed first (a partial aggregate per task), so each
    address is hashed once.
    """
    store = store_logs(logs).where(F.coalesce(F.size("topics"), F.lit(0)) >= 2)
    lowered = store.select(C.topic_to_address(F.get(F.col("topics"), 1)).alias("address_lower"))
    distinct = lowered.where(F.col("address_lower").rlike(ADDRESS)).distinct()
    return distinct.select("address_lower", checksum_udf()(F.col("address_lower")).alias("checksum_address"))
