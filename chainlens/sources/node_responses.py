"""Logs and block headers in a node's recorded answers.

An answer is good if it is one complete JSON object whose ``result`` is a list of logs, or a header
with number and timestamp. Broken answers give no rows here and are listed by ``bad_responses``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainlens import schemas
from chainlens.constants import PURCHASE_TOPIC, STORE_ADDRESS
from chainlens.operators.logs import filter_logs

GET_LOGS = "eth_getLogs"
GET_BLOCK = "eth_getBlockByNumber"


def _result(dtype: str) -> Column:
    # In brackets, so that an answer followed by anything else is not valid JSON.
    return F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), "body", F.lit("]"))), "$[0].result", dtype)


def _quantity(text: Column, dtype: str) -> Column:
    """A number written as 0x and hex digits; null if it is anything else or too large for its type."""
    digits = F.regexp_extract(text, r"^0x0*([0-9a-fA-F]{1,15})\z", 1)
    return F.when(digits != "", F.conv(digits, 16, 10)).try_cast(dtype)


def _parsed_logs(responses: DataFrame) -> DataFrame:
    """Answers to log requests with ``logs``, null where there is no list; an unreadable log has no block_number or log_index."""
    text = lambda log, name: F.try_variant_get(log, f"$.{name}", "string")
    log = lambda entry: F.struct(
        _quantity(text(entry, "blockNumber"), "bigint").alias("block_number"),
        text(entry, "transactionHash").alias("transaction_hash"),
        _quantity(text(entry, "logIndex"), "int").alias("log_index"),
        text(entry, "address").alias("address"),
        F.try_variant_get(entry, "$.topics", "array<string>").alias("topics"),
        text(entry, "data").alias("data"),
    )
    return responses.where(F.col("method") == GET_LOGS).withColumn("logs", F.transform(_result("array<variant>"), log))


def _parsed_headers(responses: DataFrame) -> DataFrame:
    """Answers to header requests with block_number and timestamp, null where they cannot be read."""
    fields = _result("struct<number: string, timestamp: string>")
    headers = responses.where(F.col("method") == GET_BLOCK).withColumn("header", fields)
    return headers.select(
        *responses.columns,
        _quantity(F.col("header.number"), "bigint").alias("block_number"),
        _quantity(F.col("header.timestamp"), "bigint").alias("timestamp"),
    )


def _readable(log: Column) -> Column:
    return log["block_number"].isNotNull() & log["log_index"].isNotNull()


def answered_logs(responses: DataFrame) -> DataFrame:
    """Every readable log of the answers, with response_id and its place in the answer."""
    logs = _parsed_logs(responses).select("response_id", F.posexplode("logs").alias("place", "log"))
    return logs.where(_readable(F.col("log"))).select("log.*", "response_id", "place").select(*schemas.NODE_LOGS.fieldNames())


def answered_headers(responses: DataFrame) -> DataFrame:
    """Every header of the answers, with response_id."""
    headers = _parsed_headers(responses).where(F.col("block_number").isNotNull() & F.col("timestamp").isNotNull())
    return headers.select(*schemas.NODE_HEADERS.fieldNames())


def bad_responses(responses: DataFrame) -> DataFrame:
    """Answers that give neither a list of logs nor a header, or whose list has an unreadable log."""
    lists = _parsed_logs(responses).where(F.col("logs").isNull() | F.exists("logs", lambda log: ~_readable(log)))
    headers = _parsed_headers(responses).where(F.col("block_number").isNull() | F.col("timestamp").isNull())
    return lists.select(*responses.columns).union(headers.select(*responses.columns))


def fetch_log_range(
    responses: DataFrame,
    address: str = STORE_ADDRESS,
    topic0: str = PURCHASE_TOPIC,
    from_block: int | None = None,
    to_block: int | None = None,
) -> DataFrame:
    """One contract's logs of one event type in an inclusive block range, in the layout of ``logs``.

    An answer recorded twice counts once. A range that was requested twice gives its logs twice, as in an archive of logs.
    """
    answers = responses.where(F.col("method") == GET_LOGS).dropDuplicates(["response_id"])
    return filter_logs(answered_logs(answers), address, topic0, from_block, to_block).select(*schemas.LOGS.fieldNames())
