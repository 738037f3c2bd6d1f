"""Row-by-row Python versions of the decoding rules, used to cross-check the Spark plans."""

from __future__ import annotations

import datetime as dt
import re

import pyarrow.parquet as pq

STORE = "0x92100b6595406af7ad30d9cb4bd0cd8b6bd43260"
TOPIC = "0xbc12ce2188d8f4f5697747bab005ce3b352429cbfea162e69b15c06eadcc3cbf"
HEX_DATA = re.compile(r"0x[0-9a-fA-F]{192,}")


def load(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def is_store(row: dict) -> bool:
    topics = row["topics"] or []
    return (row["address"] or "").lower() == STORE and len(topics) > 0 and (topics[0] or "").lower() == TOPIC


def reason(row: dict, headers: set) -> str | None:
    topics = row["topics"] or []
    if row["transaction_hash"] is None:
        return "missing_tx_hash"
    if len(topics) < 3:
        return "short_topics"
    data = row["data"]
    if data is None or not HEX_DATA.fullmatch(data):
        return "bad_data"
    price, qty = int(data[2:66], 16), int(data[66:130], 16)
    try:
        pid = int(topics[2], 16)
    except (TypeError, ValueError):
        pid = 1 << 40
    if price >= 10**38 or qty >= 2**31 or pid >= 2**31:
        return "out_of_range"
    if row["block_number"] not in headers:
        return "missing_header"
    return None


def decode(folder: str) -> tuple[list[dict], list[dict]]:
    """(purchases without id/indexed_at and with lower-case buyer, rejected rows)."""
    logs = load(folder, "logs")
    headers = {b["block_number"] for b in load(folder, "blocks")}
    best: dict = {}
    rejected = []
    for row in logs:
        if not is_store(row):
            continue
        why = reason(row, headers)
        if why:
            rejected.append({**row, "reason": why})
            continue
        key = (row["transaction_hash"], row["log_index"])
        rank = (row["block_number"], row["data"])
        if key not in best or rank < best[key][0]:
            best[key] = (rank, row)
    purchases = []
    for (tx, li), (_, row) in best.items():
        data, topics = row["data"], row["topics"]
        purchases.append(
            {
                "buyer_lower": "0x" + topics[1][-40:].lower(),
                "product_id": int(topics[2], 16),
                "price_wei": int(data[2:66], 16),
                "quantity": int(data[66:130], 16),
                "event_timestamp": dt.datetime(1970, 1, 1) + dt.timedelta(seconds=int(data[130:194], 16)),
                "block_number": row["block_number"],
                "transaction_hash": tx,
                "log_index": li,
            }
        )
    return purchases, rejected
