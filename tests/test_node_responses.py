"""Ingestion of a node's answers, against a plain reading of the same JSON."""

import json
import re
from collections import Counter

from pyspark.sql import functions as F

from chainlens import schemas
from chainlens.constants import PURCHASE_TOPIC, STORE_ADDRESS
from chainlens.operators import logs as L
from chainlens.plans import ingest as I
from chainlens.plans import node_ingest as N
from chainlens.plans.store import TableStore
from chainlens.sources import node_responses as R
from chainlens.sources.tables import read_node_responses


def _number(text):
    return int(text, 16) if isinstance(text, str) and re.fullmatch("0x[0-9a-fA-F]+", text) else None


def _read(answers):
    """Logs, headers by block and the ids of broken answers."""
    logs, headers, bad = [], {}, set()
    for response_id, method, _, body in sorted(answers, key=lambda row: row[0]):
        try:
            result = json.loads(body).get("result")
        except (TypeError, ValueError, AttributeError):
            result = None
        if method == "eth_getLogs" and isinstance(result, list):
            for log in result:
                numbers = [_number(log.get(name)) for name in ("blockNumber", "logIndex")] if isinstance(log, dict) else [None]
                if None in numbers:
                    bad.add(response_id)
                else:
                    logs.append((numbers[0], log.get("transactionHash"), numbers[1], log.get("address"), log.get("topics"), log.get("data")))
        elif method == "eth_getBlockByNumber" and isinstance(result, dict) and None not in map(_number, (result.get("number"), result.get("timestamp"))):
            headers[_number(result["number"])] = _number(result["timestamp"])
        else:
            bad.add(response_id)
    return logs, headers, bad


def _rows(table, *left_out):
    return Counter(map(str, table.drop("id", "indexed_at", *left_out).collect()))


def _check(spark, store, answers):
    logs, headers, bad = _read({tuple(row) for row in answers})
    logs = spark.createDataFrame(logs, schemas.LOGS)
    blocks = spark.createDataFrame(list(headers.items()), schemas.BLOCKS)
    purchases = I.read_purchases(store)
    assert _rows(purchases) == _rows(L.decode_purchases(logs, blocks, with_ids=False))
    assert purchases.count() == purchases.select("id").distinct().count()
    assert _rows(I.read_raw_logs(store)) == _rows(L.raw_logs(logs, blocks))
    assert _rows(N.read_rejected(store)) == _rows(L.rejected_logs(logs, blocks))
    assert sorted(row.response_id for row in N.read_bad_responses(store).collect()) == sorted(bad)


def test_answers_in_any_order_and_twice(spark, data_root, scratch):
    responses = read_node_responses(spark, f"{data_root}/odd")
    store = TableStore(spark, scratch)
    # Most headers come first, some after their logs, and some answers a second time.
    late = F.pmod(F.xxhash64("response_id"), F.lit(4)) == 0
    N.merge_responses(responses.where(~late), store)
    N.merge_responses(responses.where(late | (F.col("response_id") < 200)), store)
    _check(spark, store, responses.collect())
    assert I.read_purchases(store).count() > 0


def _answer(result):
    return json.dumps({"jsonrpc": "2.0", "id": 1, "result": result})


def _log(block, tx, **other):
    topics = [PURCHASE_TOPIC, f"0x{0xAB:064x}", f"0x{1:064x}"]
    return {"address": STORE_ADDRESS, "topics": topics, "data": f"0x{5:064x}{1:064x}{1_767_000_000:064x}", "blockNumber": hex(block), "transactionHash": f"0x{tx:064x}", "logIndex": "0x0"} | other


def test_broken_answers_and_disagreeing_headers(spark, scratch):
    # Made-up answers: unreadable logs, text after the answer, and a header whose time is corrected later.
    first = [
        (1, "eth_getLogs", "[]", _answer([_log(7, 1), _log(8, 2, data="0x")])),
        (2, "eth_getLogs", "[]", _answer([_log(7, 3), _log(7, 4, blockNumber=7), None])),
        (3, "eth_getLogs", "[]", _answer([]) + "<html>"),
        (5, "eth_getBlockByNumber", "[]", _answer({"number": "0x7", "timestamp": "0x10"})),
        (6, "eth_getBlockByNumber", "[]", _answer({"number": "0x8"})),
        (7, "eth_getLogs", "[]", _answer([])[:-1]),
        (8, "eth_getLogs", "[]", _answer({})),
        (9, "eth_getLogs", "[]", _answer([])),
    ]
    second = [
        (4, "eth_getBlockByNumber", "[]", _answer({"number": "0x7", "timestamp": "0x11"})),
        (10, "eth_getBlockByNumber", "[]", _answer({"number": "0x7", "timestamp": "0x12"})),
        (1, "eth_getLogs", "[]", first[0][3]),
    ]
    store = TableStore(spark, scratch)
    for batch in (first, second):
        N.merge_responses(spark.createDataFrame(batch, schemas.NODE_RESPONSES), store)
    _check(spark, store, first + second)
    assert {row.reason for row in N.read_rejected(store).collect()} == {"bad_data"}
    logs = R.fetch_log_range(spark.createDataFrame(first + second, schemas.NODE_RESPONSES), from_block=7, to_block=7)
    assert sorted(int(row.transaction_hash, 16) for row in logs.collect()) == [1, 3]
