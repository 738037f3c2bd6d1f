import pytest
from collections import Counter
from decimal import Decimal

from pyspark.sql import functions as F

from chainlens import reports
from brute_force import decode

FOLDERS = ["odd", "sf0.001"]


@pytest.mark.parametrize("name", FOLDERS)
def test_decode_purchases_matches_row_by_row_decoder(spark, data_root, name):
    folder = f"{data_root}/{name}"
    expected, _ = decode(folder)
    df = reports.decode_purchases(spark, folder)
    rows = df.collect()
    got = {
        (r.transaction_hash, r.log_index): (
            r.buyer_address.lower(), r.product_id, int(r.price_wei), r.quantity, r.event_timestamp, r.block_number
        )
        for r in rows
    }
    want = {
        (e["transaction_hash"], e["log_index"]): (
            e["buyer_lower"], e["product_id"], e["price_wei"], e["quantity"], e["event_timestamp"], e["block_number"]
        )
        for e in expected
    }
    assert len(rows) == len(got)
    assert got == want
    order = sorted(rows, key=lambda r: (r.block_number, r.log_index, r.transaction_hash))
    assert [r.id for r in order] == list(range(1, len(rows) + 1))
    assert len({r.indexed_at for r in rows}) == 1


@pytest.mark.parametrize("name", FOLDERS)
def test_rejected_logs_match_row_by_row_reasons(spark, data_root, name):
    folder = f"{data_root}/{name}"
    _, expected = decode(folder)
    got = reports.rejected_logs(spark, folder).collect()

    def key(r):
        return (r["block_number"], r["transaction_hash"], r["log_index"], r["address"], tuple(r["topics"] or []),
                r["data"], r["reason"])

    assert Counter(key(r.asDict()) for r in got) == Counter(key(e) for e in expected)


def test_decoding_edge_rows(spark):
    # Made-up logs for the test: each row exercises one decoding rule.
    from chainlens.operators import logs as L
    from chainlens import schemas

    store, topic = "0x92100b6595406af7ad30d9cb4bd0cd8b6bd43260", L.PURCHASE_TOPIC
    buyer = "0x" + "0" * 24 + "5aaeb6053f3e94c9b9a09f33669435e7ef1beaed"

    def word(v):
        return format(v, "064x")

    def data(price, qty=2, ts=1735689600, extra=""):
        return "0x" + word(price) + word(qty) + word(ts) + extra

    pid = "0x" + word(1)
    rows = [
        (1, "0xa1", 0, store.upper(), [topic, buyer, pid], data(10**38 - 1)),
        (1, "0xa2", 0, store, [topic, buyer, pid], data(10**38)),
        (1, "0xa3", 0, store, [topic, buyer, pid], data(2**256 - 1)),
        (1, "0xa4", 0, store, [topic, buyer, pid], data(5, qty=2**31)),
        (1, "0xa5", 0, store, [topic, buyer], data(5)),
        (1, "0xa6", 0, store, [topic, buyer, pid], data(5)[:-1]),
        (1, "0xa7", 0, store, [topic, buyer, pid], data(5)[:-1] + "g"),
        (1, "0xa8", 0, store, [topic, buyer, pid], "0x"),
        (1, None, 0, store, [topic, buyer, pid], data(5)),
        (2, "0xa9", 0, store, [topic, buyer, pid], data(5)),
        (1, "0xaa", 0, store, [topic, buyer, pid], data(7, extra=word(99)).upper().replace("0X", "0x")),
        (1, "0xab", 0, store, [topic, buyer, "0x" + word(2**31)], data(5)),
    ]
    logs = spark.createDataFrame(rows, schemas.LOGS)
    blocks = spark.createDataFrame([(1, 1735689602), (1, 1735689602)], schemas.BLOCKS)
    reasons = {r.transaction_hash: r.reason for r in L.rejected_logs(logs, blocks).collect()}
    assert reasons == {
        "0xa2": "out_of_range",
        "0xa3": "out_of_range",
        "0xa4": "out_of_range",
        "0xa5": "short_topics",
        "0xa6": "bad_data",
        "0xa7": "bad_data",
        "0xa8": "bad_data",
        None: "missing_tx_hash",
        "0xa9": "missing_header",
        "0xab": "out_of_range",
    }
    got = {r.transaction_hash: r for r in L.decode_purchases(logs, blocks).collect()}
    assert set(got) == {"0xa1", "0xaa"}
    assert got["0xa1"].price_wei == Decimal(10**38 - 1)
    assert got["0xa1"].buyer_address == "0x5aAeb6053F3E94C9b9A09f33669435E7Ef1BeAed"
    assert got["0xaa"].price_wei == 7 and got["0xaa"].quantity == 2
    raw = {r.transaction_hash: r for r in L.raw_logs(logs, blocks).collect()}
    assert None not in raw and "0xa9" not in raw
    assert raw["0xa8"].data == "" and raw["0xa1"].contract_address == store


def test_decode_plan_has_no_row_udf_in_the_decode_stage(spark, data_root):
    from chainlens.operators import logs as L
    from chainlens.sources import tables as T

    folder = f"{data_root}/sf0.001"
    classified = L.classify_store_logs(L.store_logs(T.read_logs(spark, folder)), T.read_blocks(spark, folder))
    plan = classified._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "PushedFilters" in plan or "FileScan" in plan


def test_each_word_of_a_log_is_converted_once(spark, data_root):
    from chainlens.operators import logs as L
    from chainlens.sources import tables as T

    folder = f"{data_root}/sf0.001"
    classified = L.classify_store_logs(L.store_logs(T.read_logs(spark, folder)), T.read_blocks(spark, folder))
    # The product id, two halves of the amount, the quantity and the time.
    assert classified._jdf.queryExecution().optimizedPlan().toString().count("conv(") == 5


def test_filter_logs_range_and_case(spark, data_root):
    from chainlens.operators import logs as L
    from chainlens.sources import tables as T

    logs = T.read_logs(spark, f"{data_root}/odd")
    all_store = L.filter_logs(logs).count()
    lo, hi = logs.agg(F.min("block_number"), F.max("block_number")).first()
    assert L.filter_logs(logs, from_block=lo, to_block=hi).count() == all_store
    assert L.filter_logs(logs, from_block=hi, to_block=lo).count() == 0
    assert L.filter_logs(logs, address=L.STORE_ADDRESS.upper()).count() == all_store
