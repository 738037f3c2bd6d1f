"""The ledger kept in parts, against the ledger of all calls at once. All calls are made up for the tests."""

import random
from decimal import Decimal

import pytest

from chainlens import schemas
from chainlens.constants import SEED_PRODUCTS, STORE_OWNER
from chainlens.plans import accounting as A
from chainlens.plans.store import TableStore

BUYER = "0x" + "b" * 40


def _order(block, index=0, quantity=1):
    return block, index, f"t{block}-{index}", BUYER, "purchase", 1, quantity, Decimal(quantity * 10**15 + 3)


def _withdrawal(block, index=0):
    return block, index, f"t{block}-{index}", STORE_OWNER, "withdraw", None, None, Decimal(0)


@pytest.fixture()
def merge(spark, scratch):
    store = TableStore(spark, scratch, part_blocks=100)
    products = spark.createDataFrame(SEED_PRODUCTS, schemas.PRODUCTS)

    def run(*calls):
        return store, A.merge_calls(store, spark.createDataFrame(list(calls), schemas.CALLS), products)

    return run


def _files(store):
    return {part: path for part, (path,) in store.parts.snapshot().folders[A.LEDGER].items()}


def _balances(store):
    return {row.transaction_hash: int(row.balance_after_wei + row.withdrawn_wei) // 10**15 for row in A.read_ledger(store).collect()}


def test_late_call_changes_parts_up_to_the_next_withdrawal(merge):
    store, _ = merge(_order(50), _order(150), _order(250), _withdrawal(260), _order(270), _order(350))
    before = _files(store)
    _, added = merge(_order(10), _order(50))
    after = _files(store)
    assert added == 1
    assert {part for part in after if after[part] != before[part]} == {0, 1, 2}
    assert _balances(store) == {"t10-0": 1, "t50-0": 2, "t150-0": 3, "t250-0": 4, "t260-0": 4, "t270-0": 1, "t350-0": 2}
    assert merge(_order(10), _order(350))[1] == 0 and _files(store) == after


def test_rejected_call_changes_its_own_part_only(merge):
    store, _ = merge(_order(50), _order(150))
    before = _files(store)
    merge(_order(60, quantity=0))
    after = _files(store)
    assert {part for part in after if after[part] != before[part]} == {0}
    assert store.parts.snapshot().folders[A.REJECTED_ORDERS].keys() == {0}
