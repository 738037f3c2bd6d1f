"""The store accounting jobs: merge contract calls into a balance ledger kept in parts.

The ledger lies in parts by block range, each with a summary: what the store held before the part's
first call, what it took, what it paid out, and where the part's first withdrawal stands. A late
call is replayed with the other calls of its part only. What it changes in later parts follows from
the summaries: every balance up to the owner's next withdrawal, and that withdrawal, shift by the
same amount. Parts beyond it keep their files. Ledger, settlements, rejected orders and summaries are published at once.
"""

from __future__ import annotations

from contextlib import ExitStack
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlens import schemas
from chainlens.operators import ledger as G
from chainlens.plans.ingest import turns
from chainlens.plans.parts import Change
from chainlens.plans.store import TableStore

LEDGER = "ledger"
LEDGER_PARTS = "ledger_parts"
SETTLEMENTS = "settlements"
REJECTED_ORDERS = "rejected_orders"


def merge_calls(store: TableStore, calls: DataFrame, products: DataFrame, owner: str = G.STORE_OWNER) -> int:
    """Merge calls, in any order and however often repeated, into the stored ledger; returns how many are new.

    Calls with the same transaction_hash are copies of one row. Prices are those of ``products`` when
    a call is merged.
    """
    part = store.parts.part("block_number")
    numbers = lambda rows: [row[0] for row in rows.select(part).distinct().collect()]
    with turns[store.root], ExitStack() as held:
        before = store.parts.snapshot()
        known = before.read(LEDGER, schemas.STORED_LEDGER, numbers(calls)).select("transaction_hash")
        fresh = _keep(held, G.distinct_calls(calls).join(known, "transaction_hash", "left_anti"))
        grown = numbers(fresh)
        if not grown:
            return 0
        entries = before.read(LEDGER, schemas.STORED_LEDGER, grown).unionByName(G.call_entries(fresh, products, owner), allowMissingColumns=True)
        replayed = _keep(held, _replay_alone(entries, grown, store.parts.width).withColumn("part", part))

        # One row for each part, as in the index of parts.
        summaries = {row.ledger_part: row.asDict() for row in before.read(LEDGER_PARTS, schemas.LEDGER_PARTS).collect()}
        summaries |= {row.ledger_part: row.asDict() for row in _summaries(replayed).collect()}
        shifts = _carry_balances(summaries)
        later = [number for number in shifts if number not in grown]
        rows = replayed.unionByName(before.read(LEDGER, schemas.STORED_LEDGER, later).withColumn("part", part))
        summary = store.spark.createDataFrame([tuple(row.values()) for row in summaries.values()], schemas.LEDGER_PARTS)

        settled = G.settle_orders(fresh, products)
        rejected = G.validate_orders(fresh, products).where(F.col("reject_reason").isNotNull())
        store.parts.publish(before, [
            Change(LEDGER, store.parts.write(LEDGER, _shift(rows, shifts, summaries), "block_number", "tx_index"), [*grown, *later]),
            Change(LEDGER_PARTS, store.parts.write(LEDGER_PARTS, summary.withColumn("part", F.lit(0))), None),
            store.parts.add(before, SETTLEMENTS, settled.schema, settled, part, grown),
            store.parts.add(before, REJECTED_ORDERS, rejected.schema, rejected, part, grown),
        ])
        return fresh.count()


def _keep(held: ExitStack, rows: DataFrame) -> DataFrame:
    rows = rows.persist()
    held.callback(rows.unpersist)
    return rows


def _replay_alone(entries: DataFrame, parts: list[int], width: int) -> DataFrame:
    """The ledger rows of some parts, each as if the store had been empty before it.

    To that end each part begins with a made-up withdrawal, which is left out of the result.
    """
    names = [*G.CHAIN_ORDER, "method", "outcome", "paid_wei", "taken_wei"]
    entries = entries.select(*names)
    emptied = [(number * width, -1, "", "withdraw", G.WITHDRAWN, Decimal(0), Decimal(0)) for number in parts]
    replayed = G.replay_entries(entries.union(entries.sparkSession.createDataFrame(emptied, entries.schema)))
    return replayed.where("tx_index >= 0").select(
        *names[:-1],
        (F.col("paid_wei") - F.col("refund_wei")).cast(schemas.WEI).alias("taken_wei"),
        G.if_withdrawn("since_wei", F.lit(0)).alias("withdrawn_wei"),
        G.if_withdrawn(F.lit(0), "since_wei").alias("balance_after_wei"),
    )


def _summaries(replayed: DataFrame) -> DataFrame:
    """A row of ``schemas.LEDGER_PARTS`` for each part of ``_replay_alone``."""
    place = F.struct(*G.CHAIN_ORDER)
    return replayed.groupBy(F.col("part").alias("ledger_part")).agg(
        F.count(F.lit(1)).alias("calls"),
        F.count_if(F.col("outcome") == G.ACCEPTED).alias("orders"),
        F.lit(0).cast(schemas.WEI).alias("opening_wei"),
        *[F.sum(f"{name}_wei").cast(schemas.WEI).alias(alias) for name, alias in (("paid", "gross_wei"), ("taken", "added_wei"), ("withdrawn", "withdrawn_wei"))],
        F.max_by("balance_after_wei", place).alias("closing_wei"),
        F.min(F.when(F.col("outcome") == G.WITHDRAWN, place)).alias("first_withdrawal"),
    )


def _carry_balances(summaries: dict[int, dict]) -> dict[int, int]:
    """Open each part with what the part before it closes with; returns by how much parts shift, if they do."""
    shifts, opening = {}, 0
    for number, row in sorted(summaries.items()):
        shift = opening - int(row["opening_wei"])
        if shift:
            shifts[number] = shift
            for name in ("opening_wei", "closing_wei" if row["first_withdrawal"] is None else "withdrawn_wei"):
                row[name] = Decimal(int(row[name]) + shift)
        opening = int(row["closing_wei"])
    return shifts


def _shift(rows: DataFrame, shifts: dict[int, int], summaries: dict[int, dict]) -> DataFrame:
    """Add its part's shift to every balance before the part's first withdrawal, and to what that pays out."""
    listed = [(number, Decimal(shift), summaries[number]["first_withdrawal"]) for number, shift in shifts.items()]
    place = schemas.LEDGER_PARTS["first_withdrawal"].dataType.simpleString()
    # At most one row for each part, so it is small enough to be sent everywhere.
    listed = F.broadcast(rows.sparkSession.createDataFrame(listed, f"part bigint, shift decimal(38,0), until {place}"))
    reached = F.col("until").isNull() | (F.struct(*G.CHAIN_ORDER) <= F.col("until"))
    shift = F.when(reached, F.col("shift")).otherwise(F.lit(0))
    paid_out = F.col("outcome") == G.WITHDRAWN
    moved = lambda name, where: (F.col(name) + F.when(where, F.coalesce(shift, F.lit(0))).otherwise(F.lit(0))).cast(schemas.WEI)
    rows = rows.join(listed, "part", "left")
    rows = rows.withColumns({"withdrawn_wei": moved("withdrawn_wei", paid_out), "balance_after_wei": moved("balance_after_wei", ~paid_out)})
    return rows.drop("shift", "until")


def read_ledger(store: TableStore) -> DataFrame:
    """The stored ledger, with the columns of ``balance_ledger``."""
    return store.parts.read(LEDGER, schemas.STORED_LEDGER).drop("paid_wei", "taken_wei")


def ledger_parts(store: TableStore) -> DataFrame:
    """What each part of the ledger opens with, takes, pays out and closes with."""
    return store.parts.read(LEDGER_PARTS, schemas.LEDGER_PARTS).select(
        F.col("ledger_part").alias("part"), "calls", "opening_wei", "added_wei", "withdrawn_wei", "closing_wei"
    ).orderBy("part")


def read_totals(store: TableStore) -> DataFrame:
    """The contract's counters and balance after all stored calls, from the summaries of the parts."""
    return store.parts.read(LEDGER_PARTS, schemas.LEDGER_PARTS).agg(
        F.coalesce(F.sum("orders"), F.lit(0)).cast("bigint").alias("total_purchases"),
        F.coalesce(F.sum("gross_wei"), F.lit(0)).cast(schemas.WEI).alias("total_revenue_wei"),
        F.coalesce(F.max_by("closing_wei", "ledger_part"), F.lit(0)).cast(schemas.WEI).alias("balance_wei"),
    )


def store_accounting(store: TableStore, calls: DataFrame, products: DataFrame, owner: str = G.STORE_OWNER) -> DataFrame:
    """Apply a set of calls once and return the contract's end totals.

    A replayed or overlapping set of calls adds nothing twice. Besides the ledger, the settlement of
    each accepted order and each rejected order with its reason are stored.
    """
    merge_calls(store, calls, products, owner)
    return read_totals(store)
