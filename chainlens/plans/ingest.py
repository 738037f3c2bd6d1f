"""Idempotent ingestion of archived logs into raw_logs, purchases and rejected_logs.

A run (or a streaming micro-batch) classifies its logs once and merges them into the
stored tables by event key (transaction_hash, log_index), wherever on the chain the
stored copy lies:

* a key not stored yet is added, with ids continuing after the highest id;
* a key already stored is left as it is, unless the new copy comes earlier in
  chain order (a late-arriving original of a reorganised event) and replaces it;
* quarantined rows are stored once with the number of their copies, so re-running
  adds nothing while genuine repeats are all kept.

The tables are kept in parts by block range. A merge rewrites only the parts whose rows
change. Where a stored copy lies is looked up in a table of keys in parts by hash, of which a
merge reads those that its own keys fall in. Each part of the purchases has its sums by hour,
product and buyer, from which the live sales views are added up. All of these, and how far
each stream has been read, are published at once: a run that breaks off changes nothing.
"""

from __future__ import annotations

import datetime as _dt
from collections import defaultdict
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack
from threading import RLock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from chainlens import schemas
from chainlens.constants import RANGE_WIDTH
from chainlens.operators import logs as L
from chainlens.operators.sales_sums import sum_sales
from chainlens.operators.sequence import block_bucket, number_new
from chainlens.plans.parts import FULL_PART, Change, Snapshot
from chainlens.plans.store import TableStore

RAW_LOGS = "raw_logs"
PURCHASES = "purchases"
REJECTED = "rejected_logs"
PROGRESS = "ingest_progress"
SALES_SUMS = "sales_sums"
#: New rows are numbered by buckets of this many blocks.
BUCKET_BLOCKS = 100
#: About as many rows as one task of a merge gets (up to 100 MB), however many there are in all.
TASK_ROWS = 100_000
#: Up to this many keys (about 20 MB) are sent to every task instead of shuffling the rows they are looked up in.
FEW_KEYS = 200_000
#: Streams of one application take turns at a store; only one application may write to it at a time.
turns: defaultdict[str, RLock] = defaultdict(RLock)


def _schema(*fields) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


#: ``stream`` is empty for rows of batch runs.
STORED_REJECTED = StructType([
    *schemas.REJECTED_LOGS.fields, *_schema(("fingerprint", StringType()), ("stream", StringType()), ("copies", LongType())).fields
])
#: The log's data decides between copies in one block.
STORED_PURCHASES = StructType([*schemas.PURCHASES.fields, StructField("data", StringType(), True)])


def resume_block(raw_logs: DataFrame) -> DataFrame:
    """Next block to ingest: one past the last stored block, or 0 (also for block 0)."""
    m = F.coalesce(F.max("block_number"), F.lit(0))
    return raw_logs.agg(F.when(m > 0, m + 1).otherwise(F.lit(0)).cast("bigint").alias("next_block"))


def _scalar(df: DataFrame, default):
    row = df.first()
    return default if row is None or row[0] is None else row[0]


def _distinct(part: DataFrame) -> list[int]:
    return [row[0] for row in part.distinct().collect() if row[0] is not None]


class _Merge:
    """One merge into a store. Its changes are written as they are found and published together."""

    def __init__(self, store: TableStore, held: ExitStack):
        self.store, self.parts, self.held = store, store.parts, held
        self.before: Snapshot = store.parts.snapshot()
        self.numbers = {"key_parts": self.before.numbers.get("key_parts", store.key_parts)}
        self.changes: list[Change] = []

    def keep(self, rows: DataFrame) -> DataFrame:
        """Keep rows for the rest of the merge."""
        rows = rows.persist()
        self.held.callback(rows.unpersist)
        return rows

    def tasks(self, rows: int) -> int:
        """How many tasks to deal so many rows to."""
        return max(self.store.spark.sparkContext.defaultParallelism, -(-rows // TASK_ROWS))

    def key_part(self) -> Column:
        return F.pmod(F.xxhash64(*L.KEY), F.lit(self.numbers["key_parts"]))

    def known_keys(self, name: str, batch: DataFrame) -> DataFrame:
        """The stored copy of each key that may be in the batch: block_number, data and id."""
        parts = _distinct(batch.select(self.key_part())) if f"{name}_keys" in self.before.folders else []
        stored = self.before.read(f"{name}_keys", schemas.EVENT_KEYS, parts)
        if parts:
            # The parts hold about equally many keys.
            keys = self.before.numbers.get(f"{name}_id", 0) * len(parts) // self.numbers["key_parts"]
            stored = stored.repartition(self.tasks(keys), *L.KEY)
        # A key has an entry for each copy that was ever the first one.
        return stored.groupBy(*L.KEY).agg(F.min(F.struct("block_number", "data")).alias("stored"))

    def first_copies(self, name: str, schema: StructType, batch: DataFrame, finish: Callable = lambda rows: rows) -> int:
        """Merge ``batch``, one row per key, by the order of block and data; returns how many keys are new.

        ``finish`` completes the rows that get stored. Python steps belong there: after them, Spark
        no longer knows that the rows are dealt by key, and shuffles them again.
        """
        part, before = self.parts.part, self.before
        earlier = F.struct("block_number", "data") < F.col("stored")
        found = batch.join(self.known_keys(name, batch), L.KEY, "left")
        winners = self.keep(finish(found.where(F.col("stored").isNull() | earlier)))
        old_part = F.when(F.col("stored").isNotNull(), part("stored.block_number")).alias("old")
        # One row for each part that changes, and each that a row moves from.
        moves = winners.groupBy(part("block_number").alias("new"), old_part).count().collect()
        if not moves:
            return 0
        left = {row.old for row in moves if row.old is not None}
        changed = left | {row.new for row in moves}
        rewritten = changed - self.growing(name, schema, changed - left)
        kept, stored = before.read(name, schema, rewritten), winners.withColumn("id", F.lit(None).cast("bigint"))
        if left:
            few = sum(row["count"] for row in moves if row.old is not None) <= FEW_KEYS
            small = F.broadcast if few else lambda rows: rows
            moved = winners.where(F.col("stored").isNotNull()).select(*L.KEY)
            ids = before.read(name, schema, left).select(*L.KEY, "id").join(small(moved), L.KEY)
            stored = winners.drop("id").join(small(ids), L.KEY, "left")
            kept = kept.join(small(moved), L.KEY, "left_anti")
        last_id = before.numbers.get(f"{name}_id", 0)
        tasks = self.tasks(sum(row["count"] for row in moves))
        folders = self.write_numbered(name, kept.unionByName(stored.select(*schema.fieldNames())), last_id, tasks)
        self.changes.append(Change(name, folders, rewritten))
        touched = range(self.numbers["key_parts"])
        self.changes.append(self.parts.add(before, f"{name}_keys", schemas.EVENT_KEYS, winners, self.key_part(), touched))
        added = sum(row["count"] for row in moves if row.old is None)
        self.numbers[f"{name}_id"] = last_id + added
        return added

    def growing(self, name: str, schema: StructType, parts: set[int]) -> set[int]:
        """Those of the parts that hold so much that new rows are put next to it."""
        rows = self.before.read(name, schema, parts).groupBy(self.parts.part("block_number").alias("part")).count()
        full = {row.part for row in rows.where(F.col("count") >= FULL_PART).collect()}
        return full.difference(self.before.crowded(name, full))

    def write_numbered(self, name: str, rows: DataFrame, last_id: int, tasks: int) -> dict[int, str]:
        """Write rows into their parts; those without an id get the next ones in chain order."""
        bucket = block_bucket("block_number", BUCKET_BLOCKS)
        rows = number_new(rows, ["block_number", "log_index", "transaction_hash"], bucket, tasks, last_id)
        return self.parts.write(name, rows.withColumn("part", self.parts.part("block_number")), "block_number", gathered=True)

    def sums(self) -> None:
        """Sum up anew the parts of the purchases that this merge has written."""
        for name, folders, replaced in list(self.changes):
            if name == PURCHASES:
                purchases = self.store.spark.read.schema(schemas.PURCHASES).parquet(*folders.values())
                summed = self.parts.write(SALES_SUMS, sum_sales(purchases, self.parts.part("block_number")), "kind")
                self.changes.append(Change(SALES_SUMS, summed, replaced))

    def rejected(self, rows: DataFrame, stream: str) -> int:
        """Add quarantined rows with the number of their copies; returns how many rows that adds.

        A batch run reads all copies of its blocks, so it raises a number to what it finds. A stream
        reads each copy once, so it adds them up.
        """
        columns = schemas.REJECTED_LOGS.fieldNames()
        row = F.struct(*columns)
        new = self.keep(rows.groupBy(F.sha2(F.to_json(row), 256).alias("fingerprint")).agg(F.first(row).alias("row"), F.count(F.lit(1)).alias("copies")))
        new = new.select("row.*", "fingerprint", F.lit(stream).alias("stream"), "copies")
        part = self.parts.part("block_number")
        touched = _distinct(new.select(part))
        if not touched:
            return 0
        stored = self.before.read(REJECTED, STORED_REJECTED, touched)
        both = new.withColumn("old", F.lit(0)).unionByName(stored.withColumn("old", F.col("copies")))
        total = (F.sum if stream else F.max)("copies")
        merged = self.keep(both.groupBy("fingerprint", "stream").agg(F.first(row).alias("row"), total.alias("copies"), F.sum("old").alias("old")))
        merged = merged.select("row.*", "fingerprint", "stream", "copies", "old")
        grown = merged.where("copies > old").groupBy(part.alias("part")).agg(F.sum(F.col("copies") - F.col("old")).alias("rows")).collect()
        changed = [row.part for row in grown]
        if changed:
            rows = merged.drop("old").withColumn("part", part).where(F.col("part").isin(changed))
            self.changes.append(Change(REJECTED, self.parts.write(REJECTED, rows, "block_number"), changed))
        return sum(row.rows for row in grown)

    def progress(self, stream: str, batch_id: int, read: int, counts: dict) -> None:
        """Record that a stream has been read up to and including a micro-batch."""
        row = self.store.spark.createDataFrame([(stream, batch_id, read, counts["stored"], counts["rejected"], None)], schemas.INGEST_PROGRESS)
        row = row.withColumn("committed_at", L.run_time()).coalesce(1)
        self.changes.append(self.parts.add(self.before, PROGRESS, schemas.INGEST_PROGRESS, row, F.lit(0), [0]))
        self.numbers[_read_by(stream)] = batch_id


def _read_by(stream: str) -> str:
    return f"read by {stream}"


def merge_logs(
    logs: DataFrame,
    blocks: DataFrame,
    store: TableStore,
    run_at: _dt.datetime | None = None,
    stream: str = "",
    batch_id: int = 0,
) -> dict | None:
    """Merge all given logs into the stored tables; returns how many rows each gained.

    ``stream`` names the stream that the logs are a micro-batch of. A micro-batch that is
    stored already changes nothing and gives None.
    """
    indexed_at = L.run_time(run_at)
    with turns[store.root], ExitStack() as held:
        merge = _Merge(store, held)
        if stream and merge.before.numbers.get(_read_by(stream), -1) >= batch_id:
            return None
        classified = L.classify_store_logs(L.store_logs(logs), blocks)
        read = logs.count()
        copies = merge.keep(L.first_copies(classified, merge.tasks(read)))
        purchases = L.purchases_from_copies(L.first_sales(copies), indexed_at, with_ids=False, with_data=True, checksums=False).drop("id")
        raw = L.raw_logs_from_copies(copies.select(*L.KEY, "raw.*"), indexed_at)
        # The tables don't depend on each other, and a small merge waits more than it works.
        with ThreadPoolExecutor() as tables:
            found = {
                "stored": tables.submit(merge.first_copies, PURCHASES, STORED_PURCHASES, purchases, L.with_checksums),
                "raw": tables.submit(merge.first_copies, RAW_LOGS, schemas.RAW_LOGS, raw),
                "rejected": tables.submit(merge.rejected, classified.where(F.col("reason").isNotNull()), stream),
            }
        counts = {name: future.result() for name, future in found.items()}
        merge.sums()
        if stream:
            merge.progress(stream, batch_id, read, counts)
        if merge.changes:
            store.parts.publish(merge.before, merge.changes, merge.numbers)
    return counts


def ingest_logs(
    spark: SparkSession,
    logs: DataFrame,
    blocks: DataFrame,
    store: TableStore,
    from_block: int | None = None,
    to_block: int | None = None,
    run_at: _dt.datetime | None = None,
) -> dict:
    """Ingest the logs of one inclusive block range into the three stored tables.

    Defaults: from the resume block of the stored raw_logs to the highest block
    in ``logs``. Returns counts and the range used.
    """
    if from_block is None:
        from_block = int(_scalar(resume_block(read_raw_logs(store)), 0))
    if to_block is None:
        to_block = int(_scalar(logs.agg(F.max("block_number")), -1))
    in_range = logs.where(F.col("block_number").between(from_block, to_block))
    counts = merge_logs(in_range, blocks, store, run_at) if from_block <= to_block else {"stored": 0, "raw": 0, "rejected": 0}
    return {"from_block": from_block, "to_block": to_block, **counts}


def read_purchases(store: TableStore) -> DataFrame:
    return store.parts.read(PURCHASES, schemas.PURCHASES)


def read_raw_logs(store: TableStore) -> DataFrame:
    return store.parts.read(RAW_LOGS, schemas.RAW_LOGS)


def read_rejected(store: TableStore) -> DataFrame:
    """The quarantined rows, as often as the run or stream that found most copies of a row saw it."""
    row = F.struct(*schemas.REJECTED_LOGS.fieldNames())
    rows = store.parts.read(REJECTED, STORED_REJECTED).groupBy("fingerprint").agg(F.first(row).alias("row"), F.max("copies").alias("copies"))
    return rows.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")


def read_progress(store: TableStore) -> DataFrame:
    """What each micro-batch of each stream has read, stored and quarantined."""
    return store.parts.read(PROGRESS, schemas.INGEST_PROGRESS)


def read_sales_sums(store: TableStore) -> DataFrame:
    """The sums of all parts of the stored purchases, for the reports of ``operators.sales_sums``."""
    return store.parts.read(SALES_SUMS, schemas.SALES_SUMS)


def ingest_logs_batch(
    spark: SparkSession,
    logs: DataFrame,
    blocks: DataFrame,
    store: TableStore,
    from_block: int | None = None,
    to_block: int | None = None,
    run_at: _dt.datetime | None = None,
) -> DataFrame:
    """Run one ingestion and return the stored purchases of its block range."""
    result = ingest_logs(spark, logs, blocks, store, from_block, to_block, run_at)
    return read_purchases(store).where(
        F.col("block_number").between(result["from_block"], result["to_block"])
    )


def backfill_block_ranges(
    spark: SparkSession,
    logs: DataFrame,
    blocks: DataFrame,
    store: TableStore,
    start: int | None = None,
    head: int | None = None,
    width: int = RANGE_WIDTH,
    ranges_at_once: int = 40_000,
) -> DataFrame:
    """Ingest [start, head] in ``width``-block ranges and report every range.

    A Spark job for each range would take far longer than its work, so ``ranges_at_once`` neighbours
    are stored together, in all tables at once, before the next begin. A run that breaks off keeps
    them, and by default the next one starts after the last stored block.
    """
    if start is None:
        start = int(_scalar(resume_block(read_raw_logs(store)), 0))
    if head is None:
        head = int(_scalar(logs.agg(F.max("block_number")), -1))
    if start > head:
        return spark.createDataFrame([], BACKFILL_SCHEMA)
    last_id = store.parts.snapshot().numbers.get(f"{PURCHASES}_id", 0)
    for first in range(start, head + 1, width * ranges_at_once):
        ingest_logs(spark, logs, blocks, store, first, min(head, first + width * ranges_at_once - 1))
    newly = read_purchases(store).where((F.col("id") > last_id) & F.col("block_number").between(start, head))
    return range_report(spark, L.store_logs(logs), newly, start, head, width)


def range_report(
    spark: SparkSession, store_logs: DataFrame, newly_stored: DataFrame, start: int, head: int, width: int
) -> DataFrame:
    """One row per ``width``-block range of [start, head], empty ranges included."""
    def idx(c: str):
        return F.floor((F.col(c) - F.lit(start)) / F.lit(width)).cast("bigint")

    in_span = F.col("block_number").between(start, head)
    events = store_logs.where(in_span).groupBy(idx("block_number").alias("i")).agg(
        F.count(F.lit(1)).alias("events_found")
    )
    stored = newly_stored.where(in_span).groupBy(idx("block_number").alias("i")).agg(
        F.count(F.lit(1)).alias("stored")
    )
    ranges = spark.range(0, (head - start) // width + 1).withColumnRenamed("id", "i")
    from_b = F.lit(start) + F.col("i") * F.lit(width)
    to_b = F.least(from_b + F.lit(width - 1), F.lit(head))
    return (
        ranges.join(events, "i", "left")
        .join(stored, "i", "left")
        .select(
            from_b.cast("bigint").alias("from_block"),
            to_b.cast("bigint").alias("to_block"),
            (to_b - from_b + 1).cast("bigint").alias("blocks_processed"),
            F.coalesce("events_found", F.lit(0)).cast("bigint").alias("events_found"),
            F.coalesce("stored", F.lit(0)).cast("bigint").alias("stored"),
            (F.lit(head) - to_b).cast("bigint").alias("lag_after"),
        )
    )


BACKFILL_SCHEMA = _schema(
    ("from_block", LongType()),
    ("to_block", LongType()),
    ("blocks_processed", LongType()),
    ("events_found", LongType()),
    ("stored", LongType()),
    ("lag_after", LongType()),
)


def rebuild_purchases_from_raw(
    spark: SparkSession, store: TableStore, run_at: _dt.datetime | None = None
) -> DataFrame:
    """Re-derive purchases from stored raw_logs and replace the whole table, its keys and sums at once."""
    with turns[store.root], ExitStack() as held:
        merge = _Merge(store, held)
        decoded = L.decode_raw_logs(merge.before.read(RAW_LOGS, schemas.RAW_LOGS))
        # The raw logs have one row per key.
        purchases = merge.keep(L.purchases_from_copies(decoded, L.run_time(run_at), with_ids=False, with_data=True))
        stored = purchases.count()
        folders = merge.write_numbered(PURCHASES, purchases, 0, merge.tasks(stored))
        keys = store.parts.write(f"{PURCHASES}_keys", purchases.select(*schemas.EVENT_KEYS.fieldNames(), merge.key_part().alias("part")))
        merge.changes += [Change(PURCHASES, folders, None), Change(f"{PURCHASES}_keys", keys, None)]
        merge.numbers[f"{PURCHASES}_id"] = stored
        merge.sums()
        store.parts.publish(merge.before, merge.changes, merge.numbers)
    return read_purchases(store)


def stored_parts(store: TableStore) -> DataFrame:
    """Rows and block span of every part that holds raw logs or purchases."""
    part = store.parts.part("block_number").alias("part")
    tables = [read_raw_logs(store).select(part, "block_number", F.lit(True).alias("is_raw")),
              read_purchases(store).select(part, "block_number", F.lit(False).alias("is_raw"))]
    return tables[0].union(tables[1]).groupBy("part").agg(
        F.count_if("is_raw").alias("raw_logs"),
        F.count_if(~F.col("is_raw")).alias("purchases"),
        F.min("block_number").alias("min_block"),
        F.max("block_number").alias("max_block"),
    )
