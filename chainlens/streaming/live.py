"""Continuous ingestion and live views with ``foreachBatch`` sinks.

Each micro-batch is merged into stored tables with the same keyed, idempotent
merge as the batch jobs, so replayed micro-batches, late rows and restarts
converge on the batch results. No watermark is used: the source data may
arrive arbitrarily late and nothing may be dropped, so deduplication lives in
the sink, keyed on the stored tables, instead of in unbounded streaming state.

A merge of logs also publishes which micro-batch of which stream it was, so any number of
streams can fill one store, and the sums of the parts it changed, from which all sales views
of the store are added up. Views of other tables are refreshed for the keys that a micro-batch touched.
"""

from __future__ import annotations

import datetime as dt
import json
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType, TimestampNTZType

from chainlens import schemas
from chainlens.operators import logs as L
from chainlens.operators import metrics as M
from chainlens.operators import polls as P
from chainlens.operators import sales_sums as V
from chainlens.plans import accounting as A
from chainlens.plans import ingest as I
from chainlens.plans.node_ingest import merge_responses
from chainlens.plans.refresh import control_totals
from chainlens.plans.store import TableStore


def stream_name(spark: SparkSession, checkpoint: str) -> str:
    """The id that Spark gave the stream when it first used this checkpoint; restarts keep it."""
    return json.loads(spark.read.text(f"{checkpoint}/metadata").first()[0])["id"]


def run_stream(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
               available_now: bool = True, processing_time: str = "2 seconds"):
    """Start ``stream`` with a foreachBatch ``handler``; with ``available_now`` wait for the end."""
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def ingest_logs_stream(
    spark: SparkSession,
    logs_stream: DataFrame,
    blocks: DataFrame,
    store: TableStore,
    checkpoint: str,
    available_now: bool = True,
):
    """Continuous ingestion: every micro-batch does what the batch ingestion does."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        I.merge_logs(batch, blocks, store, stream=stream_name(spark, checkpoint), batch_id=batch_id)

    return run_stream(logs_stream, handle, checkpoint, available_now)


def ingest_node_responses(
    spark: SparkSession, responses_stream: DataFrame, store: TableStore, checkpoint: str, available_now: bool = True
):
    """Continuous ingestion of a node's recorded answers, with logs and headers in any order."""
    return run_stream(responses_stream, lambda batch, _: merge_responses(batch, store), checkpoint, available_now)


POLL_RECORDS = "poll_records"
STORED_POLLS = StructType([*schemas.POLLS.fields, StructField("stream", StringType(), True), StructField("batch_id", LongType(), True)])


def ingest_poll_records(
    spark: SparkSession,
    logs_stream: DataFrame,
    blocks: DataFrame,
    store: TableStore,
    checkpoint: str,
    instance: str = "indexer",
    available_now: bool = True,
):
    """Ingest streamed logs and record every micro-batch as a pass of the poll loop.

    The record is written last and names its micro-batch, so a batch that is repeated after a
    failure leaves one record. Each start of this function is a run of its own. The poll reports
    take the records as they take ``polls``.
    """
    highest = lambda rows, name: rows.agg(F.max(name)).first()[0]
    run_id = (highest(read_poll_records(store), "run_id") or 0) + 1
    header = highest(blocks, "block_number") or 0

    def handle(batch: DataFrame, batch_id: int) -> None:
        records, stream = store.read(POLL_RECORDS, STORED_POLLS), stream_name(spark, checkpoint)
        if records.where((F.col("stream") == stream) & (F.col("batch_id") == batch_id)).take(1):
            return
        began, clock = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), time.perf_counter()
        top, events = batch.agg(F.max("block_number"), F.count(F.lit(1))).first()[0], L.store_logs(batch).count()
        fetched = time.perf_counter()
        if top is not None:
            read_to = highest(records, "to_block")
            I.merge_logs(batch, blocks, store, stream=stream, batch_id=batch_id)
            written = time.perf_counter() - fetched if events else None
            start, end = 0 if read_to is None else read_to + 1, max(top, -1 if read_to is None else read_to)
            record = (instance, run_id, began, max(header, end), start, end, events, fetched - clock, written, stream, batch_id)
            store.append(POLL_RECORDS, spark.createDataFrame([record], STORED_POLLS).coalesce(1))

    return run_stream(logs_stream, handle, checkpoint, available_now)


def read_poll_records(store: TableStore) -> DataFrame:
    return store.read(POLL_RECORDS, schemas.POLLS)


def poll_record_totals(records: DataFrame) -> DataFrame:
    """The final counters of all runs added up, and the highest of each gauge; one row."""
    totals = ["events_indexed_total", "blocks_processed_total"]
    runs = P.poll_counters(records).groupBy(*P.RUN).agg(*[F.max(name).alias(name) for name in totals])
    gauges = P.poll_gauges(records)
    return runs.agg(
        *[F.coalesce(F.sum(name), F.lit(0)).cast("bigint").alias(name) for name in totals],
        *[F.first(gauges.agg(F.max(name)).scalar()).alias(name) for name in ("chain_head", "current_block")],
    )


def sales_views(store: TableStore, products: DataFrame) -> dict[str, DataFrame]:
    """The four sales reports over everything stored, all from the same state of the store."""
    sums = I.read_sales_sums(store)
    return {
        "daily_sales": V.daily_sales(sums),
        "product_performance": V.product_performance(sums, products),
        "buyer_activity": V.buyer_activity(sums),
        "hourly_activity": V.hourly_activity(sums),
    }


def live_sales_store(
    spark: SparkSession, logs_stream: DataFrame, blocks: DataFrame, products: DataFrame, store: TableStore,
    checkpoint: str,
) -> DataFrame:
    """Ingest all logs that a stream has, with the sales views kept current; returns their control totals.

    ``sales_views`` gives the views at any time, after each micro-batch and while the next is merged.
    """
    ingest_logs_stream(spark, logs_stream, blocks, store, checkpoint)
    return control_totals(sales_views(store, products))


def live_daily_sales(spark: SparkSession, logs_stream: DataFrame, blocks: DataFrame, store: TableStore, checkpoint: str) -> DataFrame:
    """Keep ``daily_sales`` current while logs stream in."""
    ingest_logs_stream(spark, logs_stream, blocks, store, checkpoint)
    return V.daily_sales(I.read_sales_sums(store))


def live_hourly_activity(spark: SparkSession, logs_stream: DataFrame, blocks: DataFrame, store: TableStore, checkpoint: str) -> DataFrame:
    """Keep ``hourly_activity`` current while logs stream in."""
    ingest_logs_stream(spark, logs_stream, blocks, store, checkpoint)
    return V.hourly_activity(I.read_sales_sums(store))


def live_product_performance(
    spark: SparkSession, logs_stream: DataFrame, blocks: DataFrame, products: DataFrame, store: TableStore, checkpoint: str
) -> DataFrame:
    """Keep ``product_performance`` current while logs stream in."""
    ingest_logs_stream(spark, logs_stream, blocks, store, checkpoint)
    return V.product_performance(I.read_sales_sums(store), products)


def live_buyer_activity(spark: SparkSession, logs_stream: DataFrame, blocks: DataFrame, store: TableStore, checkpoint: str) -> DataFrame:
    """Keep ``buyer_activity`` current while logs stream in."""
    ingest_logs_stream(spark, logs_stream, blocks, store, checkpoint)
    return V.buyer_activity(I.read_sales_sums(store))


def live_store_balance(
    spark: SparkSession, calls_stream: DataFrame, products: DataFrame, store: TableStore, checkpoint: str,
    available_now: bool = True,
):
    """Keep the contract's counters and balance current while calls stream in.

    Calls are merged into the stored ledger by transaction hash, so a batch that is repeated
    after a failure adds nothing twice and loses nothing.
    """
    run_stream(calls_stream, lambda batch, _: A.merge_calls(store, batch, products), checkpoint, available_now)
    return A.read_totals(store)


ALERTS_SCHEMA = I._schema(
    ("instance", StringType()),
    ("ts", TimestampNTZType()),
    ("value", DoubleType()),
    ("status", StringType()),
    ("prev_status", StringType()),
)


def lag_alerts_stream(
    spark: SparkSession, samples_stream: DataFrame, store: TableStore, checkpoint: str, available_now: bool = True
):
    """Alert rows whenever an instance's lag colour changes, from streamed samples.

    Lag samples are merged by (instance, ts); the alerts of the instances a
    micro-batch touched are recomputed from their stored samples, so late and
    repeated samples give the same alerts as the batch computation.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        lag = M.present(batch).where(F.col("metric") == M.LAG_GAUGE)
        lag = M.distinct_samples(lag)
        existing = store.read("lag_samples", schemas.SAMPLES)
        fresh = lag.join(existing.select(*M.SERIES, "ts"), [*M.SERIES, "ts"], "left_anti")
        fresh = M.distinct_samples(fresh).persist()
        n = fresh.count()
        if n:
            store.append("lag_samples", fresh, sort_by=["ts"])
            instances = fresh.select("instance").distinct()
            samples = store.read("lag_samples", schemas.SAMPLES).join(instances, "instance", "left_semi")
            alerts = M.lag_alerts(samples)
            current = store.read("lag_alerts", ALERTS_SCHEMA)
            kept = current.join(instances, "instance", "left_anti")
            store.replace("lag_alerts", kept.unionByName(alerts.select(*[f.name for f in ALERTS_SCHEMA.fields])))
        fresh.unpersist()

    run_stream(samples_stream, handle, checkpoint, available_now)
    return store.read("lag_alerts", ALERTS_SCHEMA)
