"""Ready-to-run reports: each function takes (spark, folder) and returns a DataFrame.

``folder`` holds the input tables as ``<name>.parquet``. Every report reads the
tables with their declared schemas and builds one lazy plan over them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlens.operators import coverage as V
from chainlens.operators import ledger as G
from chainlens.operators import logs as L
from chainlens.operators import metrics as M
from chainlens.operators import polls as P
from chainlens.operators import sales as S
from chainlens.session import configure
from chainlens.sources import tables as T


def _purchases(spark: SparkSession, folder: str, with_ids: bool = False, checksums: bool = True) -> DataFrame:
    configure(spark)
    logs, blocks = T.read_logs(spark, folder), T.read_blocks(spark, folder)
    return L.decode_purchases(logs, blocks, with_ids=with_ids, checksums=checksums)


# ---- decoding -------------------------------------------------------------


def decode_purchases(spark: SparkSession, folder: str) -> DataFrame:
    return _purchases(spark, folder, with_ids=True)


def rejected_logs(spark: SparkSession, folder: str) -> DataFrame:
    configure(spark)
    return L.rejected_logs(T.read_logs(spark, folder), T.read_blocks(spark, folder))


def stored_raw_logs(spark: SparkSession, folder: str) -> DataFrame:
    configure(spark)
    return L.raw_logs(T.read_logs(spark, folder), T.read_blocks(spark, folder))


def filter_logs(spark: SparkSession, folder: str) -> DataFrame:
    configure(spark)
    return L.filter_logs(T.read_logs(spark, folder))


def fetch_log_range(spark: SparkSession, folder: str, from_block: int | None = None, to_block: int | None = None) -> DataFrame:
    """The store's purchase logs of a block range, from a node's recorded answers."""
    from chainlens.sources import node_responses as R

    configure(spark)
    return R.fetch_log_range(T.read_node_responses(spark, folder), from_block=from_block, to_block=to_block)


def block_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    configure(spark)
    return L.block_timestamps(T.read_logs(spark, folder), T.read_blocks(spark, folder))


def checksum_addresses(spark: SparkSession, folder: str) -> DataFrame:
    configure(spark)
    return L.checksum_addresses(T.read_logs(spark, folder))


# ---- sales ----------------------------------------------------------------


def daily_sales(spark: SparkSession, folder: str) -> DataFrame:
    return S.daily_sales(_purchases(spark, folder))


def product_performance(spark: SparkSession, folder: str) -> DataFrame:
    return S.product_performance(_purchases(spark, folder), T.read_products(spark, folder))


def buyer_activity(spark: SparkSession, folder: str) -> DataFrame:
    return S.by_spend(L.with_checksums(S.buyer_totals(_purchases(spark, folder, checksums=False))))


def hourly_activity(spark: SparkSession, folder: str) -> DataFrame:
    return S.hourly_activity(_purchases(spark, folder))


def revenue_by_product(spark: SparkSession, folder: str) -> DataFrame:
    return S.revenue_by_product(_purchases(spark, folder), T.read_products(spark, folder))


def recent_purchases(spark: SparkSession, folder: str) -> DataFrame:
    return S.recent_purchases(_purchases(spark, folder, with_ids=True), T.read_products(spark, folder))


def purchases_per_hour(spark: SparkSession, folder: str) -> DataFrame:
    return S.purchases_per_hour(_purchases(spark, folder))


def top_buyers_per_day(spark: SparkSession, folder: str) -> DataFrame:
    return S.top_buyers_per_day(_purchases(spark, folder))


def daily_active_buyers(spark: SparkSession, folder: str) -> DataFrame:
    return S.daily_active_buyers(_purchases(spark, folder, checksums=False))


def buyer_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    return S.buyer_cohorts(_purchases(spark, folder, checksums=False))


def busiest_blocks(spark: SparkSession, folder: str) -> DataFrame:
    headers = L.block_headers(T.read_blocks(spark, folder))
    return S.busiest_blocks(_purchases(spark, folder), headers)


def product_hour_mix(spark: SparkSession, folder: str) -> DataFrame:
    return S.product_hour_mix(_purchases(spark, folder))


def sales_by_deployment(spark: SparkSession, folder: str) -> DataFrame:
    from chainlens.operators.deployments import sales_by_deployment as by_deployment

    configure(spark)
    return by_deployment(T.read_logs(spark, folder), T.read_blocks(spark, folder))


def overpaid_purchases(spark: SparkSession, folder: str) -> DataFrame:
    return S.overpaid_purchases(_purchases(spark, folder), T.read_products(spark, folder))


# ---- store accounting -----------------------------------------------------


def _calls(spark: SparkSession, folder: str):
    configure(spark)
    return T.read_calls(spark, folder), T.read_products(spark, folder)


def validate_orders(spark: SparkSession, folder: str) -> DataFrame:
    return G.validate_orders(*_calls(spark, folder))


def settle_orders(spark: SparkSession, folder: str) -> DataFrame:
    return G.settle_orders(*_calls(spark, folder))


def running_totals(spark: SparkSession, folder: str) -> DataFrame:
    return G.running_totals(*_calls(spark, folder))


def balance_ledger(spark: SparkSession, folder: str) -> DataFrame:
    return G.balance_ledger(*_calls(spark, folder))


def store_totals(spark: SparkSession, folder: str) -> DataFrame:
    return G.store_totals(*_calls(spark, folder))


def ledger_identity_check(spark: SparkSession, folder: str) -> DataFrame:
    return G.ledger_identity_check(*_calls(spark, folder))


def refunds_by_buyer(spark: SparkSession, folder: str) -> DataFrame:
    return G.refunds_by_buyer(*_calls(spark, folder))


def rejections_by_day(spark: SparkSession, folder: str) -> DataFrame:
    calls, products = _calls(spark, folder)
    return G.rejections_by_day(calls, products, L.block_headers(T.read_blocks(spark, folder)))


def withdrawal_history(spark: SparkSession, folder: str) -> DataFrame:
    return G.withdrawal_history(*_calls(spark, folder))


def daily_store_statement(spark: SparkSession, folder: str) -> DataFrame:
    return G.daily_store_statement(*_calls(spark, folder), L.block_headers(T.read_blocks(spark, folder)))


def reconcile_calls_logs(spark: SparkSession, folder: str) -> DataFrame:
    calls, products = _calls(spark, folder)
    return G.reconcile_calls_logs(calls, products, _purchases(spark, folder, checksums=False))


# ---- indexer polls --------------------------------------------------------


def _polls(spark: SparkSession, folder: str) -> DataFrame:
    configure(spark)
    return T.read_polls(spark, folder)


def poll_counters(spark: SparkSession, folder: str) -> DataFrame:
    return P.poll_counters(_polls(spark, folder))


def poll_gauges(spark: SparkSession, folder: str) -> DataFrame:
    return P.poll_gauges(_polls(spark, folder))


def duration_histograms(spark: SparkSession, folder: str) -> DataFrame:
    return P.duration_histograms(_polls(spark, folder))


def indexer_restarts(spark: SparkSession, folder: str) -> DataFrame:
    return P.indexer_restarts(_polls(spark, folder))


def indexer_downtime(spark: SparkSession, folder: str) -> DataFrame:
    return P.indexer_downtime(_polls(spark, folder))


def catch_up_durations(spark: SparkSession, folder: str) -> DataFrame:
    return P.catch_up_durations(_polls(spark, folder))


def poll_throughput_hourly(spark: SparkSession, folder: str) -> DataFrame:
    return P.poll_throughput_hourly(_polls(spark, folder))


def poll_latency_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return P.poll_latency_quantiles(_polls(spark, folder))


def approx_fetch_p95(spark: SparkSession, folder: str) -> DataFrame:
    return P.approx_fetch_p95(_polls(spark, folder))


def scrape_poll_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return P.scrape_poll_metrics(_polls(spark, folder))


def indexing_delay(spark: SparkSession, folder: str) -> DataFrame:
    headers = L.block_headers(T.read_blocks(spark, folder))
    return V.indexing_delay(_purchases(spark, folder), headers, T.read_polls(spark, folder))


def plan_backfill(spark: SparkSession, folder: str) -> DataFrame:
    return V.plan_backfill(_polls(spark, folder), _purchases(spark, folder))


# ---- metric samples -------------------------------------------------------


def _samples(spark: SparkSession, folder: str) -> DataFrame:
    configure(spark)
    return T.read_samples(spark, folder)


def relabel_samples(spark: SparkSession, folder: str) -> DataFrame:
    return T.relabel_samples(_samples(spark, folder))


def events_per_minute(spark: SparkSession, folder: str) -> DataFrame:
    return M.events_per_minute(_samples(spark, folder))


def latency_p95(spark: SparkSession, folder: str) -> DataFrame:
    return M.latency_p95(_samples(spark, folder))


def latest_panel_values(spark: SparkSession, folder: str) -> DataFrame:
    return M.latest_panel_values(_samples(spark, folder))


def lag_status(spark: SparkSession, folder: str) -> DataFrame:
    return M.lag_status(_samples(spark, folder))


def service_level_report(spark: SparkSession, folder: str) -> DataFrame:
    return M.service_levels(_samples(spark, folder))


def block_progress(spark: SparkSession, folder: str) -> DataFrame:
    return M.block_progress(_samples(spark, folder))


def scrape_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return M.scrape_gaps(_samples(spark, folder))


def counter_resets(spark: SparkSession, folder: str) -> DataFrame:
    return M.counter_resets(_samples(spark, folder))


def samples_rollup_1m(spark: SparkSession, folder: str) -> DataFrame:
    return M.samples_rollup_1m(_samples(spark, folder))


def histogram_bucket_violations(spark: SparkSession, folder: str) -> DataFrame:
    return M.histogram_bucket_violations(_samples(spark, folder))


# ---- ingestion jobs -------------------------------------------------------


#: A store that takes in a whole history at once has parts of thirty days. Parts of one day, the
#: default of ``TableStore``, pay off where late rows keep arriving.
_MONTH = 30 * 43_200


def _store(spark: SparkSession, job: str, part_blocks: int = _MONTH):
    from chainlens.plans.store import TableStore
    from chainlens.session import new_run_dir

    return TableStore(spark, new_run_dir(spark, job), part_blocks)


def resume_block(spark: SparkSession, folder: str) -> DataFrame:
    from chainlens.plans import ingest as I

    configure(spark)
    return I.resume_block(L.raw_logs(T.read_logs(spark, folder), T.read_blocks(spark, folder)))


def ingest_logs_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the whole archive into fresh tables under the shared checkpoint folder."""
    from chainlens.plans import ingest as I

    configure(spark)
    store = _store(spark, "ingest")
    return I.ingest_logs_batch(spark, T.read_logs(spark, folder), T.read_blocks(spark, folder), store)


def backfill_block_ranges(spark: SparkSession, folder: str) -> DataFrame:
    from chainlens.plans import ingest as I

    configure(spark)
    store = _store(spark, "backfill")
    return I.backfill_block_ranges(spark, T.read_logs(spark, folder), T.read_blocks(spark, folder), store)


def maintain_log_store(spark: SparkSession, folder: str, batches: int = 3) -> DataFrame:
    """Merge the logs in several batches, copies of an event in any of them; one row per stored part."""
    from chainlens.plans import ingest as I

    configure(spark)
    store = _store(spark, "log-store", part_blocks=43_200)
    logs, blocks = T.read_logs(spark, folder), T.read_blocks(spark, folder)
    batch = F.pmod(F.xxhash64("transaction_hash", "block_number"), F.lit(batches))
    for number in range(batches):
        I.merge_logs(logs.where(batch == number), blocks, store)
    return I.stored_parts(store)


def rebuild_purchases_from_raw(spark: SparkSession, folder: str) -> DataFrame:
    """Store raw_logs from the archive, then re-derive purchases from them alone."""
    from chainlens.plans import ingest as I

    configure(spark)
    store = _store(spark, "rebuild")
    I.merge_logs(T.read_logs(spark, folder), T.read_blocks(spark, folder), store)
    return I.rebuild_purchases_from_raw(spark, store)


# ---- streaming jobs -------------------------------------------------------


def _stream_setup(spark: SparkSession, job: str):
    from chainlens.session import new_run_dir
    from chainlens.plans.store import TableStore

    configure(spark)
    root = new_run_dir(spark, job)
    return TableStore(spark, f"{root}/tables", _MONTH), f"{root}/checkpoint"


def ingest_logs_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the log archive through the ingestion sink; returns the stored purchases."""
    from chainlens.plans import ingest as I
    from chainlens.sources.streams import read_stream
    from chainlens.streaming import live

    store, checkpoint = _stream_setup(spark, "ingest-stream")
    live.ingest_logs_stream(spark, read_stream(spark, folder, "logs"), T.read_blocks(spark, folder), store, checkpoint)
    return I.read_purchases(store)


def ingest_node_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Stream a node's recorded answers into the store; returns the stored purchases."""
    from chainlens.plans import ingest as I
    from chainlens.sources.streams import read_stream
    from chainlens.streaming import live

    store, checkpoint = _stream_setup(spark, "node-responses")
    live.ingest_node_responses(spark, read_stream(spark, folder, "node_responses"), store, checkpoint)
    return I.read_purchases(store)


def ingest_poll_records(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the log archive into the store, and report the indexer's counters from the recorded passes."""
    from chainlens.sources.streams import read_stream
    from chainlens.streaming import live

    store, checkpoint = _stream_setup(spark, "ingest-polls")
    live.ingest_poll_records(spark, read_stream(spark, folder, "logs"), T.read_blocks(spark, folder), store, checkpoint)
    return live.poll_record_totals(live.read_poll_records(store))


def live_sales_store(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the log archive into one store that keeps all four sales reports; returns their control totals."""
    from chainlens.sources.streams import read_stream
    from chainlens.streaming import live

    store, checkpoint = _stream_setup(spark, "live-sales")
    return live.live_sales_store(
        spark, read_stream(spark, folder, "logs"), T.read_blocks(spark, folder), T.read_products(spark, folder),
        store, checkpoint,
    )


def live_daily_sales(spark: SparkSession, folder: str) -> DataFrame:
    from chainlens.sources.streams import read_stream
    from chainlens.streaming import live

    store, checkpoint = _stream_setup(spark, "live-daily-sales")
    return live.live_daily_sales(
        spark, read_stream(spark, folder, "logs"), T.read_blocks(spark, folder), store, checkpoint
    )


def live_hourly_activity(spark: SparkSession, folder: str) -> DataFrame:
    from chainlens.sources.streams import read_stream
    from chainlens.streaming import live

    store, checkpoint = _stream_setup(spark, "live-hourly-activity")
    return live.live_hourly_activity(
        spark, read_stream(spark, folder, "logs"), T.read_blocks(spark, folder), store, checkpoint
    )


def live_product_performance(spark: SparkSession, folder: str) -> DataFrame:
    from chainlens.sources.streams import read_stream
    from chainlens.streaming import live

    store, checkpoint = _stream_setup(spark, "live-product-performance")
    return live.live_product_performance(
        spark, read_stream(spark, folder, "logs"), T.read_blocks(spark, folder), T.read_products(spark, folder),
        store, checkpoint,
    )


def live_buyer_activity(spark: SparkSession, folder: str) -> DataFrame:
    from chainlens.sources.streams import read_stream
    from chainlens.streaming import live

    store, checkpoint = _stream_setup(spark, "live-buyer-activity")
    return live.live_buyer_activity(
        spark, read_stream(spark, folder, "logs"), T.read_blocks(spark, folder), store, checkpoint
    )


def live_store_balance(spark: SparkSession, folder: str) -> DataFrame:
    from chainlens.sources.streams import read_stream
    from chainlens.streaming import live

    store, checkpoint = _stream_setup(spark, "live-store-balance")
    return live.live_store_balance(
        spark, read_stream(spark, folder, "calls"), T.read_products(spark, folder), store, checkpoint
    )


def lag_alerts_stream(spark: SparkSession, folder: str) -> DataFrame:
    from chainlens.sources.streams import read_stream
    from chainlens.streaming import live

    store, checkpoint = _stream_setup(spark, "lag-alerts")
    return live.lag_alerts_stream(spark, read_stream(spark, folder, "samples"), store, checkpoint)


# ---- data quality ---------------------------------------------------------


def duplicate_log_report(spark: SparkSession, folder: str) -> DataFrame:
    from chainlens.operators import quality as Q

    configure(spark)
    return Q.duplicate_log_report(T.read_logs(spark, folder))


def reorg_candidates(spark: SparkSession, folder: str) -> DataFrame:
    from chainlens.operators import quality as Q

    configure(spark)
    return Q.reorg_candidates(T.read_logs(spark, folder))


def missing_block_headers(spark: SparkSession, folder: str) -> DataFrame:
    from chainlens.operators import quality as Q

    configure(spark)
    return Q.missing_block_headers(
        T.read_logs(spark, folder), T.read_calls(spark, folder), T.read_blocks(spark, folder)
    )


def event_time_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    from chainlens.operators import quality as Q

    return Q.event_time_mismatch(_purchases(spark, folder), T.read_blocks(spark, folder))


def foreign_logs_summary(spark: SparkSession, folder: str) -> DataFrame:
    from chainlens.operators import quality as Q

    configure(spark)
    return Q.foreign_logs_summary(T.read_logs(spark, folder))


# ---- approximate aggregates -----------------------------------------------


def approx_daily_buyers(spark: SparkSession, folder: str) -> DataFrame:
    from chainlens.operators import approx as A

    return A.approx_daily_buyers(_purchases(spark, folder, checksums=False))


def approx_spend_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    from chainlens.operators import approx as A

    return A.approx_spend_quantiles(_purchases(spark, folder))


def heavy_hitter_buyers(spark: SparkSession, folder: str) -> DataFrame:
    from chainlens.operators import approx as A

    return A.heavy_hitter_buyers(_purchases(spark, folder))


# ---- forecasts, anomalies, segments ---------------------------------------


def hourly_revenue_forecast(spark: SparkSession, folder: str) -> DataFrame:
    from chainlens.operators import insights as N

    return N.hourly_revenue_forecast(_purchases(spark, folder))


def buyer_return_forecast(spark: SparkSession, folder: str, cutoff: str | None = None) -> DataFrame:
    """Forecast from ``cutoff`` (a UTC timestamp), by default 30 days before the last block."""
    from chainlens.functions.columns import from_epoch
    from chainlens.operators import insights as N

    purchases = _purchases(spark, folder, checksums=False)
    last = T.read_blocks(spark, folder).agg(from_epoch(F.max("timestamp")) - F.make_dt_interval(days=F.lit(30))).scalar()
    cutoff = last if cutoff is None else F.lit(cutoff).cast("timestamp_ntz")
    return L.with_checksums(N.buyer_return_forecast(purchases, cutoff))


def fetch_latency_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    from chainlens.operators import insights as N

    return N.fetch_latency_anomalies(_polls(spark, folder))


def buyer_segments(spark: SparkSession, folder: str) -> DataFrame:
    from chainlens.operators import insights as N

    return N.buyer_segments(_purchases(spark, folder))


# ---- maintenance jobs -----------------------------------------------------


def export_daily_partitions(spark: SparkSession, folder: str) -> DataFrame:
    """Export decoded purchases by sale date into a fresh folder under the shared folder."""
    from chainlens.plans import exports as E
    from chainlens.session import new_run_dir

    purchases = _purchases(spark, folder, with_ids=True)
    return E.export_daily_partitions(purchases, f"{new_run_dir(spark, 'export')}/purchases_by_day")


def refresh_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the sales reports in a fresh store; returns their control totals."""
    from chainlens.plans.refresh import refresh_reports as refresh

    return refresh(_store(spark, "reports"), _purchases(spark, folder), T.read_products(spark, folder))


def upsert_buyer_summary(spark: SparkSession, folder: str, batches: int = 4) -> DataFrame:
    """Merge decoded purchases into the buyer summary in consecutive block ranges.

    The last range is merged twice to show that a replayed batch changes nothing.
    """
    from chainlens.plans import exports as E

    purchases = _purchases(spark, folder).persist()
    store = _store(spark, "buyer-summary")
    lo, hi = purchases.agg(F.min("block_number"), F.max("block_number")).first()
    if lo is not None:
        width = (hi - lo) // batches + 1
        for i in range(batches):
            part = purchases.where(F.col("block_number").between(lo + i * width, lo + (i + 1) * width - 1))
            E.upsert_buyer_summary(store, part, i)
        E.upsert_buyer_summary(store, part, batches - 1)
    purchases.unpersist()
    return E.read_buyer_summary(store).orderBy(F.desc("total_spent_wei"), "buyer_address")


def seed_products(spark: SparkSession, folder: str) -> DataFrame:
    from chainlens.plans import exports as E

    configure(spark)
    store = _store(spark, "catalog")
    products = T.read_products(spark, folder)
    E.seed_products(store, products)
    return E.seed_products(store, products)


def store_accounting(spark: SparkSession, folder: str) -> DataFrame:
    from chainlens.plans import accounting as Acc

    calls, products = _calls(spark, folder)
    store = _store(spark, "accounting")
    Acc.store_accounting(store, calls, products)
    return Acc.store_accounting(store, calls, products)


def maintain_ledger(spark: SparkSession, folder: str, batches: int = 3) -> DataFrame:
    """Merge the calls into a stored ledger, newest blocks first and the newest twice; one row per day of blocks.

    All batches but the first arrive late, so each changes balances up to the owner's next withdrawal.
    """
    from chainlens.plans import accounting as Acc

    calls, products = _calls(spark, folder)
    store = _store(spark, "ledger", part_blocks=43_200)
    first, last = calls.agg(F.min("block_number"), F.max("block_number")).first()
    if first is not None:
        age = F.floor((F.lit(last) - F.col("block_number")) * batches / (last - first + 1))
        for number in [*range(batches), 0]:
            Acc.merge_calls(store, calls.where(age == number), products)
    return Acc.ledger_parts(store)


def close_month(spark: SparkSession, folder: str) -> DataFrame:
    """Close all months of the archive in a fresh store."""
    from chainlens.plans import closing

    calls, products = _calls(spark, folder)
    purchases = _purchases(spark, folder, checksums=False)
    headers = L.block_headers(T.read_blocks(spark, folder))
    return closing.close_months(_store(spark, "closing"), closing.monthly_sales(calls, products, purchases, headers))


def repair_reorgs(spark: SparkSession, folder: str) -> DataFrame:
    """Store the purchases that stayed on the chain; returns each event that differs from ``decode_purchases``."""
    from chainlens.plans import closing

    configure(spark)
    return closing.repair_reorgs(_store(spark, "repair"), T.read_logs(spark, folder), T.read_blocks(spark, folder))


def run_sql(spark: SparkSession, folder: str, query: str | None = None) -> DataFrame:
    """Store the log archive, and run SQL over the stored tables (default: the ten latest purchases)."""
    from chainlens.plans import ingest as I
    from chainlens.plans import sql as Q

    spark = spark.newSession()
    configure(spark)
    store = _store(spark, "sql")
    I.merge_logs(T.read_logs(spark, folder), T.read_blocks(spark, folder), store)
    return Q.query_store(store, T.read_products(spark, folder), query)
