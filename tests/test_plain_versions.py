"""Reports against the same results worked out row by row in plain Python."""

import datetime as dt
import math
from bisect import bisect_right
from collections import Counter, defaultdict
from decimal import Decimal

import pytest
from brute_force import decode, is_store, load

from chainlens import reports
from chainlens.constants import STORE_OWNER
from chainlens.plans import accounting
from chainlens.plans.store import TableStore
from chainlens.sources import tables

EPOCH = dt.datetime(1970, 1, 1)
BOUNDS = [0.005, 0.01, 0.025, 0.05, 0.075, 0.1, 0.25, 0.5, 0.75, 1, 2.5, 5, 7.5, 10, math.inf]


@pytest.fixture(scope="module")
def odd(data_root):
    return f"{data_root}/odd"


@pytest.fixture(scope="module")
def run(spark, odd):
    """Rows of a report over the odd tables, as a set of tuples; checks that none is repeated."""

    def rows(name):
        got = list(map(tuple, getattr(reports, name)(spark, odd).collect()))
        assert len(set(got)) == len(got) > 0
        return set(got)

    return rows


def distinct(rows):
    return [dict(row) for row in {tuple((k, v) for k, v in row.items()) for row in rows}]


def present(folder):
    """Distinct samples with a value; ``repr`` keeps infinite bounds and nulls apart."""
    return [row for row in distinct(load(folder, "samples")) if not math.isnan(row["value"])]


def test_block_times(run, odd):
    times = {row["block_number"]: EPOCH + dt.timedelta(seconds=row["timestamp"]) for row in load(odd, "blocks")}
    assert run("block_timestamps") == {(row["block_number"], times.get(row["block_number"])) for row in load(odd, "logs") if is_store(row)}


def test_duplicate_logs(run, odd):
    copies = defaultdict(list)
    for row in load(odd, "logs"):
        if is_store(row) and row["transaction_hash"]:
            copies[row["transaction_hash"], row["log_index"]].append((row["block_number"], row["address"].lower(), str(row["topics"]), row["data"]))
    want = {(*key, len(rows), len({row[0] for row in rows}), len(set(rows)) > 1) for key, rows in copies.items() if len(rows) > 1}
    assert run("duplicate_log_report") == want


def judged_calls(folder):
    prices = {row["product_id"]: row["base_price_wei"] for row in load(folder, "products")}
    for row in {row["transaction_hash"]: row for row in load(folder, "calls")}.values():
        if row["method"] == "purchase":
            price = prices.get(row["product_id"]) if row["product_id"] in range(1, 6) else None
            reason = "invalid_product" if price is None else "invalid_quantity" if (row["quantity"] or 0) <= 0 else None
            if reason is None and row["value_wei"] < price * row["quantity"]:
                reason = "insufficient_payment"
            yield row, reason


def test_rejections_by_day(run, odd):
    times = {row["block_number"]: row["timestamp"] for row in load(odd, "blocks")}
    want = defaultdict(lambda: [0, Decimal(0)])
    for row, reason in judged_calls(odd):
        if reason:
            at = times.get(row["block_number"])
            group = want[at and (EPOCH + dt.timedelta(seconds=at)).date(), reason]
            group[0] += 1
            group[1] += row["value_wei"]
    assert run("rejections_by_day") == {(*key, *values) for key, values in want.items()}


def test_calls_and_logs_are_reconciled(run, odd):
    calls = {row["transaction_hash"]: row for row, reason in judged_calls(odd) if not reason}
    sales = {row["transaction_hash"]: row for row in decode(odd)[0]}
    want = set()
    for tx in calls.keys() | sales.keys():
        call, sale = calls.get(tx), sales.get(tx)
        if call and sale:
            pairs = [(call["sender"].lower(), sale["buyer_lower"]), (call["value_wei"], sale["price_wei"])]
            pairs += [(call[name], sale[name]) for name in ("product_id", "quantity", "block_number")]
            status = "matched" if all(a == b for a, b in pairs) else "mismatch"
        else:
            status = "missing_log" if call else "missing_call"
        want.add((tx, status, call and call["block_number"], sale and sale["block_number"]))
    assert run("reconcile_calls_logs") == want


def test_accounting_is_the_same_when_repeated(spark, odd, scratch):
    store, calls, products = TableStore(spark, scratch), tables.read_calls(spark, odd), tables.read_products(spark, odd)
    half = accounting.store_accounting(store, calls.where("block_number < 8000000"), products).first()
    whole = accounting.store_accounting(store, calls, products).first()
    assert accounting.store_accounting(store, calls, products).first() == whole != half
    good = [row for row, reason in judged_calls(odd) if not reason]
    paid_out = max((r["block_number"], r["tx_index"]) for r in load(odd, "calls") if r["method"] == "withdraw" and r["sender"].lower() == STORE_OWNER)
    prices = {row["product_id"]: row["base_price_wei"] for row in load(odd, "products")}
    balance = sum(r["quantity"] * prices[r["product_id"]] for r in good if (r["block_number"], r["tx_index"]) > paid_out)
    assert tuple(whole) == (len(good), sum(r["value_wei"] for r in good), balance)


def passes(folder):
    return sorted(distinct(load(folder, "polls")), key=lambda row: (row["instance"], row["poll_ts"]))


def test_duration_histograms(run, odd):
    seen, want = defaultdict(list), set()
    for row in passes(odd):
        observed = {"index": row["fetch_seconds"] if row["to_block"] is not None else None, "db_write": row["write_seconds"]}
        for name, seconds in observed.items():
            if seconds is not None:
                run_seen = seen[row["instance"], row["run_id"], name]
                run_seen.append(seconds)
                key, metric = (row["instance"], row["run_id"], row["poll_ts"]), f"indexer_{name}_duration_seconds"
                want |= {(*key, f"{metric}_bucket", le, float(sum(x <= le for x in run_seen))) for le in BOUNDS}
                want |= {(*key, f"{metric}_sum", None, round(sum(run_seen), 6)), (*key, f"{metric}_count", None, float(len(run_seen)))}
    assert {(*row[:5], round(row[5], 6)) for row in run("duration_histograms")} == want


def test_daily_durations(run, odd):
    days = defaultdict(lambda: ([], []))
    for row in passes(odd):
        if row["fetch_seconds"] is not None:
            days[row["instance"], row["poll_ts"].date()][0].append(row["fetch_seconds"])
        if row["write_seconds"] is not None:
            days[row["instance"], row["poll_ts"].date()][1].append(row["write_seconds"])
    at = lambda values, q: sorted(values)[math.ceil(q * len(values)) - 1] if values else None
    want = {(*key, len(f), at(f, 0.5), at(f, 0.95), at(w, 0.5), at(w, 0.95)) for key, (f, w) in days.items() if f}
    assert run("poll_latency_quantiles") == want
    for instance, day, count, value in run("approx_fetch_p95"):
        fetched = sorted(days[instance, day][0])
        assert len(fetched) == count and value in fetched
        assert fetched.index(value) - 0.01 * count <= 0.95 * count <= fetched.index(value) + 1 + 0.01 * count


def test_samples_are_relabelled(spark, odd):
    names = {"indexer": "blockchain-indexer", "geth": "geth-devnet"}
    want = Counter(repr(tuple({**row, "instance": names.get(row["job"], row["instance"])}.values())) for row in load(odd, "samples"))
    assert Counter(repr(tuple(row)) for row in reports.relabel_samples(spark, odd).collect()) == want


def test_falling_buckets(spark, odd):
    scrapes = defaultdict(list)
    for row in present(odd):
        if row["metric"].endswith("_bucket"):
            scrapes[row["metric"], row["instance"], row["ts"]].append((row["le"], row["value"]))
    broken = lambda rows: any(a[1] > b[1] for a, b in zip(sorted(rows), sorted(rows)[1:]))
    got = {tuple(row)[:1] + tuple(row)[2:] for row in reports.histogram_bucket_violations(spark, odd).collect()}
    assert got == {(key[0], key[2], len(rows)) for key, rows in scrapes.items() if broken(rows)}


def test_block_progress(run, odd):
    series, times, step = defaultdict(dict), set(), dt.timedelta(seconds=15)
    for row in load(odd, "samples"):
        if row["metric"] in ("indexer_chain_head", "indexer_current_block"):
            series[row["instance"], row["metric"]][row["ts"]] = None if math.isnan(row["value"]) else row["value"]
            first = row["ts"].replace(second=0, microsecond=0)
            times |= {first + k * step for k in range(25) if dt.timedelta(0) <= first + k * step - row["ts"] < dt.timedelta(minutes=5)}
    instances, want = {instance for instance, _ in series}, set()
    ordered = {key: sorted(values) for key, values in series.items()}
    end = max(row["ts"] for row in load(odd, "samples")).replace(second=0, microsecond=0) + dt.timedelta(minutes=1)
    for instance in instances:
        for at in times:
            values = []
            for metric in ("indexer_chain_head", "indexer_current_block"):
                own = ordered.get((instance, metric), [])
                place = bisect_right(own, at)
                near = place and own[place - 1] > at - dt.timedelta(minutes=5)
                values.append(series[instance, metric][own[place - 1]] if near else None)
            if values != [None, None] and at <= end:
                want.add((at, *values))
    assert {row[1:] for row in run("block_progress")} == want


def test_buyers_and_amounts_are_estimated_closely(run, odd):
    sales = decode(odd)[0]
    buyers, amounts, shares = defaultdict(set), defaultdict(list), Counter()
    for row in sales:
        buyers[row["event_timestamp"].date()].add(row["buyer_lower"])
        amounts[row["product_id"]].append(float(row["price_wei"]))
        shares[row["buyer_lower"]] += 1 / len(sales)
    estimated = dict(run("approx_daily_buyers"))
    assert estimated.keys() == buyers.keys() and all(abs(estimated[day] - len(own)) <= 0.05 * len(own) for day, own in buyers.items())
    for product, count, *quantiles in run("approx_spend_quantiles"):
        own = sorted(amounts.pop(product))
        assert count == len(own)
        for q, value in zip((0.5, 0.95), quantiles):
            below, upto = sum(x < value for x in own), sum(x <= value for x in own)
            assert value in own and below - 0.01 * count <= q * count <= upto + 0.01 * count
    assert not amounts
    heavy = {buyer.lower(): share for buyer, share in run("heavy_hitter_buyers")}
    assert {buyer for buyer, share in shares.items() if share >= 0.01} <= heavy.keys()
    assert all(shares[buyer] >= 0.009 and abs(share - shares[buyer]) < 0.001 for buyer, share in heavy.items())


def test_event_times_agree_with_headers(spark, odd):
    times = {row["block_number"]: EPOCH + dt.timedelta(seconds=row["timestamp"]) for row in load(odd, "blocks")}
    late = {row["transaction_hash"] for row in decode(odd)[0] if row["event_timestamp"] != times[row["block_number"]]}
    assert {row.transaction_hash for row in reports.event_time_mismatch(spark, odd).collect()} == late


def test_streamed_balance_and_alerts_equal_their_tables(spark, odd, run):
    assert run("live_store_balance") == run("store_totals")
    want, last = set(), {}
    colour = lambda value: "red" if value >= 10 else "yellow" if value >= 5 else "green"
    for row in sorted(present(odd), key=lambda row: row["ts"]):
        if row["metric"] == "indexer_lag_blocks":
            now = colour(row["value"])
            if last.get(row["instance"]) != now:
                want.add((row["ts"], row["value"], now, last.get(row["instance"])))
            last[row["instance"]] = now
    assert {row[1:] for row in run("lag_alerts_stream")} == want


def test_rebuilt_purchases_equal_decoded_ones(spark, data_root):
    columns = ["transaction_hash", "log_index", "buyer_address", "price_wei", "block_number"]
    rows = lambda name: sorted(map(tuple, getattr(reports, name)(spark, f"{data_root}/sf0.001").select(*columns).collect()))
    assert rows("rebuild_purchases_from_raw") == rows("decode_purchases")


def test_forecast_anomalies_and_segments_cover_their_subjects(spark, odd):
    hours = reports.hourly_revenue_forecast(spark, odd).collect()
    assert len(hours) == 24
    known = {(row["instance"], row["poll_ts"]) for row in passes(odd)}
    found = reports.fetch_latency_anomalies(spark, odd).collect()
    assert {(row.instance, row.poll_ts) for row in found} <= known and len(found) < 0.1 * len(known)
    segments = [row.buyer_address.lower() for row in reports.buyer_segments(spark, odd).collect()]
    assert sorted(segments) == sorted({row["buyer_lower"] for row in decode(odd)[0]})
