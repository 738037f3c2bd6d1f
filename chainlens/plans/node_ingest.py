"""From a node's answers to stored purchases, in whatever order logs and headers arrive.

Logs and headers are first landed as they are, by block. Then the logs that have their header are merged
into raw_logs, purchases and rejected_logs; the others wait. Both steps may be repeated at any
time without changing anything, so a run that breaks off loses nothing and adds nothing twice.
"""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlens import schemas
from chainlens.functions.columns import from_epoch
from chainlens.operators import logs as L
from chainlens.plans import ingest as I
from chainlens.plans.parts import Change, Snapshot
from chainlens.plans.store import TableStore
from chainlens.sources import node_responses as R

NODE_LOGS = "node_logs"
NODE_HEADERS = "node_headers"
BAD_RESPONSES = "bad_responses"
_RESPONSES_A_PART = 100_000


def merge_responses(responses: DataFrame, store: TableStore) -> None:
    """Merge a batch of answers. Rows with the same response_id are copies of one answer."""
    with I.turns[store.root], ExitStack() as held:
        answers = _keep(held, responses.dropDuplicates(["response_id"]))
        touched = _land(held, answers, store)
        if touched:
            landed = store.parts.snapshot()
            headers = landed.read(NODE_HEADERS, schemas.NODE_HEADERS, touched)
            logs = landed.read(NODE_LOGS, schemas.NODE_LOGS, touched).join(headers, "block_number", "left_semi")
            # All copies of a log lie in its part, so quarantined rows get their full number of copies.
            I.merge_logs(logs.select(*L.LOG_COLUMNS), headers, store)


def _keep(held: ExitStack, rows: DataFrame) -> DataFrame:
    rows = rows.persist()
    held.callback(rows.unpersist)
    return rows


def _land(held: ExitStack, answers: DataFrame, store: TableStore) -> list[int]:
    """Store the logs, headers and broken answers that are new; returns the parts that any of the logs or headers lie in."""
    parts, part = store.parts, store.parts.part("block_number")
    numbers = lambda rows, part: [row[0] for row in rows.select(part).distinct().collect()]
    before = parts.snapshot()

    logs = _keep(held, L.store_logs(R.answered_logs(answers)))
    log_parts = numbers(logs, part)
    place = ["response_id", "place"]
    new_logs = logs.join(before.read(NODE_LOGS, schemas.NODE_LOGS, log_parts).select(*place), place, "left_anti")

    found = _keep(held, R.answered_headers(answers))
    header_parts = numbers(found, part)
    known = before.read(NODE_HEADERS, schemas.NODE_HEADERS, header_parts)
    last = F.max(F.struct("response_id", "timestamp")).alias("last")
    headers = _keep(held, known.unionByName(found).groupBy("block_number").agg(last).select("block_number", "last.timestamp", "last.response_id"))

    broken = _keep(held, R.bad_responses(answers))
    response_part = F.floor(F.col("response_id") / _RESPONSES_A_PART).cast("bigint")
    bad_parts = numbers(broken, response_part)
    new_bad = broken.join(before.read(BAD_RESPONSES, schemas.NODE_RESPONSES, bad_parts).select("response_id"), "response_id", "left_anti")

    parts.publish(before, [
        parts.add(before, NODE_LOGS, schemas.NODE_LOGS, new_logs, part, log_parts),
        Change(NODE_HEADERS, parts.write(NODE_HEADERS, headers.withColumn("part", part), "block_number"), header_parts),
        parts.add(before, BAD_RESPONSES, schemas.NODE_RESPONSES, new_bad, response_part, bad_parts),
        *_corrected_times(store, before, known, headers),
    ])
    return sorted({*log_parts, *header_parts})


def _corrected_times(store: TableStore, before: Snapshot, known: DataFrame, headers: DataFrame) -> list[Change]:
    """Give stored raw logs their block's new time where a later answer disagrees with the header known so far."""
    part = store.parts.part("block_number")
    old = known.select("block_number", F.col("timestamp").alias("old"))
    changed = headers.join(old, "block_number").where("timestamp <> old").select("block_number", "timestamp")
    touched = [row[0] for row in changed.select(part).distinct().collect()]
    if not touched:
        return []
    raw = before.read(I.RAW_LOGS, schemas.RAW_LOGS, touched).join(changed, "block_number", "left")
    raw = raw.withColumn("block_timestamp", F.coalesce(from_epoch("timestamp"), "block_timestamp"))
    rows = raw.select(*schemas.RAW_LOGS.fieldNames(), part.alias("part"))
    return [Change(I.RAW_LOGS, store.parts.write(I.RAW_LOGS, rows, "block_number"), touched)]


def read_rejected(store: TableStore) -> DataFrame:
    """Quarantined logs, with those that still wait for their header."""
    state = store.parts.snapshot()
    headers = state.read(NODE_HEADERS, schemas.NODE_HEADERS)
    waiting = state.read(NODE_LOGS, schemas.NODE_LOGS).join(headers, "block_number", "left_anti")
    return I.read_rejected(store).unionByName(L.rejected_logs(waiting.select(*L.LOG_COLUMNS), headers))


def read_bad_responses(store: TableStore) -> DataFrame:
    """The broken answers, each once."""
    return store.parts.read(BAD_RESPONSES, schemas.NODE_RESPONSES)
