"""Remove passages that an earlier document already holds, found by recompressing the texts.

Every document is rewritten in rounds. A round names each run of equal symbols and then each pair
of neighbours whose first symbol belongs to one half of the alphabet and whose second to the
other. Names are hashes of what they stand for, so they are global: equal passages get equal
symbols in their interior, in whichever document or task they stand. A passage of ``window`` words
is filed under one symbol in it, the one with the smallest name of those that its own words alone
decide. Equal passages therefore meet under one symbol, and there a hash of all their words verifies
that they are equal. Neighbouring passages mostly share their symbol and so travel in one row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlens.llm.words import Texts, chunks, mix, windows

ROUNDS = 2
_NONE = np.uint64(2**64 - 1)
_HASH_BYTES = 6  # of a passage, beside the 4 bytes of its symbol
_MOST = 60  # passages in one row, whose flags fit a long
_ROWS = 1 << 15  # rows matched at once; their numbers fit 16 bits


def _recompress(words: np.ndarray, owner: np.ndarray, rounds: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Symbols made in each round: name, first word, and the span of words that decides them.

    Whether a symbol arises also depends on its neighbours; where there is none, at either end of a
    document, the span reaches one word out of it, since elsewhere the same words have a neighbour.
    """
    name, start, doc = words, np.arange(len(words)), owner
    end, low, high = start + 1, start, start + 1
    for step in range(rounds):
        same = np.zeros(len(name) + 1, bool)
        same[1:-1] = (name[1:] == name[:-1]) & (doc[1:] == doc[:-1])
        head, tail = np.flatnonzero(~same[:-1]), np.flatnonzero(~same[1:])
        left, right = np.maximum(head - 1, 0), np.minimum(tail + 1, len(name) - 1)
        low_next = np.where((head > 0) & (doc[left] == doc[head]), low[left], start[head] - 1)
        high_next = np.where((tail < len(name) - 1) & (doc[right] == doc[tail]), high[right], end[tail] + 1)
        length = (tail - head + 1).astype(np.uint64)
        name = np.where(length > 1, mix(name[head] * np.uint64(3) + length), name[head])
        start, end, low, high, doc = start[head], end[tail], low_next, high_next, doc[head]
        run = length > 1
        yield name[run], start[run], low[run], high[run]

        leads = (mix(name + np.uint64(step + 1)) >> np.uint64(63)).astype(bool)
        first = np.zeros(len(name), bool)
        first[:-1] = leads[:-1] & ~leads[1:] & (doc[1:] == doc[:-1])
        second = np.concatenate(([False], first[:-1]))
        at = np.flatnonzero(first)
        pair = mix(name[at] * np.uint64(5) + mix(name[at + 1]) + np.uint64(1))
        yield pair, start[at], low[at], high[at + 1]

        # A symbol that stays alone does so because of its neighbours.
        before, after = np.concatenate((low[:1], low[:-1])), np.concatenate((high[1:], high[-1:]))
        low = np.where(first, low, np.minimum(low, before))
        pair_high, high = high[at + 1], np.maximum(high, after)
        name[at], end[at], high[at] = pair, end[at + 1], pair_high
        keep = ~second
        name, start, end, low, high, doc = name[keep], start[keep], end[keep], low[keep], high[keep], doc[keep]


def _filed_under(words: np.ndarray, owner: np.ndarray, window: int, rounds: int) -> np.ndarray:
    """For each position, the symbol under which the passage that starts there is filed."""
    best = np.full(len(words), _NONE)
    for name, start, low, high in _recompress(words, owner, rounds):
        fits = high - low <= window
        name, start, low, high = name[fits] >> np.uint64(1), start[fits], low[fits], high[fits]
        for back in range(window):
            at = start - back
            ok = (at <= low) & (at + window >= high) & (at >= 0)
            best[at[ok]] = np.minimum(best[at[ok]], name[ok])
    for at in np.array_split(np.flatnonzero(best == _NONE), max(1, len(words) >> 16)):
        for ahead in range(window):  # no symbol fits: the word with the smallest hash
            best[at] = np.minimum(best[at], words[np.minimum(at + ahead, len(words) - 1)] | np.uint64(1 << 63))
    return best


def _file_passages(window: int, rounds: int):
    """Rows of consecutive passages filed under one symbol, with the hashes of their words.

    ``filed`` holds the symbol in its upper half and the first passage's place in its lower half.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch.column(1)):
                ids = batch.column(0)[part].to_numpy(zero_copy_only=False)
                texts = Texts(batch.column(1)[part])
                words, owner = texts.words(), texts.owner()
                at = np.arange(max(0, len(words) - window + 1))
                at = at[owner[at] == owner[at + window - 1]] if len(at) else at
                if not len(at):
                    continue
                symbol, passage, doc = _filed_under(words, owner, window, rounds)[at], windows(words, window)[at], owner[at]

                # Copies within this part need no exchange: all but the first document's are found here.
                _, group = np.unique(passage, return_inverse=True)
                least = np.full(group.max() + 1, np.iinfo(np.int64).max)
                np.minimum.at(least, group, ids[doc])
                known = ids[doc] > least[group]

                new = np.ones(len(at), bool)
                new[1:] = (symbol[1:] != symbol[:-1]) | (at[1:] != at[:-1] + 1) | (doc[1:] != doc[:-1]) | (known[1:] != known[:-1])
                begin = np.flatnonzero(new)
                place = np.arange(len(at)) - begin[np.cumsum(new) - 1]
                begin = np.flatnonzero(new | (place % _MOST == 0))
                sizes = np.diff(np.append(begin, len(at)))
                settled = known[begin]
                found = np.where(settled, (np.int64(1) << sizes) - 1, 0)
                ends = np.concatenate(([0], np.cumsum(np.where(settled, 0, sizes)))) * _HASH_BYTES
                hashes = np.ascontiguousarray(passage[~known].view(np.uint8).reshape(-1, 8)[:, :_HASH_BYTES])
                buffers = [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(hashes)]
                # Settled rows only pass through, so they are spread by document.
                key = mix(np.where(settled, doc[begin].astype(np.uint64), symbol[begin])) >> np.uint64(32) << np.uint64(32)
                key |= (at - texts.first[doc])[begin].astype(np.uint64)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(key.view(np.int64)),
                        pa.array(ids[doc[begin]]),
                        pa.array(found),
                        pa.Array.from_buffers(pa.binary(), len(begin), buffers),
                    ],
                    ["filed", "doc_id", "found", "hashes"],
                )

    return rows


def _match_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Flag the passages that a smaller doc_id has too. Rows come by symbol, then doc_id.

    Only the passages of the symbol at hand are remembered from one batch to the next.
    """
    open_symbol, open_hash, open_id = None, np.zeros(0, np.uint64), np.zeros(0, np.int64)
    for whole in batches:
        for at in range(0, whole.num_rows, _ROWS):
            batch = whole.slice(at, _ROWS)
            filed, ids, found = (batch.column(i).to_numpy() for i in range(3))
            symbol, first = filed >> 32, filed & 0xFFFFFFFF
            column = batch.column(3)
            ends = np.frombuffer(column.buffers()[1], np.int32)[column.offset : column.offset + len(column) + 1]
            data = column.buffers()[2]
            data = np.frombuffer(data, np.uint8)[ends[0] : ends[-1]] if data else np.zeros(0, np.uint8)
            wide = np.zeros((len(data) // _HASH_BYTES, 8), np.uint8)
            wide[:, :_HASH_BYTES] = data.reshape(-1, _HASH_BYTES)
            sizes = np.diff(ends) // _HASH_BYTES
            row = np.repeat(np.arange(len(ids)), sizes)
            rank = np.concatenate(([0], np.cumsum(symbol[1:] != symbol[:-1])))

            carried = len(open_hash) if symbol[0] == open_symbol else 0
            hashes = np.concatenate((open_hash[:carried], wide.view(np.uint64).ravel()))
            owner = np.concatenate((open_id[:carried], ids[row]))
            ranks = np.concatenate((np.zeros(carried, np.int64), rank[row]))
            key, where, group = np.unique((hashes << np.uint64(16)) | ranks.astype(np.uint64), return_index=True, return_inverse=True)
            repeated = owner > owner[where][group]

            place = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            flags = np.concatenate(([0], np.cumsum(repeated[carried:].astype(np.int64) << place)))
            stop = np.cumsum(sizes)
            found = found | (flags[stop] - flags[stop - sizes])

            last = (key & np.uint64(0xFFFF)) == np.uint64(rank[-1])
            open_symbol, open_hash, open_id = symbol[-1], key[last] >> np.uint64(16), owner[where][last]
            hit = found != 0
            if hit.any():
                yield pa.RecordBatch.from_arrays([pa.array(ids[hit]), pa.array(first[hit]), pa.array(found[hit])], ["doc_id", "first", "found"])


def _drop_passages(window: int):
    def kept(text: pa.Array, passages: pa.Array) -> pa.Array:
        out = []
        for one, spans in zip(text, passages):
            words = (one.as_py() or "").encode().split()
            n, spans = len(words), spans.values
            if spans is not None and len(spans):
                first, found = (values.to_numpy() for values in spans.flatten())
                row, bit = np.nonzero((found[:, None] >> np.arange(_MOST)) & 1)
                at = first[row] + bit
                at = at[at + window <= n]
                change = np.bincount(at, minlength=n + 1) - np.bincount(at + window, minlength=n + 1)
                words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
            out.append((n, n - len(words), b" ".join(words).decode()))
        n, removed, rest = zip(*out) if out else ((), (), ())
        return pa.StructArray.from_arrays([pa.array(n, pa.int64()), pa.array(removed, pa.int64()), pa.array(rest, pa.string())], ["n_words", "n_removed", "kept_text"])

    return F.arrow_udf(kept, "n_words long, n_removed long, kept_text string")


def remove_repeated_passages(docs: DataFrame, window: int = 13, rounds: int = ROUNDS) -> DataFrame:
    """Remove every word covered by ``window`` consecutive words that also start in a smaller doc_id.

    Returns doc_id, n_words, n_removed and kept_text (the kept words joined by one space) for each
    row of ``docs``; other columns are not read. A null text has no words. A row without a doc_id
    is returned whole and removes nothing. Rows that repeat a doc_id count as one document and don't
    remove each other's words.
    """
    docs, symbol = docs.select("doc_id", "text"), F.shiftright("filed", 32)
    found = (
        docs.where(F.col("doc_id").isNotNull() & F.col("text").isNotNull())
        .select(F.col("doc_id").cast("long"), "text")
        .mapInArrow(_file_passages(window, rounds), "filed long, doc_id long, found long, hashes binary")
        .repartition(symbol)
        .sortWithinPartitions(symbol, "doc_id")
        .mapInArrow(_match_passages, "doc_id long, first long, found long")
        .groupBy("doc_id")
        .agg(F.collect_set(F.struct("first", "found")).alias("passages"))
    )
    kept = _drop_passages(window)(F.col("text"), F.col("passages"))
    return docs.join(found, "doc_id", "left").select("doc_id", kept.alias("kept")).select("doc_id", "kept.*")
