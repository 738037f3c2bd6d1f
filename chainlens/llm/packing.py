"""Pack tokenised documents into training sequences of a fixed length."""

from __future__ import annotations

import base64
import zlib
from collections import defaultdict
from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How byte-level BPE vocabularies of this kind cut a text before they merge bytes.
SPLIT = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""
END_OF_TEXT = "<|endoftext|>"
GROUP_PIECES = 20_000


@lru_cache(1)
def load_tokenizer(path: str) -> tiktoken.Encoding:
    """The byte-level BPE of a file of base64 tokens and ranks; END_OF_TEXT has the id after the last."""
    with open(path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding(path, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})


def _cut(path: str, capacity: int, end_id: int):
    """A text's pieces: place in its document, length and CRC-32 of the ids."""

    def each(column: pa.Array) -> pa.Array:
        offsets, pieces = [0], []
        tokenizer = load_tokenizer(path)
        for text in column:
            ids = np.array([*tokenizer.encode(text.as_py() or "", allowed_special="all"), end_id], "<u4")
            cuts = [0, *range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)]
            pieces += [(i, a, b - a, zlib.crc32(ids[a:b])) for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]
            offsets.append(len(pieces))
        fields = [pa.array(values, pa.int64()) for values in zip(*pieces)] or [pa.array([], pa.int64())] * 4
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.StructArray.from_arrays(fields, ["piece", "start", "length", "ids_crc32"]))

    return F.arrow_udf(each, "array<struct<piece: long, start: long, length: long, ids_crc32: long>>")


def _best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Put pieces, longest first, into the bin that they leave the least room in."""
    bins: list[list[int]] = []
    by_room: dict[int, list[int]] = defaultdict(list)
    rooms = 0  # bit r is set if a bin has room r
    for i in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        length = lengths[i]
        if fitting := rooms >> length:
            room = length + (fitting & -fitting).bit_length() - 1
            at = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
            bins[at].append(i)
        else:
            at, room = len(bins), capacity
            bins.append([i])
        by_room[room - length].append(at)
        rooms |= 1 << (room - length)
    return bins


class _Exchange:
    """Underfull bins that can take more, found by the lengths of the pieces they would give back."""

    def __init__(self, bins: dict[int, list[int]], lengths: list[int], capacity: int):
        self.bins, self.lengths = bins, lengths
        self.room = {at: capacity - sum(lengths[i] for i in items) for at, items in bins.items()}
        self.holders: dict[int, set[int]] = defaultdict(set)
        self.most = np.full(capacity + 1, -1)
        for at in bins:
            self._enter(at)

    def _enter(self, at: int) -> None:
        for length in {0, *(self.lengths[i] for i in self.bins[at])}:
            self.holders[length].add(at)
            self.most[length] = max(self.most[length], self.room[at])

    def leave(self, at: int) -> None:
        for length in {0, *(self.lengths[i] for i in self.bins[at])}:
            self.holders[length].discard(at)
            if self.most[length] == self.room[at]:
                self.most[length] = max((self.room[x] for x in self.holders[length]), default=-1)

    def give(self, donor: int) -> bool:
        """Move one or two pieces of a bin that has left to a fuller bin, for one smaller piece or none."""
        items, lengths = self.bins[donor], self.lengths
        offers = {lengths[i]: (i,) for i in items}
        offers = {lengths[i] + lengths[j]: (i, j) for i, j in combinations(items, 2)} | offers
        best = (0, 0, ())
        for total, given in offers.items():
            back = np.arange(min(total, len(self.most)))
            if (fits := self.most[: len(back)] >= total - back).any():
                taken = int(fits.argmax())
                best = max(best, (total - taken, taken, given))
        gain, taken, given = best
        if not gain:
            return False
        to = next(at for at in self.holders[taken] if self.room[at] == self.most[taken])
        self.leave(to)
        returned = [next(i for i in self.bins[to] if lengths[i] == taken)] if taken else []
        self.bins[to] = [i for i in self.bins[to] if i not in returned] + list(given)
        self.bins[donor] = [i for i in items if i not in given] + returned
        self.room[to] -= gain
        self.room[donor] += gain
        self._enter(to)
        return True


def pack(lengths: list[int], capacity: int) -> list[list[int]]:
    """Bins of indexes into ``lengths``, each of at most ``capacity`` in all.

    Starts from best fit, then improves it by local search: the emptiest bin gives single pieces or
    pairs to fuller bins, for nothing or for one smaller piece. Each exchange makes a fuller bin
    fuller at the cost of an emptier one, which raises the sum of squared fills, so the search ends:
    when no exchange is left. Bins that have given everything are gone.
    """
    bins = dict(enumerate(_best_fit(lengths, capacity)))
    while True:
        fill = {at: sum(lengths[i] for i in items) for at, items in bins.items()}
        underfull = sorted((at for at in bins if fill[at] < capacity), key=fill.__getitem__)
        exchange, exchanges = _Exchange({at: bins[at] for at in underfull}, lengths, capacity), 0
        for donor in underfull:
            exchange.leave(donor)
            while exchange.bins[donor] and exchange.give(donor):
                exchanges += 1
        bins.update(exchange.bins)
        bins = {at: items for at, items in bins.items() if items}
        if not exchanges:
            return list(bins.values())


def _pack_group(capacity: int):
    def packed(key: tuple[pa.Scalar, ...], pieces: pa.Table) -> pa.Table:
        lengths = pieces["length"].to_pylist()
        sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
        for number, items in enumerate(pack(lengths, capacity)):
            at = 0
            for i in items:
                sequence[i], offset[i] = (key[0].as_py() << 32) + number, at
                at += lengths[i]
        return pieces.drop_columns(["part"]).append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset))

    return packed


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """Tokenise documents and place them in sequences of at most ``capacity`` tokens.

    Each document is its tokens and ``end_id``. Only longer ones are cut; all their pieces but the
    first are full. ``tokenizer`` is the path of a rank file (see ``load_tokenizer``) that every executor can read.
    Returns a row for each piece: doc_id, piece, start, length, ids_crc32, sequence_id and offset.
    Pieces are dealt at random to parts of about ``GROUP_PIECES``, which are packed independently: a
    part wastes less than a sequence more than packing all pieces together would. A null text counts
    as empty; every row is packed, repeated ones and those without doc_id too.
    """
    columns = ["piece", "start", "length", "ids_crc32"]
    pieces = docs.select("doc_id", F.explode(_cut(tokenizer, capacity, end_id)(F.col("text"))).alias("cut"))
    pieces = pieces.select("doc_id", *[F.col(f"cut.{name}") for name in columns]).checkpoint()
    parts = max(1, round(pieces.count() / GROUP_PIECES))
    dealt = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(parts)))
    kind = dict(docs.dtypes)["doc_id"]
    return dealt.groupBy("part").applyInArrow(
        _pack_group(capacity), f"doc_id {kind}, piece long, start long, length long, ids_crc32 long, sequence_id long, offset long"
    )
