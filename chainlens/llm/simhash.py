"""SimHash fingerprints of texts and groups of texts whose fingerprints nearly agree."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainlens.llm.components import connected_components

SEED = 42
_BLOCK = 1 << 16  # shingles whose bits are counted at once
_LEAF = 64  # fingerprints compared directly, without a vantage point


def _fingerprint(text: str | None, shingle: int) -> int:
    words = (text or "").encode().lower().split()  # bytes: only A-Z change, only ASCII white space splits
    if not words:
        return 0
    joined, size = b" ".join(words), min(shingle, len(words))
    ends = list(accumulate(map(len, words), lambda end, n: end + 1 + n))
    starts = [0, *(end + 1 for end in ends[: len(ends) - size])]
    n, ones = len(starts), np.zeros(64, np.int64)
    for at in range(0, n, _BLOCK):
        spans = zip(starts[at : at + _BLOCK], ends[at + size - 1 : at + size - 1 + _BLOCK])
        hashes = np.fromiter((xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in spans), np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.int64)[0])


def fingerprint(text: Column, shingle: int = 4) -> Column:
    """The 64-bit SimHash of a text's word shingles, repeats included; 0 for a text without words."""

    def each(texts: pa.Array) -> pa.Array:
        return pa.array([_fingerprint(text.as_py(), shingle) for text in texts], pa.int64())

    return F.arrow_udf(each, "long")(text)


def _shard_keys(distance: int) -> Column:
    """Keys of which fingerprints within ``distance`` bits share at least one.

    The bits are cut into ``distance`` + 2 blocks. At most ``distance`` of them can differ, so two
    close fingerprints agree in two whole blocks.
    """
    cuts = np.linspace(0, 64, distance + 3).round().astype(int).tolist()
    masks = [((1 << high) - (1 << low)) for low, high in zip(cuts, cuts[1:])]
    signed = [(a | b) - (1 << 64 if (a | b) >> 63 else 0) for a, b in combinations(masks, 2)]
    return F.array(*[F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(mask))) for i, mask in enumerate(signed)])


class VantageTree:
    """Fingerprints split again and again at the median Hamming distance from a vantage point."""

    def __init__(self, points: np.ndarray, rows: np.ndarray):
        self.left = rows.size
        self.rows, self.points, self.children = rows, points, ()
        if rows.size > _LEAF:
            distance = np.bitwise_count(points ^ points[0]).astype(int)
            self.radius = int(np.median(distance))
            inner = distance <= self.radius
            if 0 < inner.sum() < rows.size:
                self.vantage = points[0]
                self.children = (VantageTree(points[inner], rows[inner]), VantageTree(points[~inner], rows[~inner]))
                self.rows = self.points = None

    def take(self, point: np.uint64, reach: int) -> list[np.ndarray]:
        """Remove and return the rows within ``reach`` bits of a point.

        By the triangle inequality a side is left out if even its boundary lies too far away.
        """
        if not self.left:
            return []
        if not self.children:
            near = np.bitwise_count(self.points ^ point) <= reach
            found = [self.rows[near]]
            self.rows, self.points = self.rows[~near], self.points[~near]
            self.left = self.rows.size
            return found
        distance = int(self.vantage ^ point).bit_count()
        found = []
        if distance - reach <= self.radius:
            found += self.children[0].take(point, reach)
        if distance + reach > self.radius:
            found += self.children[1].take(point, reach)
        self.left = self.children[0].left + self.children[1].left
        return found


def _links(points: np.ndarray, ids: np.ndarray, reach: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all fingerprints of a shard that chains of close ones connect.

    Each fingerprint is found once and then searched from, so there are fewer links than rows.
    """
    tree, a, b = VantageTree(points, np.arange(len(points))), [], []
    for seed in range(len(points)):
        if not tree.left:
            break
        todo = [row for found in tree.take(points[seed], reach) for row in found]
        group = list(todo)
        while todo:
            found = [row for rows in tree.take(points[todo.pop()], reach) for row in rows]
            todo += found
            group += found
        if group:
            linked = np.append(ids[group], ids[seed])
            a.append(linked)
            b.append(np.full(len(linked), linked.min()))
    return (np.concatenate(a), np.concatenate(b)) if a else (ids[:0], ids[:0])


def _search_shards(reach: int):
    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def search(rows: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            key, points, ids = (np.concatenate([batch.column(i).to_numpy() for batch in rows]) for i in range(3))
            points = points.view(np.uint64)
            begin = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
            sizes = np.diff(np.append(begin, len(key)))
            a, b = [], []
            small = np.repeat(sizes <= _LEAF, sizes)
            for step in range(1, int(min(_LEAF, sizes.max()))):
                near = np.flatnonzero((key[step:] == key[:-step]) & small[step:])
                near = near[np.bitwise_count(points[near] ^ points[near + step]) <= reach]
                a.append(ids[near])
                b.append(ids[near + step])
            for at in np.flatnonzero(sizes > _LEAF):
                shard = slice(begin[at], begin[at] + sizes[at])
                found = _links(points[shard], ids[shard], reach)
                a.append(found[0])
                b.append(found[1])
            if sum(map(len, a)):
                a, b = np.concatenate(a), np.concatenate(b)
                yield pa.RecordBatch.from_arrays([pa.array(a[a != b]), pa.array(b[a != b])], ["a", "b"])

        for batch in batches:  # the last shard of a batch may go on in the next
            key = batch.column(0).to_numpy()
            cut = int(np.searchsorted(key, key[-1]))
            if cut or held and held[0].column(0)[-1].as_py() != key[0]:
                whole = [*held, *([batch.slice(0, cut)] if cut else [])]
                held = []
                if whole:
                    yield from search(whole)
            held.append(batch.slice(cut))
        if held:
            yield from search(held)

    return pairs


def _close_nodes(nodes: DataFrame, distance: int) -> DataFrame:
    """Node and component of the nodes (fingerprint, node) that chains of close fingerprints connect."""
    links = (
        nodes.select(F.explode(_shard_keys(distance)).alias("shard"), "fingerprint", "node")
        .repartition("shard")
        .sortWithinPartitions("shard")
        .mapInArrow(_search_shards(distance), "a long, b long")
    )
    return connected_components(links)


def near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """Group documents that chains of fingerprints with at most ``distance`` differing bits connect.

    Returns doc_id, fingerprint (long) and component_id, the smallest doc_id of the group, for each
    row of ``docs``; other columns are not read. Equal fingerprints count once, by their smallest
    doc_id, however many documents share them. A null, empty or wordless text has fingerprint 0 and
    groups like any other. A row without a doc_id links nothing; it gets the component of the
    documents with its own fingerprint, or null.
    """
    prints = docs.select(F.col("doc_id").cast("long"), fingerprint(F.col("text"), shingle).alias("fingerprint")).checkpoint()
    nodes = prints.where("doc_id IS NOT NULL").groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    groups = (
        nodes.join(_close_nodes(nodes, distance), "node", "left")
        .select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    )
    return prints.join(groups, "fingerprint", "left").select("doc_id", "fingerprint", "component_id")


def without_near_copies(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """Keep one row of each group that chains of close fingerprints connect.

    It is the one with the smallest doc_id; rows without a doc_id come last. Rows are told apart by
    doc_id and text, so different texts under one doc_id, or under none, are grouped by what they say.
    """
    keys = {"_key": F.xxhash64("doc_id", "text"), "_key2": F.xxhash64(F.lit(1), "text", "doc_id")}
    place = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "_key", "_key2")
    prints = docs.select("doc_id", fingerprint(F.col("text"), shingle).alias("fingerprint"), *[key.alias(name) for name, key in keys.items()])
    firsts = prints.groupBy("fingerprint").agg(F.min(place).alias("first")).withColumn("node", F.col("fingerprint")).checkpoint()
    groups = firsts.join(_close_nodes(firsts, distance), "node", "left").groupBy(F.coalesce("component", "node")).agg(F.min("first").alias("first"))
    kept = docs.withColumns(keys).join(groups.select("first._key", "first._key2"), ["_key", "_key2"], "left_semi")
    return kept.groupBy("_key", "_key2").agg(F.min(F.struct(*docs.columns)).alias("row")).select("row.*")
