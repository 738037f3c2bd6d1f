"""Exact search for the vectors with the largest inner products, by distances to pivots."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

#: Most vectors in one block, and about how many queries meet it at once.
BLOCK_ROWS = 1024
QUERY_ROWS = 4096


def quantize(vector: Column, scale: int = 256) -> Column:
    """floor(scale * x) of each component; null if the vector or a component is null or not finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite & (F.size(vector) > 0), F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones are filled up with zeros."""
    sizes = column.value_lengths().to_numpy()
    out = np.zeros((len(column), width))
    out[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy()
    return out


def _distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    square = (vectors**2).sum(1)[:, None] + (pivots**2).sum(1) - 2 * vectors @ pivots.T
    return np.sqrt(np.maximum(square, 0))


def _key_by_pivot(pivots: np.ndarray):
    """Each vector's nearest pivot and the distance to it."""

    def each(column: pa.Array) -> pa.Array:
        far = _distances(_matrix(column, pivots.shape[1]), pivots)
        near = far.argmin(1) if len(far) else np.zeros(0, int)
        return pa.StructArray.from_arrays([pa.array(near), pa.array(far[np.arange(len(far)), near])], ["pivot", "distance"])

    return F.arrow_udf(each, "pivot long, distance double")


def _cut_blocks(width: int):
    """Consecutive vectors of one pivot, ordered by distance: an annulus around it."""

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pivot, distance, ids = (batch.column(i).to_numpy() for i in range(3))
            vectors = _matrix(batch.column(3), width)
            edges = np.flatnonzero(np.append(True, pivot[1:] != pivot[:-1]))
            cuts = [at for a, b in zip(edges, [*edges[1:], len(pivot)]) for at in range(a, b, BLOCK_ROWS)]
            rows = [
                (int(ids[a]), int(pivot[a]), distance[a], distance[b - 1], (vectors[a:b] ** 2).sum(1).max(), ids[a:b].tobytes(), vectors[a:b].tobytes())
                for a, b in zip(cuts, [*cuts[1:], len(pivot)])
            ]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows)], ["block", "pivot", "low", "high", "square", "ids", "vectors"])

    return blocks


def _search(k: int, width: int):
    """The best k of a block for each query that visits it."""

    def best(visits: pa.Table, blocks: pa.Table) -> pa.Table:
        queries, ids, scores = [], [], []
        if visits.num_rows and blocks.num_rows:
            asked = visits["query_id"].to_numpy()
            wanted = _matrix(visits["vector"].combine_chunks(), width)
            found = np.frombuffer(blocks["ids"][0].as_py(), np.int64)
            order = np.argsort(found, kind="stable")
            vectors = np.frombuffer(blocks["vectors"][0].as_py()).reshape(-1, width)
            for at in range(0, len(asked), 256):
                score = wanted[at : at + 256] @ vectors[order].T
                score[asked[at : at + 256, None] == found[order]] = -np.inf
                top = np.argsort(-score, axis=1, kind="stable")[:, :k]
                value = np.take_along_axis(score, top, 1)
                row, column = np.nonzero(value > -np.inf)
                queries.append(asked[at + row])
                ids.append(found[order][top[row, column]])
                scores.append(value[row, column].astype(np.int64))
        join = lambda parts: pa.array(np.concatenate(parts) if parts else np.zeros(0, np.int64))
        return pa.table([join(queries), join(ids), join(scores)], ["query_id", "vec_id", "score"])

    return best


def exact_top_k(vectors: DataFrame, is_query: Column, k: int = 5, pivots: int = 64) -> DataFrame:
    """The k vectors with the largest inner product with each query, ties to the smaller vec_id.

    ``vectors`` has vec_id and vector, an array of whole numbers whose products stay under 2**53;
    ``is_query``, a condition on vec_id, says which rows are queries. A row is no candidate for its own vec_id.
    Returns query_id, rank, vec_id and score. Rows with a null take no part, repeated rows count once,
    and shorter vectors are filled up with zeros.

    Vectors are keyed by their nearest pivot and the distance to it, and sorted into blocks, each an
    annulus around a pivot. A query searches the annuli that hold its own distance first. Its k-th best
    score then rules out all annuli that the triangle inequality keeps too far away; it visits the rest.
    Pivots are ``pivots`` vectors chosen by hash; they affect the speed, not the result.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<double>")).where("vec_id IS NOT NULL AND vector IS NOT NULL").distinct()
    # Of equal vectors, no query can need more than the k + 1 with the smallest ids.
    copies = W.partitionBy("vector").orderBy("vec_id")
    stored = rows.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1).drop("copy")
    width = rows.agg(F.max(F.size("vector"))).first()[0] or 1
    chosen = rows.select("vector").distinct().orderBy(F.xxhash64("vector")).limit(pivots).collect()
    centres = np.zeros((max(1, len(chosen)), width))
    for centre, row in zip(centres, chosen):
        centre[: len(row[0])] = row[0]

    key = _key_by_pivot(centres)
    blocks = (
        stored.withColumn("key", key("vector"))
        .select("key.pivot", "key.distance", "vec_id", "vector")
        .repartitionByRange("pivot", "distance")
        .sortWithinPartitions("pivot", "distance", "vec_id")
        .mapInArrow(_cut_blocks(width), "block long, pivot long, low double, high double, square double, ids binary, vectors binary")
        .checkpoint()
    )
    annuli = blocks.select("block", "pivot", "low", "high", "square").toDF("block", "pivot", "low", "high", "square")
    queries = rows.where(is_query).withColumnRenamed("vec_id", "query_id")
    salts = max(1, -(-queries.count() // QUERY_ROWS))
    salted = blocks.select("block", "ids", "vectors", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))).alias("salt"))

    def search(visits: DataFrame) -> DataFrame:
        visits = visits.select("block", F.pmod(F.xxhash64("query_id"), F.lit(salts)).cast("int").alias("salt"), "query_id", "vector")
        groups = visits.groupBy("block", "salt").cogroup(salted.groupBy("block", "salt"))
        return groups.applyInArrow(_search(k, width), "query_id long, vec_id long, score long")

    home = queries.withColumn("key", key("vector")).join(annuli, (F.col("key.pivot") == F.col("pivot")) & F.col("key.distance").between(F.col("low"), F.col("high")))
    first = search(home).checkpoint()
    ranked = W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    reached = first.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") == k).select("query_id", F.col("score").alias("reached"))

    def to_pivots(column: pa.Array) -> pa.Array:
        far = _distances(_matrix(column, width), centres)
        return pa.ListArray.from_arrays(pa.array(np.arange(len(far) + 1) * len(centres), pa.int32()), pa.array(far.ravel()))

    spread = queries.join(reached, "query_id", "left").select("query_id", "vector", "reached", F.posexplode(F.arrow_udf(to_pivots, "array<double>")("vector")).alias("pivot", "distance"))
    gap = F.greatest(F.lit(0.0), F.col("low") - F.col("distance"), F.col("distance") - F.col("high"))
    own = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    # 2 <q, x> = |q|^2 + |x|^2 - |q - x|^2; one more allows for rounding of the distances.
    bound = (own + F.col("square") - gap * gap) / 2 + 1
    visits = spread.join(annuli, "pivot").where(F.col("reached").isNull() | (bound >= F.col("reached")))
    rest = search(visits.join(home.select("query_id", "block"), ["query_id", "block"], "left_anti"))
    return first.union(rest).withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
