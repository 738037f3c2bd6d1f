"""Hash trees over a dataset: one for each source, joined under a single root.

A tree's leaves are the digests of its rows in order. On every level each run of ``arity`` neighbours
becomes one digest, until one is left. With the digests beside its way to the root, a row can be checked
alone: whoever holds the root needs neither the other rows nor trust in whoever sent this one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from chainlens.operators.sequence import numbered

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
#: Most neighbours that climb together in one task; so many rows fit in the memory of Spark's windows.
BLOCK_ROWS = 4096


def digest_of(*values: Column) -> Column:
    """SHA-256 of values, each written as the length of its UTF-8 form in bytes, a colon and the form.

    A null is written as ``-``, so no two different lists of values are written alike.
    """
    texts = [value.cast("string") for value in values]
    written = [F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts]
    return F.sha2(F.concat(*written), 256)


def _climb(nodes: DataFrame, arity: int) -> DataFrame:
    """Climb as many levels as a block allows.

    ``nodes`` has tree, place (from 0 in its tree), size (nodes in the tree) and digest. Added are block,
    blocks (how many the tree has), path, and top, the digest of the whole block on the row of its first
    node. path has an item for each level on which the tree still had several nodes: the digests to the
    left and to the right in the run.
    A node on a higher level is kept on the row of its first descendant, so its neighbours stand a fixed
    number of rows away.
    """
    levels = 1
    while arity ** (levels + 1) <= BLOCK_ROWS:
        levels += 1
    place, size = F.col("place"), F.col("size")
    # As one column, tree and number together decide the task, so a large tree is not left in one.
    block = F.struct("tree", F.floor(place / arity**levels).alias("number"))
    rows = nodes.withColumn("block", block).withColumn("top", F.col("digest"))
    ordered = W.partitionBy("block").orderBy("place")
    for level in range(levels):
        step = arity**level
        slot = F.floor(place / step) % arity
        left = [F.when(slot >= k, F.lag("top", k * step).over(ordered)) for k in range(arity - 1, 0, -1)]
        right = [F.when((slot + k < arity) & (place + k * step < size), F.lead("top", k * step).over(ordered)) for k in range(1, arity)]
        rows = rows.withColumns({"_left": F.concat_ws("", *left), "_right": F.concat_ws("", *right)})
        stands = (place % step == 0) & (size > step)
        parent = F.when(size > step, F.sha2(F.concat("top", "_right"), 256)).otherwise(F.col("top"))
        rows = rows.withColumns({f"_level_{level}": F.when(stands, F.struct("_left", "_right")), "top": F.when(place % (step * arity) == 0, parent)})
    own = [F.last(f"_level_{level}", ignorenulls=True).over(ordered) for level in range(levels)]
    path = F.filter(F.array(*own), lambda siblings: siblings.isNotNull()).cast("array<struct<left: string, right: string>>")
    blocks = F.floor((size - 1) / arity**levels) + 1
    return rows.select(*nodes.columns, "block", blocks.alias("blocks"), "top", path.alias("path"))


def _trees(leaves: DataFrame, arity: int) -> tuple[DataFrame, DataFrame]:
    """The leaves with their whole path, and the root of each tree (tree, digest)."""
    climbed, nodes, growing = [], leaves, True
    while growing:
        climbed.append(_climb(nodes, arity))
        tops = climbed[-1].where("top IS NOT NULL")
        nodes = tops.select("tree", F.col("block.number").alias("place"), F.col("blocks").alias("size"), F.col("top").alias("digest")).checkpoint()
        growing = bool(nodes.where("size > 1").take(1))
    rows = climbed.pop()
    while climbed:
        above = rows.select(F.struct("tree", F.col("place").alias("number")).alias("block"), F.col("path").alias("_above"))
        rows = climbed.pop().join(above, "block").withColumn("path", F.concat("path", "_above")).drop("_above")
    return rows.select(*leaves.columns, "path"), nodes.select("tree", "digest")


def merkle_manifest(docs: DataFrame, fields: tuple[str, ...] = FIELDS, source: str = "source", order: str = "doc_id", arity: int = 3, keep: tuple[str, ...] = ()) -> DataFrame:
    """Each row's leaf, the roots above it, and the digests that lead from the leaf to the root.

    Leaves are digests of ``fields`` and stand in ``order`` within their source; a last run may be
    shorter. The sources' roots in order of source (null first, by bytes) are the leaves of one more tree.
    Returns ``order``, source, the columns in ``keep``, leaf, subroot, root and path, with a row for each
    row of ``docs``. Rows that tie in ``order`` stand by their digest. An empty table gives no rows.
    """
    tree = F.coalesce(F.concat(F.lit("1"), F.col(source).cast("string")), F.lit("0"))
    leaves = docs.select(F.struct(order, source, *keep).alias("row"), tree.alias("tree"), F.col(order).alias("_order"), digest_of(*map(F.col, fields)).alias("digest"))
    placed = numbered(leaves, ["tree", "_order", "digest"], out="at")
    trees = placed.groupBy("tree").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("size"))
    placed = placed.join(trees, "tree").select("row", "tree", (F.col("at") - F.col("first")).alias("place"), "size", "digest")
    rows, roots = _trees(placed, arity)

    sources = numbered(roots.select(F.col("tree").alias("name"), "digest"), ["name"], out="at")
    total = sources.count()
    upper = sources.select("name", F.lit("").alias("tree"), (F.col("at") - 1).alias("place"), F.lit(total).cast("long").alias("size"), "digest")
    upper, root = _trees(upper, arity)
    above = upper.select(F.col("name").alias("tree"), F.col("digest").alias("subroot"), F.col("path").alias("_above"))
    found = rows.join(above, "tree").withColumn("root", F.lit(root.first().digest if total else None))
    return found.select("row.*", F.col("digest").alias("leaf"), "subroot", "root", F.concat("path", "_above").alias("path"))


def proof_digest(path: Column) -> Column:
    """SHA-256 of all digests of a path, level by level, from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda level: F.concat(level["left"], level["right"])), ""), 256)


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf leads to along a path."""
    return F.aggregate(path, leaf, lambda digest, level: F.sha2(F.concat(level["left"], digest, level["right"]), 256))


def audit_documents(docs: DataFrame, received: str = "received", fields: tuple[str, ...] = FIELDS, **options) -> DataFrame:
    """Check copies of rows against the tree over the rows themselves.

    ``received`` is a struct column with a copy of the row's ``fields``, as it came back from elsewhere; a
    null is a copy that is missing, which has no folded root and fails. Adds to ``merkle_manifest`` the
    folded_root that the copy leads to and verified, whether this is the root. Takes its other options.
    """
    copy = F.when(F.col(received).isNotNull(), digest_of(*[F.col(f"{received}.{name}") for name in fields]))
    manifest = merkle_manifest(docs.withColumn("_copy", copy), fields, keep=("_copy",), **options)
    folded = manifest.withColumn("folded_root", fold(F.col("_copy"), F.col("path"))).drop("_copy")
    return folded.withColumn("verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)))
