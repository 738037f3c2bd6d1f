"""Mix the documents of several sources so that each contributes its share of all words."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

#: Bits of a document's place in its source's order that split a source between tasks.
_BUCKET_BITS = 10


def word_count(text: Column) -> Column:
    """Words (runs of characters other than ASCII white space) of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...], most_copies: int) -> DataFrame:
    """Each source's target out of the total of all sizes: source, source_size and target.

    Sources by code point, null last, have the weights in turn. A target is the source's weight
    times one level for all, but at most ``most_copies`` times its size. The level is such that the
    targets add up to the total: with sources in the order in which a rising level reaches their
    limits, it is the first at which what is left for the others keeps within all of theirs. The
    windows run over one row per source.
    """
    place = F.row_number().over(W.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))
    rows = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("weight", weight.cast("double"))
    limit = most_copies * F.col("source_size")
    rising = W.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    before, rest, every = rising.rowsBetween(W.unboundedPreceding, -1), rising.rowsBetween(0, W.unboundedFollowing), W.partitionBy(F.lit(0))
    left = F.sum("source_size").over(every) - F.coalesce(F.sum(limit).over(before), F.lit(0))
    rows = rows.withColumn("level", left / F.sum("weight").over(rest))
    level = F.max(F.when(F.col("level") <= limit / F.col("weight"), F.col("level"))).over(every)
    return rows.select("source", "source_size", F.least(limit.cast("double"), F.col("weight") * level).alias("target"))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), most_copies: int = 3, seed: int = 0) -> DataFrame:
    """Say how much of each document a mix takes that holds as many words as all documents.

    Weighted fair queueing: a source's documents queue in an order shuffled by hash, up to
    ``most_copies`` times over, and each copy's virtual finish time is the source's words so far
    divided by the source's target. Read in this order, sources keep their shares all along. As the
    targets add up to the budget, the mix is full at time 1 and is truncated there; the copy that
    crosses this line is cut.

    Returns doc_id, source, size, source_size, target, copies (an array of words and finish_time of
    each copy taken) and taken, the words of all copies. Other columns are not read. The result does
    not depend on how the rows are partitioned. A null text has no words, and a document without
    words is never taken. Rows with the same doc_id and source follow one another, and so do
    rows without a doc_id that have the same text and source.
    """
    queued = _queue(_sized(docs, seed).checkpoint(), weights, most_copies)
    taken = F.aggregate("copies", F.lit(0).cast("long"), lambda total, c: total + c["words"])
    return queued.select("doc_id", "source", "size", "source_size", "target", "copies", taken.alias("taken"))


def _sized(docs: DataFrame, seed: int, *carried: Column) -> DataFrame:
    """Size and place in the shuffled order of each document, with columns to carry along.

    Documents without a doc_id are placed by their text, so they spread over the order too.
    """
    name = lambda column: F.xxhash64(F.lit(seed), F.col(column), F.col("source"))
    order = F.when(F.col("doc_id").isNull(), name("text")).otherwise(name("doc_id"))
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), order.alias("order"), *carried)
    return sized.withColumn("bucket", F.shiftright("order", 64 - _BUCKET_BITS))


def _queue(sized: DataFrame, weights: tuple[int, ...], most_copies: int) -> DataFrame:
    """Add source_size, target and copies to each row of ``_sized``; carried columns settle ties."""
    carried = sized.columns[4:-1]

    # A large source is cut into buckets; words queued in earlier buckets come from their totals.
    buckets = sized.groupBy("source", "bucket").agg(F.sum("size").alias("bucket_size"))
    earlier = W.partitionBy("source").orderBy("bucket").rowsBetween(W.unboundedPreceding, -1)
    buckets = buckets.withColumn("earlier", F.coalesce(F.sum("bucket_size").over(earlier), F.lit(0)))
    targets = source_targets(buckets.select("source", F.col("bucket_size").alias("size")), weights, most_copies)
    a, b, c = sized.alias("a"), buckets.alias("b"), targets.alias("c")
    starts = b.join(c, F.col("b.source").eqNullSafe(F.col("c.source"))).select("b.source", "bucket", "earlier", "source_size", "target").alias("s")
    queued = a.join(starts, F.col("a.source").eqNullSafe(F.col("s.source")) & (F.col("a.bucket") == F.col("s.bucket")))

    in_bucket = W.partitionBy("a.source", "a.bucket").orderBy("order", "doc_id", "size", *carried).rowsBetween(W.unboundedPreceding, -1)
    queued = queued.withColumn("start", F.col("earlier") + F.coalesce(F.sum("size").over(in_bucket), F.lit(0)))

    def copy(n: int) -> Column:
        start = F.col("start") + n * F.col("source_size")
        words = F.greatest(F.lit(0), F.least(F.col("size"), F.round("target").cast("long") - start))
        return F.struct(words.alias("words"), F.try_divide(start + F.col("size"), "target").alias("finish_time"))

    copies = F.filter(F.array(*map(copy, range(most_copies))), lambda c: c["words"] > 0)
    return queued.select("doc_id", "a.source", "size", "source_size", "target", copies.alias("copies"), *carried)


def mixed_documents(
    docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), most_copies: int = 3, seed: int = 0
) -> DataFrame:
    """The mix itself: rows of ``docs`` as often as taken, in the order of their finish times.

    The last copy of a source may be cut; its words are then joined by single spaces and n_chars,
    where there is such a column, is counted anew. Takes the options of ``mix_sources``.
    Each row carries its own copies, so rows may share a doc_id or have none.
    """
    queued = _queue(_sized(docs, seed, F.struct(*docs.columns).alias("document")), weights, most_copies)
    rows = queued.select("document.*", F.col("size").alias("_size"), F.explode("copies").alias("_copy"))
    words = F.regexp_extract_all("text", F.lit(r"[^\x20\x09-\x0D]+"), F.lit(0))
    whole = F.col("_copy.words") == F.col("_size")
    text = F.when(whole, F.col("text")).otherwise(F.concat_ws(" ", F.slice(words, F.lit(1), F.col("_copy.words").cast("int"))))
    rows = rows.withColumn("text", text)
    if "n_chars" in docs.columns:
        rows = rows.withColumn("n_chars", F.when(whole, F.col("n_chars")).otherwise(F.length("text")))
    return rows.orderBy("_copy.finish_time", "doc_id").select(*docs.columns)
