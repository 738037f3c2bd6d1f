"""A text quality classifier trained on the verdicts of heuristic labellers."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlens.llm.quality_rules import quality_votes, text_counts
from chainlens.llm.weak_supervision import fit_votes
from chainlens.llm.words import Texts, chunks

BITS = 16
#: The last weight belongs to words that repeat the one before; all others to hashed byte triples.
_ECHO = 1 << BITS
_TRIPLE_CHUNK = 1 << 20
#: Training rows weighted at once, so that a step's arrays stay small.
_PART_ROWS = 256


def _features(texts: Texts) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashed features and the text of each, a part of the bytes at a time."""
    for at in range(0, max(0, len(texts.data) - 2), _TRIPLE_CHUNK):
        data = texts.data[at : at + _TRIPLE_CHUNK + 2].astype(np.uint32)
        code = ((data[:-2] << 16 | data[1:-1] << 8 | data[2:]) * np.uint32(2654435761)) >> np.uint32(32 - BITS)
        place = np.arange(at, at + len(code))
        owner = np.searchsorted(texts.offsets, place, side="right") - 1
        inside = place + 2 < texts.offsets[owner + 1]
        yield code[inside].astype(np.int64), owner[inside]
    words, owner = texts.words(), texts.owner()
    echo = np.flatnonzero((words[1:] == words[:-1]) & (owner[1:] == owner[:-1]))
    yield np.full(len(echo), _ECHO), owner[echo]


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turn (text, quality) rows into each text's features and their shares, times 100."""
    for batch in batches:
        for part in chunks(batch.column(0), _TRIPLE_CHUNK):
            texts = Texts(batch.column(0)[part])
            keys, count = np.zeros(0, np.int64), np.zeros(0, np.int64)
            for code, owner in _features(texts):
                found, group = np.unique(np.concatenate([keys, owner * (_ECHO + 1) + code]), return_inverse=True)
                count = np.bincount(group, np.append(count, np.ones(len(code)))).astype(np.int64)
                keys = found
            row, code = np.divmod(keys, _ECHO + 1)
            share = (100 * count / np.maximum(1, np.bincount(row, count, len(texts)))[row]).astype(np.float32)
            cuts = np.searchsorted(row, np.arange(1, len(texts)))
            columns = [pa.array([x.tobytes() for x in np.split(column, cuts)], pa.binary()) for column in (code.astype(np.int32), share)]
            yield pa.RecordBatch.from_arrays([*columns, batch.column(1)[part]], ["codes", "shares", "quality"])


def _train(steps: int):
    """Fit weights to described rows by logistic regression; one row of weights and bias."""

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, labels, n = [], [], 0
        for batch in batches:
            for at in range(0, len(batch), _PART_ROWS):
                codes, shares = ([value.as_py() for value in batch.column(i)[at : at + _PART_ROWS]] for i in (0, 1))
                row = np.repeat(np.arange(n, n + len(codes), dtype=np.int32), [len(code) // 4 for code in codes])
                parts.append((row, np.frombuffer(b"".join(codes), np.int32), np.frombuffer(b"".join(shares), np.float32)))
                n += len(codes)
            labels.append(batch.column(2).to_numpy())
        weights, bias = np.zeros(_ECHO + 1), 0.0
        if n:
            label = np.concatenate(labels)
            # Both classes weigh the same, however rare one is.
            importance = np.where(label >= 0.5, 0.5 / max(1.0, label.sum()), 0.5 / max(1.0, (1 - label).sum()))
            first, second = np.zeros(_ECHO + 2), np.zeros(_ECHO + 2)
            for step in range(1, steps + 1):
                score = sum(np.bincount(row, share * weights[code], n) for row, code, share in parts) + bias
                error = importance * (1 / (1 + np.exp(-np.clip(score, -50, 50))) - label)
                slope = sum(np.bincount(code, share * error[row], _ECHO + 1) for row, code, share in parts)
                slope = np.append(slope + 1e-4 * weights, error.sum())
                first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
                move = 0.05 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
                weights, bias = weights - move[:-1], bias - move[-1]
        yield pa.RecordBatch.from_arrays([pa.array([np.append(weights, bias).astype(np.float32).tobytes()])], ["weights"])

    return fit


def _score(weights: bytes):
    def each(column: pa.Array) -> pa.Array:
        model, out = np.frombuffer(weights, np.float32).astype(float), []
        for part in chunks(column):
            texts = Texts(column[part])
            total, count = np.zeros(len(texts)), np.zeros(len(texts))
            for code, owner in _features(texts):
                total += np.bincount(owner, model[code], len(texts))
                count += np.bincount(owner, minlength=len(texts))
            out.append(1 / (1 + np.exp(-np.clip(100 * total / np.maximum(1, count) + model[-1], -50, 50))))
        return pa.array(np.concatenate(out) if out else np.zeros(0))

    return F.arrow_udf(each, "double")


def classify_quality(docs: DataFrame, sample_rows: int = 8000, steps: int = 150, threshold: float = 0.5) -> DataFrame:
    """Add quality, the probability that a text is good, and kept, whether it reaches ``threshold``.

    Labellers vote on every text, expectation-maximisation weighs them, and the resulting
    probabilities label the training rows: at most about ``sample_rows`` distinct texts chosen by
    hash, all texts if there are fewer. All tasks choose and describe them; one task, which gets no
    more than their features, fits the weights. The trained weights (256 KB whatever the input) then score every text by itself,
    so texts on which the labellers abstain are judged too. Null and empty texts get the score of a
    text without features. Columns named quality or kept are replaced.
    """
    texts = docs.select("text")
    votes = quality_votes("counts")
    labellers = fit_votes(texts.select(text_counts(F.col("text")).alias("counts")), votes)
    share = min(1.0, sample_rows / max(1, labellers.rows))
    sample = (
        texts.where(F.length("text") > 0)
        .where(F.pmod(F.xxhash64(F.lit(1), "text"), F.lit(1 << 30)) < int(share * (1 << 30)))
        .distinct()
        .select("text", text_counts(F.col("text")).alias("counts"))
        .where("counts.n_words >= 10")
        .select("text", labellers.probability(votes).alias("quality"))
        .checkpoint()  # so that no task needs two Python workers at once
    )
    described = sample.mapInArrow(_describe, "codes binary, shares binary, quality double")
    trained = described.repartition(1).mapInArrow(_train(steps), "weights binary").first()
    weights = bytes(trained[0]) if trained else np.zeros(_ECHO + 2, np.float32).tobytes()
    return docs.withColumn("quality", _score(weights)(F.col("text"))).withColumn("kept", F.col("quality") >= threshold)
