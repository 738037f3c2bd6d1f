"""Judge text quality by many weak rules instead of demanding that each one passes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainlens.llm.weak_supervision import VoteModel, fit_votes
from chainlens.llm.words import Texts, chunks, mix, windows

#: Symbols that running text hardly uses.
SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 5

COUNTS = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
    "n_lines", "n_capitals", "n_marks", "n_echoes",
)


def _per_text(owner: np.ndarray, n: int) -> np.ndarray:
    return np.bincount(owner, minlength=n)


def _distinct(keys: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    """How many distinct keys each text has."""
    _, at = np.unique(mix(keys + mix(owner.astype(np.uint64) + np.uint64(1))), return_index=True)
    return _per_text(owner[at], n)


def _count(column: pa.Array) -> list[np.ndarray]:
    texts = Texts(column)
    n, data, owner, words = len(texts), texts.data, texts.owner(), texts.words()

    breaks = np.flatnonzero(data == 10)
    starts = np.union1d(texts.offsets[:-1], breaks + 1)
    ends = np.append(starts[1:], len(data))
    ends -= (ends > starts) & (data[np.maximum(ends, 1) - 1] == 10) if len(data) else 0
    held = np.searchsorted(texts.starts, ends) > np.searchsorted(texts.starts, starts)
    starts, ends = starts[held], ends[held]
    line_owner = np.searchsorted(texts.offsets, starts, side="right") - 1
    n_lines = _per_text(line_owner, n)

    repeated = np.zeros(len(words) + 1, np.int64)
    at = np.arange(max(0, len(words) - REPEAT_WINDOW + 1))
    at = at[owner[at] == owner[at + REPEAT_WINDOW - 1]] if len(at) else at
    if len(at):
        keys = mix(windows(words, REPEAT_WINDOW)[at] + mix(owner[at].astype(np.uint64) + np.uint64(1)))
        _, group, count = np.unique(keys, return_inverse=True, return_counts=True)
        twice = at[count[group] > 1]
        repeated[twice] += 1
        repeated[twice + REPEAT_WINDOW] -= 1
    repeated = np.cumsum(repeated[:-1]) > 0
    echo = np.flatnonzero((words[1:] == words[:-1]) & (owner[1:] == owner[:-1])) + 1
    return [
        np.diff(texts.first),
        texts.count(texts.filled & ((data & 0xC0) != 0x80)),
        texts.count(np.isin(data, np.frombuffer(SYMBOLS, np.uint8))),
        n_lines - _distinct(texts.hashes(starts, ends), line_owner, n),
        _per_text(owner[repeated], n),
        n_lines,
        texts.count((data >= 65) & (data <= 90)),
        texts.count((data == 33) | (data == 63)),
        _per_text(owner[echo], n),
    ]


def text_counts(text: Column) -> Column:
    """Counts over a whole text as a struct of ``COUNTS``; all zero for null and empty texts.

    n_words: runs of characters other than ASCII white space. word_chars: characters in them.
    n_symbols: characters of ``SYMBOLS``. n_dup_lines: lines with a word that equal an earlier one.
    n_repeat_words: words in any five-word window that the text holds twice or more.
    n_lines: lines with a word. n_capitals: letters A-Z. n_marks: exclamation and question marks.
    n_echoes: words equal to the word before them.
    """

    def each(texts: pa.Array) -> pa.Array:
        parts = [_count(texts[part]) for part in chunks(texts)]
        columns = [np.concatenate(column) for column in zip(*parts)] if parts else [np.zeros(0, int)] * len(COUNTS)
        return pa.StructArray.from_arrays([pa.array(column, pa.int64()) for column in columns], names=list(COUNTS))

    return F.arrow_udf(each, ", ".join(f"{name} long" for name in COUNTS))(text)


def quality_votes(counts: str) -> list[Column]:
    """The rules' votes on a struct of ``text_counts``.

    Kinds of junk differ, so a rule against one kind abstains on all else; two rules vote for the
    look of running text. Texts under ten words give the rules too little to go on.
    """
    n = {name: F.col(f"{counts}.{name}") for name in COUNTS}
    words, chars = n["n_words"], n["word_chars"]
    bad = [
        100 * n["n_repeat_words"] > 20 * words,
        8 * n["n_symbols"] > words,
        100 * n["n_capitals"] > 30 * chars,
        (chars > 14 * words) | (chars < 2 * words),
        (n["n_lines"] > 2) & (100 * n["n_dup_lines"] > 40 * n["n_lines"]),
        8 * n["n_echoes"] > words,
        5 * n["n_marks"] > words,
    ]
    plain = (50 * n["n_symbols"] < words) & (50 * n["n_echoes"] < words) & (10 * n["n_repeat_words"] < words)
    good = [
        plain & (100 * n["n_capitals"]).between(0.2 * chars, 10 * chars),
        plain & chars.between(3.5 * words, 8 * words),
    ]
    votes = [F.when(rule, -1) for rule in bad] + [F.when(rule, 1) for rule in good]
    return [F.when(words < 10, 0).otherwise(F.coalesce(vote, F.lit(0))) for vote in votes]


def judge_quality(docs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Add the counts of each text, base_failed, the probability that it is good, and kept.

    base_failed marks texts under ten words or with over a fifth of their words in repeated
    five-word windows. kept is false for these and for texts whose probability is under
    ``threshold``. The texts are read twice: once to estimate the rules' accuracies from all of
    them, once to judge; nothing is shuffled but the counts of votes. Every row is returned, a null
    text as one without words; columns that already have one of the new names are replaced.
    """
    counted = docs.select("text").select(text_counts(F.col("text")).alias("counts"))
    model: VoteModel = fit_votes(counted, quality_votes("counts"))
    judged = docs.withColumn("_counts", text_counts(F.col("text")))
    judged = judged.withColumns({name: F.col(f"_counts.{name}") for name in COUNTS} | {"quality": model.probability(quality_votes("_counts"))})
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return judged.drop("_counts").withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= threshold))


def good_documents(docs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that ``judge_quality`` keeps, each with its own columns as they were.

    Columns named like the judgement's pass through unchanged, repeated rows are judged alike, and
    a null text is rejected as one without words.
    """
    rest = [name for name in docs.columns if name != "text"]
    judged = judge_quality(docs.select("text", F.struct(*rest).alias("_rest")), threshold)
    return judged.where("kept").select("text", "_rest.*").select(*docs.columns)
