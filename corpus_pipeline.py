"""Prepare a training corpus: filter, deduplicate, mask secrets, mix sources and pack sequences.

Each stage takes the session, the documents that the stage before it kept, and the folder of the
input tables. ``run`` writes each stage's result as Parquet in the shared checkpoint folder and
reads it again, so a lost executor never costs more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlens.llm.mixing import mixed_documents
from chainlens.llm.packing import pack_documents
from chainlens.llm.quality_rules import good_documents
from chainlens.llm.queries import tokenizer_path
from chainlens.llm.secret_scan import mask_secrets
from chainlens.llm.simhash import without_near_copies
from chainlens.session import new_run_dir


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the weighted quality rules reject."""
    return good_documents(docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents with nearly equal fingerprints, keep the one with the smallest doc_id."""
    return without_near_copies(docs, shingle=4, distance=4)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets; every document stays."""
    return mask_secrets(docs)


def mix_by_weight(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and cut documents so that sources contribute by weight, in mixing order."""
    return mixed_documents(docs, weights=(5, 2, 1), most_copies=3)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the tokenised documents in sequences of 1024 tokens."""
    return pack_documents(docs, tokenizer_path(), capacity=1024, end_id=2)


STAGES = [
    ("quality rules", keep_good_texts),
    ("near duplicates", keep_one_of_each_group),
    ("secrets", hide_secrets),
    ("mixing", mix_by_weight),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder and return the packed pieces."""
    folder = new_run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
