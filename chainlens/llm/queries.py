"""The operators applied to whole tables, with results reduced to what is easy to compare.

Each function takes the session and the folder that holds ``<table>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlens.llm.mixing import mix_sources
from chainlens.llm.packing import pack_documents
from chainlens.llm.quality_classifier import classify_quality
from chainlens.llm.quality_rules import judge_quality
from chainlens.llm.repeated_passages import remove_repeated_passages
from chainlens.llm.secret_scan import find_secrets, list_spans
from chainlens.llm.simhash import near_duplicates
from chainlens.llm.token_files import read_token_files, write_token_files
from chainlens.llm.top_k import exact_top_k, quantize
from chainlens.llm.url_filter import UrlRule, filter_urls
from chainlens.llm.whitening import fit_whitening, fixed_point, identity_error
from chainlens.session import new_run_dir

URL_RULES = (
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_path(folder: str | None = None) -> str:
    """The byte-level BPE of a folder of public vocabularies, by default the one in TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on every page's URL."""
    return filter_urls(_table(spark, folder, "pages"), URL_RULES).select("page_id", "host", "path", "rule", "verdict", "score")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document, how many an earlier document repeats, and a digest of the rest."""
    kept = remove_repeated_passages(_table(spark, folder, "documents"), window=13)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of each document and the group it belongs to."""
    groups = near_duplicates(_table(spark, folder, "documents"), shingle=4, distance=4)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in each document: counts by form, a digest of those found by form, and all spans."""
    found = find_secrets(_table(spark, folder, "documents").select("doc_id", "text"))
    by_form = F.filter("secrets", lambda span: span["kind"] < 3)
    count = lambda kind: F.size(F.filter("secrets", lambda span: span["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        *[count(kind).alias(name) for kind, name in enumerate(("n_assign", "n_access", "n_hex"))],
        F.sha2(list_spans(by_form), 256).alias("base_sha256"),
        list_spans(F.col("secrets")).alias("spans"),
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text counts of each document and whether the weighted rules keep it."""
    judged = judge_quality(_table(spark, folder, "documents").select("doc_id", "text"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best partners of every fiftieth vector, by inner product of whole numbers."""
    vectors = _table(spark, folder, "embeddings").select("vec_id", quantize(F.col("embedding"), 256).alias("vector"))
    return exact_top_k(vectors, F.col("vec_id") % 50 == 0, k=5)


def classified_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's quality by the classifier, and whether it is kept."""
    return classify_quality(_table(spark, folder, "documents").select("doc_id", "text")).select("doc_id", "quality", "kept")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 1024 tokens."""
    return pack_documents(_table(spark, folder, "documents"), tokenizer_path(), capacity=1024, end_id=2)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix by source weights takes."""
    mix = mix_sources(_table(spark, folder, "documents"), weights=(5, 2, 1), most_copies=3)
    return mix.select("doc_id", "size", "source_size", "target", "taken", "source")


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token ids, read the files back, and say where each document lies in them."""
    files = new_run_dir(spark, "token-files")
    write_token_files(_table(spark, folder, "documents"), files, tokenizer_path(), end_id=2)
    found = read_token_files(spark, files)
    return found.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The eight strongest whitened components of every vector, with the quality of the fit."""
    vectors = _table(spark, folder, "embeddings").select("vec_id", fixed_point(F.col("embedding")).alias("x")).where("x IS NOT NULL")
    fit = fit_whitening(vectors, "x", components=8)
    if fit is None:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    rows = vectors.select("vec_id", fit.apply(F.col("x")).alias("fit")).select("vec_id", "fit.*")
    error = identity_error(rows, "whitened", len(fit.variances))
    explained = F.array(*map(F.lit, fit.explained.tolist()))
    parts = rows.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return parts.select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(fit.count).cast("long").alias("n"), F.col("deviation").cast("long").alias("deviation"),
        "whitened", F.get(explained, F.col("at")).alias("explained"), F.lit(error).alias("identity_error"),
    )
