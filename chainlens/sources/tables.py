"""Parquet readers with declared schemas.

Every reader names its schema, so Spark never infers types, and returns a lazy
scan: filters and projections applied later are pushed into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlens import schemas
from chainlens.constants import JOB_INSTANCE_NAMES


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read input table ``name`` (logs, blocks, products, calls, polls, samples, node_responses)."""
    return spark.read.schema(schemas.INPUT_SCHEMAS[name]).parquet(table_path(folder, name))


def read_logs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "logs")


def read_blocks(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "blocks")


def read_products(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "products")


def read_calls(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "calls")


def read_polls(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "polls")


def read_samples(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "samples")


def read_node_responses(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "node_responses")


def relabel_samples(samples: DataFrame, names: dict[str, str] | None = None) -> DataFrame:
    """Replace each scrape target's address with the fixed instance name of its job.

    Jobs without a fixed name keep their instance. The mapping is a literal
    ``CASE`` expression, so the relabel stays a projection inside the scan stage.
    """
    names = JOB_INSTANCE_NAMES if names is None else names
    instance = F.col("instance")
    expr = None
    for job, name in names.items():
        cond = F.col("job") == F.lit(job)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    if expr is not None:
        instance = expr.otherwise(F.col("instance"))
    return samples.select("metric", "job", instance.alias("instance"), "le", "ts", "value")
