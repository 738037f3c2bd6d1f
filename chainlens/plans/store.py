"""Parquet tables in a shared folder, with versioned atomic replacement.

A table is a folder ``<root>/<name>`` holding version folders ``v000001``,
``v000002``, ... Appends add files to the current version. A full replacement
writes the next version; Spark's job commit writes ``_SUCCESS`` last, so the
new version becomes current only when it is complete and readers never see a
half-written table. Older versions are left in place for recovery. Tables that
grow by block are kept in parts instead (``TableStore.parts``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from chainlens.plans.parts import PART_BLOCKS, PartedTables


class TableStore:
    """``part_blocks`` is the width of a part. ``key_parts`` is how many parts a new store deals its
    event keys to; choose it so that one part of the keys holds a few hundred MB in the end.
    """

    def __init__(self, spark: SparkSession, root: str, part_blocks: int = PART_BLOCKS, key_parts: int = 16):
        self.spark = spark
        self.root = root.rstrip("/")
        self.key_parts = key_parts
        self.parts = PartedTables(self, part_blocks)

    # -- file system helpers (Hadoop API, works for any supported scheme) --

    def _fs_path(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), p

    def _exists(self, path: str) -> bool:
        fs, p = self._fs_path(path)
        return bool(fs.exists(p))

    def folders(self, path: str) -> list[str]:
        """Names of the folders in a folder; none if it does not exist."""
        fs, p = self._fs_path(path)
        return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()] if fs.exists(p) else []

    def remove(self, path: str) -> None:
        fs, p = self._fs_path(path)
        fs.delete(p, True)

    def _versions(self, name: str, unfinished: bool = False) -> list[int]:
        """Numbers of the complete versions, or of all that were ever begun."""
        path = f"{self.root}/{name}"
        begun = [leaf for leaf in self.folders(path) if leaf.startswith("v") and leaf[1:].isdigit()]
        return sorted(int(leaf[1:]) for leaf in begun if unfinished or self._exists(f"{path}/{leaf}/_SUCCESS"))

    def _version_path(self, name: str, version: int) -> str:
        return f"{self.root}/{name}/v{version:06d}"

    # -- table operations --

    def current_path(self, name: str) -> str | None:
        versions = self._versions(name)
        return self._version_path(name, versions[-1]) if versions else None

    def exists(self, name: str) -> bool:
        return self.current_path(name) is not None

    def read(self, name: str, schema: StructType) -> DataFrame:
        """The current version of ``name``, or an empty table of ``schema``."""
        path = self.current_path(name)
        if path is None:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path)

    def append(self, name: str, df: DataFrame, sort_by: list[str] | None = None) -> None:
        """Add rows to the current version (creating the first version if needed)."""
        path = self.current_path(name) or self._version_path(name, 1)
        if sort_by:
            df = df.sortWithinPartitions(*sort_by)
        df.write.mode("append").parquet(path)

    def replace(self, name: str, df: DataFrame, sort_by: list[str] | None = None) -> str:
        """Write ``df`` as the next version; it becomes current once committed."""
        versions = self._versions(name, unfinished=True)
        path = self._version_path(name, (versions[-1] if versions else 0) + 1)
        if sort_by:
            df = df.sortWithinPartitions(*sort_by)
        df.write.mode("errorifexists").parquet(path)
        return path
