"""Tables kept in parts, so that a merge reads and rewrites only the parts it changes.

A part is one or more folders of Parquet files that are never altered once written. An index table
names the current folders of every part, next to numbers that belong to the same state, such as how far
a stream has been read. Writing the index's next version publishes changes to several tables at once:
readers see either all of them or none.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Mapping
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

#: One day of 2-second blocks.
PART_BLOCKS = 43_200
#: A part that has grown to more folders than this is gathered into one.
MOST_FOLDERS = 8
#: From this many rows on, a part takes new rows in a folder of their own.
FULL_PART = 5_000
INDEX = "part_index"
INDEX_SCHEMA = StructType([StructField("name", StringType()), StructField("part", LongType()), StructField("path", StringType())])


class Change(NamedTuple):
    """New folders of a table by part, and the parts whose earlier folders they replace (None: all)."""

    name: str
    folders: Mapping[int, str]
    replaced: Iterable[int] | None = ()


class Snapshot:
    """One published state of all tables. It stays readable while the next one is written."""

    def __init__(self, store, rows: Iterable):
        self.store = store
        self.folders: dict[str, dict[int, tuple[str, ...]]] = defaultdict(dict)
        self.numbers: dict[str, int] = {}
        for name, part, path in rows:
            if path is None:
                self.numbers[name] = part
            else:
                self.folders[name][part] = (*self.folders[name].get(part, ()), path)

    def read(self, name: str, schema: StructType, parts: Iterable[int] | None = None) -> DataFrame:
        """All of a table, or only the files of some parts."""
        held = self.folders.get(name, {})
        wanted = held if parts is None else [part for part in set(parts) if part in held]
        paths = [path for part in wanted for path in held[part]]
        spark = self.store.spark
        return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)

    def crowded(self, name: str, parts: Iterable[int]) -> list[int]:
        """Those of the parts that should be gathered into one folder."""
        return [part for part in parts if len(self.folders.get(name, {}).get(part, ())) > MOST_FOLDERS]


class PartedTables:
    """The parted tables of one table store."""

    def __init__(self, store, width: int = PART_BLOCKS):
        self.store, self.width = store, width
        self._made: set[str] = set()
        self._superseded: list[str] = []

    def part(self, block: str) -> Column:
        """The part of a block; rows without a block lie in part -1."""
        return F.coalesce(F.floor(F.col(block) / self.width).cast("bigint"), F.lit(-1))

    def snapshot(self) -> Snapshot:
        # One row per table and part.
        return Snapshot(self.store, self.store.read(INDEX, INDEX_SCHEMA).collect())

    def read(self, name: str, schema: StructType, parts: Iterable[int] | None = None) -> DataFrame:
        return self.snapshot().read(name, schema, parts)

    def write(self, name: str, rows: DataFrame, *order: str, gathered: bool = False) -> dict[int, str]:
        """Write rows, each into the part that its column ``part`` names, without publishing them.

        ``gathered`` says that each task has the rows of few parts already, which saves a shuffle.
        """
        folder = f"{self.store.root}/{name}/{uuid4().hex}"
        rows = rows if gathered else rows.hint("rebalance", "part")
        # Hashes and addresses are long hex texts, which zstd packs to about half.
        rows.sortWithinPartitions("part", *order).write.partitionBy("part").option("compression", "zstd").parquet(folder)
        found = {int(leaf[5:]): f"{folder}/{leaf}" for leaf in self.store.folders(folder) if leaf.startswith("part=")}
        self._made.update(found.values())
        return found

    def add(self, before: Snapshot, name: str, schema: StructType, rows: DataFrame, part: Column, touched: Iterable[int]) -> Change:
        """Write rows next to what their parts hold; ``touched`` names these parts, and crowded ones are gathered."""
        crowded = before.crowded(name, touched)
        grown = rows.select(*schema.fieldNames())
        if crowded:
            grown = grown.unionByName(before.read(name, schema, crowded))
        return Change(name, self.write(name, grown.withColumn("part", part)), crowded)

    def publish(self, before: Snapshot, changes: Iterable[Change], numbers: Mapping[str, int] | None = None) -> None:
        """Make the state ``before`` with these changes and numbers the current one.

        Folders that this object wrote are removed one publication after the one that superseded
        them, so that readers of the last state can finish. Others stay.
        """
        state, gone = {name: dict(parts) for name, parts in before.folders.items()}, []
        for name, folders, replaced in changes:
            held = state.setdefault(name, {})
            for part in list(held) if replaced is None else replaced:
                gone += held.pop(part, ())
            for part, path in folders.items():
                held[part] = (*held.get(part, ()), path)
        rows = [(name, part, path) for name, parts in state.items() for part, paths in parts.items() for path in paths]
        rows += [(name, number, None) for name, number in {**before.numbers, **(numbers or {})}.items()]
        self.store.replace(INDEX, self.store.spark.createDataFrame(rows, INDEX_SCHEMA).coalesce(1))
        for path in self._superseded:
            self.store.remove(path)
        self._superseded = [path for path in gone if path in self._made]
        self._made.difference_update(gone)
