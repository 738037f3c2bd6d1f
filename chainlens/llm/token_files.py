"""Write a corpus as token ids in binary files that a trainer can read at any position.

A file holds chunks of ``CHUNK_IDS`` ids; only the last may be shorter. The ids of a chunk are unsigned
32-bit numbers, cut into four planes: the lowest bytes of all ids, then the next bytes, and so on. Bytes
of one plane resemble each other, and the upper planes are nearly empty, so each is compressed with
zstandard on its own. After the chunks comes the chunk index, the place where each plane ends as
unsigned 64-bit numbers, then the number of ids, also in 64 bits, and ``MAGIC``. All numbers are little-endian.
"""

from __future__ import annotations

import posixpath
from collections.abc import Iterator
from uuid import uuid4

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from chainlens.llm.packing import load_tokenizer

CHUNK_IDS = 1 << 16
PLANES = 4
MAGIC = b"idplanes"
#: About how many bytes of ids are handed to Spark at once.
BATCH_BYTES = 8 << 20


class TokenWriter:
    """Writes ids to an open binary file; ``close`` completes it."""

    def __init__(self, sink):
        self.sink, self.count = sink, 0
        self._waiting: list[np.ndarray] = []
        self._ends: list[int] = []
        self._at = 0

    def add(self, ids: np.ndarray) -> None:
        self._waiting.append(ids)
        before, self.count = self.count // CHUNK_IDS, self.count + len(ids)
        if self.count // CHUNK_IDS > before:
            ids = np.concatenate(self._waiting)
            whole = len(ids) // CHUNK_IDS * CHUNK_IDS
            for at in range(0, whole, CHUNK_IDS):
                self._chunk(ids[at : at + CHUNK_IDS])
            self._waiting = [ids[whole:]]

    def _chunk(self, ids: np.ndarray) -> None:
        for plane in ids.astype("<u4").view(np.uint8).reshape(-1, PLANES).T:
            data = zstandard.compress(plane.tobytes())
            self.sink.write(data)
            self._at += len(data)
            self._ends.append(self._at)

    def close(self) -> None:
        if self.count % CHUNK_IDS:
            self._chunk(np.concatenate(self._waiting))
        self.sink.write(np.array([*self._ends, self.count], "<u8").tobytes() + MAGIC)
        self.sink.close()


class TokenReader:
    """Reads any range of ids of a file, and of the file no more than the chunks that hold them."""

    def __init__(self, source):
        self.source = source
        size, tail = source.size(), 8 + len(MAGIC)
        trailer = source.read_at(tail, size - tail)
        if trailer[8:] != MAGIC:
            raise ValueError("not a complete file of token ids")
        self.count = int.from_bytes(trailer[:8], "little")
        entries = -(-self.count // CHUNK_IDS) * PLANES
        ends = np.frombuffer(source.read_at(8 * entries, size - tail - 8 * entries), "<u8")
        self._edges = np.append(0, ends.astype(np.int64))
        self._last: tuple[int, np.ndarray] = (-1, np.zeros(0, "<u4"))

    def _chunk(self, number: int) -> np.ndarray:
        if self._last[0] != number:
            edges = self._edges[number * PLANES : (number + 1) * PLANES + 1]
            data = self.source.read_at(int(edges[-1] - edges[0]), int(edges[0]))
            planes = [zstandard.decompress(data[a:b]) for a, b in zip(edges - edges[0], edges[1:] - edges[0])]
            ids = np.stack([np.frombuffer(plane, np.uint8) for plane in planes], axis=1)
            self._last = number, np.ascontiguousarray(ids).view("<u4").ravel()
        return self._last[1]

    def ids(self, start: int, stop: int) -> np.ndarray:
        """The ids from ``start`` up to ``stop``."""
        first = start // CHUNK_IDS
        parts = [self._chunk(number) for number in range(first, -(-stop // CHUNK_IDS))]
        held = np.concatenate(parts) if len(parts) > 1 else parts[0] if parts else np.zeros(0, "<u4")
        return held[start - first * CHUNK_IDS : stop - first * CHUNK_IDS]


def _encode_into(folder: str, tokenizer: str, end_id: int):
    """Write a task's texts to a file of its own; say where in it each document lies."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, out, own = f"{TaskContext.get().partitionId():08d}-{uuid4().hex}", None, load_tokenizer(tokenizer)
        for batch in batches:
            if out is None:
                files, path = FileSystem.from_uri(folder)
                files.create_dir(path, recursive=True)
                out = TokenWriter(files.open_output_stream(f"{path}/{name}"))
            starts, counts = [], []
            for text in batch.column(1):
                ids = np.array([*own.encode(text.as_py() or "", allowed_special="all"), end_id], "<u4")
                starts.append(out.count)
                counts.append(len(ids))
                out.add(ids)
            columns = [batch.column(0), pa.array([name] * len(batch)), pa.array(starts, pa.int64()), pa.array(counts, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "file", "first", "n_tokens"])
        if out is not None:
            out.close()

    return write


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 2) -> None:
    """Write the ids of all documents, in ascending order of doc_id, to a new folder.

    ``folder`` must lie where all executors can write, and ``tokenizer`` names a rank file that they can
    read. Each document is its ids and ``end_id``; a null text counts as empty. Rows without a doc_id come
    first, and rows that share one are ordered by text. A task writes one file under ``ids``. The table
    ``documents`` is committed last and names the files that count, so what a lost executor left is ignored.
    """
    rows = docs.select("doc_id", "text", F.xxhash64("text").alias("tie"))
    ordered = rows.repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie").select("doc_id", "text")
    schema = f"doc_id {dict(docs.dtypes)['doc_id']}, file string, first long, n_tokens long"
    ordered.mapInArrow(_encode_into(posixpath.join(folder, "ids"), tokenizer, end_id), schema).write.parquet(posixpath.join(folder, "documents"))


def _decode_from(folder: str):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, reader = None, None
        for batch in batches:
            found, size, begin = [], 0, 0
            for at, (file, first, count) in enumerate(zip(*(batch.column(i).to_pylist() for i in (2, 3, 4))), 1):
                if file != name:
                    files, path = FileSystem.from_uri(folder)
                    name, reader = file, TokenReader(files.open_input_file(f"{path}/{file}"))
                found.append(reader.ids(first, first + count).tobytes())
                size += 4 * count
                if size > BATCH_BYTES or at == len(batch):
                    rows = batch.slice(begin, at - begin)
                    yield pa.RecordBatch.from_arrays([rows.column(0), rows.column(1), pa.array(found, pa.binary())], ["doc_id", "start", "ids"])
                    found, size, begin = [], 0, at

    return read


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of a folder of token files: doc_id, start and ids.

    start counts the ids of all documents before it; ids are unsigned 32-bit little-endian numbers, one
    after the other. Neighbouring documents are read by one task, chunk by chunk.
    """
    documents = spark.read.parquet(posixpath.join(folder, "documents"))
    # One row for each file.
    files = documents.groupBy("file").agg(F.sum("n_tokens").alias("size")).withColumn(
        "before", F.coalesce(F.sum("size").over(W.orderBy("file").rowsBetween(W.unboundedPreceding, -1)), F.lit(0))
    )
    placed = documents.join(F.broadcast(files), "file").select("doc_id", (F.col("before") + F.col("first")).alias("start"), "file", "first", "n_tokens")
    ordered = placed.repartitionByRange(max(1, files.count()), "start").sortWithinPartitions("start")
    return ordered.mapInArrow(_decode_from(posixpath.join(folder, "ids")), f"doc_id {dict(documents.dtypes)['doc_id']}, start long, ids binary")
