"""Files of token ids, split into planes of bits or bytes that compress well.

A file holds the ids of many documents one after another. They are cut into
chunks of ``CHUNK_IDS``; the n-th bits (or bytes) of all ids of a chunk form its
n-th plane, and each plane is compressed by itself. High planes of small ids
are all zero and take almost no room. Behind the planes stand the documents'
ids and lengths and an index of all planes, so that any range of ids can be
read without the rest:

    "PLANES01" | planes of chunk 0, 1, ... | index (JSON, compressed) | its length, 8 bytes | "PLANES01"
"""

from __future__ import annotations

import json
import tempfile
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tipoff.llm.text import utf8
from tipoff.llm.tokens import byte_bpe_encoder
from tipoff.session import checkpoint_dir, cut_lineage, ship_with_tasks, table_path

ship_with_tasks(__name__)

MAGIC = b"PLANES01"
CHUNK_IDS = 1 << 16
END_ID = 2


def to_planes(ids: np.ndarray, bits: bool) -> np.ndarray:
    """The bit or byte planes of 32-bit ids, one row of bytes each, lowest first."""
    table = ids.astype("<u4").view(np.uint8).reshape(-1, 4)
    if not bits:
        return np.ascontiguousarray(table.T)
    return np.packbits(np.unpackbits(table, axis=1, bitorder="little").T, axis=1, bitorder="little")


def from_planes(planes: np.ndarray, count: int, bits: bool) -> np.ndarray:
    if bits:
        planes = np.packbits(np.unpackbits(planes, axis=1, count=count, bitorder="little").T, axis=1,
                             bitorder="little").T
    return np.ascontiguousarray(planes.T).view("<u4").ravel()


class TokenWriter:
    """Writes documents to an open binary stream, a chunk at a time."""

    def __init__(self, stream, bits: bool = False):
        import zstandard

        self.stream, self.bits, self.compress = stream, bits, zstandard.ZstdCompressor(3).compress
        self.waiting: list[np.ndarray] = []
        self.held = self.place = 0
        self.planes: list[list[int]] = []
        self.documents: list[int] = []
        self.lengths: list[int] = []
        self._put(MAGIC)

    def _put(self, data: bytes) -> int:
        self.stream.write(data)
        self.place += len(data)
        return len(data)

    def add(self, document: int, ids: np.ndarray) -> None:
        self.documents.append(document)
        self.lengths.append(len(ids))
        self.waiting.append(ids)
        self.held += len(ids)
        if self.held >= CHUNK_IDS:
            self._flush(self.held // CHUNK_IDS * CHUNK_IDS)

    def _flush(self, until: int) -> None:
        ids = np.concatenate([*self.waiting, np.zeros(0, np.uint32)])
        for start in range(0, until, CHUNK_IDS):
            chunk = ids[start:min(until, start + CHUNK_IDS)]
            self.planes.append([self.place, *(self._put(self.compress(p.tobytes()))
                                              for p in to_planes(chunk, self.bits))])
        self.waiting, self.held = [ids[until:]], len(ids) - until

    def close(self) -> None:
        self._flush(self.held)
        index = self.compress(json.dumps({"bits": self.bits, "documents": self.documents, "lengths": self.lengths,
                                          "planes": self.planes}).encode())
        self._put(index + len(index).to_bytes(8, "little") + MAGIC)


class TokenReader:
    """Reads any range of ids of a token file from an open binary file."""

    def __init__(self, file):
        import zstandard

        self.file, self.expand = file, zstandard.ZstdDecompressor().decompress
        end = file.seek(0, 2)
        file.seek(end - 16)
        tail = file.read(16)
        if tail[8:] != MAGIC:
            raise ValueError("not a complete token file")
        size = int.from_bytes(tail[:8], "little")
        file.seek(end - 16 - size)
        index = json.loads(self.expand(file.read(size)))
        self.bits, self.planes = index["bits"], index["planes"]
        self.documents, self.lengths = index["documents"], index["lengths"]
        self.total, self.known = sum(self.lengths), (-1, np.zeros(0, np.uint32))

    def _chunk(self, number: int) -> np.ndarray:
        if self.known[0] != number:
            place, *sizes = self.planes[number]
            self.file.seek(place)
            planes = np.stack([np.frombuffer(self.expand(self.file.read(size)), np.uint8) for size in sizes])
            self.known = number, from_planes(planes, min(CHUNK_IDS, self.total - number * CHUNK_IDS), self.bits)
        return self.known[1]

    def ids(self, start: int, stop: int) -> np.ndarray:
        parts = [self._chunk(n)[max(0, start - n * CHUNK_IDS):stop - n * CHUNK_IDS]
                 for n in range(start // CHUNK_IDS, -(-stop // CHUNK_IDS))]
        return np.concatenate([*parts, np.zeros(0, np.uint32)])


def _write(batches: Iterator[pa.RecordBatch], folder: str, path: str | None, bits: bool) -> Iterator[pa.RecordBatch]:
    store, root = fs.FileSystem.from_uri(folder)
    encoder, writer, name = byte_bpe_encoder(path), None, f"{uuid.uuid4().hex}.planes"
    for batch in batches:
        names, texts = batch["doc_id"].to_pylist(), utf8(batch["text"])
        for document, ids in zip(names, encoder.each(texts), strict=True):
            if writer is None:
                stream, first = store.open_output_stream(f"{root}/{name}"), document
                writer, total = TokenWriter(stream, bits), 0
            writer.add(document, np.append(ids, np.uint32(END_ID)))
            total += len(ids) + 1
    if writer:
        writer.close()
        stream.close()
        yield pa.RecordBatch.from_arrays([pa.array([name]), pa.array([first], pa.int64()),
                                          pa.array([total], pa.int64())], ["file", "first_id", "n_tokens"])


def write_token_files(docs: DataFrame, folder: str, id_column: str = "doc_id", text_column: str = "text",
                      tokenizer: str | None = None, bits: bool = False) -> DataFrame:
    """Encode all documents and write their ids to files in ``folder``, in ascending order of document id.

    Every task writes one file over a range of ids. Returns a row per file:
    ``file``, ``first_id``, ``start`` (ids in all files before it) and
    ``n_tokens``. Only files named there belong to the corpus: a task that was
    lost half-way or ran twice leaves another file that no row names.

    ``folder`` must exist and be open to driver and tasks through Arrow's file
    systems. Null texts count as empty and consist of the end id; rows with a
    null document id are left out.
    """
    rows = docs.where(F.col(id_column).isNotNull()).select(
        F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    files = cut_lineage(rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(
        lambda batches: _write(batches, folder, tokenizer, bits), "file string, first_id long, n_tokens long"))
    earlier = Window.orderBy("first_id").rowsBetween(Window.unboundedPreceding, -1)  # one row a file
    return files.withColumn("start", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)))


def _read(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    store, root = fs.FileSystem.from_uri(folder)
    for batch in batches:
        for name, start in zip(batch["file"].to_pylist(), batch["start"].to_pylist()):
            with store.open_input_file(f"{root}/{name}") as file:
                reader, at, rows = TokenReader(file), 0, []
                for document, length in zip(reader.documents, reader.lengths):
                    rows.append((document, start + at, length, reader.ids(at, at + length).astype("<u4").tobytes()))
                    at += length
                    if len(rows) == 1000 or document == reader.documents[-1]:
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(column) for column in zip(*rows)], ["doc_id", "start", "n_tokens", "ids"])
                        rows = []


def read_token_files(files: DataFrame, folder: str) -> DataFrame:
    """``doc_id``, ``start`` (in the whole corpus), ``n_tokens`` and ``ids`` of every document in ``files``."""
    tasks = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return files.select("file", "start").repartition(tasks, "file").mapInArrow(
        lambda batches: _read(batches, folder), "doc_id long, start long, n_tokens long, ids binary")


def work_folder(spark: SparkSession) -> str:
    """A new folder under the session's shared checkpoint folder.

    A session that names none gets a temporary folder if it runs on one machine, and is refused on a cluster.
    """
    shared = checkpoint_dir(spark)
    one_machine = spark.sparkContext.master.partition("[")[0] == "local"
    if not shared and not one_machine:
        raise ValueError("token files need a shared folder: set spark.checkpoint.dir on the session")
    shared = shared or tempfile.mkdtemp(prefix="tipoff-")
    store, root = fs.FileSystem.from_uri(shared)
    name = f"tokens-{uuid.uuid4().hex}"
    store.create_dir(f"{root}/{name}")
    return f"{shared.rstrip('/')}/{name}"


def token_file_contents(spark: SparkSession, root: str) -> DataFrame:
    """Write the ids of all documents to files and return what reading them back gives per document."""
    folder = work_folder(spark)
    files = cut_lineage(write_token_files(spark.read.parquet(table_path(root, "documents")), folder))
    return read_token_files(files, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
