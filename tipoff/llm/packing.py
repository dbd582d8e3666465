"""Packing of documents into token sequences, similar documents side by side."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tipoff.llm.order import running_totals
from tipoff.llm.text import mix, utf8
from tipoff.llm.tokens import byte_bpe_encoder
from tipoff.session import cut_lineage, ship_with_tasks, table_path

ship_with_tasks(__name__)

END_ID = 1
SEQUENCE_TOKENS = 2048
FEATURES = 1024
DIMENSIONS = 3
BITS = 16


def hilbert_keys(cells: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Positions along a Hilbert curve of points with ``bits``-bit coordinates.

    The curve is walked from the coarsest level down. At each level the
    coordinates' bits name a corner in Gray-code order; the finer levels are
    seen after the reflection and exchange of axes that belongs to that corner.
    """
    x = cells.astype(np.int64).copy()
    n = x.shape[1]
    for level in range(bits - 1, 0, -1):
        lower = (1 << level) - 1
        for axis in range(n):
            upper = (x[:, axis] >> level) & 1 == 1
            swap = np.where(upper, 0, (x[:, 0] ^ x[:, axis]) & lower)
            x[:, 0] = np.where(upper, x[:, 0] ^ lower, x[:, 0] ^ swap)
            x[:, axis] ^= swap
    for axis in range(1, n):
        x[:, axis] ^= x[:, axis - 1]
    flip = np.zeros(len(x), np.int64)
    for level in range(bits - 1, 0, -1):
        flip ^= np.where((x[:, -1] >> level) & 1 == 1, (1 << level) - 1, 0)
    x ^= flip[:, None]
    key = np.zeros(len(x), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in range(n):
            key = key << 1 | (x[:, axis] >> level) & 1
    return key


def document_points(documents: list[np.ndarray]) -> np.ndarray:
    """Each document's token counts, hashed to ``FEATURES`` places and projected to few dimensions."""
    directions = np.random.default_rng(0).standard_normal((FEATURES, DIMENSIONS))
    counts = np.zeros((len(documents), FEATURES))
    for row, ids in enumerate(documents):
        counts[row] = np.bincount((mix(ids.astype(np.uint64)) % np.uint64(FEATURES)).astype(np.int64),
                                  minlength=FEATURES)
    counts /= np.maximum(np.linalg.norm(counts, axis=1, keepdims=True), 1)
    return counts @ directions


def _encode(batches: Iterator[pa.RecordBatch], path: str | None) -> Iterator[pa.RecordBatch]:
    encoder = byte_bpe_encoder(path)
    for batch in batches:
        names, texts = batch["doc_id"].to_pylist(), utf8(batch["text"])
        documents = encoder.each(texts)
        for start in range(0, len(names), 256):
            some = list(islice(documents, 256))
            cells = np.clip((document_points(some) + 4) / 8, 0, 1) * (2 ** BITS - 1)
            whole = [np.append(ids, np.uint32(END_ID)) for ids in some]
            yield pa.RecordBatch.from_arrays(
                [pa.array(names[start:start + 256], pa.int64()), pa.array(hilbert_keys(cells)),
                 pa.array([len(ids) for ids in whole], pa.int64()),
                 pa.array([ids.astype("<u2" if ids.max() < 65536 else "<u4").tobytes() for ids in whole])],
                ["id", "key", "amount", "ids"])


def _cut(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows: list[tuple] = []
        for name, tokens, raw, start in zip(*(batch[c].to_pylist() for c in ("id", "amount", "ids", "start"))):
            ids = np.frombuffer(raw, "<u2" if len(raw) == 2 * tokens else "<u4").astype("<u4")
            borders = [0, *range(size - start % size, tokens, size), tokens]
            rows += [(name, a, b - a, ids[a:b].tobytes(), tokens, (start + a) // size, (start + a) % size)
                     for a, b in zip(borders, borders[1:])]
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, pa.binary() if i == 3 else pa.int64()) for i, c in enumerate(zip(*rows) if rows else [[]] * 7)],
            ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])


def pack_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   size: int = SEQUENCE_TOKENS, tokenizer: str | None = None) -> DataFrame:
    """Lay all documents end to end in an order that keeps similar ones close, and cut every ``size`` tokens.

    Returns one row per piece of a document: ``doc_id``, ``start`` (its
    document's ids before it), ``length``, ``ids`` (little-endian 32-bit),
    ``doc_tokens``, ``sequence_id`` and ``offset`` (place in that sequence).
    Only the very last sequence can be shorter than ``size``.

    Each text is encoded and gets an end id. Its hashed token counts are
    projected to a point, and documents follow a Hilbert curve through these
    points, equal ones by id. Null and empty texts consist of the end id. Ids
    of documents must be distinct; rows with a null id are left out, as
    nothing could name their pieces.
    """
    rows = docs.where(F.col(id_column).isNotNull()).select(
        F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    encoded = cut_lineage(rows.mapInArrow(lambda batches: _encode(batches, tokenizer),
                                          "id long, key long, amount long, ids binary"))
    starts = running_totals(encoded.select("id", "amount", "key"), ["key", "id"])
    return encoded.drop("key").join(starts, "id").mapInArrow(
        lambda batches: _cut(batches, size), "doc_id long, start long, length long, ids binary, doc_tokens long, "
                                             "sequence_id long, offset long")


def packed_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Every piece of every document, with a checksum in place of its ids."""
    pieces = pack_documents(spark.read.parquet(table_path(root, "documents")))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")
