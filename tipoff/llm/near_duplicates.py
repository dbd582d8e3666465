"""Near-duplicate documents by weighted Jaccard similarity of their word runs."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tipoff.llm.bagminhash import SLOTS, signatures
from tipoff.llm.components import connected_components, forest, stored
from tipoff.llm.text import chunks, mix, shingle_hashes, utf8, words
from tipoff.session import cut_lineage, ship_with_tasks, table_path

ship_with_tasks(__name__)

BAND_SLOTS = 4
BLOCK_DOCS = 128
BLOCK_BYTES = 2_000_000
FEW_MEMBERS = 500_000
COLUMN_SLICE = 16_384


def bags(texts: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct word-run hashes of each text in order, their counts, and the distinct runs per text."""
    runs, sizes = shingle_hashes(texts, width)
    owner = np.repeat(np.arange(len(texts)), sizes)
    runs = runs[np.lexsort((runs, owner))]
    new = np.ones(len(runs), bool)
    new[1:] = (runs[1:] != runs[:-1]) | (owner[1:] != owner[:-1])
    first = np.flatnonzero(new)
    return runs[first], np.diff(first, append=len(runs)), np.bincount(owner[first], minlength=len(texts))


def _sketch(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """Each document's content hash, length and band keys."""
    for batch in batches:
        texts, ids = utf8(batch["text"]), batch["doc_id"].to_pylist()
        for start, end in chunks(texts):
            part = texts[start:end]
            times = signatures(*bags(part, width)).view(np.uint64)
            keys = np.zeros((len(part), SLOTS // BAND_SLOTS), np.uint64)
            for k in range(BAND_SLOTS):
                keys = mix(keys + times[:, k::BAND_SLOTS])
            keys = mix(keys + np.arange(keys.shape[1], dtype=np.uint64)).view(np.int64)
            said = [words(text) for text in part]
            content = [hashlib.blake2b(b" ".join(w) if w else b"\n%d" % (i or 0), digest_size=16).digest()
                       for w, i in zip(said, ids[start:end])]
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[start:end], pa.int64()), pa.array(content, pa.binary()), pa.array(map(len, part), pa.int64()),
                 pa.array([k if w else [] for k, w in zip(keys.tolist(), said)], pa.list_(pa.int64()))],
                ["doc_id", "content", "size", "bands"])


def overlap(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """How many elements each set on the left shares with each on the right."""
    both = left + right
    values, column = np.unique(np.concatenate([*both, np.zeros(0, np.uint64)]), return_inverse=True)
    row = np.repeat(np.arange(len(both)), [len(x) for x in both])
    shared = np.bincount(column, minlength=len(values)) > 1
    place = np.cumsum(shared) - 1
    row, column = row[shared[column]], place[column[shared[column]]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    found = np.zeros((len(left), len(right)), np.float32)
    for start in range(0, int(shared.sum()), COLUMN_SLICE):
        a, b = np.searchsorted(column, [start, start + COLUMN_SLICE])
        table = np.zeros((len(both), COLUMN_SLICE), np.float32)
        table[row[a:b], column[a:b] - start] = 1
        found += table[:len(left)] @ table[len(left):].T
    return found


def _sets(texts: list[bytes], width: int) -> list[np.ndarray]:
    """Multisets of word runs as sets: the n-th copy of a run is an element of its own."""
    runs, counts, sizes = bags(texts, width)
    copy = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    elements = mix(np.repeat(runs, counts) + copy.astype(np.uint64))
    owner = np.repeat(np.repeat(np.arange(len(texts)), sizes), counts)
    return np.split(elements, np.cumsum(np.bincount(owner, minlength=len(texts)))[:-1])


def _similar(sets: list[np.ndarray], rows: np.ndarray, columns: np.ndarray, threshold: float) -> np.ndarray:
    """Which multisets in ``rows`` and ``columns`` are similar enough, as a symmetric table of all."""
    sizes = np.array([len(x) for x in sets], float)
    shared = overlap([sets[i] for i in rows], [sets[i] for i in columns])
    linked = np.zeros((len(sets), len(sets)), bool)
    linked[np.ix_(rows, columns)] = shared / (sizes[rows][:, None] + sizes[columns] - shared) >= threshold
    linked |= linked.T
    np.fill_diagonal(linked, False)
    return linked


LINKS = "a long, b long, lead long"


def _links(pairs: np.ndarray, ids: np.ndarray, rest: np.ndarray, leads: np.ndarray) -> pa.Table:
    """Linked ids, then the ids that are not tied to the lead of their group."""
    return pa.table({"a": np.concatenate([ids[pairs[:, 0]], ids[rest]]),
                     "b": pa.array([*ids[pairs[:, 1]].tolist(), *[None] * len(rest)], pa.int64()),
                     "lead": pa.array([*[None] * len(pairs), *leads[rest].tolist()], pa.int64())})


def _compare_block(block: pa.Table, width: int, threshold: float) -> pa.Table:
    """Links that connect all similar documents of a block.

    A block of a large group also says which of its documents nothing ties to the
    group's lead. Only these can have links to other blocks that matter.
    """
    ids, first = np.unique(block["doc_id"].to_numpy(), return_index=True)
    leads, parted = block["lead"].to_numpy()[first], block["parts"].to_numpy()[first] > 1
    every = np.arange(len(ids))
    linked = _similar(_sets(utf8(block["text"].take(first)), width), every, every, threshold)
    pairs = forest(linked)
    tied, rest = {int(leads[0])}, every[:0]
    if parted.any():
        before = 0
        while len(tied) > before:
            before = len(tied)
            tied |= set(ids[linked[np.isin(ids, list(tied))].any(axis=0)].tolist())
        rest = np.flatnonzero(~np.isin(ids, list(tied)))
    return _links(pairs, ids, rest, leads)


def _compare_rest(tile: pa.Table, width: int, threshold: float) -> pa.Table:
    """Links between documents that are not tied to their group's lead and a block of the group."""
    ids, asked = tile["doc_id"].to_numpy(), tile["asked"].to_numpy(zero_copy_only=False)
    rows, columns = np.flatnonzero(asked), np.flatnonzero(~asked)
    sets = _sets(utf8(tile["text"]), width)
    linked = _similar(sets, rows, columns, threshold) if len(rows) and len(columns) else np.zeros((len(ids),) * 2, bool)
    return _links(forest(linked), ids, rows[:0], ids)


def _with_texts(docs: DataFrame, members: DataFrame) -> DataFrame:
    """Documents with their rows in ``members``, which is sent to all tasks if it has few rows."""
    few = members.count() <= FEW_MEMBERS
    return docs.join(F.broadcast(members) if few else members, "doc_id")


def _group_links(docs: DataFrame, members: DataFrame, width: int, threshold: float) -> DataFrame:
    """Links (a, b) that connect all similar documents of each group of ``members`` (lead, doc_id, size).

    A group is dealt into blocks of about ``BLOCK_DOCS`` documents, each with the
    group's lead, and small groups share blocks. Documents of large groups that
    are not tied to the lead are then compared with all blocks of the group. So the
    work grows with the size of a group of copies, and not with its square.
    """
    sizes = members.groupBy("lead").agg(F.count("*").alias("n"), F.sum("size").alias("bytes"))
    parts = F.greatest(F.ceil(F.col("n") / BLOCK_DOCS), F.ceil(F.col("bytes") / BLOCK_BYTES), F.lit(1)).cast("long")
    cells = members.count() // BLOCK_DOCS + 1
    dealt = stored(members.join(sizes.select("lead", parts.alias("parts")), "lead").withColumn(
        "part", F.pmod(F.xxhash64("doc_id"), "parts")))
    every = F.explode(F.when((F.col("doc_id") == F.col("lead")) & (F.col("parts") > 1),
                             F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).otherwise(F.array("part")))
    cell = F.when(F.col("parts") == 1, -1 - F.pmod(F.xxhash64("lead"), F.lit(cells))).otherwise(F.col("lead"))
    blocks = dealt.select("doc_id", "lead", "parts", cell.alias("cell"), every.alias("part"))
    found = stored(_with_texts(docs, blocks).groupBy("cell", "part").applyInArrow(
        lambda block: _compare_block(block.combine_chunks(), width, threshold), LINKS))
    links = found.where("b is not null").select("a", "b")
    rest = found.where("b is null").select(F.col("a").alias("doc_id"), "lead")
    if rest.isEmpty():
        return links
    open_groups = rest.groupBy("lead").agg(F.count("*").alias("asking"))
    large = dealt.where("parts > 1").join(open_groups.select(
        "lead", F.ceil(F.col("asking") / BLOCK_DOCS).cast("long").alias("askers")), "lead")
    turns = F.explode(F.sequence(F.lit(0).cast("long"), F.col("askers") - 1)).alias("turn")
    tiles = large.select("doc_id", "lead", "part", turns, F.lit(False).alias("asked")).unionAll(
        large.join(rest, ["lead", "doc_id"], "left_semi").select(
            "doc_id", "lead", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"),
            F.pmod(F.xxhash64("doc_id", F.lit(1)), "askers").alias("turn"), F.lit(True).alias("asked")))
    return links.unionAll(_with_texts(docs, tiles).groupBy("lead", "part", "turn").applyInArrow(
        lambda tile: _compare_rest(tile.combine_chunks(), width, threshold), LINKS).select("a", "b"))


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    width: int = 5, threshold: float = 0.8) -> DataFrame:
    """Group documents whose multisets of ``width``-word runs overlap by ``threshold`` or more.

    Returns ``doc_id``, ``class_id`` (the smallest id in the group) and
    ``kept`` (true for that one document) for every row. A group is connected
    by links: texts that say the same words in the same order, or pairs that
    meet in a band of their BagMinHash signatures and whose weighted Jaccard
    similarity, counted exactly, reaches the threshold. At 0.8, a pair misses
    all 16 bands of 4 slots with a chance of 0.0002.

    Copies are folded into one row before anything is compared. Documents that
    share a band stand in one group, led by the smallest of them, and
    texts are compared within their groups only.

    Null texts count as empty. Texts without words are like no other text. A
    row with a null id joins the group of its copies and is never kept. Repeated
    rows each get their own result.
    """
    docs = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    sketch = cut_lineage(docs.mapInArrow(
        lambda batches: _sketch(batches, width), "doc_id long, content binary, size long, bands array<long>"))
    first = cut_lineage(sketch.groupBy("content").agg(
        F.min("doc_id").alias("first_id"), F.any_value("size").alias("size"), F.any_value("bands").alias("bands")))
    bands = first.where("first_id is not null").select(F.col("first_id").alias("doc_id"), "size",
                                                       F.explode("bands").alias("band"))
    shared = cut_lineage(bands.groupBy("band").agg(F.min("doc_id").alias("lead"), F.max("doc_id").alias("top"))
                         .where("top > lead"))
    members = stored(bands.join(shared, "band").select("lead", "doc_id", "size").distinct())
    classes = cut_lineage(connected_components(_group_links(docs, members, width, threshold)))
    return (sketch.join(first.select("content", "first_id"), "content")
            .join(classes, F.col("first_id") == F.col("id"), "left")
            .select("doc_id", F.coalesce("component", "first_id").alias("class_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("class_id"), F.lit(False))))


def document_classes(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate class of every document."""
    return near_duplicates(spark.read.parquet(table_path(root, "documents")))
