"""Draw documents so that their word runs are distributed like those of a target collection."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tipoff.llm.order import ranked
from tipoff.llm.text import WORD_BYTES, chunks, joined, mix, ranges, span_hashes, utf8
from tipoff.session import cut_lineage, ship_with_tasks, table_path

ship_with_tasks(__name__)

BUCKETS = 10_000
HEAD_WORDS = 50_000
HEAD_PAIRS = 50_000
FIRST_ROWS = "word binary, other binary, n long"


class Features:
    """Buckets of all runs of one word, or of one and two, by the CRC-32 of their bytes.

    ``words`` and ``pairs`` are frequent ones. The CRC state after each of the
    words and the bucket of each of the pairs are worked out once; every
    other word or pair gets its CRC when a block of texts holds it, once per block.
    """

    def __init__(self, words: list[bytes], pairs: list[tuple[bytes, bytes]], width: int, buckets: int = BUCKETS):
        if width not in (1, 2):
            raise ValueError(f"runs have one or two words, not {width}")
        self.width, self.buckets = width, buckets
        self.head = self._sorted(words, [zlib.crc32(w) for w in words])
        self.head_pairs = self._sorted([b" ".join(p) for p in pairs], [zlib.crc32(b" ".join(p)) % buckets for p in pairs])

    @staticmethod
    def _sorted(texts: list[bytes], values: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Two hashes of each text, sorted by the first, and its value."""
        data, borders = joined(texts)
        ends = borders - 1
        starts = np.concatenate([[0], borders])[:-1]
        first, second = span_hashes(data, starts, ends), span_hashes(data, starts, ends, seed=1)
        order = np.argsort(first)
        return first[order], second[order], np.array(values, np.int64)[order]

    @staticmethod
    def _look_up(head: tuple, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """The head's value of each text, -1 for texts of the tail."""
        if not len(head[0]):
            return np.full(len(first), -1)
        at = np.minimum(np.searchsorted(head[0], first), len(head[0]) - 1)
        return np.where((head[0][at] == first) & (head[1][at] == second), head[2][at], -1)

    def _values(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, head: tuple, value) -> np.ndarray:
        first, second = span_hashes(data, starts, ends), span_hashes(data, starts, ends, seed=1)
        _, index, which = np.unique(first ^ mix(second), return_index=True, return_inverse=True)
        found = self._look_up(head, first[index], second[index])
        raw = data.tobytes()
        for i in np.flatnonzero(found < 0).tolist():
            found[i] = value(raw[starts[index[i]]:ends[index[i]]])
        return found[which]

    def of(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The bucket of every run of all texts, the text that each is in, and each text's number of words."""
        data, borders = joined(texts)
        data = np.frombuffer(data.tobytes().translate(WORD_BYTES), np.uint8)
        starts, ends = ranges(data != 32)
        owner = np.searchsorted(borders, starts, side="right")
        found = [self._values(data, starts, ends, self.head, zlib.crc32) % self.buckets]
        owners = [owner]
        if self.width == 2:
            sizes = ends - starts
            two = np.flatnonzero(owner[1:] == owner[:-1])
            # All words with one space between them, so that two neighbours are one range of bytes.
            places = np.concatenate([[0], np.cumsum(sizes + 1)])
            close = np.frombuffer(b" ".join([*data.tobytes().split(), b""]), np.uint8)
            found.append(self._values(close, places[two], places[two + 2] - 1, self.head_pairs,
                                      lambda run: zlib.crc32(run) % self.buckets))
            owners.append(owner[two])
        return np.concatenate(found), np.concatenate(owners), np.bincount(owner, minlength=len(texts))


def frequent_runs(texts: DataFrame, width: int) -> tuple[list[bytes], list[tuple[bytes, bytes]]]:
    """Words of all texts that make up more than one in ``HEAD_WORDS`` of them and, for runs of two, pairs likewise.

    So there are fewer than ``HEAD_WORDS`` words and ``HEAD_PAIRS`` pairs, however many texts there are.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = utf8(batch["text"])
            for start, end in chunks(texts):
                said = [text.translate(WORD_BYTES).split() for text in texts[start:end]]
                words = pa.array([w for text in said for w in text], pa.binary()).value_counts()
                yield pa.RecordBatch.from_arrays(
                    [words.field("values"), pa.nulls(len(words), pa.binary()), words.field("counts")], ["word", "other", "n"])
                if width == 2:
                    both = pa.table({"word": pa.array([w for text in said for w in text[:-1]], pa.binary()),
                                     "other": pa.array([w for text in said for w in text[1:]], pa.binary())})
                    both = both.group_by(["word", "other"]).aggregate([([], "count_all")])
                    yield from both.rename_columns(["word", "other", "n"]).to_batches()

    counts = cut_lineage(texts.mapInArrow(count, FIRST_ROWS).groupBy("word", "other").agg(F.sum("n").alias("n")))
    single = F.col("other").isNull()
    n_words, n_pairs = counts.agg(F.sum(F.when(single, F.col("n"))), F.sum(F.when(~single, F.col("n")))).first()
    head = counts.where(F.when(single, F.col("n") * HEAD_WORDS > (n_words or 0)).otherwise(
        F.col("n") * HEAD_PAIRS > (n_pairs or 0))).collect()
    return ([bytes(r.word) for r in head if r.other is None],
            [(bytes(r.word), bytes(r.other)) for r in head if r.other is not None])


def bucket_totals(texts: DataFrame, features: Features) -> np.ndarray:
    """How many runs of all texts fall into each bucket."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(features.buckets, np.int64)
        for batch in batches:
            texts = utf8(batch["text"])
            for start, end in chunks(texts):
                total += np.bincount(features.of(texts[start:end])[0], minlength=features.buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    total = np.zeros(features.buckets, np.int64)
    for row in texts.mapInArrow(add_up, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        total[row.bucket] = row.n
    return total


def resample(docs: DataFrame, target: DataFrame, width: int = 1, percent: int = 10, min_words: int = 20,
             seed: str = "2024") -> DataFrame:
    """Weigh every row of ``docs`` (doc_id, text) by how much likelier its runs are in ``target`` (text), and draw some.

    A bucket's gain is 1000 times the logarithm of its share in the target over
    its share in the documents, each count raised by one, rounded down. Returns
    ``doc_id, n_features, weight, score, rank`` for every row: ``weight`` adds up the
    gains of a document's runs, and ``score`` adds noise that depends on
    ``seed`` and ``doc_id`` alone, so that the highest scores are a draw without
    replacement by weight. ``percent`` of the documents of ``min_words`` words or
    more are drawn and get a rank from 1; the rank of others is null.

    Null texts have no words. A null ``doc_id`` draws like an empty one and comes last
    among equal scores; repeated rows are drawn one by one. An empty target
    counts as having all buckets alike.
    """
    docs, target = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), target.select("text")
    features = Features(*frequent_runs(docs.select("text"), width), width)
    s, t = bucket_totals(docs.select("text"), features), bucket_totals(target, features)
    gains = np.floor(1000 * np.log(((t + 1.0) * (s.sum() + features.buckets)) / (
        (s + 1.0) * (t.sum() + features.buckets)))).astype(np.int64)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = utf8(batch["text"])
            for start, end in chunks(texts):
                buckets, owner, n_words = features.of(texts[start:end])
                order = np.argsort(owner, kind="stable")
                n = np.bincount(owner, minlength=end - start)
                sums = np.concatenate([[0], np.cumsum(gains[buckets[order]])])
                ends = np.cumsum(n)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"][start:end], pa.array(n), pa.array(sums[ends] - sums[ends - n]), pa.array(n_words)],
                    ["doc_id", "n_features", "weight", "n_words"])

    weighed = docs.mapInArrow(weigh, "doc_id long, n_features long, weight long, n_words long")
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    h = F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((h + 0.5) / 4294967296.0)))
    scored = cut_lineage(weighed.select("doc_id", "n_features", "weight", "n_words", (F.col("weight") + noise).alias("score")))
    able = scored.where(F.col("n_words") >= min_words)
    drawn = percent * able.count() // 100
    placed = ranked(able, [F.desc("score"), F.asc_nulls_last("doc_id")], "rank")
    columns = ["doc_id", "n_features", "weight", "score"]
    return placed.select(*columns, F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank")).unionByName(
        scored.where(F.col("n_words") < min_words).select(*columns, F.lit(None).cast("long").alias("rank")))


def document_draw(spark: SparkSession, root: str) -> DataFrame:
    """Documents drawn to be like the benchmark's texts."""
    return resample(spark.read.parquet(table_path(root, "documents")), spark.read.parquet(table_path(root, "benchmark")))
