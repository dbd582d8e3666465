"""Toxicity scores from the labelled texts most like a text."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tipoff.llm.text import utf8, words
from tipoff.session import cut_lineage, ship_with_tasks, table_path

ship_with_tasks(__name__)

MAX_EXAMPLES = 20_000
KNOWN_TEXTS = 50_000
STEMS = (4, 5, 6, 7)  # bytes
BLOCK = 32
NEIGHBOURS = 15
PRIOR_WEIGHT = 1.0  # of the overall rate, beside neighbours with a cosine of up to 1 each
EVIDENCE = 3
FIRST_BLOCKS = 16


@dataclass(frozen=True)
class TermChoice:
    """Which words and stems of the labelled texts are compared.

    Those that at least ``min_documents`` labelled texts hold and that tell the labels
    apart with a chi-squared (one degree of freedom) of ``min_association``; the
    surest ``most`` of them, or all if it is None.
    """
    most: int | None = 2_000
    min_documents: int = 5
    min_association: float = 25.0


EVERY_TERM = TermChoice(None, 1, 0.0)


def terms_of(said: set[bytes]) -> set[bytes]:
    """Words, and stems of longer words written as ``stem*``."""
    return said.union(*({word[:n] + b"*" for word in said if len(word) > n} for n in STEMS))


class Vocabulary:
    """Counts the chosen terms in a text, and all its words as one more term.

    The count of all words lets a text full of telling words differ from one
    that holds such a word by chance.
    """

    def __init__(self, terms: list[bytes]):
        self.number = {term: i for i, term in enumerate(terms)}
        self.whole = {term for term in terms if not term.endswith(b"*")}
        self.stems = [(n, {term[:-1] for term in terms if len(term) == n + 1 and term.endswith(b"*")}) for n in STEMS]

    def count(self, text: bytes) -> list[tuple[int, int]]:
        split = words(text)
        said = set(split)
        found = [(self.number[word], split.count(word)) for word in said & self.whole]
        for n, stems in self.stems:
            if met := {word[:n] for word in said} & stems:
                held = Counter(word[:n] for word in split if len(word) > n and word[:n] in met)
                found += [(self.number[stem + b"*"], count) for stem, count in held.items()]
        return sorted(found) + [(len(self.number), len(split))] * bool(split)


class ExampleIndex:
    """Labelled examples by term, for exact nearest neighbours by TF-IDF cosine.

    Examples with like terms stand together in blocks, and each term knows its
    largest weight per block. A search compares the blocks with the highest
    possible cosines, then only those that can still reach the k-th best.
    Examples without a telling term all point the same way, so the ``NEIGHBOURS``
    smallest ids stand for them in a search.
    """

    def __init__(self, examples: list[tuple[int, int, list[tuple[int, int]]]], idf: np.ndarray):
        self.idf = idf
        blank = sorted(e for e in examples if len(e[2]) < 2)
        self.blank_score = (sum(label for _, label, _ in blank) + 1) / (len(blank) + 2)
        self.prior = (sum(label for _, label, _ in examples) + 1) / (len(examples) + 2)
        held = sorted([e for e in examples if len(e[2]) > 1] + [e for e in blank if e[2]][:NEIGHBOURS],
                      key=lambda e: (e[2], e[0]))
        self.ids = np.array([e[0] for e in held], np.int64)
        self.labels = np.array([e[1] for e in held], np.int64)
        self.borders = np.arange(0, len(held) + BLOCK, BLOCK)
        lists: list[list[tuple[int, float]]] = [[] for _ in idf]
        for place, (_, _, counts) in enumerate(held):
            for term, weight in zip(*self.weigh(counts)):
                lists[term].append((place, weight))
        self.places = [np.array([place for place, _ in rows], np.int64) for rows in lists]
        self.weights = [np.array([weight for _, weight in rows]) for rows in lists]
        blocks = [np.unique(places // BLOCK, return_index=True) for places in self.places]
        self.most = [(found, np.maximum.reduceat(weights, first) if len(found) else weights)
                     for (found, first), weights in zip(blocks, self.weights)]
        self.known: dict[tuple, tuple] = {}

    def weigh(self, counts: list[tuple[int, int]]) -> tuple[np.ndarray, np.ndarray]:
        terms = np.array([term for term, _ in counts], np.int64)
        weights = (1 + np.log([count for _, count in counts])) * self.idf[terms]
        return terms, weights / np.linalg.norm(weights)

    def nearest(self, counts: list[tuple[int, int]], k: int = NEIGHBOURS) -> tuple[np.ndarray, np.ndarray]:
        """Places and cosines of the ``k`` most similar examples, ties to smaller ids."""
        terms, weights = self.weigh(counts)
        bounds = np.full(len(self.borders), 1e-9)
        for term, weight in zip(terms, weights):
            found, most = self.most[term]
            bounds[found] += weight * most
        first = np.zeros(len(bounds), bool)
        first[np.argsort(-bounds, kind="stable")[:FIRST_BLOCKS]] = True
        places, cosines = self._compare(terms, weights, first)
        reach = np.partition(cosines, -k)[-k] if len(cosines) >= k else 0.0
        rest = self._compare(terms, weights, (bounds >= reach) & ~first)
        places, cosines = np.concatenate([places, rest[0]]), np.concatenate([cosines, rest[1]])
        best = np.lexsort((self.ids[places], -cosines))[:k]
        return places[best], cosines[best]

    def _compare(self, terms: np.ndarray, weights: np.ndarray, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Examples in the chosen blocks that share a term, and their cosines."""
        scores = np.zeros(len(self.borders) * BLOCK)
        for term, weight in zip(terms, weights):
            chosen = blocks[self.places[term] // BLOCK]
            scores[self.places[term][chosen]] += weight * self.weights[term][chosen]
        places = np.flatnonzero(scores)
        return places, np.round(scores[places], 12)

    def score(self, counts: list[tuple[int, int]]) -> tuple[float, list[dict]]:
        """Chance of label 1, and the examples that speak loudest."""
        if len(counts) < 2:  # no telling term
            return self.blank_score, []
        key = tuple(counts)
        if key not in self.known:
            if len(self.known) >= KNOWN_TEXTS:
                self.known.clear()
            places, cosines = self.nearest(counts)
            vote = (cosines @ self.labels[places] + PRIOR_WEIGHT * self.prior) / (cosines.sum() + PRIOR_WEIGHT)
            self.known[key] = float(vote), [
                {"doc_id": int(self.ids[p]), "cosine": float(c), "label": int(self.labels[p])}
                for p, c in zip(places[:EVIDENCE], cosines)]
        return self.known[key]


def _associations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents and marked documents per term, added up within the task."""
    total: Counter[bytes] = Counter()
    marked: Counter[bytes] = Counter()
    for batch in batches:
        for text, label in zip(utf8(batch["text"]), batch["label"].to_pylist()):
            terms = terms_of(set(words(text)))
            total.update(terms)
            if label:
                marked.update(terms)
    yield pa.RecordBatch.from_arrays(
        [pa.array(total.keys(), pa.binary()), pa.array(total.values(), pa.int64()),
         pa.array([marked[term] for term in total], pa.int64())], ["term", "n", "marked"])


def _telling_terms(examples: DataFrame, choice: TermChoice) -> list[bytes]:
    """Terms that speak for or against label 1, surest first."""
    size = examples.agg(F.count("*").alias("n"), F.coalesce(F.sum("label"), F.lit(0)).alias("marked")).first()
    counts = examples.mapInArrow(_associations, "term binary, n long, marked long").groupBy("term").agg(
        F.sum("n").alias("n"), F.sum("marked").alias("marked")).where(F.col("n") >= choice.min_documents)
    n, marked, all_, all_marked = F.col("n") * 1.0, F.col("marked"), float(size["n"]), float(size["marked"])
    spread = n * all_marked * (all_ - n) * (all_ - all_marked)
    strength = F.when(spread > 0, all_ * (all_ * marked - n * all_marked) ** 2 / spread).otherwise(0.0)
    found = (counts.select("term", strength.alias("strength")).where(F.col("strength") >= choice.min_association)
             .orderBy(F.desc("strength"), "term"))
    rows = (found.limit(choice.most) if choice.most is not None else found).collect()
    return [bytes(row["term"]) for row in rows]


def score_toxicity(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   max_examples: int = MAX_EXAMPLES, choice: TermChoice = TermChoice()) -> DataFrame:
    """Score every document by the labels of its nearest labelled examples.

    ``labels`` has ``doc_id`` and ``label`` (0 or 1). At most ``max_examples``
    of its rows, chosen by a hash of the id, serve as examples; terms that tell
    the labels apart are chosen from them by ``choice`` (``EVERY_TERM`` leaves none out), and a text's
    number of words counts as one more term. How many documents hold each term is
    counted over all documents. The score is the average label of the ``NEIGHBOURS`` most similar examples weighted by cosine, drawn towards the
    overall rate when they are few or far.

    Returns ``doc_id``, ``score`` (0 to 1) and ``evidence`` (the most similar examples) for
    every row. Texts with none of the terms, null and empty ones among them,
    score the rate of label 1 among such examples. Repeated rows each get
    their own result.
    """
    docs = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    chosen = (labels.where("doc_id is not null and label is not null")
              .groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.max("label").cast("long").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples))
    chosen = cut_lineage(chosen)  # two numbers for each of max_examples rows: small enough to broadcast
    terms = _telling_terms(docs.join(F.broadcast(chosen), "doc_id"), choice)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary(terms)
        kind = pa.list_(pa.struct([("term", pa.int64()), ("n", pa.int64())]))
        for batch in batches:
            found = [[{"term": term, "n": n} for term, n in vocabulary.count(text)] for text in utf8(batch["text"])]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, kind)], ["doc_id", "counts"])

    counted = cut_lineage(docs.mapInArrow(count, "doc_id long, counts array<struct<term:long,n:long>>"))
    held = np.zeros(len(terms) + 1)
    for row in counted.select(F.explode("counts.term").alias("term")).groupBy("term").count().collect():
        held[row["term"]] = row["count"]  # one row a term
    idf = np.log((1 + counted.count()) / (1 + held)) + 1
    examples = counted.join(F.broadcast(chosen), "doc_id").select(
        "doc_id", "label", "counts.term", "counts.n").toArrow()  # max_examples rows at most, and no Python object for each count
    shared = docs.sparkSession.sparkContext.broadcast((examples, idf))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, idf = shared.value
        index = ExampleIndex([(i, label, list(zip(terms, counts))) for part in table.to_batches() for i, label, terms, counts
                              in zip(*(column.to_pylist() for column in part.columns))], idf)
        kind = pa.list_(pa.struct([("doc_id", pa.int64()), ("cosine", pa.float64()), ("label", pa.int64())]))
        for batch in batches:
            found = [index.score([(c["term"], c["n"]) for c in counts]) for counts in batch["counts"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([s for s, _ in found], pa.float64()), pa.array([e for _, e in found], kind)],
                ["doc_id", "score", "evidence"])

    return counted.mapInArrow(score, "doc_id long, score double, "
                                     "evidence array<struct<doc_id:long,cosine:double,label:long>>")


def held_out(doc_id: str = "doc_id") -> Column:
    """One document in five, by a checksum of its id, that never serves as an example."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from labelled documents that are not held out."""
    labels = spark.read.parquet(table_path(root, "labels")).select("doc_id", F.col("toxic").alias("label"))
    scored = score_toxicity(spark.read.parquet(table_path(root, "documents")), labels.where(~held_out()))
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"), "evidence")
