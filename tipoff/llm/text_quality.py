"""Quality rules for texts: plain counts, and how far letters and common words stray from a language's usual mix."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tipoff.llm.text import BASE, WORD_BYTES, chunks, joined, mix, ranges, span_hashes, utf8
from tipoff.session import cut_lineage, ship_with_tasks, table_path

ship_with_tasks(__name__)

WINDOW = 8
SYMBOLS = b"#*$%&|<>"
# Kinds of characters: small letters, capitals, other letters and signs beyond ASCII, digits, white space,
# punctuation of prose, and all other signs. Bytes that continue a character count for none.
SMALL, CAPITAL, BEYOND, DIGIT, WHITE, STOP, SIGN, NONE = range(8)
CHARACTERS = np.array([
    SMALL if 97 <= b <= 122 else CAPITAL if 65 <= b <= 90 else DIGIT if 48 <= b <= 57 else
    WHITE if b == 32 or 9 <= b <= 13 else STOP if b in b".,;:'\"()-?" else SIGN if b < 128 else
    NONE if b < 192 else BEYOND for b in range(256)], np.uint8)
WHITE_BYTES = CHARACTERS == WHITE
SYMBOL_BYTES = np.isin(np.arange(256), list(SYMBOLS))


@dataclass(frozen=True)
class Limits:
    """What a text may have. Distances run from 0 (the same mix) to 1 (nothing in common).

    Texts shorter than ``min_words`` fail. A short text strays from any mix by
    chance, by an amount that falls with the root of its length, so a text of n
    words may have a distance of ``distance + chance / sqrt(n)``. Common words are the
    ``common_words`` most frequent ones of those that are at least one word in ``rarest_common``.
    """
    min_words: int = 20
    repeated_percent: int = 30
    character_distance: float = 0.05
    character_chance: float = 1.7
    word_distance: float = 0.03
    word_chance: float = 4.4
    common_words: int = 64
    rarest_common: int = 5_000
    languages: int = 200


def _per_text(values: np.ndarray, borders: np.ndarray) -> np.ndarray:
    """Sums of a value per byte over each text."""
    return np.diff(np.concatenate([[0], np.cumsum(values, dtype=np.int64)])[np.concatenate([[0], borders])])


def _common_words(data: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words of up to eight bytes as numbers, 0 for longer ones, and the text of each."""
    small = np.frombuffer(data.tobytes().translate(WORD_BYTES), np.uint8)
    starts, ends = ranges(small != 32)
    eights = np.ndarray(len(small) + 1, "<u8", np.concatenate([small, np.zeros(8, np.uint8)]), strides=(1,))
    sizes = ends - starts
    masks = np.array([0, *((1 << 8 * n) - 1 for n in range(1, 9)), 0], np.uint64)
    return (eights[starts] & masks[np.minimum(sizes, 9)]).view(np.int64), np.searchsorted(borders, starts, side="right")


def counts(texts: list[bytes]) -> dict[str, np.ndarray]:
    """Per text: words, their characters, symbols, repeated lines, and words in repeated windows of eight words."""
    data, borders = joined(texts)
    white = WHITE_BYTES[data]
    starts, ends = ranges(~white)
    owner = np.searchsorted(borders, starts, side="right")
    n_words = np.bincount(owner, minlength=len(texts))

    hashes = span_hashes(data, starts, ends)
    windows = np.zeros(max(0, len(hashes) - WINDOW + 1), np.uint64)
    for k in range(WINDOW):
        windows = windows * BASE + hashes[k:k + len(windows)]
    whole = owner[:len(windows)] == owner[WINDOW - 1:]
    places = np.flatnonzero(whole)
    _, which, times = np.unique(mix(windows[places]) + mix(owner[places].astype(np.uint64) + BASE), return_inverse=True,
                                return_counts=True)
    steps = np.zeros(len(hashes) + 1, np.int64)
    again = places[times[which] > 1]
    np.add.at(steps, again, 1)
    np.add.at(steps, again + WINDOW, -1)
    repeated = np.cumsum(steps)[:-1] > 0

    feeds = np.flatnonzero(data == 10)
    line_starts = np.concatenate([[0], feeds + 1])[:len(feeds)]
    filled = np.diff(np.searchsorted(starts, np.concatenate([line_starts, [len(data)]]))) > 0
    line_starts, line_ends = line_starts[filled], feeds[filled]
    line_owner = np.searchsorted(borders, line_starts, side="right")
    lines = span_hashes(data, line_starts, line_ends) + mix(line_owner.astype(np.uint64) + BASE)
    _, first = np.unique(lines, return_index=True)
    return {
        "n_words": n_words, "word_chars": _per_text(~white & (CHARACTERS[data] != NONE), borders),
        "n_symbols": _per_text(SYMBOL_BYTES[data], borders),
        "n_dup_lines": np.bincount(line_owner, minlength=len(texts)) - np.bincount(line_owner[first], minlength=len(texts)),
        "n_repeat_words": np.bincount(owner[repeated], minlength=len(texts))}


def base_failed(found: dict[str, np.ndarray], limits: Limits) -> np.ndarray:
    return (found["n_words"] < limits.min_words) | (
        100 * found["n_repeat_words"] > limits.repeated_percent * found["n_words"])


def _language_counts(batches: Iterator[pa.RecordBatch], limits: Limits) -> Iterator[pa.RecordBatch]:
    """How often each language's texts hold each kind of character (key below 0) and each short word (0: others)."""
    for batch in batches:
        texts, languages = utf8(batch["text"]), batch["lang"].to_numpy(zero_copy_only=False)
        for start, end in chunks(texts):
            part, lang = texts[start:end], languages[start:end]
            data, borders = joined(part)
            keys, owner = _common_words(data, borders)
            kinds = np.stack([_per_text(CHARACTERS[data] == k, borders) for k in range(NONE)], axis=1)
            usable = (~base_failed(counts(part), limits) & np.array([name is not None for name in lang], bool)
                      & (100 * kinds[:, SIGN] <= kinds[:, SMALL]) & (5 * kinds[:, CAPITAL] <= kinds[:, SMALL]))
            for name in set(lang[usable]):
                chosen = usable & (lang == name)
                found, times = np.unique(keys[chosen[owner]], return_counts=True)
                yield pa.RecordBatch.from_pydict({
                    "lang": [name] * (len(found) + NONE), "word": np.repeat([True, False], [len(found), NONE]),
                    "key": np.concatenate([found, np.arange(NONE)]),
                    "n": np.concatenate([times, kinds[chosen].sum(axis=0)])},
                    pa.schema([("lang", pa.string()), ("word", pa.bool_()), ("key", pa.int64()), ("n", pa.int64())]))


@dataclass
class References:
    """Each language's mix of characters and of its common words, the last place for all other words."""
    languages: list[str]
    characters: np.ndarray
    words: list[np.ndarray]
    word_shares: list[np.ndarray]


def language_references(docs: DataFrame, limits: Limits) -> References:
    """Mixes over all texts of each language that pass the plain rules, leaving out
    texts with more than one sign in a hundred small letters, or one capital in five.

    Their size does not grow with the texts: a few numbers for each of the
    ``languages`` with most words, and ``common_words`` words for each.
    """
    found = docs.mapInArrow(lambda batches: _language_counts(batches, limits), "lang string, word boolean, key long, n long")
    found = cut_lineage(found.groupBy("lang", "word", "key").agg(F.sum("n").alias("n")))
    totals = found.groupBy("lang", "word").agg(F.sum("n").alias("total"))
    largest = totals.where("word").orderBy(F.desc("total"), "lang").limit(limits.languages).select("lang")
    by_count = Window.partitionBy("lang", "word").orderBy(F.desc("n"), "key")
    rows = (found.join(totals.join(largest, "lang"), ["lang", "word"])
            .where(F.expr("not word or key <> 0") & (F.col("n") * limits.rarest_common >= F.col("total")))
            .withColumn("rank", F.row_number().over(by_count)).where(F.col("rank") <= limits.common_words).collect())
    languages = sorted({r.lang for r in rows})
    characters, words, shares = [], [], []
    for name in languages:
        kinds = {r.key: r.n / r.total for r in rows if r.lang == name and not r.word}
        common = sorted((r.key, r.n / r.total) for r in rows if r.lang == name and r.word)
        characters.append([kinds.get(k, 0.0) for k in range(NONE)])
        words.append(np.array([key for key, _ in common], np.int64))
        shares.append(np.array([share for _, share in common] + [1 - sum(share for _, share in common)]))
    return References(languages, np.array(characters).reshape(-1, NONE), words, shares)


def jensen_shannon(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Distance between each row of ``left`` and ``right``: 0 for equal mixes, 1 for mixes without a common part."""
    middle = (left + right) / 2

    def divergence(mix_: np.ndarray) -> np.ndarray:
        return (mix_ * np.log2(np.where(mix_ > 0, mix_, 1) / np.where(middle > 0, middle, 1))).sum(axis=1)

    return np.sqrt(np.clip((divergence(left) + divergence(np.broadcast_to(right, left.shape))) / 2, 0, 1))


def distances(texts: list[bytes], known: References) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's nearest language by common words, and its distance from that language in characters and in words."""
    data, borders = joined(texts)
    kinds = np.stack([_per_text(CHARACTERS[data] == k, borders) for k in range(NONE)], axis=1).astype(float)
    kinds[:, WHITE] -= 1  # the line feed between texts
    kinds /= np.maximum(kinds.sum(axis=1, keepdims=True), 1)
    keys, owner = _common_words(data, borders)
    totals = np.maximum(np.bincount(owner, minlength=len(texts)), 1)
    by_words, by_characters = np.ones((2, len(known.languages), len(texts)))
    for i, (words, shares) in enumerate(zip(known.words, known.word_shares)):
        place = np.searchsorted(words, keys)
        hit = np.append(words, -1)[place] == keys
        place = np.where(hit, place, len(words))
        held = np.bincount(owner * len(shares) + place, minlength=len(texts) * len(shares)).reshape(len(texts), -1)
        by_words[i] = jensen_shannon(held / totals[:, None], shares)
        by_characters[i] = jensen_shannon(kinds, known.characters[i])
    nearest = by_words.argmin(axis=0)
    at = np.arange(len(texts))
    return nearest, by_characters[nearest, at], by_words[nearest, at]


COLUMNS = ("doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
           "base_failed boolean, kept boolean, language string, character_distance double, word_distance double")


def judge_texts(docs: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """Counts, distances and a verdict for every row of ``docs`` (doc_id, text, lang).

    A text is kept if it passes the plain rules and its mixes of characters and
    of common words are near those of the language it is most like; ``lang`` only
    tells which texts a language's mixes are taken from. Null texts count as empty
    and fail. Texts of languages without a reference are compared with those there
    are; if there are none, only the plain rules count. Repeated rows each get
    their own result, and a null ``doc_id`` stays null.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.col("lang").cast("string").alias("lang"))
    known = language_references(docs, limits)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, ids = utf8(batch["text"]), batch["doc_id"]
            for start, end in chunks(texts):
                part = texts[start:end]
                found = counts(part)
                failed = base_failed(found, limits)
                kept, names, characters, words = ~failed, [None] * len(part), None, None
                if known.languages:
                    nearest, characters, words = distances(part, known)
                    names = [known.languages[i] for i in nearest]
                    root = np.sqrt(np.maximum(found["n_words"], 1))
                    kept = kept & (characters <= limits.character_distance + limits.character_chance / root) & (
                        words <= limits.word_distance + limits.word_chance / root)
                none = pa.nulls(len(part), pa.float64())
                yield pa.RecordBatch.from_arrays(
                    [ids[start:end], *(pa.array(found[name], pa.int64()) for name in found), pa.array(failed),
                     pa.array(kept), pa.array(names, pa.string()), none if characters is None else pa.array(characters),
                     none if words is None else pa.array(words)], names=[c.split()[0] for c in COLUMNS.split(", ")])

    return docs.select("doc_id", "text").mapInArrow(judge, COLUMNS)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return judge_texts(spark.read.parquet(table_path(root, "documents")))
