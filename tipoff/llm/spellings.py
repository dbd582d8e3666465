"""Spelling variants: words that differ from a much more frequent word by one letter."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tipoff.llm.text import chunks, joined, mix, ranges, span_hashes, utf8
from tipoff.session import cut_lineage, ship_with_tasks

ship_with_tasks(__name__)

SMALL = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
LETTER = np.isin(np.arange(256), [*range(97, 123)])
BEYOND = 0xC3  # first byte of U+00C0 to U+00FF in UTF-8; one more follows

SHORTEST_GRAM, LONGEST_GRAM = 2, 4
FREQUENT_GRAMS = 5_000
LIST_WORDS = 20_000
LONG_WORD = 64
MARGIN = LONGEST_GRAM - 2  # marks put before and behind a word
FRONT, BACK = "\x01" * MARGIN, "\x02" * MARGIN


def word_ranges(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of runs of ASCII letters and the letters U+00C0 to U+00FF in small-letter bytes."""
    first = data == BEYOND
    return ranges(LETTER[data] | first | np.concatenate([[False], first[:-1]]))


def count_words(docs: DataFrame, min_chars: int = 5) -> DataFrame:
    """``word`` and ``n`` for every word of ``min_chars`` letters or more in the column ``text``.

    Words are runs of A-Z, a-z and U+00C0 to U+00FF, with A-Z in small letters. Null texts have none.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = utf8(batch["text"])
            for start, end in chunks(texts, 4 << 20):
                data, _ = joined(texts[start:end])
                raw = data.tobytes().translate(SMALL)
                data = np.frombuffer(raw, np.uint8)
                starts, ends = word_ranges(data)
                beyond = np.concatenate([[0], np.cumsum(data == BEYOND)])
                long = ends - starts - (beyond[ends] - beyond[starts]) >= min_chars
                starts, ends = starts[long], ends[long]
                hashes = span_hashes(data, starts, ends) ^ mix(span_hashes(data, starts, ends, seed=1))
                _, first, times = np.unique(hashes, return_index=True, return_counts=True)
                words = [raw[a:b] for a, b in zip(starts[first].tolist(), ends[first].tolist())]
                yield pa.RecordBatch.from_arrays([pa.array(words, pa.binary()).cast(pa.string()), pa.array(times)],
                                                 ["word", "n"])

    return docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


class GramIndex:
    """Cuts words into grams of different lengths, and says in which grams' lists near words are sure to meet.

    ``counts`` holds how often grams occur. From each place of a word, between
    its marks, the longest known gram is taken, unless the gram before it covers it.
    One changed letter can only affect grams within ``LONGEST_GRAM`` letters of it.
    If at most m of a word's k grams lie that near to any one letter, a near
    word has k - m of them too, so both are in the list of one of their m + 1 rarest.
    """

    def __init__(self, counts: dict[str, int]):
        self.counts = counts

    def grams(self, word: str) -> list[tuple[int, int]]:
        text, found, covered = FRONT + word + BACK, [], 0
        for start in range(len(text) - SHORTEST_GRAM + 1):
            end = start + SHORTEST_GRAM
            for longer in range(min(start + LONGEST_GRAM, len(text)), end, -1):
                if text[start:longer] in self.counts:
                    end = longer
                    break
            if end > covered:
                found.append((start, end))
                covered = end
        return found

    def lists(self, word: str) -> list[str]:
        """The grams in whose lists ``word`` stands."""
        found = self.grams(word)
        starts, ends = [a for a, _ in found], [b for _, b in found]
        affected = max(bisect_right(ends, at + LONGEST_GRAM) - bisect_left(starts, at - LONGEST_GRAM + 1)
                       for at in range(MARGIN, MARGIN + len(word) + 1))
        text = FRONT + word + BACK
        rarest = sorted((self.counts.get(text[a:b], 0), text[a:b]) for a, b in found)
        return sorted({gram for _, gram in rarest[:affected + 1]})

    def parts(self, gram: str, word: str) -> set[str]:
        """The parts of a gram's list that ``word`` belongs to: long lists are split by the words with a letter left out."""
        parts = self.counts.get(gram, 0) // LIST_WORDS + 1
        if parts == 1:
            return {gram}
        from zlib import crc32
        forms = {word, *(word[:i] + word[i + 1:] for i in range(len(word)))} if len(word) < LONG_WORD else {"long"}
        if LONG_WORD - 1 <= len(word):
            forms.add("long")
        return {f"{gram} {crc32(form.encode()) % parts}" for form in forms}


def _one_apart(left: str, right: str) -> bool:
    """Whether one inserted, deleted or replaced letter makes the words equal."""
    if left == right or abs(len(left) - len(right)) > 1:
        return False
    short, long = sorted((left, right), key=len)
    at = next((i for i, (a, b) in enumerate(zip(short, long)) if a != b), len(short))
    return short[at + (len(short) == len(long)):] == long[at + 1:]


def near_pairs(words: list[str]) -> set[tuple[str, str]]:
    """All pairs of different words that are one letter apart, the smaller word first."""
    known, found = set(words), set()
    replaced, long = defaultdict(list), defaultdict(list)
    for word in known:
        if len(word) < LONG_WORD:
            for i in range(len(word)):
                shorter = word[:i] + word[i + 1:]
                if shorter in known:
                    found.add((min(word, shorter), max(word, shorter)))
                replaced[f"{word[:i]}\0{word[i + 1:]}"].append(word)
        if len(word) >= LONG_WORD - 1:  # one half of two near words is the same
            for size in (len(word), len(word) + 1):
                long[size, word[:LONG_WORD // 2 - 1]].append(word)
                long[size, "", word[1 - LONG_WORD // 2:]].append(word)
    for group in replaced.values():
        if len(group) > 1:
            found.update(combinations(sorted(group), 2))
    for group in long.values():
        found.update((a, b) for a, b in combinations(sorted(set(group)), 2) if _one_apart(a, b))
    return found


def gram_counts(words: DataFrame) -> dict[str, int]:
    """How often grams occur in the words: all of ``SHORTEST_GRAM`` letters, and longer ones that begin with a frequent gram.

    A gram is frequent if it makes up more than one in ``FREQUENT_GRAMS`` of its
    length. So the number of grams depends on the alphabet, not on the number of words.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = Counter()
            for word in batch["word"].to_pylist():
                text = FRONT + word + BACK
                for size in range(SHORTEST_GRAM, LONGEST_GRAM + 1):
                    found.update(text[i:i + size] for i in range(len(text) - size + 1))
            yield pa.RecordBatch.from_pydict({"gram": list(found), "n": list(found.values())},
                                             pa.schema([("gram", pa.string()), ("n", pa.int64())]))

    counts = cut_lineage(words.select("word").mapInArrow(count, "gram string, n long").groupBy("gram").agg(
        F.sum("n").alias("n")))
    size = F.length("gram")
    totals = counts.groupBy(size.alias("size")).agg(F.sum("n").alias("total"))
    frequent = (counts.withColumn("size", size).join(totals, "size").where(F.col("n") * FREQUENT_GRAMS > F.col("total"))
                .select(F.col("gram").alias("prefix")))
    longer = counts.where(size > SHORTEST_GRAM).withColumn("prefix", F.expr("left(gram, length(gram) - 1)")).join(
        frequent, "prefix", "left_semi")
    return {r.gram: r.n for r in counts.where(size == SHORTEST_GRAM).unionByName(longer.select("gram", "n")).collect()}


def near_words(words: DataFrame) -> DataFrame:
    """Every word with each of its near words: ``word, n, other, other_n``. Words have four letters or more."""
    index = GramIndex(gram_counts(words))
    tasks = words.count() // LIST_WORDS + 1

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(part, word, n) for word, n in zip(batch["word"].to_pylist(), batch["n"].to_pylist())
                     for gram in index.lists(word) for part in index.parts(gram, word)]
            yield pa.RecordBatch.from_arrays([pa.array([row[k] for row in found], kind) for k, kind in enumerate(
                (pa.string(), pa.string(), pa.int64()))], ["list", "word", "n"])

    def compare(lists: pa.Table) -> pa.Table:
        members, n_of, found = defaultdict(list), {}, set()
        for name, word, n in zip(*(lists[c].to_pylist() for c in ("list", "word", "n"))):
            members[name].append(word)
            n_of[word] = n
        for members_of_one in members.values():
            found |= near_pairs(members_of_one)
        pairs = list(found)
        left, right = [a for a, _ in pairs], [b for _, b in pairs]
        return pa.table({"word": pa.array(left, pa.string()), "n": pa.array([n_of[w] for w in left], pa.int64()),
                         "other": pa.array(right, pa.string()), "other_n": pa.array([n_of[w] for w in right], pa.int64())})

    dealt = words.select("word", "n").mapInArrow(deal, "list string, word string, n long")
    pairs = (dealt.groupBy(F.pmod(F.xxhash64("list"), F.lit(tasks)).alias("task"))
             .applyInArrow(lambda lists: compare(lists), "word string, n long, other string, other_n long").distinct())
    both = F.explode(F.array(F.struct("word", "n", "other", "other_n"), F.struct(
        F.col("other").alias("word"), F.col("other_n").alias("n"), F.col("word").alias("other"), F.col("n").alias("other_n"))))
    return pairs.select(both.alias("pair")).select("pair.*")


def _roots(forms: DataFrame) -> DataFrame:
    """The last word reached from each ``word`` by following ``form``, in steps that double each turn."""
    links = cut_lineage(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined_ = cut_lineage(links.join(onward, "root", "left"))
        if joined_.where("next is not null").isEmpty():
            return links
        links = joined_.select("word", F.coalesce("next", "root").alias("root"))


def group_spellings(words: DataFrame, min_times: int = 3, factor: int = 2) -> DataFrame:
    """Tie each word of ``words`` (word, n) to the word that it is probably a variant of.

    Words are near if one inserted, deleted or replaced letter makes them equal.
    A word's ``form`` is its most frequent near word (of several, the smallest) if
    that occurs at least ``factor`` times as often; ``root`` is where following forms
    ends, the word itself if it has no form. Returns ``word, form, root, n, n_near,
    form_n`` for every word with ``min_times`` occurrences or more.

    Rows of the same word are added up; null words, null counts and words of under
    four letters are left out.
    """
    words = cut_lineage(words.where(F.length("word") >= 4).groupBy("word").agg(F.sum("n").alias("n"))
                        .where(F.col("n") >= min_times))
    best = F.min(F.struct((-F.col("other_n")).alias("order"), F.col("other").alias("form")))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    kept = F.col("best.order") * -1 >= F.col("n") * factor
    found = cut_lineage(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(kept, F.col("best.form")).alias("form"),
        F.when(kept, -F.col("best.order")).alias("form_n")))
    return found.join(_roots(found.where("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
