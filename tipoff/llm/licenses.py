"""Licence notices in texts, matched against templates with optional and free parts."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tipoff.llm.license_templates import TEMPLATES
from tipoff.llm.text import WORD_BYTES, utf8, words
from tipoff.session import ship_with_tasks, table_path

ship_with_tasks(__name__)

PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
MARKUP = re.compile(r"<<(beginOptional|endOptional|var;match=(\d+))>>")
FOUND = "struct<n_words:long,places:array<long>,base:array<string>,labels:array<string>,accepted:boolean>"


class TemplateAutomaton:
    """Accepts runs of words that follow a template.

    A state lists where each word leads, where any word leads, and which
    states can be entered without a word.
    """

    def __init__(self, template: str):
        self.by_word: list[dict[bytes, int]] = [{}]
        self.by_any: list[int | None] = [None]
        self.free: list[list[int]] = [[]]
        self.needed: list[bytes] = []
        opened: list[int] = []
        for start, end, mark, count in self._parts(template):
            for word in words(template[start:end].encode()):
                last = len(self.free) - 1
                self.by_word[last][word] = self._state()
                if not opened:
                    self.needed.append(word)
            if mark == "beginOptional":
                opened.append(len(self.free) - 1)
                self._skip(len(self.free) - 1)
            elif mark == "endOptional":
                self.free[opened.pop()].append(self._skip(len(self.free) - 1))
            elif mark:
                gap = [len(self.free) - 1]
                for _ in range(int(count)):
                    gap.append(self._state())
                    self.by_any[gap[-2]] = gap[-1]
                for state in gap[:-1]:
                    self.free[state].append(gap[-1])
        self.end = len(self.free) - 1
        self.rarest = max(self.needed, key=len)
        self.starts = {word for state in self._reach({0}) for word in self.by_word[state]}

    @staticmethod
    def _parts(template: str) -> Iterator[tuple[int, int, str, str]]:
        at = 0
        for found in MARKUP.finditer(template):
            yield at, found.start(), found[1], found[2]
            at = found.end()
        yield at, len(template), "", ""

    def _state(self) -> int:
        self.by_word.append({})
        self.by_any.append(None)
        self.free.append([])
        return len(self.free) - 1

    def _skip(self, state: int) -> int:
        """A new state that ``state`` leads to without a word."""
        new = self._state()
        self.free[state].append(new)
        return new

    def _reach(self, states: set[int]) -> set[int]:
        waiting = list(states)
        while waiting:
            for state in self.free[waiting.pop()]:
                if state not in states:
                    states.add(state)
                    waiting.append(state)
        return states

    def matches(self, text: list[bytes], start: int) -> bool:
        states = self._reach({0})
        for word in text[start:]:
            if self.end in states:
                return True
            states = self._reach({state for s in states for state in (self.by_word[s].get(word), self.by_any[s])
                                  if state is not None})
            if not states:
                return False
        return self.end in states


def places(text: list[bytes], phrase: list[bytes]) -> Iterator[int]:
    """Word positions at which ``phrase`` stands in ``text``."""
    at = -1
    try:
        while True:
            at = text.index(phrase[-1], at + 1)
            if text[max(0, at + 1 - len(phrase)):at + 1] == phrase:
                yield at + 1 - len(phrase)
    except ValueError:
        return


class LicenseScanner:
    def __init__(self, templates: dict[str, list[str]], phrases: dict[str, str]):
        self.phrases = [(words(phrase.encode()), label) for phrase, label in phrases.items()]
        self.automata = [(TemplateAutomaton(text), label) for label, texts in templates.items() for text in texts]

    def scan(self, text: bytes) -> dict:
        said = text.translate(WORD_BYTES)
        split = said.split()
        base = [(place, label) for phrase, label in self.phrases if phrase[-1] in said
                for place in places(split, phrase)]
        accepted = {label for automaton, label in self.automata
                    if automaton.rarest in said and all(word in said for word in automaton.needed)
                    and any(automaton.matches(split, at) for word in automaton.starts for at in places(split, [word]))}
        return {"n_words": len(split), "places": sorted(place for place, _ in base),
                "base": sorted({label for _, label in base}),
                "labels": sorted({label for _, label in base} | accepted), "accepted": bool(accepted)}


def license_notices(text: Column, templates: dict[str, list[str]] | None = None,
                    phrases: dict[str, str] | None = None) -> Column:
    """Licence wording in a text, as a struct.

    ``places`` are the word positions of the ``phrases`` and ``base`` their
    labels; ``labels`` adds those of accepted ``templates``, and ``accepted``
    tells whether there are any. A template is accepted where all its
    mandatory words follow one another exactly. Null counts as empty.
    """
    templates, phrases = templates or TEMPLATES, phrases or PHRASES

    def scan(column: pa.Array) -> pa.Array:
        scanner = LicenseScanner(templates, phrases)
        return pa.array([scanner.scan(text) for text in utf8(column)], pa.struct([
            ("n_words", pa.int64()), ("places", pa.list_(pa.int64())), ("base", pa.list_(pa.string())),
            ("labels", pa.list_(pa.string())), ("accepted", pa.bool_())]))

    return F.arrow_udf(scan, FOUND)(text)


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licence wording in every document.

    ``score`` is 1 where a template is accepted, 0.5 where only a phrase
    names a licence, and 0 elsewhere.
    """
    docs = spark.read.parquet(table_path(root, "documents")).select("doc_id", license_notices(F.col("text")).alias("f"))
    return docs.select(
        "doc_id", "f.n_words", F.size("f.places").cast("long").alias("n_base"),
        F.array_min("f.places").alias("first_word"), F.array_max("f.places").alias("last_word"),
        F.array_join("f.base", ",").alias("base_labels"), F.array_join("f.labels", ",").alias("labels"),
        F.when(F.col("f.accepted"), 1.0).when(F.size("f.base") > 0, 0.5).otherwise(0.0).alias("score"))
