"""Secrets in texts: keywords first, then an anchored pattern, then the checksum."""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tipoff.llm.text import utf8
from tipoff.session import ship_with_tasks, table_path

ship_with_tasks(__name__)

BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
MARK = "[secret]"
SPANS = "array<struct<kind:string,start:long,end:long>>"


def has_checksum(token: bytes) -> bool:
    """Whether the last six of a token's 36 characters are the CRC-32 of the first thirty, in base 62."""
    body, tail = token[-36:-6], token[-6:].decode("ascii")
    value = 0
    for digit in tail:
        value = value * 62 + BASE62.index(digit)
    return value == zlib.crc32(body)


@dataclass(frozen=True)
class Kind:
    """A kind of secret: ``keywords`` (lower case) start each match of ``pattern``.

    A match that ``accept`` refuses is dropped, yet no other match of the kind
    starts inside it.
    """

    name: str
    keywords: tuple[str, ...]
    pattern: re.Pattern[bytes]
    accept: Callable[[re.Match[bytes]], bool]


BASE_KINDS = (
    Kind("assign", ("password", "passwd", "secret", "token", "apikey", "api_key"),
         re.compile(rb"(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)"),
         lambda m: len(m[1]) >= 12),
    Kind("access", ("akia",), re.compile(rb"AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 18),
    # Sixteen hexadecimal digits need no keyword: the pattern itself skips other text quickly.
    Kind("hex", (), re.compile(rb"[0-9a-f]{16,}"), lambda m: True),
)
CHECKED_KINDS = (
    Kind("code_host", ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"),
         re.compile(rb"gh[pousr]_[A-Za-z0-9]{36}(?![A-Za-z0-9])"), lambda m: has_checksum(m[0])),
    Kind("package_host", ("npm_",), re.compile(rb"npm_[A-Za-z0-9]{36}(?![A-Za-z0-9])"),
         lambda m: has_checksum(m[0])),
)
KINDS = BASE_KINDS + CHECKED_KINDS


class Scanner:
    """Finds secrets of all ``kinds`` with one pass of a keyword automaton."""

    def __init__(self, kinds: tuple[Kind, ...] = KINDS):
        import ahocorasick

        self.kinds = kinds
        self.automaton = ahocorasick.Automaton()
        for number, kind in enumerate(kinds):
            for word in kind.keywords:
                self.automaton.add_word(word, (number, len(word)))
        self.automaton.make_automaton()

    def _matches(self, text: bytes) -> Iterator[tuple[int, int, int]]:
        free = [0] * len(self.kinds)
        hits = sorted((end + 1 - length, number) for end, (number, length)
                      in self.automaton.iter(text.translate(LOWER).decode("latin-1")))
        for start, number in hits:
            if start >= free[number] and (found := self.kinds[number].pattern.match(text, start)):
                free[number] = found.end()
                if self.kinds[number].accept(found):
                    yield start, number, found.end()
        for number, kind in enumerate(self.kinds):
            if not kind.keywords:
                yield from ((m.start(), number, m.end()) for m in kind.pattern.finditer(text) if kind.accept(m))

    def spans(self, text: bytes) -> list[tuple[str, int, int]]:
        """``(kind, start, end)`` in characters, by start and then in the order of kinds."""
        found = sorted(self._matches(text))
        if found and not text.isascii():
            places = sorted({place for start, _, end in found for place in (start, end)})
            characters, known, before = {}, 0, 0
            for place in places:
                known += len(text[before:place].decode("utf-8"))
                characters[place] = known
                before = place
            found = [(characters[start], number, characters[end]) for start, number, end in found]
        return [(self.kinds[number].name, start, end) for start, number, end in found]


def hide(text: str, spans: list[tuple[str, int, int]]) -> str:
    """``text`` with ``MARK`` for each stretch that spans cover."""
    kept, at = [], 0
    for _, start, end in sorted(spans, key=lambda s: s[1:]):
        if start > at or not kept:
            kept += [text[at:start], MARK]
        at = max(at, end)
    return "".join([*kept, text[at:]])


def secret_spans(text: Column) -> Column:
    """All secrets of a text as an array of ``(kind, start, end)``, in characters, end exclusive.

    Null counts as empty. Spans of different kinds may overlap; those of one
    kind are the leftmost ones that don't.
    """
    def scan(column: pa.Array) -> pa.Array:
        scanner = Scanner()
        found = [[{"kind": k, "start": s, "end": e} for k, s, e in scanner.spans(text)] for text in utf8(column)]
        return pa.array(found, pa.list_(pa.struct(
            [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])))

    return F.arrow_udf(scan, SPANS)(text)


def without_secrets(text: Column) -> Column:
    """The text with each secret replaced by ``[secret]``; null stays null."""
    def clean(column: pa.Array) -> pa.Array:
        scanner = Scanner()
        return pa.array([None if text is None else hide(text, spans) if (spans := scanner.spans(text.encode()))
                         else text for text in column.to_pylist()], pa.string())

    return F.arrow_udf(clean, "string")(text)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets found in every document: counts, a digest of the base kinds, and all spans."""
    docs = spark.read.parquet(table_path(root, "documents")).select("doc_id", secret_spans(F.col("text")).alias("found"))
    base = F.filter("found", lambda s: s["kind"].isin([kind.name for kind in BASE_KINDS]))
    counts = [_count(F.col("found"), kind.name).alias(f"n_{kind.name}") for kind in BASE_KINDS]
    return docs.select("doc_id", *counts, F.sha2(_listed(base), 256).alias("base_sha256"),
                       _listed(F.col("found")).alias("spans"))
