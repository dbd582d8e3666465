"""Derived web-archive records: the text and the facts of archived responses."""

from __future__ import annotations

import base64
import hashlib
import html
import json
import re
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tipoff.session import ship_with_tasks

ship_with_tasks(__name__)

RECORD = "record_type string, record_id string, refers_to string, headers map<string,string>, block binary"
TAG_START = re.compile(r"<(?:!--|(/?)([A-Za-z!?][^\s/>]*))")
HREF = re.compile(r"""(?i)(?<![\w-])href\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"']+))""")
HIDDEN = {name: re.compile(rf"(?i)</{name}\s*>") for name in ("script", "style", "template", "noscript")}
BLOCKS = frozenset("p div br li ul ol tr table h1 h2 h3 h4 h5 h6 article section header footer nav blockquote pre title "
                   "head body hr dt dd form main aside".split())
BLANKS = re.compile(r"[^\S\n]+")
CHUNK_SIZE = re.compile(rb"\s*([0-9a-fA-F]+)[^\r\n]*\r\n")
PIECE = 1 << 16
CHARSET = re.compile(r"charset\s*=\s*[\"']?([\w-]+)", re.I)


def digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def record_id(source: str, kind: str) -> str:
    """The same id whenever a record is derived again."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{kind} {source}')}>"


def split_message(message: bytes) -> tuple[str, list[tuple[str, str]], bytes]:
    """Status line, headers in order, and body of an HTTP response; a message without a head is all body."""
    if not message.startswith(b"HTTP/"):
        return "", [], message
    head, _, body = message.partition(b"\r\n\r\n")
    status, *lines = head.decode("latin-1").split("\r\n")
    return status, [(name.strip(), value.strip()) for name, found, value in (line.partition(":") for line in lines)
                    if found], body


def joined_chunks(body: bytes) -> bytes:
    """A chunked body in one piece; one that is not chunked stays as it is."""
    parts, at = [], 0
    while found := CHUNK_SIZE.match(body, at):
        end = found.end() + int(found[1], 16)
        if end == found.end():
            return b"".join(parts)
        if body[end:end + 2] not in (b"\r\n", b"\r", b""):
            break
        parts.append(body[found.end():end])
        at = end + 2
    return b"".join(parts) if parts else body


def inflated(data: bytes, window: int) -> bytes | None:
    """Compressed data as far as it can be read; None if it cannot be read at all."""
    parts: list[bytes] = []
    complete = False
    while data:
        reader = zlib.decompressobj(window)
        try:
            for at in range(0, len(data), PIECE):
                parts.append(reader.decompress(data[at:at + PIECE]))
                if reader.eof:
                    break
        except zlib.error:
            break
        complete |= reader.eof
        data = reader.unused_data + data[at + PIECE:]
    return b"".join(parts) if complete or any(parts) else None


def content_of(body: bytes, headers: list[tuple[str, str]]) -> bytes:
    """The body without its content and transfer codings; empty if a coding is not known.

    Archives often keep the headers of bodies that they have decoded
    themselves, so a body that is not coded as they say stays as it is.
    """
    codings = [coding.strip().lower() for wanted in ("content-encoding", "transfer-encoding")
               for name, value in headers if name.lower() == wanted for coding in value.split(",")]
    for coding in reversed(codings):
        if coding == "chunked":
            body = joined_chunks(body)
        elif coding in ("gzip", "x-gzip"):
            found = inflated(body, 31)
            body = body if found is None else found
        elif coding == "deflate":  # with or without the zlib head
            found = inflated(body, 15)
            found = inflated(body, -15) if found is None else found
            body = body if found is None else found
        elif coding not in ("", "identity"):
            return b""
    return body


def decoded(body: bytes, content_type: str) -> str:
    found = CHARSET.search(content_type)
    try:
        return body.decode(found[1] if found else "utf-8", "replace")
    except LookupError:  # a character set that nobody knows
        return body.decode("utf-8", "replace")


def tags(page: str) -> Iterator[tuple[str, str | None, str]]:
    """The page in one pass: the text before each tag, the tag's name, and what else the tag says.

    Names are in small letters, with a slash in closing tags; the name is None
    behind the last tag. Comments, scripts and the like count as one tag ``hidden``;
    one that is never closed reaches to the end. A tag that never ends is text.
    """
    at = 0
    while found := TAG_START.search(page, at):
        text, name = page[at:found.start()], (found[2] or "").lower()
        end = page.find(">", found.end()) if found[2] else page.find("-->", found.end())
        if end < 0:
            yield (page[at:], None, "") if found[2] else (text, "hidden", "")
            return
        if not found[2]:
            at = end + 3
            yield text, "hidden", ""
        elif name in HIDDEN and not found[1]:
            closed = HIDDEN[name].search(page, end)
            at = closed.end() if closed else len(page)
            yield text, "hidden", ""
        else:
            at = end + 1
            yield text, found[1] + name, page[found.end():end]
    yield page[at:], None, ""


def read_page(page: str, base: str) -> tuple[str, str | None, list[str]]:
    """The visible text of an HTML page, a line for each block, its title, and its links.

    Links are complete and in order, each once.
    """
    parts: list[str] = []
    links: dict[str, None] = {}
    title, heading = None, None
    for text, name, rest in tags(page):
        parts.append(text)
        if heading is not None:
            heading.append(text)
        if name is None:
            break
        parts.append(" " if name == "hidden" else "\n" if name.removeprefix("/") in BLOCKS else "")
        if name == "title" and title is None:
            heading = heading or []
        elif name == "/title" and heading is not None:
            title, heading = html.unescape("".join(heading)).strip(), None
        elif name == "a" and (found := HREF.search(rest)):
            try:
                links[urljoin(base, html.unescape(next(filter(None, found.groups()), "")))] = None
            except ValueError:  # not an address
                continue
    lines = (line.strip() for line in BLANKS.sub(" ", html.unescape("".join(parts))).split("\n"))
    return "\n".join(line for line in lines if line), title, list(links)


def derive(source: str, uri: str | None, date: str | None, message: bytes) -> list[tuple]:
    """The metadata and the conversion record of one response."""
    status, headers, body = split_message(message)
    kind = next((value for name, value in headers if name.lower() == "content-type"), "")
    page = decoded(content_of(body, headers), kind)
    is_page = "html" in kind.lower() or not kind
    text, title, links = read_page(page, uri or "") if is_page else (
        page if kind.lower().startswith("text/") else "", None, [])
    text = text.encode("utf-8", "replace")
    facts = {"status": status, "headers": headers, "source-payload-digest": digest(body),
             "source-length": len(body), "title": title, "links": links}
    blocks = {"metadata": ("application/json", json.dumps(facts, ensure_ascii=False).encode("utf-8", "replace")),
              "conversion": ("text/plain; charset=utf-8", text)}
    ids = {name: record_id(source, name) for name in blocks}
    rows = []
    for name, (content_type, block) in blocks.items():
        other = ids["conversion"] if name == "metadata" else None  # not allowed on conversions
        fields = {"WARC-Type": name, "WARC-Record-ID": ids[name], "WARC-Refers-To": source,
                  "WARC-Concurrent-To": other, "WARC-Target-URI": uri, "WARC-Date": date,
                  "WARC-Block-Digest": digest(block), "WARC-Source-Payload-Digest": digest(body),
                  "Content-Type": content_type, "Content-Length": str(len(block))}
        rows.append((name, ids[name], source, [(k, v) for k, v in fields.items() if v is not None], block))
    return rows


def _derive_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, 500):
            part = batch.slice(start, 500).to_pydict()
            rows = [row for source, uri, date, message in zip(*part.values())
                    for row in derive(source, uri, date, message or b"")]
            types = [pa.string(), pa.string(), pa.string(), pa.map_(pa.string(), pa.string()), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                                             ["record_type", "record_id", "refers_to", "headers", "block"])


def derive_records(responses: DataFrame) -> DataFrame:
    """Two records for every archived response: ``metadata`` and plain-text ``conversion``.

    ``responses`` has ``record_id string``, ``target_uri string``, ``date string``
    and ``message binary`` (the HTTP response with its head). Both records
    refer to the response, the first also to the second, and carry its address, date and
    payload digest. The metadata block holds the status line, all source
    headers, and a page's title and links. Chunks, gzip and deflate are undone
    before a body is read; digest and length are those of the stored payload.

    A null message counts as empty, and null addresses and dates are left out.
    Responses with a null id are left out, as nothing could refer to them.
    Content that is not text, or is compressed in another way, converts to an
    empty block.
    """
    return (responses.where(F.col("record_id").isNotNull()).select("record_id", "target_uri", "date", "message")
            .mapInArrow(_derive_all, RECORD))


def serialised(records: DataFrame) -> DataFrame:
    """The records with a column ``record``: their bytes as a WARC 1.1 file holds them, one after another."""
    line = F.array_join(F.transform(F.map_entries("headers"), lambda h: F.concat(h["key"], F.lit(": "), h["value"])),
                        "\r\n")
    head = F.concat(F.lit("WARC/1.1\r\n"), line, F.lit("\r\n\r\n")).cast("binary")
    return records.withColumn("record", F.concat(head, F.col("block"), F.lit("\r\n\r\n").cast("binary")))
