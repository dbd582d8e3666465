"""Words and word hashes of text columns, shared by the corpus operators.

A word is a run of digits, ASCII letters and non-ASCII characters, with A-Z
lower-cased; everything else separates words. UTF-8 keeps every byte of a
non-ASCII character at 128 or above, so words can be cut from the encoded
bytes without decoding them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from tipoff.session import ship_with_tasks

ship_with_tasks(__name__)

# Every byte as it counts in a word; separators become a space.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
                   for b in range(256))
BASE = np.uint64(0x9E3779B97F4A7C15)
CHUNK_BYTES = 1 << 20


def utf8(column: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """The texts of an Arrow string column as bytes; null counts as empty."""
    return [text or b"" for text in column.cast(pa.binary()).to_pylist()]


def words(text: bytes) -> list[bytes]:
    return text.translate(WORD_BYTES).split()


def chunks(texts: list[bytes], limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive texts of about ``limit`` bytes, to bound scratch memory."""
    start, held = 0, 0
    for i, text in enumerate(texts):
        held += len(text)
        if held >= limit:
            yield start, i + 1
            start, held = i + 1, 0
    if start < len(texts):
        yield start, len(texts)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def ranges(inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true values."""
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    return edges[::2], edges[1::2]


def joined(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one array of bytes, a line feed after each, and the place behind each text's line feed."""
    return (np.frombuffer(b"\n".join([*texts, b""]), np.uint8),
            np.cumsum([len(text) + 1 for text in texts], dtype=np.int64))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int = 0) -> np.ndarray:
    """64-bit hashes of the byte ranges ``[start, end)`` of ``data``; equal bytes have equal hashes.

    Each eight bytes are scrambled on their own, by their place in the range,
    before they are added up. Hashes with two seeds are independent.
    """
    eights = np.ndarray(len(data) + 1, "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,))
    masks = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
    sizes, key = ends - starts, np.uint64((2 * seed + 1) * int(BASE) % (1 << 64))
    found = mix((eights[starts] & masks[np.minimum(sizes, 8)]) + key)
    long = np.flatnonzero(sizes > 8)
    if len(long):
        more = (sizes[long] - 1) // 8
        first = np.cumsum(more) - more
        place = np.arange(more.sum()) - np.repeat(first, more) + 1
        at = np.repeat(starts[long], more) + 8 * place
        left = np.repeat(ends[long], more) - at
        parts = mix((eights[at] & masks[np.minimum(left, 8)]) + key * (place + 1).astype(np.uint64))
        found[long] += np.add.reduceat(parts, first)
    return mix(found ^ sizes.astype(np.uint64) * key)


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words of ``texts`` in order, and each text's word count."""
    data = np.frombuffer(b" ".join([*texts, b""]).translate(WORD_BYTES), np.uint8)
    starts, ends = ranges(data != 32)
    borders = np.cumsum([len(t) + 1 for t in texts], dtype=np.int64)
    counts = np.diff(np.searchsorted(starts, borders), prepend=0)
    return span_hashes(data, starts, ends), counts


def shingle_hashes(texts: list[bytes], width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``width`` words of each text, and the runs per text.

    A text of fewer words has one shorter run; one without words has none.
    """
    hashes, counts = word_hashes(texts)
    ends = np.cumsum(counts)
    padded = np.concatenate([hashes, np.zeros(width, np.uint64)])
    text_of = np.repeat(np.arange(len(texts)), counts)
    left = ends[text_of] - np.arange(len(hashes))
    runs = np.zeros(len(hashes), np.uint64)
    for k in range(width):
        runs = runs * BASE + np.where(left > k, padded[k:k + len(hashes)], np.uint64(0))
    first = np.arange(len(hashes)) == (ends - counts)[text_of]
    keep = (left >= width) | first
    return mix(runs[keep]), np.bincount(text_of[keep], minlength=len(texts))
