"""Fast exact encoding of whole texts with a subword vocabulary.

Subword encoders first cut a text into words, so a text can be cut at some of
the same places, each different piece encoded once by the tokenizers library,
and the ids put together from the pieces. Corpora repeat their words, which
makes this several times faster than encoding every text from scratch, with
the same ids. Pieces are told apart by 128 bits of hashes.
"""

from __future__ import annotations

import os
import re
import sys
import types
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np

from tipoff.llm.text import chunks, span_hashes
from tipoff.session import ship_with_tasks

ship_with_tasks(__name__)

BYTE_BPE = "byte_bpe_50k.json"
CACHE_SLOTS = 1 << 21
KNOWN_IDS = 8_000_000

# What bytes are when texts are cut. No byte of UTF-8 text is 255; it stands between texts.
SPACE, WHITE, LETTER, STOP, OTHER, END = 1, 2, 3, 4, 5, 6
KINDS = np.full(256, OTHER, np.uint8)
KINDS[[9, 10, 11, 12, 13]] = WHITE
KINDS[32], KINDS[[44, 46]], KINDS[255] = SPACE, STOP, END
KINDS[[*range(65, 91), *range(97, 123)]] = LETTER
# White space beyond ASCII, which the kinds above do not show.
OTHER_WHITE = re.compile(rb"\xc2[\x85\xa0]|\xe1\x9a\x80|\xe2\x80[\x80-\x8a\xa8\xa9\xaf]|\xe2\x81\x9f|\xe3\x80\x80")
WORD = re.compile(rb" ?[A-Za-z]+")


def tokenizer_file(path: str | None, name: str = BYTE_BPE) -> str:
    """``path``, or the named file in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], name)


def once_per_process(key: str, make: Callable[[], object]) -> object:
    """An object that all tasks of one Python worker share.

    Functions sent to workers by value get fresh module globals in each task,
    so what should outlive a task is kept in a module of its own.
    """
    kept = vars(sys.modules.setdefault("tipoff_worker", types.ModuleType("tipoff_worker")))
    if key not in kept:
        kept[key] = make()
    return kept[key]


def piece_starts(data: np.ndarray, split_runs: bool) -> np.ndarray:
    """Where pieces of texts begin. ``data`` starts and ends with byte 255, which also stands between texts.

    Cuts are made before white space, after white space other than a space
    (which stays with what follows it), and between a letter and a full stop
    or comma. With ``split_runs``, the last character of a run of white space
    belongs to what follows, unless the run ends the text.
    """
    kind = KINDS[data]
    white = kind <= WHITE
    seen = ~white & (kind != END)
    cut = np.zeros(len(data), bool)
    cut[1:] = (white[1:] & ~white[:-1]) | ((kind[:-1] == WHITE) & seen[1:]) \
        | ((kind[:-1] == LETTER) & (kind[1:] == STOP)) | (kind[:-1] == END) | (kind[1:] == END)
    if split_runs:
        cut[1:-1] |= white[1:-1] & white[:-2] & seen[2:]
    return np.flatnonzero(cut)


class PieceEncoder:
    """Encodes texts piece by piece, remembering the ids of pieces it has seen.

    ``encode_pieces`` returns the ids of each of a list of pieces. Texts in which
    ``whole`` is found are encoded without cutting. Pieces are remembered in
    a table with one place per hash, where a new piece may push out an old one;
    beyond ``KNOWN_IDS`` ids all are forgotten.
    """

    def __init__(self, encode_pieces: Callable[[list[bytes]], list[list[int]]],
                 whole: re.Pattern[bytes] = OTHER_WHITE, split_runs: bool = True):
        self.encode_pieces, self.whole, self.split_runs = encode_pieces, whole, split_runs
        self._forget()

    def _forget(self) -> None:
        self.hashes = np.zeros(CACHE_SLOTS, np.uint64)
        self.checks = np.zeros(CACHE_SLOTS, np.uint64)
        self.codes = np.zeros(CACHE_SLOTS, np.int64)
        self.ids = np.zeros(1 << 20, np.uint32)
        self.starts = np.zeros(1 << 18, np.int64)
        self.known = 0

    def _learn(self, pieces: list[bytes]) -> None:
        found = self.encode_pieces(pieces)
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        ends = self.starts[self.known] + np.cumsum(lengths)
        while self.known + len(found) >= len(self.starts):
            self.starts = np.concatenate([self.starts, np.zeros_like(self.starts)])
        while len(found) and ends[-1] > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        self.ids[self.starts[self.known]:self.starts[self.known] + lengths.sum()] = np.fromiter(
            chain.from_iterable(found), np.uint32, int(lengths.sum()))
        self.starts[self.known + 1:self.known + 1 + len(found)] = ends
        self.known += len(found)

    def _encode(self, texts: list[bytes]) -> list[np.ndarray]:
        if self.starts[self.known] > KNOWN_IDS:
            self._forget()
        raw = b"\xff".join([b"", *texts, b""])
        data = np.frombuffer(raw, np.uint8)
        cuts = piece_starts(data, self.split_runs)
        starts, ends = cuts[:-1], cuts[1:]
        real = data[starts] != 255
        starts, ends = starts[real], ends[real]
        hashes, checks = span_hashes(data, starts, ends), span_hashes(data, starts, ends, seed=1)
        slots = (hashes % np.uint64(CACHE_SLOTS)).astype(np.int64)
        codes = self.codes[slots]
        missing = np.flatnonzero((self.hashes[slots] != hashes) | (self.checks[slots] != checks))
        if len(missing):
            new, first, which = np.unique(hashes[missing], return_index=True, return_inverse=True)
            if (checks[missing] != checks[missing[first]][which]).any():  # the same first half for different pieces
                both = np.column_stack([hashes[missing], checks[missing]])
                new, first, which = np.unique(both, axis=0, return_index=True, return_inverse=True)
                new = new[:, 0]
            numbers = self.known + np.arange(len(new))
            self._learn([raw[a:b] for a, b in zip(starts[missing[first]].tolist(), ends[missing[first]].tolist())])
            codes[missing] = numbers[which]
            slots = slots[missing[first]]
            self.codes[slots] = numbers
            last = self.codes[slots] - numbers[0]  # the same one where two share a place
            self.hashes[slots], self.checks[slots] = new[last], checks[missing[first]][last]
        begins = self.starts[codes]
        lengths = self.starts[codes + 1] - begins
        totals = np.concatenate([[0], np.cumsum(lengths)])
        ids = self.ids[np.arange(totals[-1]) + np.repeat(begins - totals[:-1], lengths)]
        borders = np.cumsum([len(text) + 1 for text in texts])
        return np.split(ids, totals[np.searchsorted(starts, borders)][:-1])

    def each(self, texts: list[bytes]) -> Iterator[np.ndarray]:
        """The ids of each text."""
        for start, end in chunks(texts):
            part = texts[start:end]
            whole = [bool(self.whole.search(text)) for text in part]
            found = self._encode([b"" if alone else text for text, alone in zip(part, whole)])
            for text, alone, ids in zip(part, whole, found, strict=True):
                yield np.array(self.encode_pieces([text])[0], np.uint32) if alone else ids


def byte_bpe_encoder(path: str | None = None) -> PieceEncoder:
    """The worker's encoder for a tokenizers JSON file of a byte-level BPE vocabulary."""
    file = tokenizer_file(path)

    def load() -> PieceEncoder:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already runs a task per core
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(file)
        model = tokenizer.model

        def encode_pieces(pieces: list[bytes]) -> list[list[int]]:
            """A single word goes straight to the merges, which is faster."""
            others = iter(tokenizer.encode_batch_fast([p.decode() for p in pieces if not WORD.fullmatch(p)],
                                                      add_special_tokens=False))
            return [[token.id for token in model.tokenize(p.decode().replace(" ", "Ġ"))]  # its sign for a space
                    if WORD.fullmatch(p) else next(others).ids for p in pieces]

        added = [re.escape(token.content.encode()) for token in tokenizer.get_added_tokens_decoder().values()]
        return PieceEncoder(encode_pieces, re.compile(b"|".join([OTHER_WHITE.pattern, *added])))

    return once_per_process(f"byte_bpe {file}", load)
