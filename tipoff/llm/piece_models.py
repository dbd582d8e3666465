"""SentencePiece models run by the tokenizers library."""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tipoff.llm.text import utf8
from tipoff.llm.tokens import OTHER_WHITE, PieceEncoder, once_per_process, tokenizer_file
from tipoff.session import ship_with_tasks, table_path

ship_with_tasks(__name__)

PIECE_BPE = "piece_bpe_32k.model"
MARK = "▁"  # stands for a space inside pieces
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, BYTE = 1, 2, 3, 4, 6
UNIGRAM, BPE = 1, 2
# Pieces that reach over a place where texts are cut into words.
CROSSING = re.compile(rf"[^{MARK}]{MARK}|[A-Za-z][.,]|\S[^\S\r]|[^\S\r]\S")
# Texts that are not cut: the space sign itself, or a carriage return, may join with what stands beside it.
WHOLE = re.compile(b"|".join([OTHER_WHITE.pattern, MARK.encode(), b"\r"]))


def wire_fields(data: bytes) -> Iterator[tuple[int, int | float | bytes]]:
    """Field numbers and values of a protocol-buffers message."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(data):
        tag = varint()
        if tag & 7 == 0:
            yield tag >> 3, varint()
        elif tag & 7 == 5:
            yield tag >> 3, struct.unpack_from("<f", data, at)[0]
            at += 4
        else:
            size = 8 if tag & 7 == 1 else varint()
            yield tag >> 3, data[at:at + size]
            at += size


@dataclass
class PieceModel:
    """What a ``.model`` file says about pieces and normalisation."""

    pieces: list[tuple[str, float, int]] = field(default_factory=list)  # text, score, type
    kind: int = UNIGRAM
    byte_fallback: bool = False
    character_map: bytes = b""
    leading_space: bool = True
    single_spaces: bool = True


def read_model(data: bytes) -> PieceModel:
    model = PieceModel()
    for number, value in wire_fields(data):
        if number == 1:
            piece = dict(wire_fields(value))
            model.pieces.append((piece[1].decode(), piece.get(2, 0.0), piece.get(3, NORMAL)))
        elif number == 2:
            trainer = dict(wire_fields(value))
            model.kind, model.byte_fallback = trainer.get(3, UNIGRAM), bool(trainer.get(35, 0))
        elif number == 3:
            rules = dict(wire_fields(value))
            model.character_map = rules.get(2, b"")
            model.leading_space, model.single_spaces = bool(rules.get(3, 1)), bool(rules.get(4, 1))
    return model


def _merges(model: PieceModel) -> list[tuple[str, str]]:
    """Pairs of pieces that join to a piece, best score first, as BPE applies them."""
    rank = {text: i for i, (text, _, kind) in enumerate(model.pieces) if kind in (NORMAL, USER_DEFINED)}
    found = [(-model.pieces[whole][1], rank[text[:i]], rank[text[i:]]) for text, whole in rank.items()
             for i in range(1, len(text)) if text[:i] in rank and text[i:] in rank]
    return [(model.pieces[a][0], model.pieces[b][0]) for _, a, b in sorted(found)]


def build_tokenizer(model: PieceModel):
    """A tokenizers object with the model's normaliser, pieces and decoder."""
    from tokenizers import Regex, Tokenizer, decoders, models, normalizers

    unknown = next(i for i, piece in enumerate(model.pieces) if piece[2] == UNKNOWN)
    if model.kind == BPE:
        core = models.BPE(vocab={text: i for i, (text, _, _) in enumerate(model.pieces)}, merges=_merges(model),
                          unk_token=model.pieces[unknown][0], fuse_unk=True, byte_fallback=model.byte_fallback)
    elif model.kind == UNIGRAM:
        core = models.Unigram([(text, score) for text, score, _ in model.pieces], unk_id=unknown,
                              byte_fallback=model.byte_fallback)
    else:
        raise ValueError("only unigram and BPE models can be rebuilt")
    steps = [normalizers.Precompiled(model.character_map)] if model.character_map else []
    if model.single_spaces:
        steps += [normalizers.Strip(), normalizers.Replace(Regex(" {2,}"), " ")]
    if model.leading_space:
        steps.append(normalizers.Prepend(MARK))
    tokenizer = Tokenizer(core)
    tokenizer.normalizer = normalizers.Sequence([*steps, normalizers.Replace(" ", MARK)])
    tokenizer.decoder = decoders.Sequence([
        decoders.Replace(MARK, " "), decoders.ByteFallback(), decoders.Fuse(),
        *([decoders.Strip(" ", 1, 0)] if model.leading_space else [])])
    return tokenizer


class PieceCodec:
    """Encodes and decodes batches of texts with a SentencePiece model file.

    Where no piece reaches from one word into the next, each different word is
    encoded once; ``threads`` threads share the work.
    """

    def __init__(self, path: str, threads: int):
        os.environ["TOKENIZERS_PARALLELISM"] = str(threads > 1).lower()
        os.environ.setdefault("RAYON_NUM_THREADS", str(threads))
        with open(path, "rb") as file:
            model = read_model(file.read())
        self.tokenizer = build_tokenizer(model)
        plain = not (model.character_map or model.single_spaces)
        apart = not any(CROSSING.search(text) for text, _, _ in model.pieces)
        self.by_word = plain and apart
        self.lead = " " if model.leading_space else ""
        words = build_tokenizer(PieceModel(**{**vars(model), "leading_space": False}))
        self.words = PieceEncoder(lambda pieces: [
            e.ids for e in words.encode_batch_fast([p.decode() for p in pieces], add_special_tokens=False)],
            WHOLE, split_runs=False)
        self.said = [bytes([int(text[3:5], 16)]) if kind == BYTE else text.replace(MARK, " ").encode()
                     for text, _, kind in model.pieces]

    def encode(self, texts: list[bytes]) -> Iterator[np.ndarray]:
        if self.by_word:
            return self.words.each([self.lead.encode() + text if text else text for text in texts])
        return (np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(
            [text.decode() for text in texts], add_special_tokens=False))

    def decode(self, ids: list[int]) -> str:
        text = b"".join(map(self.said.__getitem__, ids)).decode("utf-8", "replace")
        return text.removeprefix(self.lead)


def piece_codec(path: str | None = None, threads: int = 2) -> PieceCodec:
    """The worker's codec for a model file."""
    file = tokenizer_file(path, PIECE_BPE)
    return once_per_process(f"pieces {file} {threads}", lambda: PieceCodec(file, threads))


def encode_pieces(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  model: str | None = None, verify: bool = True) -> DataFrame:
    """Encode every whole text with a SentencePiece model and decode it again.

    Returns ``doc_id``, ``ids`` (array), ``decoded`` (whether decoding gives
    the text back) and ``parity`` (whether the sentencepiece library returns the same
    ids; null unless ``verify``). Null texts count as empty and have no ids.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = piece_codec(model)
        if verify:
            from sentencepiece import SentencePieceProcessor
            judge = SentencePieceProcessor(model_file=tokenizer_file(model, PIECE_BPE))
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                raw = utf8(part["text"])
                texts = [text.decode() for text in raw]
                found = [ids.tolist() for ids in codec.encode(raw)]
                same = [a == b for a, b in zip(found, judge.encode(texts, num_threads=1))] if verify \
                    else [None] * len(texts)
                back = [codec.decode(ids) == text for ids, text in zip(found, texts)]
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(found, pa.list_(pa.int32())), pa.array(back), pa.array(same, pa.bool_())],
                    ["doc_id", "ids", "decoded", "parity"])

    return docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text")).mapInArrow(
        run, "doc_id long, ids array<int>, decoded boolean, parity boolean")


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Number of pieces, a checksum of their ids, and both checks for every document."""
    found = encode_pieces(spark.read.parquet(table_path(root, "documents")))
    return found.select("doc_id", F.size("ids").cast("long").alias("n_pieces"),
                        F.crc32(F.array_join("ids", ",").cast("binary")).alias("ids_crc32"), "decoded", "parity")
