"""Byte-level BPE encoding and decoding with a SentencePiece model made from a rank file.

A rank file lists the vocabulary of a byte-level BPE: each piece's bytes and its
rank, where a lower rank merges first. SentencePiece merges the adjacent pair
whose piece has the highest score, so a model whose pieces score minus their
rank makes the same merges. SentencePiece works on characters, not bytes; every
byte is therefore mapped to one character of its own, and the model's
normaliser changes nothing. Texts are split into pre-tokens first, and each
pre-token is encoded by itself.

Null and empty texts give no tokens and decode to no bytes.
"""

from __future__ import annotations

import base64
import os
import struct
from collections.abc import Iterable, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from courtline.llm.batches import map_texts
from courtline.sources.tables import read_table

#: Pre-tokens: English contractions, letters, digits or other signs with one space before them, white space.
PRE_TOKEN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_multi_50k.tiktoken"

#: Byte b is written as the character FIRST_CHARACTER + b, which no normaliser touches.
FIRST_CHARACTER = 0x100
_TO_CHARACTERS = {b: FIRST_CHARACTER + b for b in range(256)}
#: Pre-tokens whose ids a Python worker remembers; beyond it the memory starts afresh.
REMEMBERED = 400_000


def read_ranks(path: str) -> list[bytes]:
    """The vocabulary's pieces in rank order, from lines of ``base64 rank``."""
    with open(path, "rb") as lines:
        ranks = {int(rank): base64.b64decode(piece) for piece, rank in (line.split() for line in lines if line.strip())}
    return [ranks[i] for i in range(len(ranks))]


def as_characters(data: bytes) -> str:
    return data.decode("latin-1").translate(_TO_CHARACTERS)


def _varint(n: int) -> bytes:
    out = bytearray()
    while n > 127:
        out.append(n & 127 | 128)
        n >>= 7
    return bytes([*out, n])


def _message(field: int, body: bytes) -> bytes:
    return _varint(field << 3 | 2) + _varint(len(body)) + body


def _number(field: int, n: int) -> bytes:
    return _varint(field << 3) + _varint(n)


def sentencepiece_model(pieces: Sequence[bytes]) -> bytes:
    """A serialised SentencePiece BPE model in which the id of each piece is its rank.

    The unknown piece, which every model needs, comes last; no text reaches it
    as long as the vocabulary holds all 256 single bytes.
    """
    if missing := {bytes([b]) for b in range(256)} - set(pieces):
        raise ValueError(f"the vocabulary lacks {len(missing)} single bytes")
    normal, unknown, bpe = 1, 2, 2
    vocabulary = b"".join(
        _message(1, _message(1, as_characters(piece).encode()) + b"\x15" + struct.pack("<f", -float(rank)) + _number(3, normal))
        for rank, piece in enumerate(pieces))
    vocabulary += _message(1, _message(1, b"<unk>") + b"\x15" + struct.pack("<f", 0.0) + _number(3, unknown))
    trainer = _number(3, bpe) + _number(4, len(pieces) + 1) + _number(40, len(pieces))
    # No dummy prefix, no white space removed or escaped.
    normalizer = _message(1, b"identity") + _number(3, 0) + _number(4, 0) + _number(5, 0)
    return vocabulary + _message(2, trainer) + _message(3, normalizer)


class ByteBpe:
    """Encodes texts to token ids and decodes ids to bytes."""

    def __init__(self, pieces: Sequence[bytes], pre_token: str = PRE_TOKEN):
        import regex
        import sentencepiece

        self.pieces = pieces
        self.lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        self.split = regex.compile(pre_token).findall
        self.whole = {piece: rank for rank, piece in enumerate(pieces)}
        self.model = sentencepiece.SentencePieceProcessor(model_proto=sentencepiece_model(pieces))
        #: The ids of pre-tokens seen so far, as bytes of int32, which join fast.
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where those of each text begin (one more entry: the end)."""
        tokens = [self.split(text) for text in texts]
        used = set().union(*tokens)
        new = used.difference(self.known)
        if len(self.known) + len(new) > REMEMBERED:
            self.known, new = {}, used
        self._learn(new)
        coded = [b"".join(map(self.known.__getitem__, t)) for t in tokens]
        bounds = np.zeros(len(texts) + 1, dtype=np.int64)
        np.cumsum(np.fromiter(map(len, coded), np.int64, len(coded)) // 4, out=bounds[1:])
        return np.frombuffer(b"".join(coded), dtype=np.int32), bounds

    def _learn(self, tokens: Iterable[str]) -> None:
        # A pre-token that is a piece is that piece, even where no merges lead to it.
        rest = []
        for token in tokens:
            rank = self.whole.get(token.encode())
            if rank is None:
                rest.append(token)
            else:
                self.known[token] = struct.pack("=i", rank)
        coded = self.model.encode([as_characters(t.encode()) for t in rest], num_threads=1) if rest else []
        for token, ids in zip(rest, coded, strict=True):
            self.known[token] = struct.pack(f"={len(ids)}i", *ids)

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The bytes of all texts in a row, and where those of each text begin."""
        ends = np.concatenate([[0], np.cumsum(self.lengths[ids])])
        return b"".join(map(self.pieces.__getitem__, ids.tolist())), ends[bounds]


@lru_cache(maxsize=2)
def _tokenizer(pieces: tuple[bytes, ...], pre_token: str) -> ByteBpe:
    """One tokenizer for each Python worker."""
    return ByteBpe(pieces, pre_token)


def encode_texts(docs: DataFrame, pieces: Sequence[bytes], text: str = "text", pre_token: str = PRE_TOKEN,
                 decode: bool = False) -> DataFrame:
    """``docs`` with the column ``token_ids`` (array of int): the ids of the whole text.

    With ``decode``, also ``decoded`` (binary): the bytes that those ids stand
    for. Columns of these names in ``docs`` are replaced.
    """
    added = {"token_ids": "array<int>"} | ({"decoded": "binary"} if decode else {})
    docs = docs.drop(*added)
    schema = StructType(docs.schema.fields + StructType.fromDDL(", ".join(f"{k} {v}" for k, v in added.items())).fields)
    shared = docs.sparkSession.sparkContext.broadcast((tuple(pieces), pre_token))

    def code(batch: pa.RecordBatch) -> pa.RecordBatch:
        tokenizer = _tokenizer(*shared.value)
        ids, bounds = tokenizer.encode([t or "" for t in batch.column(text).to_pylist()])
        columns = [*batch.columns, pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids))]
        if decode:
            data, ends = tokenizer.decode(ids, bounds)
            columns.append(pa.Array.from_buffers(pa.large_binary(), len(batch), [None, pa.py_buffer(ends), pa.py_buffer(data)])
                           .cast(pa.binary()))
        return pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names, *added])

    return map_texts(docs, text, schema, code)


def token_digests_job(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the decoded bytes, for every document.

    ``tokenizer_dir`` is the folder of the rank file, by default the one that
    the environment variable TOKENIZER_DIR names.
    """
    pieces = read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE))
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return encode_texts(docs, pieces, decode=True).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
