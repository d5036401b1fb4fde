"""Token counts of texts, for planning and filtering by length.

Texts go through the tokenizer in batches of about equal bytes, and only the
counts come back. A long text is cut where its tokens part in any case, so that
the counts of the pieces add up to the count of the whole: before white space or
a Latin letter after a digit, or before a Chinese mark. A stretch without such a
place stays whole.

Special strings inside a text count as the tokenizer's file has them. Nothing is
added, cut off or padded. Null and empty texts have no tokens.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from courtline.llm.batches import map_texts
from courtline.sources.tables import read_table

TOKENIZER_FILE = "byte_bpe_50k.json"
#: Tokens that a training sequence can take.
TOKEN_LIMIT = 1024

#: Byte-level BPE never has a letter or digit and what follows here in one token.
SAFE_PLACE = re.compile(r"(?<=[^\W_])(?=[ \t\n\r])|(?<=[0-9])(?=[A-Za-z])|(?<=[一-龥])(?=[、。,])")
#: Characters after which a text is cut at the next safe place, and bytes that are encoded at a time.
PIECE_CHARACTERS, BATCH_BYTES = 1 << 15, 1 << 18


def pieces(text: str, characters: int = PIECE_CHARACTERS) -> Iterator[str]:
    """``text`` in pieces of at least ``characters`` characters (the last may be shorter), cut at safe places."""
    start = 0
    while len(text) - start > characters and (place := SAFE_PLACE.search(text, start + characters)):
        yield text[start:place.start()]
        start = place.start()
    yield text[start:] if start else text


@lru_cache(maxsize=2)
def _tokenizer(definition: str):
    """One tokenizer for each Python worker, which keeps to its one core."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def count_tokens(tokenizer, texts: list[str | None]) -> np.ndarray:
    """The number of tokens of each text."""
    owners, parts = [], []
    for i, text in enumerate(texts):
        for part in pieces(text or ""):
            owners.append(i)
            parts.append(part)
    batch_of = np.cumsum([len(part.encode()) for part in parts]) // BATCH_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(batch_of)) + 1).tolist(), len(parts)]
    counts = np.zeros(len(texts), dtype=np.int64)
    for start, end in zip(cuts[:-1], cuts[1:], strict=True):
        coded = tokenizer.encode_batch_fast(parts[start:end], add_special_tokens=False)
        np.add.at(counts, owners[start:end], [len(c) for c in coded])
    return counts


def token_counts(docs: DataFrame, definition: str, text: str = "text") -> DataFrame:
    """``docs`` with the column ``n_tokens`` in place of ``text``.

    ``definition`` is the content of a byte-level BPE file of the library
    tokenizers. A column ``n_tokens`` in ``docs`` is replaced.
    """
    kept = [f for f in docs.schema.fields if f.name not in (text, "n_tokens")]
    schema = StructType(kept + StructType.fromDDL("n_tokens long").fields)
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        counts = count_tokens(_tokenizer(shared.value), batch.column(text).to_pylist())
        return pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in kept), pa.array(counts)], names=schema.names)

    return map_texts(docs.select(*(f.name for f in kept), text), text, schema, count)


def token_counts_job(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it is too long for one training sequence.

    ``tokenizer_dir`` is the folder of the tokenizer's file, by default the one
    that the environment variable TOKENIZER_DIR names.
    """
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        definition = file.read()
    docs = read_table(spark, folder, "documents").select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "text")
    return token_counts(docs, definition).withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
