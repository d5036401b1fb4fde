"""Arrow batches of texts for tasks that work on bytes."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

#: Bytes of text that a task works on at a time; a longer text is taken alone.
SLICE_BYTES = 2_000_000


def text_slices(batch: pa.RecordBatch, column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """``batch`` in slices of consecutive rows whose texts have about ``most`` bytes together."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes, dtype=np.int64) // most
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(sizes)]
    for start, end in zip(cuts[:-1], cuts[1:], strict=True):
        if end > start:
            yield batch.slice(start, end - start)


def map_texts(docs: DataFrame, column: str, schema: str | StructType, function: Callable[[pa.RecordBatch], pa.RecordBatch],
              most: int = SLICE_BYTES) -> DataFrame:
    """Apply ``function`` to ``docs`` in slices of about ``most`` bytes."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, column, most):
                yield function(part)

    return docs.mapInArrow(run, schema)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all ``texts`` in a row, and where each begins (one more entry: the end). Nulls are empty."""
    rows = [b"" if t is None else t if isinstance(t, bytes) else t.encode() for t in texts.to_pylist()]
    bounds = np.zeros(len(rows) + 1, dtype=np.int64)
    np.cumsum(np.fromiter(map(len, rows), np.int64, len(rows)), out=bounds[1:])
    return np.frombuffer(b"".join(rows), dtype=np.uint8), bounds
