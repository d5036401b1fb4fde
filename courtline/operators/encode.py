"""Indicator encodings: flags for declared values and one-hot columns for found values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pivot_flags(df: DataFrame, keys: Sequence[str], column: str, values: Sequence[str]) -> DataFrame:
    """One row per ``keys`` and one column per listed value: 1 when some row of the
    group has that value, else null. Groups whose values are all unlisted stay,
    with every flag null.

    The values are declared, so Spark needs no pass to discover them and the
    output columns are fixed whatever the data holds.
    """
    return df.groupBy(*keys).pivot(column, list(values)).agg(F.lit(1))


def one_hot(df: DataFrame, columns: list[str], names: list[str] | None = None) -> DataFrame:
    """Replace each text column by ``<name>_<value>`` 0/1 columns, one per value found.

    Values are discovered with one distinct pass per column, sorted, and null
    gives all zeros. The values become column names, so the driver receives them all.
    """
    names = names or columns
    out = df
    for col, name in zip(columns, names):
        values = [r[0] for r in df.select(col).where(F.col(col).isNotNull()).distinct().collect()]
        indicators = [
            F.when(F.col(col) == F.lit(v), 1).otherwise(0).cast("bigint").alias(f"{name}_{v}")
            for v in sorted(values)
        ]
        out = out.select(*[c for c in out.columns if c != col], *indicators)
    return out
