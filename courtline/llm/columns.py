"""Helpers for column expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """``df`` with the column ``name``, computed once for each row.

    Spark puts a plain column's expression in the place of its name, and inside
    a lambda function that means computing it again for every array element.
    The output of a generator is kept as it is.
    """
    return df.select("*", F.inline(F.array(F.struct(value.alias(name)))))
