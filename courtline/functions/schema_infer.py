"""Infer the schema of JSON text held in a column.

Every text is read as a variant, and Spark merges the variants' schemas as an
aggregate: partial schemas are merged where the rows are, and one schema reaches
the driver. Integers become bigint, other numbers double, text string; bigint
with double widens to double and any other conflict, or a field that is only ever
null, becomes string. Text that is not a JSON object contributes nothing.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from courtline.functions.flatten import leaf_paths

#: How the types of a variant's schema are written here.
_AS_COLUMN_TYPE = {"OBJECT": "STRUCT", "VARIANT": "STRING", "VOID": "STRING", "FLOAT": "DOUBLE"}
#: A quoted or plain field name with its colon, or a type.
_NAME_OR_TYPE = re.compile(r"(?P<name>`(?:[^`]|``)*`|[^\s<>,:`]+)\s*:|(?P<type>DECIMAL\(\d+,\s*\d+\)|[A-Z]+)")


def _column_type(found: re.Match) -> str:
    if name := found["name"]:
        return f"{name if name[0] == '`' else f'`{name}`'}:"
    return "DOUBLE" if found["type"].startswith("DECIMAL") else _AS_COLUMN_TYPE.get(found["type"], found["type"])


def infer_json_schema(df: DataFrame, column: str) -> StructType:
    """Merged schema of every JSON object in ``column`` (single quotes allowed)."""
    # Asked of the text, because asking the variant would parse it a second time.
    objects = df.where(F.col(column).rlike(r"^\s*\{"))
    found = objects.agg(F.schema_of_variant_agg(F.from_json(column, "variant", {"allowSingleQuotes": "true"}))).first()[0]
    if found in (None, "VOID", "OBJECT<>"):
        return StructType()
    return DataType.fromDDL(_NAME_OR_TYPE.sub(_column_type, found))


def schema_rows(schema: StructType) -> list[tuple[str, str]]:
    """One ``(dotted path, short type name)`` per leaf; arrays are leaves."""
    return [(".".join(path), dtype.simpleString()) for path, dtype in leaf_paths(schema)]


def schema_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """The leaves of ``schema`` as a DataFrame ``(path, type)``."""
    return spark.createDataFrame(schema_rows(schema), "path string, type string")


def sorted_ddl(dtype: DataType) -> str:
    """``STRUCT<a: BIGINT, ...>`` text of a type, struct fields sorted by name."""
    if isinstance(dtype, StructType):
        inner = ", ".join(
            f"{f.name}: {sorted_ddl(f.dataType)}" for f in sorted(dtype.fields, key=lambda f: f.name)
        )
        return f"STRUCT<{inner}>"
    if isinstance(dtype, ArrayType):
        return f"ARRAY<{sorted_ddl(dtype.elementType)}>"
    return dtype.simpleString().upper()


def schema_of_sample(spark: SparkSession, text: str) -> str:
    """Schema text of one JSON document (single quotes allowed), via Spark's
    ``schema_of_json``, with struct fields sorted by name."""
    ddl = spark.range(1).select(F.schema_of_json(F.lit(text))).first()[0]
    return sorted_ddl(DataType.fromDDL(ddl))


def contains(column: str, needle: str) -> Column:
    """Case-sensitive substring test on raw text; null text never matches."""
    return F.coalesce(F.col(column).contains(needle), F.lit(False))
