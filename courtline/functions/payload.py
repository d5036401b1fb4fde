"""Column functions for payload text: parsing, keys and event times.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation and run on the JVM next to the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtline.schema import CORRUPT_FIELD, payload_schema, payload_schema_with_corrupt

# Shape of a valid payload timestamp: ISO date and time with milliseconds and Z.
ISO_MILLIS_Z = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}Z$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def int_text(c: Column | str) -> Column:
    """Integer value of text after trimming spaces; null when it is not an integer."""
    return F.trim(_col(c)).try_cast("bigint")


def parse_lenient(text: Column | str) -> Column:
    """Parse JSON text (single or double quotes) into the declared payload struct.

    Text that is not a JSON object, such as a truncated payload or one holding
    Python literals, gives a null struct, so every field reads as null. Spark
    would otherwise keep the fields it read before the error.

    As a single expression this refers to the parse twice; on DataFrames prefer
    :func:`with_payload`, which parses each row once.
    """
    parsed = parse_flagged(text)
    return F.when(_is_object(parsed), parsed.dropFields(CORRUPT_FIELD))


def with_payload(df: DataFrame, text: str, out: str, fields=None) -> DataFrame:
    """Add column ``out``: ``text`` parsed as :func:`parse_lenient` does, parsing once.

    The raw parse goes into its own projection; Spark does not merge a costly
    expression into a projection that would evaluate it several times, so the
    null-out step reads the parsed struct instead of parsing again. With
    ``fields`` (dotted paths) only that part of the payload is built; the text
    is still read whole, so unparseable text is caught exactly as before.
    """
    tmp = f"_{out}_raw"
    df = df.withColumn(tmp, parse_flagged(text, fields))
    nulled = F.when(_is_object(F.col(tmp)), F.col(tmp).dropFields(CORRUPT_FIELD))
    return df.withColumn(out, nulled).drop(tmp)


def parse_flagged(text: Column | str, fields=None) -> Column:
    """Parse as :func:`parse_lenient`, keeping the raw text of unparseable input.

    The struct carries an extra ``_corrupt_record`` field with the text, which is
    non-null when the text is not a JSON object and also when a field has
    another type than declared; that field alone is then null. ``fields`` limits
    the struct to those dotted paths.
    """
    return F.from_json(_col(text), payload_schema_with_corrupt(fields))


def _is_object(parsed: Column) -> Column:
    """Whether a :func:`parse_flagged` struct comes from a JSON object, whatever the types of its fields."""
    marked = parsed[CORRUPT_FIELD]
    return parsed.isNotNull() & (marked.isNull() | F.from_json(marked, "map<string,string>").isNotNull())


def parsed_ok(text: Column | str, parsed: Column) -> Column:
    """True when ``text`` is a JSON object, given its :func:`parse_flagged` struct."""
    return _col(text).isNotNull() & F.coalesce(_is_object(parsed), F.lit(False))


def parse_strict(text: Column | str, single_quotes: bool = True) -> Column:
    """Parse JSON text and fail the job at the first payload that is not valid JSON.

    ``single_quotes`` accepts the feed's single-quoted dialect; turn it off to
    demand standard JSON.
    """
    return F.from_json(
        _col(text), payload_schema(),
        {"mode": "FAILFAST", "allowSingleQuotes": "true" if single_quotes else "false"},
    )


def event_time(text: Column | str) -> Column:
    """Payload timestamp (ISO text with milliseconds and Z) as a UTC timestamp.

    Missing or malformed text gives null. The pattern reads the zone designator,
    so the result does not depend on the session time zone.
    """
    c = _col(text)
    return F.when(
        c.rlike(ISO_MILLIS_Z), F.try_to_timestamp(c, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSX"))
    )


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """Fractional seconds from ``earlier`` to ``later`` (timestamps, microsecond exact)."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(1_000_000.0)


def millis_between(later: Column | str, earlier: Column | str) -> Column:
    """Whole milliseconds from ``earlier`` to ``later``."""
    return F.unix_millis(_col(later)) - F.unix_millis(_col(earlier))
