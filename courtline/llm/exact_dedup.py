"""Exact duplicates by distributed most-significant-digit radix partitioning.

A text is read as its length followed by its characters, and documents are
split by successive stretches of that string: first by the length and the first
characters, then by stretches that grow from round to round. A group that has
one document is done, and so is a group whose text has ended: its documents are
equal, without any digest. Only documents that still share everything read so
far are carried into the next round, and their remaining text gets shorter with
every round.

Texts are equal when they are identical after lower-casing A-Z; a null text
counts as empty, and empty texts equal each other. Of equal texts the row with
the largest identifier stays (null is the smallest; of rows that share the
largest identifier, one stays).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.sources.tables import read_table
from courtline.workspace import RoundState

#: Characters that the first round reads, and how much longer the stretch is in each further round.
FIRST_STRETCH = 64
GROWTH = 8

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it is."""
    # For texts of ASCII characters alone, lower() does the same and is much faster.
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, _UPPER, _UPPER.lower()))


def exact_groups(docs: DataFrame, carry: list[str], doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every row of ``docs`` with the group of equal texts that it belongs to.

    Columns: ``row`` (struct of the ``carry`` columns), ``keep_id`` (identifier
    of the group's row that stays), ``group_size``, ``kept``, and
    ``text_sha256`` of the normalised text, which is no part of the comparison.
    """
    state = RoundState(docs.sparkSession, "exact-dedup")
    rows = docs.select(
        F.struct(*[docs[c] for c in carry]).alias("row"), docs[doc_id].alias("id"),
        F.coalesce(docs[text], F.lit("")).alias("text"),
    ).withColumns({"length": F.octet_length("text"), "head": lower_ascii(F.substring("text", 1, FIRST_STRETCH))})
    shared = rows.groupBy("length", "head").count().where("count > 1").select("length", "head", F.lit(True).alias("shared"))
    normal = lower_ascii(F.col("text"))
    # Written once: from here on, row_no names the same row whatever is computed again.
    staged = state.keep("staged", rows.join(shared, ["length", "head"], "left").select(
        F.monotonically_increasing_id().alias("row_no"), "row", "id", "shared",
        F.sha2(normal, 256).alias("text_sha256"),
        F.when(F.col("shared"), F.struct("length", "head")).alias("group"),
        F.when(F.col("shared"), lower_ascii(F.expr(f"substring(text, {FIRST_STRETCH + 1})"))).alias("rest"),
    ))

    going, width, ended = staged.where("shared").select("row_no", "id", "group", "rest"), FIRST_STRETCH, []
    while not going.isEmpty():
        width *= GROWTH
        read = going.withColumn("stretch", F.substring("rest", 1, width))
        groups = read.groupBy("group", "stretch").agg(
            F.count(F.lit(1)).alias("group_size"), F.min("row_no").alias("next"),
            F.max(F.struct("id", "row_no")).alias("keep"),
        ).where("group_size > 1")
        split = state.keep("split", read.join(groups, ["group", "stretch"]).select(
            "row_no", "id", F.col("next").alias("group"), F.expr(f"substring(rest, {width + 1})").alias("rest"),
            "group_size", "keep"))
        # Texts of one length that agree so far end together.
        ended.append(split.where("rest = ''").select("row_no", "group_size", "keep"))
        going = split.where("rest != ''").select("row_no", "id", "group", "rest")

    alone = lambda df: df.select("row", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
                                 F.lit(True).alias("kept"), "text_sha256")
    if not ended:
        return alone(staged)
    copies = staged.where("shared").join(reduce(DataFrame.unionByName, ended), "row_no", "left")
    return alone(staged.where("shared is null")).unionByName(copies.select(
        "row", F.when(F.col("keep").isNull(), F.col("id")).otherwise(F.col("keep.id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("keep.row_no") == F.col("row_no"), F.lit(True)).alias("kept"), "text_sha256"))


def without_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts."""
    return exact_groups(docs, docs.columns, doc_id, text).where("kept").select("row.*")


def exact_groups_job(spark: SparkSession, folder: str) -> DataFrame:
    """The group of equal texts of every document, and the document that stays."""
    groups = exact_groups(read_table(spark, folder, "documents"), ["doc_id"])
    return groups.select("row.doc_id", "keep_id", "group_size", "kept", "text_sha256")


#: What ``exact_groups_job`` returns, over a table ``documents`` whose doc_id is unique.
EXACT_GROUPS_SQL = """
with normal as (
    select doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') as text
    from documents)
select doc_id, max(doc_id) over same as keep_id, count(*) over same as group_size,
       doc_id = max(doc_id) over same as kept, sha256(text) as text_sha256
from normal window same as (partition by text)
"""
