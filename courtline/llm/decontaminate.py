"""Benchmark decontamination by spaced seeds.

Texts are compared as lower-case words of letters and digits. A seed is the hash
of the words at fixed places of a short stretch; the places between them are
ignored, so a replaced word spoils only some of the seeds around it. Seeds of
benchmark items are joined with those of documents, and each hit is verified:
item and document are laid side by side at the hit, and some stretch of
``STRETCH`` words (or the whole item, where that is shorter) must agree
in ``LEAST_AGREEING`` of its words.

Items with fewer words than a mask is long are too short to tell and match
nothing; so do null and empty texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.llm.columns import with_once
from courtline.sources.tables import read_table
from courtline.workspace import materialize

#: Places that count, in stretches of seven words. However the words that may differ lie, one of these finds only words that agree.
MASKS = ((0, 1, 2, 3, 4), (0, 1, 2, 3, 5), (0, 1, 2, 3, 6), (0, 1, 2, 4, 5), (0, 1, 2, 4, 6), (0, 1, 4, 5, 6), (0, 2, 3, 4, 5),
         (0, 2, 3, 4, 6), (0, 2, 3, 5, 6), (0, 2, 4, 5, 6), (2, 3, 4, 5, 6))
SPAN = 7
STRETCH = 16
LEAST_AGREEING = 0.75
#: Seeds of items, or hits, up to which they are sent to all executors; more are joined by a shuffle.
BROADCAST_ROWS = 500_000


def words(text: Column) -> Column:
    """The lower-case words of ``text``; signs before the first or after the last word leave an empty one there."""
    return F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+")


def _seeds(table: DataFrame, key: str) -> DataFrame:
    """``key``, ``place`` (from 0) and ``seed`` for each place and mask of the texts of ``table``."""
    split = with_once(table.select(key, "text"), "words", words(F.col("text"))).where(F.size("words") >= SPAN)
    # The words beside each other in one row, so that the hashes are compiled code and no lambda function.
    beside = F.arrays_zip(*[F.slice("words", k + 1, F.size("words") - SPAN + 1).alias(f"w{k}") for k in range(SPAN)])
    rows = split.select(key, F.posexplode(beside).alias("place", "at"))
    seeds = [F.xxhash64(F.lit(n), *[F.col("at")[f"w{k}"] for k in mask]) for n, mask in enumerate(MASKS)]
    return rows.select(key, "place", F.explode(F.array(*seeds)).alias("seed"))


def overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id``, ``item_id`` and ``n_words`` (agreeing words, side by side) of every verified overlap.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and ``text``.
    """
    small = lambda df: F.broadcast(df) if df.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS else df
    items = _seeds(benchmark, "item_id").withColumnRenamed("place", "item_place").distinct()
    hits = _seeds(docs, "doc_id").join(small(items), "seed").select(
        "doc_id", "item_id", (F.col("place") - F.col("item_place")).alias("shift")).distinct()
    hits = materialize(hits, "decontaminate")
    # Each hit lays an item beside a document; only documents with hits are read as words again.
    beside = docs.select(F.col("doc_id").alias("id"), "text").join(small(hits), F.col("id").eqNullSafe(F.col("doc_id")))
    texts = benchmark.select(F.col("item_id").alias("item"), F.col("text").alias("item_text"))
    beside = with_once(beside.join(texts, F.col("item").eqNullSafe(F.col("item_id"))).select(
        "doc_id", "item_id", "shift", "text", "item_text"), "words", words(F.col("text")))
    agree = with_once(beside, "agree", F.transform(words(F.col("item_text")), lambda w, i: F.when(
        F.get("words", F.col("shift") + i).eqNullSafe(w), 1).otherwise(0))).select("doc_id", "item_id", "agree")
    width = F.least(F.size("agree"), F.lit(STRETCH))
    total = lambda part: F.aggregate(part, F.lit(0), lambda a, b: a + b)
    alike = F.exists(F.sequence(F.lit(1), F.size("agree") - width + 1),
                     lambda i: total(F.slice("agree", i, width)) >= F.ceil(width * LEAST_AGREEING))
    return agree.where(alike).groupBy("doc_id", "item_id").agg(F.max(total(F.col("agree"))).cast("long").alias("n_words"))


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without those that hold a passage of a benchmark item; rows that share an identifier go together."""
    found = overlaps(docs.select("doc_id", "text"), benchmark).select(F.col("doc_id").alias("found id")).distinct()
    return docs.join(found, docs["doc_id"].eqNullSafe(found["found id"]), "left_anti")


def overlaps_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a passage of a benchmark item, with the item."""
    return overlaps(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
