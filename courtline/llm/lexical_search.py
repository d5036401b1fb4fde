"""Ranked lexical search of many items at once, without an index of the documents.

All terms of all items form one Aho-Corasick automaton, and each document's text
runs through it. A term is guarded by a blank on both sides, and so is every word
of the text, so only whole words match. What the automaton finds gives the term
frequencies, and each term leads to the items that hold it. A first scan counts
documents, lengths and document frequencies; the second one scores. A task keeps
the best documents of each item, and Spark ranks those of all tasks.

A term is a run of ASCII letters, digits and characters beyond ASCII; only A-Z is
lower-cased. With N documents that have a term, L terms in all of them, n terms in
this one, df documents that hold a term and tf occurrences in this one, a term
weighs floor(1000 ln((2N + 2) / (2df + 1))) and adds that times
10^9 tf div (1000 tf + 8m), where m = 10 + 90 n N div L. All of it is whole numbers.

Items are broadcast in blocks of limited size, each with scans of its own. Rows
that share an item's identifier are one item with all their terms, a null one
among them. Null texts have no terms. Rows that share a document's identifier are
documents of their own; a null identifier comes last among equals.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from courtline.llm.batches import text_slices
from courtline.sources.tables import read_table

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: Bytes of item terms that are broadcast at a time.
BLOCK_BYTES = 8_000_000
#: Pairs of a document and an item that are scored at a time.
SCORED_AT_ONCE = 4_000_000

_TERM_BYTES = {*string.ascii_letters.encode(), *string.digits.encode(), *range(0x80, 0x100)}
#: Lower-cases A-Z and writes a blank for every byte outside terms.
_TO_TERMS = bytes(b + 32 * (0x41 <= b <= 0x5A) if b in _TERM_BYTES else 0x20 for b in range(256))


@dataclass
class Items:
    """A block of items: its distinct terms, and for each term the places of the items that hold it."""
    ids: pa.Array
    terms: list[str]
    starts: np.ndarray
    holders: np.ndarray

    def automaton(self):
        import ahocorasick

        automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for i, term in enumerate(self.terms):
            automaton.add_word(f" {term.encode().decode('latin-1')} ", i)
        automaton.make_automaton()
        return automaton


def collect_items(items: DataFrame) -> Items:
    """Bring a block of items (``item_id``, ``terms``) together."""
    table = items.toArrow()
    lists = table["terms"].to_pylist()
    numbers: dict[str, int] = {}
    pairs = np.array([(numbers.setdefault(t, len(numbers)), i) for i, terms in enumerate(lists) for t in terms], dtype=np.int64).reshape(-1, 2)
    pairs = pairs[np.argsort(pairs[:, 0], kind="stable")]
    return Items(table["item_id"].combine_chunks(), list(numbers), np.searchsorted(pairs[:, 0], np.arange(len(numbers) + 1)), pairs[:, 1].copy())


def term_counts(automaton, n_terms: int, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Terms in each text with repeats; and text, term and occurrences wherever an item's term occurs."""
    rows = [b"" if t is None else t.encode() for t in texts]
    bounds = np.zeros(len(rows) + 1, dtype=np.int64)
    np.cumsum(np.fromiter(map(len, rows), np.int64, len(rows)) + 1, out=bounds[1:])
    data = b" " + b" ".join(rows).translate(_TO_TERMS) + b" "
    inside = np.frombuffer(data, dtype=np.uint8) != 0x20
    begins = np.flatnonzero(inside[1:] & ~inside[:-1])
    lengths = np.diff(np.searchsorted(begins, bounds))
    found = np.fromiter(automaton.iter(data.decode("latin-1")), dtype=[("end", np.int64), ("term", np.int64)]) if n_terms else np.zeros(
        0, dtype=[("end", np.int64), ("term", np.int64)])
    # A match ends at the blank after its term, one place on from the term's end in the texts.
    owner = np.searchsorted(bounds, found["end"] - 2, side="right") - 1
    keys, times = np.unique(owner * max(n_terms, 1) + found["term"], return_counts=True)
    return lengths, *np.divmod(keys, max(n_terms, 1)), times


def corpus_counts(docs: DataFrame, items: Items) -> tuple[int, int, np.ndarray]:
    """Documents with a term, terms in all of them, and for each term of ``items`` the documents that hold it."""
    shared, n_terms = docs.sparkSession.sparkContext.broadcast(items), len(items.terms)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton, totals = shared.value.automaton(), np.zeros(n_terms + 2, dtype=np.int64)
        for batch in batches:
            for part in text_slices(batch, "text"):
                lengths, _, terms, _ = term_counts(automaton, n_terms, part.column("text").to_pylist())
                totals += np.bincount(terms, minlength=n_terms + 2)
                totals[n_terms:] += np.count_nonzero(lengths), lengths.sum()
        some = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(totals[some])], names=["term", "count"])

    sums = docs.select("text").mapInArrow(count, "term long, count long").groupBy("term").agg(F.sum("count").alias("count")).toArrow()
    totals = np.zeros(n_terms + 2, dtype=np.int64)
    totals[sums["term"].to_numpy()] = sums["count"].to_numpy()
    return int(totals[-2]), int(totals[-1]), totals[:-2]


class Best:
    """The best documents of each item so far."""

    def __init__(self, n_items: int, most: int):
        self.most = most
        self.least = np.ones(n_items, dtype=np.int64)
        #: Item, score, whether the identifier is missing, identifier.
        self.rows = np.zeros((4, 0), dtype=np.int64)

    def add(self, scores: np.ndarray, ids: np.ndarray, missing: np.ndarray) -> None:
        """Take the ``scores`` of some documents (rows) for all items (columns)."""
        doc, item = np.nonzero(scores >= self.least)
        rows = np.concatenate([self.rows, [item, scores[doc, item], missing[doc], ids[doc]]], axis=1)
        item, score, no_id, doc_id = rows
        rows = rows[:, np.lexsort((doc_id, no_id, -score, item))]
        place = np.arange(rows.shape[1]) - np.searchsorted(rows[0], rows[0])
        self.rows = rows[:, place < self.most]
        last = rows[:, place == self.most - 1]
        self.least[last[0]] = last[1]


def _best_of_block(docs: DataFrame, items: Items, item_field: StructField, most: int) -> DataFrame:
    """``item_id``, ``doc_id`` and ``score`` of each item's best documents in every task."""
    n_docs, all_terms, holding = corpus_counts(docs, items)
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in holding.tolist()], dtype=np.int64)
    shared = docs.sparkSession.sparkContext.broadcast((items, weights))

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, weights = shared.value
        automaton, n_terms, n_items = items.automaton(), len(items.terms), len(items.ids)
        held_by = np.diff(items.starts)
        best = Best(n_items, most)
        for batch in batches:
            for part in text_slices(batch, "text"):
                lengths, doc, term, tf = term_counts(automaton, n_terms, part.column("text").to_pylist())
                m = 10 + 90 * lengths * n_docs // max(all_terms, 1)
                adds = weights[term] * (1_000_000_000 * tf // (1000 * tf + 8 * m[doc]))
                missing = part.column("doc_id").is_null().to_numpy(zero_copy_only=False)
                ids = part.column("doc_id").fill_null(0).to_numpy()
                work = np.cumsum(np.bincount(doc, held_by[term], len(lengths)) + n_items) // SCORED_AT_ONCE
                cuts = [0, *(np.flatnonzero(np.diff(work)) + 1).tolist(), len(lengths)]
                for start, end in zip(cuts[:-1], cuts[1:], strict=True):
                    one, other = np.searchsorted(doc, [start, end])
                    each = held_by[term[one:other]]
                    # The places in ``holders`` of all items that hold the terms found.
                    at = np.arange(each.sum()) + np.repeat(items.starts[term[one:other]] - np.cumsum(each) + each, each)
                    scores = np.zeros((end - start, n_items), dtype=np.int64)
                    np.add.at(scores.reshape(-1), np.repeat(doc[one:other] - start, each) * n_items + items.holders[at], np.repeat(adds[one:other], each))
                    best.add(scores, ids[start:end], missing[start:end])
        item, points, missing, doc_id = best.rows
        yield pa.RecordBatch.from_arrays([items.ids.take(pa.array(item)), pa.array(doc_id, mask=missing.astype(bool)), pa.array(points)],
                                         names=["item_id", "doc_id", "score"])

    return docs.mapInArrow(score, StructType([item_field, *StructType.fromDDL("doc_id long, score long").fields]))


def search(docs: DataFrame, items: DataFrame, most: int = 10, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The ``most`` documents of highest score above 0 for each of ``items`` (``item_id``, ``text``).

    Columns: ``item_id``, ``rank`` (from 1), ``doc_id``, ``score``. ``docs`` has
    ``doc_id`` and ``text``. Items without a term, or whose terms are in no
    document, have no rows.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    lower = F.translate(F.coalesce("text", F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    terms = items.select("item_id", F.array_distinct(F.regexp_extract_all(lower, F.lit(TERM), 0)).alias("terms"))
    terms = terms.groupBy("item_id").agg(F.array_distinct(F.flatten(F.collect_set("terms"))).alias("terms"))
    size = terms.agg(F.sum(F.octet_length(F.array_join("terms", " ")))).first()[0] or 0
    blocks = size // block_bytes + 1
    in_block = lambda b: collect_items(terms.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == b))
    found = reduce(DataFrame.unionByName, (_best_of_block(docs, in_block(b), items.schema["item_id"], most) for b in range(blocks)))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most).select("item_id", "rank", "doc_id", "score")


def search_job(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best documents for every item of the benchmark."""
    return search(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
