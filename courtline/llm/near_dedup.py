"""Near duplicates by one-permutation hashing, banded buckets and star-shaped candidate links.

A document is the set of its distinct shingles of five words. One hash of each
shingle gives the whole signature: its upper bits choose a bin, and the least
hash of each bin counts. An empty bin borrows from another one that it finds by
its own fixed random order of the bins (optimal densification), so short texts
have full signatures too. Documents that agree in all bins of a band share a
bucket.

Documents with equal sets are one node from the start. In a bucket, one centre
is compared with every other node, not every node with every other. The centre
is the node that shares most buckets, which is the text that the others were
copied from where there is one. Buckets whose nodes are not in one component
then go on with the next centre, until a round confirms no new link. Nodes of
buckets that are still not in one component are joined by the rarest shingles of
their sets, which finds every pair that is alike enough. Every link is confirmed
on the full sets.

Texts without words are linked with nothing. Rows that share an identifier are
documents of their own; a null identifier counts as the largest.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.llm.batches import map_texts
from courtline.llm.components import connected_components
from courtline.llm.shingles import mix, shingle_sets
from courtline.sources.tables import read_table
from courtline.workspace import RoundState, bucketed

WORDS_EACH = 5
#: Links have 100 * |both| >= LEAST_PERCENT * |either|.
LEAST_PERCENT = 75
#: 32 bands of 4 bins: a pair at the threshold shares no bucket once in 190,000 times.
BINS, BAND_BINS = 128, 4
#: Hashing takes about a hundred bytes for each byte of text, so it goes in small slices.
HASHED_BYTES = 500_000
#: Up to so many identifiers (about 100 MB) are sent to every task; with more of them, the texts are shuffled instead.
SENT_IDS = 4_000_000


@lru_cache(maxsize=1)
def _bin_orders() -> np.ndarray:
    """For each bin the order in which it looks for a bin that is not empty, itself first."""
    rng = np.random.default_rng(17)
    orders = np.array([rng.permutation(BINS) for _ in range(BINS)])
    for i, order in enumerate(orders):
        order[np.flatnonzero(order == i)[0]], order[0] = order[0], i
    return orders


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of the signature of a sorted, non-empty set."""
    bins = (shingles >> np.uint64(64 - BINS.bit_length() + 1)).astype(np.int64)
    first = np.flatnonzero(np.diff(bins, prepend=-1))
    if len(first) == BINS:
        least = shingles[first]
    else:
        full = np.zeros(BINS, dtype=bool)
        full[bins[first]] = True
        values = np.zeros(BINS, dtype=np.uint64)
        values[bins[first]] = shingles[first]
        orders = _bin_orders()
        least = values[orders[np.arange(BINS), full[orders].argmax(axis=1)]]
    bands = mix(least).reshape(-1, BAND_BINS)
    keys = np.arange(1, len(bands) + 1, dtype=np.uint64)
    for i in range(BAND_BINS):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + bands[:, i])
    return keys


def _set_id(shingles: np.ndarray) -> bytes | None:
    """128 bits that stand for a whole set."""
    if not len(shingles):
        return None
    return np.array([mix(shingles).sum(), mix(shingles ^ np.uint64(0x5851F42D4C957F2D)).sum()]).tobytes()


def signatures(docs: DataFrame) -> DataFrame:
    """``docs`` (``id``, ``text``) without the text, with ``n_shingles``, ``set_id`` and ``bands``."""
    def sign(batch: pa.RecordBatch) -> pa.RecordBatch:
        sets = shingle_sets(batch.column("text"), WORDS_EACH)
        return pa.RecordBatch.from_arrays([
            batch.column("id"), pa.array([len(s) for s in sets], pa.int64()), pa.array(map(_set_id, sets), pa.binary()),
            pa.array([band_keys(s).view(np.int64) if len(s) else None for s in sets], pa.list_(pa.int64())),
        ], names=["id", "n_shingles", "set_id", "bands"])

    return map_texts(docs.select("id", "text"), "text", "id long, n_shingles long, set_id binary, bands array<long>", sign, HASHED_BYTES)


def _full_sets(docs: DataFrame) -> DataFrame:
    """``set_id`` and ``shingles`` of each distinct set of ``docs``."""
    def collect(batch: pa.RecordBatch) -> pa.RecordBatch:
        sets = [s for s in shingle_sets(batch.column("text"), WORDS_EACH) if len(s)]
        return pa.RecordBatch.from_arrays([pa.array(map(_set_id, sets), pa.binary()),
                                           pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))],
                                          names=["set_id", "shingles"])

    # Every round joins the sets by their identifier, so they are stored by it once.
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sets = map_texts(docs.select("text"), "text", "set_id binary, shingles array<long>", collect, HASHED_BYTES)
    return bucketed(sets.repartition(buckets, "set_id").dropDuplicates(["set_id"]), ["set_id"], "near-dedup-sets", buckets, dealt=True)


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The ``pairs`` (``a``, ``b``) whose full sets are alike enough."""
    side = lambda name: sets.select(F.col("set_id").alias(name), F.col("shingles").alias(f"in_{name}"), F.size("shingles").alias(f"n_{name}"))
    both = pairs.join(side("a"), "a").join(side("b"), "b").where(
        # Sets of too different sizes cannot reach the threshold.
        F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * LEAST_PERCENT)
    common = both.select("a", "b", (F.col("n_a") + F.col("n_b")).alias("total"), F.size(F.array_intersect("in_a", "in_b")).alias("common"))
    return common.where(f"100 * common >= {LEAST_PERCENT} * (total - common)").select("a", "b")


def _alike_by_rare_shingles(nodes: DataFrame, sets: DataFrame, state: RoundState) -> DataFrame:
    """All pairs (``a``, ``b``) of ``nodes`` (``node``, ``root``) with different roots that can be alike enough.

    With the shingles of every set in one order, the first one that two sets
    share bounds what they have in common: in both, only what follows it. So it
    stands near the start of both sets. Rare shingles come first, so that few
    sets meet.
    """
    all_shingles = state.keep("shingles", nodes.join(sets, nodes["node"] == sets["set_id"]).select(
        "node", "root", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle")))
    shared = all_shingles.groupBy("shingle").agg(F.count(F.lit(1)).alias("found")).where("found > 1")
    # Shingles of one set only come first and meet nothing, so their number is enough.
    ordered = all_shingles.join(shared, "shingle").groupBy("node", "root", "n").agg(
        F.sort_array(F.collect_list(F.struct("found", "shingle"))).alias("ordered"))
    starts = state.keep("starts", ordered.select("node", "root", "n", F.size("ordered").alias("n_shared"), F.posexplode("ordered").alias("place", "at")).select(
        "node", "root", "n", "at.shingle", (F.col("n_shared") - F.col("place")).alias("left")).where(f"100 * left >= {LEAST_PERCENT} * n"))
    a, b = starts.alias("a"), starts.alias("b")
    return a.join(b, (F.col("a.shingle") == F.col("b.shingle")) & (F.col("a.node") < F.col("b.node")) & (F.col("a.root") != F.col("b.root")) & (
        F.least("a.left", "b.left") * (100 + LEAST_PERCENT) >= (F.col("a.n") + F.col("b.n")) * LEAST_PERCENT)).select(
        F.col("a.node").alias("a"), F.col("b.node").alias("b")).distinct()


def similar_sets(docs: DataFrame, signed: DataFrame, state: RoundState) -> DataFrame:
    """``node`` (a set id) and ``root`` (the same for linked sets) for every set that shares a bucket."""
    nodes = signed.where("set_id is not null").groupBy("set_id").agg(F.min("id").alias("id"), F.first("bands").alias("bands"))
    rows = nodes.select("id", F.col("set_id").alias("node"), F.explode("bands").alias("bucket"))
    shared = rows.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    members = state.keep("buckets", rows.join(shared, "bucket"))
    # The text that others were copied from shares most buckets with most nodes.
    known = members.groupBy("node").agg(F.sum("size").alias("known"))
    going = state.keep("going", members.join(known, "node").select(
        "bucket", "node", F.col("node").alias("root"), F.struct(-F.col("known"), "node").alias("rank")))
    ids = state.keep("ids", members.select("id").distinct())
    ids = F.broadcast(ids) if ids.count() <= SENT_IDS else ids
    sets = _full_sets(docs.join(ids, docs["id"].eqNullSafe(ids["id"]), "left_semi"))

    roots, found = going.select("node", "root").distinct(), True

    def linked(links: DataFrame) -> DataFrame:
        return state.keep("roots", connected_components(
            links.unionByName(roots.select(F.col("node").alias("a"), F.col("root").alias("b"))), state))

    while found and not going.isEmpty():
        chosen = going.groupBy("bucket").agg(F.min_by(F.struct("node", "root"), "rank").alias("centre"))
        pairs = going.join(chosen, "bucket").where("root != centre.root").select(
            F.least("node", "centre.node").alias("a"), F.greatest("node", "centre.node").alias("b")).distinct()
        links = state.keep("confirmed", _confirmed(pairs, sets))
        found = not links.isEmpty()
        if found:
            roots = linked(links)
        # A centre has been compared with its whole bucket and leaves it.
        rest = going.drop("root").join(chosen.select("bucket", F.col("centre.node").alias("node")), ["bucket", "node"], "left_anti")
        rest = rest.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
        apart = rest.groupBy("bucket").agg(F.min("root").alias("least"), F.max("root").alias("most")).where("least != most")
        going = state.keep("going", rest.join(apart.select("bucket"), "bucket"))
    if not going.isEmpty():
        pairs = _alike_by_rare_shingles(going.select("node", "root").distinct(), sets, state)
        links = state.keep("confirmed", _confirmed(pairs, sets))
        if not links.isEmpty():
            roots = linked(links)
    return roots


def near_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of ``docs``: ``id``, ``n_shingles``, ``set_id`` and ``component_id``, the smallest identifier of its group."""
    docs = docs.select(docs[doc_id].cast("long").alias("id"), docs[text].alias("text"))
    state = RoundState(docs.sparkSession, "near-dedup")
    signed = state.keep("signatures", signatures(docs))
    roots = similar_sets(docs, signed, state)
    placed = signed.drop("bands").join(roots, signed["set_id"] == roots["node"], "left").withColumn(
        "group", F.coalesce("root", "set_id"))
    least = placed.where("group is not null").groupBy("group").agg(F.min("id").alias("least"))
    return placed.join(least, "group", "left").select(
        "id", "n_shingles", "set_id", F.when(F.col("group").isNull(), F.col("id")).otherwise(F.col("least")).alias("component_id"))


def without_near_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the documents that have a near copy with a smaller identifier.

    Rows that repeat an identifier stay or go together.
    """
    groups = near_groups(docs, doc_id, text).where("id != component_id or id is null and component_id is not null")
    dropped = groups.select(F.col("id").alias("dropped id")).distinct()
    return docs.join(dropped, docs[doc_id].eqNullSafe(dropped["dropped id"]), "left_anti")


def near_groups_job(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document; the one with the smallest identifier stays."""
    groups = near_groups(read_table(spark, folder, "documents"))
    return groups.select(F.col("id").alias("doc_id"), "n_shingles", "component_id",
                         F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))
