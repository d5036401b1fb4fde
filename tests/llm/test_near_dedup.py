"""Near-duplicate groups equal those of comparing every pair of full shingle sets."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from courtline.llm import near_dedup
from courtline.workspace import RoundState


def plain_groups(docs):
    """Every pair compared; groups by repeated merging."""
    sets = []
    for _, text in docs:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(docs)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]) and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    least = {g: min(d for (d, _), h in zip(docs, group) if h == g) for g in set(group)}
    return {(d, len(s), least[g], d == least[g]) for (d, _), s, g in zip(docs, sets, group)}


def run(spark, docs, folder):
    spark.createDataFrame([(i, t, 0) for i, t in docs], "doc_id long, text string, component_id int").write.parquet(f"{folder}/documents.parquet")
    return {tuple(r) for r in near_dedup.near_groups_job(spark, str(folder)).collect()}


def test_same_groups_as_all_pairs(spark, tmp_path):
    # Made-up texts: chains in which each text differs a little from the one before, around and below the threshold.
    rng, docs = random.Random(3), [(900, None), (901, ""), (902, " \t"), (903, "Two words"), (904, "two  WORDS"), (905, "É a"), (906, "é a")]
    for chain in range(12):
        words = [f"w{rng.randrange(400)}" for _ in range(rng.choice([5, 8, 30, 120, 500]))]
        for step in range(6):
            docs.append((chain * 10 + step, " ".join(words)))
            for _ in range(max(1, len(words) // rng.choice([25, 40, 90]))):
                words[rng.randrange(len(words))] = f"v{rng.randrange(400)}"
    rng.shuffle(docs)
    assert run(spark, docs, tmp_path) == plain_groups(docs)


def test_given_documents(spark, sf0001, tmp_path):
    docs = [tuple(r) for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect()]
    assert run(spark, docs, tmp_path) == plain_groups(docs)


def test_repeated_and_missing_identifiers(spark, tmp_path):
    text = " ".join(f"word{i}" for i in range(40))
    assert run(spark, [(5, text), (5, text), (None, text + " end"), (None, None)], tmp_path) == {
        (5, 36, 5, True), (None, 37, 5, False), (None, 0, None, True)}
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    assert near_dedup.without_near_copies(docs).columns == docs.columns


def test_empty_table(spark, tmp_path):
    assert run(spark, [], tmp_path) == set()


def test_near_copies_beside_an_unlike_centre(spark):
    # Made-up texts in one bucket; the first shares a further bucket, so it is the centre, and is like none of the others.
    text = [f"word{i}" for i in range(60)]
    rows = [(1, " ".join(f"centre{i}" for i in range(60)), [7, 8]), (2, " ".join(f"other{i}" for i in range(60)), [8]),
            (3, " ".join(text), [7]), (4, " ".join([*text, "end"]), [7])]
    docs = spark.createDataFrame(rows, "id long, text string, buckets array<long>")
    signed = near_dedup.signatures(docs).drop("bands").join(docs.select("id", F.col("buckets").alias("bands")), "id")
    roots = near_dedup.similar_sets(docs, signed, RoundState(spark, "test"))
    root = {r.id: r.root for r in signed.join(roots, signed["set_id"] == roots["node"]).collect()}
    assert root[3] == root[4] not in (root.get(1), root.get(2))


def test_documents_that_stay(spark):
    # Made-up texts: a chain of near copies, equal texts, texts without words and unlike ones.
    words = [f"word{i}" for i in range(60)]
    rows = [(7, " ".join(words)), (3, " ".join([*words, "end"])), (9, " ".join([*words[1:], "end"])), (4, "same short text"), (2, "Same short TEXT"),
            (5, None), (6, ""), (8, " ".join(f"other{i}" for i in range(60)))]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, component_id string")
    stay = near_dedup.without_near_copies(docs)
    assert sorted(map(tuple, stay.collect())) == sorted(((*r, "x") for r in rows if r[0] in (2, 3, 5, 6, 8)), key=lambda r: r[0])
