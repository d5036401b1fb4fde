"""Copied passages are found with replaced words too, and clean documents are left alone."""

from __future__ import annotations

import random
from itertools import combinations
from math import ceil

from courtline.llm import decontaminate


def test_passages(spark):
    # Made-up items and documents: word lists, with passages copied whole, in part and with every eighth word replaced.
    rng = random.Random(1)
    words = lambda n: [f"w{rng.randrange(3000)}" for _ in range(n)]
    items = [(i, words(rng.choice([14, 30, 60]))) for i in range(20)]
    docs, want = [], set()
    for i, item in items:
        changed = [w if k % 8 else "other" for k, w in enumerate(item)]
        for n, passage in enumerate([item, changed, item[-20:], [w.upper() + "!!" for w in item]]):
            docs.append((i * 10 + n, " ".join(words(40) + passage + words(40))))
            want.add((i * 10 + n, i))
        docs.append((i * 10 + 5, " ".join(words(30) + item[:6] + words(30))))
        docs.append((i * 10 + 6, " ".join(words(200))))
    docs += [(None, " ".join(items[0][1])), (999, None), (998, ""), (997, "a b c"), (0, docs[0][1])]
    d = spark.createDataFrame([(i, t, 0) for i, t in docs], "doc_id long, text string, item_id int")
    b = spark.createDataFrame([(i, " ".join(t)) for i, t in items] + [(77, None), (78, "a b c"), (None, "")], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontaminate.overlaps(d, b).collect()} == want | {(None, 0)}
    left = decontaminate.without_benchmark(d, b)
    assert left.columns == d.columns
    assert {r.doc_id for r in left.collect()} == {i for i, _ in docs} - {i for i, _ in want} - {None}
    assert decontaminate.overlaps(d.limit(0), b).count() == decontaminate.overlaps(d, b.limit(0)).count() == 0


def test_every_accepted_pattern_keeps_a_seed():
    for width in range(decontaminate.SPAN, decontaminate.STRETCH + 1):
        seeds = [{start + k for k in mask} for start in range(width - decontaminate.SPAN + 1) for mask in decontaminate.MASKS]
        for replaced in combinations(range(width), width - ceil(width * decontaminate.LEAST_AGREEING)):
            assert any(seed.isdisjoint(replaced) for seed in seeds), (width, replaced)
