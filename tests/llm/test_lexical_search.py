"""Ranks and scores are those of a plain loop over all documents and items."""

from __future__ import annotations

import math
import random
import re
import string
from collections import Counter

from courtline.llm.lexical_search import TERM, search

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def terms(text):
    return re.findall(TERM, (text or "").translate(LOWER))


def plain_search(docs, items, most):
    counted = [(i, Counter(terms(text))) for i, text in docs if terms(text)]
    n_docs, all_terms = len(counted), sum(c.total() for _, c in counted)
    df = Counter(t for _, c in counted for t in c)
    wanted, rows = {}, []
    for item, text in items:
        wanted.setdefault(item, set()).update(terms(text))
    for item, query in wanted.items():
        scored = []
        for doc, c in counted:
            m = 10 + 90 * c.total() * n_docs // all_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in query & set(c))
            if score > 0:
                scored.append((-score, doc is None, doc or 0, doc))
        rows += [(item, rank, doc, -score) for rank, (score, _, _, doc) in enumerate(sorted(scored)[:most], 1)]
    return sorted(rows, key=str)


def made_up(rng, words, most):
    return rng.choice([" ", "-", "\n", "  ", ". "]).join(rng.choices(words, k=rng.randint(0, most)))


def test_same_as_a_plain_loop(spark):
    rng = random.Random(11)
    words = ["The", "the", "a", "ab", "b", "Été", "été", "x1", "1", "東京", "a b", "_", "net", "serve", "ace", "\x85", "é"]
    docs = [(i, made_up(rng, words, 30)) for i in range(300)]
    docs += [(None, "ace ace"), (5, "ace"), (7, None), (8, ""), (9, "."), (10, "net " * 5000)] + [(1000 - i, "serve ace") for i in range(40)]
    items = [(i, made_up(rng, words, 6)) for i in range(30)] + [(3, "serve"), (3, "serve"), (None, "ace"), (31, None), (32, "no such terms"), (33, "serve ace")]
    stored = spark.createDataFrame([(i, t, 0) for i, t in docs], "doc_id long, text string, score int").repartition(6)
    asked = spark.createDataFrame([(i, t, 0) for i, t in items], "item_id long, text string, doc_id int")
    for most, block in ((10, 8_000_000), (3, 60)):
        got = sorted((tuple(r) for r in search(stored, asked, most, block).collect()), key=str)
        assert got == plain_search(docs, items, most)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "ace")], "doc_id long, text string")
    items = spark.createDataFrame([("q", "ace")], "item_id string, text string")
    assert search(docs.limit(0), items).collect() == search(docs, items.limit(0)).collect() == []
    assert [r["item_id"] for r in search(docs, items).collect()] == ["q"]
