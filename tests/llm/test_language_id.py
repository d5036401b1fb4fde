"""The model finds the language of documents it has not seen, with honest probabilities; odd rows are defined."""

from __future__ import annotations

import random
import zlib

import numpy as np

from courtline.llm import language_id


def test_held_out_accuracy(spark, sf001):
    got = {r.doc_id: r for r in language_id.languages_job(spark, sf001).collect()}
    docs = spark.read.parquet(f"{sf001}/documents.parquet").collect()
    assert len(got) == len(docs)
    assert all(got[d.doc_id].held_out == (zlib.crc32(str(d.doc_id).encode()) % 4 == 2) for d in docs)
    held = [d for d in docs if got[d.doc_id].held_out and d.lang and d.text]
    right = sum(got[d.doc_id].lang_pred == d.lang for d in held) / len(held)
    assert right > 0.95
    assert abs(sum(got[d.doc_id].score for d in held) / len(held) - right) < 0.05


def test_odd_rows(spark, tmp_path):
    rows = [(i, t, x, 1.5) for i, (t, x) in enumerate([("the cat and the dog", "en"), ("der Hund und die Katze", "de")] * 20)]
    rows += [(100, None, "en", 0.0), (101, "12 34 !!", "en", 0.0), (None, "the dog", None, 0.0), (102, "die Katze " * 20000, None, 0.0), (102, "", None, 0.0)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, score double").write.parquet(f"{tmp_path}/documents.parquet")
    got = [(r.doc_id, r.lang_pred) for r in language_id.languages_job(spark, str(tmp_path)).collect() if r.doc_id is None or r.doc_id > 99]
    assert sorted(got, key=str) == sorted([(100, "und"), (101, "und"), (None, "en"), (102, "de"), (102, "und")], key=str)
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    left = language_id.in_a_language(docs)
    assert left.columns == docs.columns and left.count() == len(rows) - 3


def test_without_labels(spark):
    docs = spark.createDataFrame([(1, "a text", None), (2, "12 !", None), (3, None, None)], "doc_id long, text string, lang string")
    assert language_id.fit_model(docs) is None
    assert [r.doc_id for r in language_id.in_a_language(docs).collect()] == [1]


def test_letters_in_no_language(spark):
    # Made-up texts of which one in ten has a wrong label, and junk: random letters and other scripts.
    rng = random.Random(8)
    words = {"en": "the cat and dog with this house that was there when they went home".split(),
             "de": "der Hund und die Katze mit diesem Haus das nicht hier war als sie gingen".split()}
    rows = [(i, " ".join(rng.choices(words["en" if i % 2 else "de"], k=20)), "en" if i % 2 ^ (rng.random() < 0.1) else "de") for i in range(400)]
    junk = [(1000, "xq zzkp vvx jjqk qqz", None), (1001, "这是一个测试文本", None), (1002, "привет мир", None)]
    left = language_id.in_a_language(spark.createDataFrame(rows + junk, "doc_id long, text string, lang string"))
    assert sorted(r.doc_id for r in left.collect()) == list(range(400))


def test_weights_count_all_documents(spark):
    texts = [f"word {i} {'x' * (i % 7)}" for i in range(40)]
    docs = spark.createDataFrame([(i, "en" if i % 2 else "de", t) for i, t in enumerate(texts)], "doc_id long, lang string, text string")
    found = np.zeros(language_id.BUCKETS)
    for text in texts:
        found[language_id.ngram_counts(text)[0]] += 1
    assert np.allclose(language_id.fit_model(docs, most=3).idf, np.log(41 / (1 + found)) + 1)
