"""The stages keep the columns of documents and each does its part."""

from __future__ import annotations

import os

import corpus_pipeline
import pytest


def test_run(spark, sf0001):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    result = corpus_pipeline.run(spark, sf0001)
    assert result.columns == [*docs.columns, "token_ids", "decoded"]
    rows = result.collect()
    assert all(bytes(r.decoded).decode() == r.text for r in rows)
    texts = [r.text.lower() for r in rows]
    assert len(set(texts)) == len(texts) and 0.5 * docs.count() < len(texts) < docs.count()
