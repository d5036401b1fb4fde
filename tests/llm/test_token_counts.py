"""Counts of cut and batched texts are those of the tokenizer over whole texts."""

from __future__ import annotations

import os
import random

import pytest

from courtline.llm import token_counts as tc

ODD = [None, "", " ", "a", " a<|endoftext|>b <|endoftext|> ", "x" * 100_000, "word " * 30_000, "12ab" * 20_000, "東京,大阪。" * 9000, "\x1c\x85  end \n\n"]


@pytest.fixture(scope="module")
def definition():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    with open(os.path.join(folder, tc.TOKENIZER_FILE), encoding="utf-8") as file:
        return file.read()


@pytest.fixture(scope="module")
def whole(definition):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


def test_pieces_add_up(whole):
    # Random texts made up for the test.
    rng = random.Random(5)
    parts = ["ab", "it's", "'", "s", " ", "  ", "\n", "7", "19", "<|endoftext|>", "é", "жш", "中文", "。", ",", "_", "!", "\t", " ", "́", "²", "🎾"]
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 40)))
        cut = list(tc.pieces(text, rng.randint(1, 8)))
        assert "".join(cut) == text
        assert sum(map(whole, cut)) == whole(text), cut


def test_long_texts_are_cut():
    assert max(map(len, tc.pieces("word " * 100_000))) <= tc.PIECE_CHARACTERS + 5
    assert max(map(len, tc.pieces("12ab" * 100_000))) <= tc.PIECE_CHARACTERS + 4


def test_job_on_odd_texts_and_columns(spark, whole, tmp_path):
    rows = [(i or None, t, "x") for i, t in enumerate(ODD)] + [(3, "a", "y")]
    spark.createDataFrame(rows, "doc_id long, text string, n_tokens string").write.parquet(f"{tmp_path}/documents.parquet")
    got = sorted(map(tuple, tc.token_counts_job(spark, str(tmp_path)).collect()), key=str)
    want = [(i, len((t or "").encode()), whole(t), whole(t) > 1024) for i, t, _ in rows]
    assert got == sorted(want, key=str)


def test_other_columns_stay_and_empty_table(spark, definition):
    docs = spark.createDataFrame([(1, "two words", "old")], "n long, body string, n_tokens string")
    assert [r.asDict() for r in tc.token_counts(docs, definition, "body").collect()] == [{"n": 1, "n_tokens": 2}]
    assert tc.token_counts(docs.limit(0), definition, "body").collect() == []
