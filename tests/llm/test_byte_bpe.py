"""The SentencePiece model made from a rank file gives the ids of the reference tokenizer and decodes exactly."""

from __future__ import annotations

import hashlib
import os
import random

import pytest

from courtline.llm import byte_bpe

ODD = [None, "", " ", "a", "  two  spaces \n\n end ", "it's we'll", "é̂ ñandú 東京 🎾🎾", "\x00\x1f\x85 x", "<unk> ▁ <s>",
       "x" * 5000, "12345 678,90 !!!", "ab " * 20000]


@pytest.fixture(scope="module")
def pieces():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return byte_bpe.read_ranks(os.path.join(folder, byte_bpe.RANK_FILE))


@pytest.fixture(scope="module")
def reference(pieces):
    import tiktoken

    return tiktoken.Encoding("ranks", pat_str=byte_bpe.PRE_TOKEN, mergeable_ranks={p: i for i, p in enumerate(pieces)},
                             special_tokens={})


def test_same_ids_as_the_reference_on_random_texts(pieces, reference):
    # Random texts made up for the test, from letters, signs, white space and rarer characters.
    own, rng = byte_bpe.ByteBpe(pieces), random.Random(7)
    alphabet = "eeeaattoinsr  .,'-\n\t0189ÄéñçßœжшΩ中文한🎾 ​"
    for _ in range(3000):
        text = "".join(rng.choices(alphabet, k=rng.randint(0, 60)))
        ids, bounds = own.encode([text, text])
        assert ids.tolist() == reference.encode_ordinary(text) * 2
        data, ends = own.decode(ids, bounds)
        assert data[:ends[1]] == data[ends[1]:] == text.encode()


def test_job_on_odd_texts_and_columns(spark, pieces, reference, tmp_path):
    rows = [(i if i else None, t, "x") for i, t in enumerate(ODD)] + [(3, "a", "y")]
    spark.createDataFrame(rows, "doc_id long, text string, token_ids string").write.parquet(f"{tmp_path}/documents.parquet")
    got = sorted(map(tuple, byte_bpe.token_digests_job(spark, str(tmp_path)).collect()), key=str)
    sha = lambda b: hashlib.sha256(b).hexdigest()
    want = []
    for i, t, _ in rows:
        ids = reference.encode_ordinary(t or "")
        want.append((i, len(ids), sha(",".join(map(str, ids)).encode()), sha((t or "").encode())))
    assert got == sorted(want, key=str)


def test_empty_table(spark, pieces):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert byte_bpe.encode_texts(empty, pieces, decode=True).collect() == []
