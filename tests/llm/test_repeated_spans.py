"""Removed bytes equal those found by looking up every string of 50 bytes."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pyarrow as pa

from courtline.llm import repeated_spans


def plain(docs):
    first = {}
    size = repeated_spans.LENGTH
    key = lambda i: 2**63 if i is None else i
    for i, t in sorted(docs, key=lambda d: key(d[0])):
        data = (t or "").encode()
        for s in range(len(data) - size + 1):
            first.setdefault(data[s:s + size], key(i))
    out = []
    for i, t in docs:
        data = (t or "").encode()
        gone = bytearray(len(data))
        for s in range(len(data) - size + 1):
            if first[data[s:s + size]] < key(i):
                gone[s:s + size] = b"\1" * size
        runs = sum(1 for k, g in enumerate(gone) if g and not (k and gone[k - 1]))
        out.append((i, len(data), sum(gone), runs, hashlib.sha256(bytes(b for b, g in zip(data, gone, strict=True) if not g)).hexdigest()))
    return sorted(out, key=str)


def run(spark, docs, folder):
    spark.createDataFrame([(*d, 0) for d in docs], "doc_id long, text string, id int").write.parquet(f"{folder}/documents.parquet")
    return sorted(map(tuple, repeated_spans.repeated_spans_job(spark, str(folder)).collect()), key=str)


def test_merge_of_runs():
    # Made-up suffixes of few different words, so that many share some or all of them.
    rng = random.Random(5)
    width = repeated_spans.WORDS
    common = lambda a, b: next((i for i, (x, y) in enumerate(zip(a, b, strict=True)) if x != y), width)
    for n_runs in (1, 2, 3, 5, 8, 11):
        runs = [sorted({tuple(rng.choices((1, 2, 2**64 - 1), weights=(8, 1, 1), k=width)) for _ in range(rng.randrange(1, 60))}) for _ in range(n_runs)]
        shared = [np.array([0, *map(common, run, run[1:])]) for run in runs]
        order, counts = repeated_spans.merge_runs([np.array(run, np.uint64) for run in runs], shared)
        rest = [iter(run) for run in runs]
        merged = [next(rest[r]) for r in order]
        assert merged == sorted(x for run in runs for x in run)
        assert counts.tolist() == [0, *map(common, merged, merged[1:])]


def test_merge_in_many_stretches(monkeypatch):
    monkeypatch.setattr(repeated_spans, "STRETCH", 8)
    test_merge_of_runs()


def test_short_texts_have_no_suffixes():
    batch = pa.RecordBatch.from_pydict({"id": [1, 2, 3], "text_key": [1, 2, 3], "text": ["abc", "", "abc"]})
    assert repeated_spans.sorted_runs(batch, 4).num_rows == 0


def test_only_strings_within_shared_bytes_are_hashed(monkeypatch):
    # Made-up texts that begin with the same string and go on differently from its end.
    rng, size = random.Random(4), repeated_spans.LENGTH
    shared = "".join(rng.choices("abcdefgh", k=size))
    texts = [shared + chr(ord("A") + i) + "".join(rng.choices("ijklmnopqrstuvwxyz", k=300)) for i in range(20)]
    batch = pa.RecordBatch.from_pydict({"id": list(range(20)), "text_key": list(range(20)), "text": texts})
    hashed, hashes = [], repeated_spans.string_hashes
    monkeypatch.setattr(repeated_spans, "string_hashes", lambda data: hashed.append(len(data)) or hashes(data))
    runs = [run for part in (batch.slice(0, 10), batch.slice(10)) for run in repeated_spans.sorted_runs(part, 1).to_pylist()]
    found = [row for spans in repeated_spans._repeats(runs) for row in spans.to_pylist()]
    assert sorted((r["id"], r["start"], r["end"]) for r in found) == [(i, 0, size) for i in range(1, 20)]
    assert sum(hashed) == 20 * size


def test_made_up_texts(spark, tmp_path):
    # Made-up texts that share passages around the least length, repeat themselves and hold wide characters.
    rng = random.Random(9)
    shared = ["".join(rng.choices("abcdeé ", k=n)) for n in (45, 48, 49, 50, 51, 80, 300)] + ["ab" * 60, "x" * 200]
    docs = [(i, "".join(rng.choice([rng.choice(shared), "".join(rng.choices("fghijk ", k=rng.randrange(30)))]) for _ in range(rng.randrange(12))))
            for i in range(120)]
    docs += [(None, docs[3][1] + shared[6]), (None, None), (500, ""), (7, docs[7][1]), (7, shared[6])]
    rng.shuffle(docs)
    assert run(spark, docs, tmp_path) == plain(docs)


def test_given_documents(spark, sf0001, tmp_path):
    docs = [tuple(r) for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect()]
    assert run(spark, docs, tmp_path) == plain(docs)


def test_empty_table(spark, tmp_path):
    assert run(spark, [], tmp_path) == []


def test_parts_stay_small_as_texts_grow(spark, tmp_path, monkeypatch):
    for size in (0, 10**8, 10**10, 10**12):
        parts, tasks = repeated_spans.split_work(size, 8)
        assert size / parts <= repeated_spans.PART_BYTES and parts / tasks <= repeated_spans.PARTS_EACH and tasks >= 8
    # Made-up texts in many more parts than the session has shuffle partitions.
    monkeypatch.setattr(repeated_spans, "PART_BYTES", 50)
    rng = random.Random(3)
    shared = ["".join(rng.choices("abcde ", k=n)) for n in (50, 70, 120)]
    docs = [(i, rng.choice(shared) + "".join(rng.choices("fgh ", k=30)) + rng.choice(shared)) for i in range(60)]
    assert run(spark, docs, tmp_path) == plain(docs)
