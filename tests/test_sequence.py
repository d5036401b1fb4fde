"""Chunked sequence operators equal plain per-group computations.

Tiny chunk widths force many chunk boundaries inside each group, including a
group much larger than the rest, nulls in the order column and values that
leave some chunks empty.
"""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from courtline.operators.sequence import Ordering


def _rows(seed: int):
    rnd = random.Random(seed)
    rows, rid = [], 0
    for g in range(6):
        size = 300 if g == 0 else rnd.randint(0, 25)
        seqs = rnd.sample(range(-20, 2000), size)
        for s in seqs:
            seq = None if rnd.random() < 0.05 else s
            rows.append((f"g{g}", seq, rid, rnd.choice([None, 0, 1, 2]), rnd.choice(["a", "b", None])))
            rid += 1
    return rows


def _expected(rows):
    by_group = {}
    for r in rows:
        by_group.setdefault(r[0], []).append(r)
    out = {}
    for g, rs in by_group.items():
        rs.sort(key=lambda r: ((r[1] is not None), r[1] if r[1] is not None else 0, r[2]))
        total, last = 0, None
        for i, r in enumerate(rs):
            total += r[3] or 0
            prev = rs[i - 1][2] if i > 0 else None
            nxt = rs[i + 1][2] if i + 1 < len(rs) else None
            out[r[2]] = (i + 1, prev, nxt, total, last)
            if r[4] is not None:
                last = r[4]
    return out


@pytest.mark.parametrize("width", [1, 3, 64])
@pytest.mark.parametrize("seed", [1, 2])
def test_chunked_matches_plain(spark, width, seed):
    rows = _rows(seed)
    df = spark.createDataFrame(rows, "g string, seq bigint, rid bigint, v bigint, tag string")
    order = Ordering.by(["g"], ["seq", "rid"], chunk_column="seq", width=width)
    out = order.number(df, "pos")
    out = order.neighbours(out, ["rid"])
    out = order.running_sum(out, F.col("v"), "run")
    out = order.last_before(out, F.col("tag"), "last_tag")
    got = {r.rid: (r.pos, r.prev_rid, r.next_rid, r.run, r.last_tag) for r in out.collect()}
    assert got == _expected(rows)


def test_attach_keeps_rows_and_partitioning(spark):
    rows = _rows(3)
    df = spark.createDataFrame(rows, "g string, seq bigint, rid bigint, v bigint, tag string")
    dim = spark.createDataFrame([("g0", "zero"), ("g2", "two")], "g string, name string")
    order = Ordering.by(["g"], ["seq", "rid"], chunk_column="seq", width=5)
    got = order.attach(df, dim, "inner").select("rid", "name").collect()
    want = {r[2]: {"g0": "zero", "g2": "two"}[r[0]] for r in rows if r[0] in ("g0", "g2")}
    assert {r.rid: r.name for r in got} == want


def test_long_group_is_split_across_buckets(spark):
    # Made-up rows: one group holds most of the rows, as a replayed match can.
    rows = [("hot", i, i % 7) for i in range(1, 20_001)] + [(f"g{j}", i, 1) for j in range(20) for i in range(1, 51)]
    df = spark.createDataFrame(rows, "g string, seq bigint, v bigint")
    order = Ordering.by(["g"], ["seq"], width=512)
    staged = order.prepare(df)
    hot_buckets = (staged.where("g = 'hot'").select(F.spark_partition_id().alias("p")).distinct().count())
    assert hot_buckets > 1
    out = order.scan(staged, sums={"run": F.col("v")}, neighbours=["seq"])
    got = {r.seq: (r.run, r.prev_seq) for r in out.where("g = 'hot'").collect()}
    total = 0
    for i in range(1, 20_001):
        total += i % 7
        assert got[i] == (total, i - 1 if i > 1 else None)


def test_rows_without_an_order_value_are_split_too(spark):
    # Made-up rows: most have no value in the first order column, as in a match without sequence numbers.
    from courtline.operators.sequence import CHUNK

    rows = [("g", None if i < 300 else i % 7, i - 150, i % 3) for i in range(320)]
    df = spark.createDataFrame(rows, "g string, seq long, rid long, v long")
    order = Ordering.by(["g"], ["seq", "rid"], width=16, then="rid")
    out = order.scan(df, neighbours=["rid"], sums={"total": F.col("v")}).collect()
    assert len({r[CHUNK] for r in out if r["seq"] is None}) >= 18
    total, before = 0, None
    for r in sorted(out, key=lambda r: (r["seq"] is not None, r["seq"] or 0, r["rid"])):
        total += r["v"]
        assert (r["total"], r["prev_rid"]) == (total, before)
        before = r["rid"]
