"""Spans of fixed formats equal those of plain patterns, and contexts lead to further identifiers."""

from __future__ import annotations

import hashlib
import random
import re

from courtline.llm import personal_data as pd

PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def plain_spans(text):
    def luhn(d):
        return sum(x if i % 2 == 0 else x * 2 - 9 * (x > 4) for i, x in enumerate(map(int, d[::-1]))) % 10 == 0

    out = []
    for n, (kind, pattern) in enumerate(PLAIN.items()):
        for m in re.finditer(pattern, text or ""):
            d = re.sub("[^0-9]", "", m[0])
            if {"email": True, "ip": all(int(p) < 256 for p in m[0].split(".")) if kind == "ip" else 0,
                    "card": 12 <= len(d) <= 19 and luhn(d), "phone": 9 <= len(d) <= 15}[kind]:
                out.append((m.start(), n, m.end(), kind))
    return [f"{k}:{s}:{e}" for s, _, e, k in sorted(out)]


def test_formats(spark, tmp_path):
    # Made-up texts: random signs that often form addresses and numbers, and invented personal data.
    rng = random.Random(4)
    rows = [(i, "".join(rng.choices(["a", "b.c", "@", ".", "1", "25", "+", "-", " ", "(", "é", "🎾", "\n", "4111111111111111", "10.0.0.1"], k=rng.randrange(60))))
            for i in range(1500)]
    rows += [(None, None), (5000, ""), (5001, "x@y.z " * 3000), (5001, "x@y.z"), (5002, "a" * 100000 + "@"), (5003, "a@b.c.@d.e_f@g.h")]
    spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, spans int").write.parquet(f"{tmp_path}/documents.parquet")
    got = pd.personal_data_job(spark, str(tmp_path)).collect()
    want = []
    for i, t in rows:
        spans = plain_spans(t)
        want.append((i, *[sum(s.startswith(k) for s in spans) for k in PLAIN], hashlib.sha256(",".join(spans).encode()).hexdigest()))
    assert sorted(map(str, (tuple(r)[:6] for r in got))) == sorted(map(str, want))


def test_contexts(spark):
    # Made-up calls: numbers without a country code are only known by what stands before them.
    rows = [(i, f"Please call +1-555-01{i:02}-777 now") for i in range(20)] + [(90, "Please call +1-555-0199 now"), (91, "room 12 of 30")]
    rows += [(i, f"write to user{i}@mail.example today") for i in range(30, 40)] + [(92, "write to user5 at night")]
    got = {r.doc_id: r for r in pd.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(r.base == r.spans for i, r in got.items() if i != 90)
    assert got[91].spans == []
    assert [(s.start, pd.KINDS[s.kind], s.end) for s in got[90].spans] == [(12, "phone", 23)]
    assert pd.find_personal_data(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_whole_identifiers(spark):
    # Made-up calls and addresses: spaced numbers count whole, and names of machines have no digit.
    rows = [(i, f"Please call +1 (743) 555-38{i:02} now") for i in range(20)] + [(90, "Please call (743) 555 3899 now"), (91, "grade +1 for 743")]
    rows += [(i, f"Paid by card 4111 1111 1111 1111 in part {i}") for i in range(20, 30)] + [(92, "the year 4111")]
    rows += [(i, f"write to {name}@mail.example today") for i, name in enumerate(["ann", "bo", "cy", "di", "ed", "flo"], 30)] + [(93, "write to gus@localhost today")]
    got = {r.doc_id: r for r in pd.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    found = {i: [(pd.KINDS[s.kind], text[s.start:s.end]) for s in got[i].spans] for i, text in rows if i >= 90}
    assert found == {90: [("phone", "(743) 555 3899")], 91: [], 92: [], 93: [("email", "gus@localhost")]}
    assert all(r.base == r.spans for i, r in got.items() if i < 90)
