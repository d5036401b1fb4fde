"""Whole texts match whatever their case, signs, copyright lines and spelling; other texts do not."""

from __future__ import annotations

from importlib import resources

from courtline.llm import licences


def test_matches(spark):
    mit = licences.KNOWN["MIT"][2]
    # Made-up documents around known notices.
    rows = [(1, "Copyright (c) 2020 A. Person\n" + mit.upper().replace(" ", "\n", 9)), (2, "Text.\nreleased under the MIT LICENCE\nmore"),
            (3, "It was released under the MIT License."), (4, "Licensed under the Apache License, v2.0"), (5, None), (6, " .\n!"),
            (None, "Licensed under CC BY-NC 4.0."), (7, "x " * 50000), (2, "Released under the MIT License.")]
    docs = spark.createDataFrame([(*r, "?") for r in rows], "doc_id long, text string, licence string")
    known = licences.known_digests(spark)
    got = {(r.doc_id, r.licence, r.whole, r.n_found) for r in licences.find_licences(docs, known).collect()}
    assert got == {(1, "MIT", True, 1), (2, "MIT", True, 2), (4, "Apache-2.0", True, 1), (None, "CC-BY-NC-4.0", True, 1)}
    assert licences.find_licences(docs.limit(0), known).count() == 0


def test_whole_licence_texts(spark):
    # Made-up owners before the whole texts, which are broken into lines of their own.
    files = sorted(resources.files("courtline.llm").joinpath("licence_texts").iterdir(), key=lambda f: f.name)
    rows = [(i, "Copyright (c) 2021 A. Person\n\n" + f.read_text().replace("\n", "\r\n  ")) for i, f in enumerate(files)]
    rows += [(100, "MIT License\n\nCopyright (c) 2021 A. Person\n\n" + licences.KNOWN["MIT"][2]),
             (101, next(t for i, t in rows if files[i].name == "GPL-3.0-only.txt").split("END OF TERMS")[0])]
    want = {(i, f.name.removesuffix(".txt").removesuffix(".notice")) for i, f in enumerate(files)} | {(100, "MIT"), (101, "GPL-3.0-only")}
    found = licences.find_licences(spark.createDataFrame(rows, "doc_id long, text string"), licences.known_digests(spark))
    assert {(r.doc_id, r.licence) for r in found.where("whole").collect()} == want
    assert {"Apache-2.0", "GPL-2.0-only", "GPL-3.0-only", "LGPL-2.1-only", "LGPL-3.0-only", "BSD-2-Clause", "BSD-3-Clause", "ISC", "MPL-2.0",
            "CC0-1.0", "CC-BY-SA-4.0"} <= {licence for _, licence in want}
