"""Licence texts and notices by the digest of the whole normalised text.

A text is normalised before it is hashed: lower case, copyright lines removed,
punctuation and white space made single blanks, and equivalent spellings made
one. Digests of documents are then joined with those of known licences. A whole
document can be a licence text, and so can each of its lines, because notices
usually stand in a line of their own. The folder ``licence_texts`` holds whole
licence texts, and longer notices, in files named by their SPDX identifiers.

Null texts and texts without letters or digits match nothing.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.llm.columns import with_once
from courtline.sources.tables import read_table

#: Short notices and short licence texts by their SPDX identifiers.
KNOWN = {
    "MIT": [
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation '
        'files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, '
        'modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the '
        'Software is furnished to do so, subject to the following conditions: The above copyright notice and this permission notice '
        'shall be included in all copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY '
        'OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR '
        'PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER '
        'LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR '
        'THE USE OR OTHER DEALINGS IN THE SOFTWARE.',
    ],
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0.", "Released under the Apache License 2.0."],
    "GPL-3.0-only": ["This work is licensed under the GNU General Public License, version 3.",
                     "Licensed under the GNU General Public License v3."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0."],
    "CC-BY-4.0": ["Licensed under CC BY 4.0."],
}

#: Titles that short licence texts can have.
TITLES = {"MIT": ["MIT License", "The MIT License", "The MIT License (MIT)"], "ISC": ["ISC License", "The ISC License"],
          "BSD-2-Clause": ["BSD 2-Clause License", "The BSD 2-Clause License"],
          "BSD-3-Clause": ["BSD 3-Clause License", "The BSD 3-Clause License"], "0BSD": ["BSD Zero Clause License", "Zero-Clause BSD"]}

#: Equivalent spellings.
SPELLINGS = {"licence": "license", "licenced": "licensed", "sub license": "sublicense", "non infringement": "noninfringement",
             "copyright owners": "copyright holders", "version": "v", "noncommercial": "nc", "https": "http"}
COPYRIGHT_LINE = r"(?imd)^[^\p{L}\p{N}\n]*+(?:copyright\b|\(c\)|©)[^\n]*?(?:\d{4}|\(c\)|©)[^\n]*+$"


def normalised(text: Column) -> Column:
    plain = F.concat(F.lit(" "), F.regexp_replace(F.lower(F.regexp_replace(text, COPYRIGHT_LINE, " ")), r"[^\p{L}\p{N}]++", " "), F.lit(" "))
    for spelling, usual in SPELLINGS.items():
        plain = F.replace(plain, F.lit(f" {spelling} "), F.lit(f" {usual} "))
    return F.trim(F.replace(plain, F.lit(" v "), F.lit(" v")))


def licence_texts() -> dict[str, list[str]]:
    """``KNOWN`` and the stored texts, in all the forms in which they are handed on."""
    texts = {licence: list(found) for licence, found in KNOWN.items()}
    for file in sorted(resources.files("courtline.llm").joinpath("licence_texts").iterdir(), key=lambda f: f.name):
        text = file.read_text(encoding="utf-8")
        forms = texts.setdefault(file.name.removesuffix(".txt").removesuffix(".notice"), [])
        # The advice on how to apply a licence, after its terms, is often left out, and the line that ends them too.
        forms += [text, *(text[:end] for m in re.finditer("END OF TERMS AND CONDITIONS", text) for end in m.span())]
    for licence, titles in TITLES.items():
        plain = [t for t in texts[licence] if len(t) > 500]
        plain += [re.sub(r"(?m)^\s*\d\.\s+", "", t) for t in plain]
        texts[licence] += [f"{title}\n{rights}\n{t}" for t in plain for title in ["", *titles] for rights in ("", "All rights reserved.")]
    return texts


def known_digests(spark: SparkSession, known: Mapping[str, list[str]] | None = None) -> DataFrame:
    """``licence`` and ``digest`` of every text of ``known``, or of all licence texts."""
    known = licence_texts() if known is None else known
    rows = spark.createDataFrame([(k, t) for k, texts in known.items() for t in texts], "licence string, text string")
    return rows.select("licence", F.sha2(normalised(F.col("text")), 256).alias("digest")).distinct()


def find_licences(docs: DataFrame, known: DataFrame) -> DataFrame:
    """``doc_id``, ``licence``, ``whole`` (the document is nothing else) and ``n_found`` for every match."""
    lines = with_once(docs.select("doc_id", "text"), "lines", F.split("text", "\n")).select(
        "doc_id", F.explode(F.when(F.size("lines") > 1, F.concat(F.array("text"), "lines")).otherwise(F.array("text"))).alias("part"),
        (F.size("lines") == 1).alias("single"), "text")
    digests = lines.select("doc_id", (F.col("single") | (F.col("part") == F.col("text"))).alias("whole"),
                           F.sha2(normalised(F.col("part")), 256).alias("digest"))
    empty = F.sha2(F.lit(""), 256)
    return digests.where(F.col("digest") != empty).join(known, "digest").groupBy("doc_id", "licence").agg(
        F.max("whole").alias("whole"), F.count(F.lit(1)).alias("n_found"))


def licences_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that is or holds a known licence text or notice."""
    return find_licences(read_table(spark, folder, "documents"), known_digests(spark))
