"""Radix partitioning finds the groups of equal texts that SQL finds, and odd rows have a defined result."""

from __future__ import annotations

import duckdb

from courtline.llm import exact_dedup


def test_same_groups_as_sql(spark, sf001):
    duckdb.sql(f"create or replace temp view documents as select * from '{sf001}/documents.parquet'")
    want = duckdb.sql(exact_dedup.EXACT_GROUPS_SQL).fetchall()
    assert sorted(want) == sorted(map(tuple, exact_dedup.exact_groups_job(spark, sf001).collect()))


def test_odd_rows(spark, tmp_path):
    long = "Word " * 3000
    rows = [(1, None), (2, ""), (None, ""), (3, long), (4, long.lower()), (5, long + "x"), (6, long + "y"),
            (7, "É"), (8, "é"), (9, "same"), (9, "same"), (None, "alone"), (10, "Ab"), (11, "aB")]
    spark.createDataFrame([(i, t, "r", True) for i, t in rows], "doc_id long, text string, row string, kept boolean"
                          ).write.parquet(f"{tmp_path}/documents.parquet")
    got = {(i, k, n, kept) for i, k, n, kept, _ in exact_dedup.exact_groups_job(spark, str(tmp_path)).collect()}
    assert got == {(1, 2, 3, False), (2, 2, 3, True), (None, 2, 3, False), (3, 4, 2, False), (4, 4, 2, True),
                   (5, 5, 1, True), (6, 6, 1, True), (7, 7, 1, True), (8, 8, 1, True), (9, 9, 2, True), (9, 9, 2, False),
                   (None, None, 1, True), (10, 11, 2, False), (11, 11, 2, True)}
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    left = exact_dedup.without_copies(docs)
    assert left.columns == docs.columns
    assert sorted(str(r.doc_id) for r in left.collect()) == sorted(map(str, [2, 4, 5, 6, 7, 8, 9, None, 11]))


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert exact_dedup.exact_groups(empty, ["doc_id"]).collect() == []
