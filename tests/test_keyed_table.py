"""A keyed table takes merges whole or not at all, and rewrites only the buckets they touch."""

from __future__ import annotations

import os
import random
import tempfile

import pytest

from courtline.keyed_table import KeyedTable
from oracle import rows_of


@pytest.fixture()
def table(spark):
    base = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "table")
    return KeyedTable(spark, base, "k string, n long, at long, text string", ["k", "n"], ["at"], buckets=8)


def rows(spark, values):
    return spark.createDataFrame(values, "n int, text string, at int, k string, other string")


def test_merges_equal_a_dictionary(spark, table):
    rng, want = random.Random(2), {}
    for merge in range(4):
        batch = [(rng.choice([None, *range(9)]), f"{merge}-{i}", merge * 100 + i * rng.choice([1, -1]), rng.choice(["a", "b", None]), "x") for i in range(1, 20)]
        for n, text, at, k, _ in batch:
            if (k, n) not in want or at > want[k, n][0]:
                want[k, n] = (at, text)
        table.merge(rows(spark, batch), str(merge))
        table.merge(rows(spark, batch), str(merge))
        assert sorted(rows_of(table.read()), key=str) == sorted(((k, n, *row) for (k, n), row in want.items()), key=str)
        assert table.state().progress == str(merge)


def test_a_merge_leaves_other_buckets_alone(spark, table):
    table.merge(rows(spark, [(i, "old", 1, "a", "") for i in range(100)]))
    before = table.state().folders
    table.merge(rows(spark, [(5, "new", 2, "a", "")]))
    after = table.state().folders
    assert len(before) == 8 and sum(before[b] != after[b] for b in before) == 1
    part = table.read_buckets_of(rows(spark, [(5, "", 0, "a", "")]))
    assert 0 < part.count() < 100 and part.where("n = 5 and text = 'new'").count() == 1


def test_a_crash_before_the_commit_changes_nothing(spark, table, monkeypatch):
    table.merge(rows(spark, [(1, "old", 1, "a", "")]), "first")

    def crash(self, state):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(KeyedTable, "_commit", crash)
        with pytest.raises(RuntimeError):
            table.merge(rows(spark, [(1, "new", 2, "a", ""), (2, "new", 2, "a", "")]), "second")
    assert rows_of(table.read()) == [("a", 1, 1, "old")] and table.state().progress == "first"
    table.merge(rows(spark, [(1, "new", 2, "a", ""), (2, "new", 2, "a", "")]), "second")
    assert sorted(rows_of(table.read())) == [("a", 1, 2, "new"), ("a", 2, 2, "new")]


def test_empty_table_and_empty_merge(spark, table):
    assert table.read().collect() == []
    table.merge(rows(spark, []), "none")
    assert table.read().collect() == [] and table.state().progress == "none"


def test_reading_needs_no_shuffle(spark, table, capsys):
    table.merge(rows(spark, [(1, "old", 1, "a", "")]))
    table.read().explain()
    plan = capsys.readouterr().out
    assert "FileScan" in plan and "Exchange" not in plan
