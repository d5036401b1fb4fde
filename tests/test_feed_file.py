"""The jobs on a CSV file find its columns by their names."""

from __future__ import annotations

import os
import tempfile

import pytest

from courtline.plans.feed_file import SECOND_SERVES, process_feed_file
from oracle import rows_of

#: A short match made up for the test: a repeated message, a fault, an ace, a won set, a cut payload.
ROWS = [
    (0, "1", "{'eventElementType': 'MatchStatusUpdate', 'seqNum': 1, 'matchStatus': {'teamAPlayer1': \"O'Neil\", 'teamBPlayer1': 'Ida', "
             "'matchState': {'state': 'PlayersArriveOnCourt'}}}"),
    (1, " 2 ", "{'eventElementType': 'PointStarted', 'seqNum': 2,\n 'server': {'team': 'TeamB'}}"),
    (2, "3", "{'eventElementType': 'PointFault', 'seqNum': 3}"),
    (3, "4", "{'eventElementType': 'PointStarted', 'seqNum': 4, 'server': {'team': 'TeamA'}}"),
    (9, "5", "{'eventElementType': 'PointScored', 'seqNum': 5, 'details': {'pointType': 'Ace', 'scoredBy': 'TeamA'}, "
             "'score': {'previousSetsScore': [{'gamesA': 6, 'gamesB': 2}, {'gamesA': 6, 'gamesB': 6}]}}"),
    (4, "5", "{'eventElementType': 'PointLet', 'seqNum': 5}"),
    (5, "6", "{'eventElementType': 'Poin"),
    (6, "x", "{'eventElementType': 'PointScored'}"),
]
WANTED = [("7", 1, "MatchStatusUpdate", 0, 0, 0), ("7", 2, "PointStarted", 0, 0, 0), ("7", 3, "PointFault", 0, 0, 0),
          ("7", 4, "PointStarted", 0, 0, 0), ("7", 5, "PointScored", 1, 0, 1), ("7", 6, None, 0, 0, 1)]
SERVES = [("7", 1, "Ida", 0, 0, 1, 0, 0, 0), ("7", 2, "O'Neil", 1, 0, 0, 0, 1, 0)]


def write(columns: list[str], rows: list[tuple]) -> str:
    quoted = lambda v: "" if v is None else '"' + str(v).replace('"', '""') + '"' if set(str(v)) & set(',"\n') else str(v)
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "feed.csv")
    with open(path, "w", encoding="utf-8") as file:
        file.writelines(",".join(map(quoted, row)) + "\n" for row in [columns, *rows])
    return path


@pytest.mark.parametrize("columns,order", [
    (["", "match_id", "message_id", "match_element"], lambda i, m, e: (i, "7", m, e)),
    (["Match_Element", "note", "MESSAGE_ID", "_c0", " Match_ID ", "note"], lambda i, m, e: (e, None, m, i, "7", "a,b")),
])
def test_columns_in_any_order_and_case(spark, columns, order):
    path = write(columns, [order(*row) for row in ROWS])
    base = os.path.join(os.path.dirname(path), "out")
    assert sorted(rows_of(process_feed_file(spark, path, base))) == WANTED
    assert sorted(rows_of(spark.read.parquet(f"{base}/{SECOND_SERVES}"))) == SERVES


def test_later_rows_win_without_an_index(spark):
    path = write(["message_id", "match_id", "match_element"], [(1, "7", "{'eventElementType': 'PointLet'}"), (1, "7", "{'eventElementType': 'Overrule'}")])
    assert rows_of(process_feed_file(spark, path)) == [("7", 1, "Overrule", 0, 0, 0)]


@pytest.mark.parametrize("columns,named", [(["", "match_id", "text", "match_element"], "message_id"), (["message_id"], "match_id, match_element"),
                                           (["match_id", "MATCH_ID", "message_id", "match_element"], "match_id"), ([], "match_id")])
def test_missing_and_double_columns_are_named(spark, columns, named):
    path = write(columns, [])
    with pytest.raises(ValueError, match=f"column {named}"):
        process_feed_file(spark, path)


def test_a_quoted_empty_name_is_the_index(spark):
    path = write(["", "match_id", "message_id", "match_element"], [(3, "7", 1, "{'eventElementType': 'PointLet'}"), (2, "7", 1, "{}")])
    with open(path, encoding="utf-8") as file:
        text = file.read()
    with open(path, "w", encoding="utf-8") as file:
        file.write('""' + text)
    assert rows_of(process_feed_file(spark, path)) == [("7", 1, "PointLet", 0, 0, 0)]


#: Fields made up for the test: line breaks, blank lines, quotes, commas and spaces in many places.
FIELDS = [None, "", " ", "a\nb", "\n", "\n\n", '"', '""', '"\n"', 'say ""\n"hi", he said\n', "a\r\nb", "x,y", " padded ", "é\n" * 60, "\\", '\\"']
