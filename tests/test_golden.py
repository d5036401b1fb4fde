"""A hand-written 22-event feed with known serve ledgers, serve numbers and set scores.

Every row is made up for the test. Match 3 has no header; match 2's first serve
start names no server.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest

from courtline.plans import ledgers, scores

T0 = dt.datetime(2026, 3, 1, 12, 0, 0)


def _payload(seq, etype, server=None, scored_by=None, point_type=None, history=None, reported=None,
             players=None, quote="'"):
    p = {"seqNum": seq, "eventElementType": etype}
    if players:
        p["matchStatus"] = {"matchState": {"state": "PlayersArriveOnCourt"},
                            "teamAPlayer1": players[0], "teamBPlayer1": players[1]}
    if server:
        p["server"] = {"team": server}
    if scored_by or point_type:
        p["details"] = {"pointType": point_type or "Standard", "scoredBy": scored_by}
    if etype == "PointScored":
        p["score"] = {"overallSetScore": {"setsA": reported[0], "setsB": reported[1]},
                      "previousSetsScore": [{"gamesA": a, "gamesB": b} for a, b in history]}
    text = json.dumps(p)
    return text.replace('"', "'") if quote == "'" else text


GOLDEN = [
    # match, message, payload
    ("1", 1, _payload(1, "MatchStatusUpdate", players=("Ann", "Bea"))),
    ("1", 2, _payload(2, "PointStarted", "TeamA")),
    ("1", 3, _payload(3, "PointFault", "TeamA")),
    ("1", 4, _payload(4, "PointStarted", "TeamA")),
    ("1", 5, _payload(5, "PointLet", "TeamA", quote='"')),
    ("1", 6, _payload(6, "PointStarted", "TeamA")),
    ("1", 7, _payload(7, "PointFault", "TeamA")),
    ("1", 8, _payload(8, "PointStarted", "TeamB")),
    ("1", 9, _payload(9, "PointScored", "TeamB", "TeamB", "Ace", [], (0, 0))),
    ("1", 10, _payload(10, "PointStarted", "TeamB")),
    ("1", 11, _payload(11, "PointFault", "TeamB")),
    ("1", 12, _payload(12, "PhysioCalled")),
    ("1", 13, _payload(13, "PointStarted", "TeamB")),
    ("1", 14, _payload(14, "PointScored", "TeamB", "TeamA", None, [(3, 6), (2, 6)], (1, 1))),
    ("1", 15, _payload(15, "PointStarted", "TeamA")),
    ("1", 16, _payload(16, "PointFault", "TeamA")),
    ("2", 1, _payload(1, "MatchStatusUpdate", players=("Cy", "Di"))),
    ("2", 2, _payload(2, "PointStarted")),
    ("2", 3, _payload(3, "PointScored", "TeamA", "TeamA", "Ace", [(6, 4), (6, 6)], (0, 0))),
    ("2", 4, _payload(4, "PointStarted", "TeamB")),
    ("3", 1, _payload(1, "PointStarted", "TeamA")),
    ("3", 2, _payload(2, "PointScored", "TeamA", "TeamB", None, [], (1, 0))),
]


@pytest.fixture(scope="module")
def feed(spark):
    # Shuffled export order: results must not depend on it.
    rows = [(i, m, str(n), text, T0 + dt.timedelta(seconds=i))
            for i, (m, n, text) in enumerate(reversed(GOLDEN))]
    return spark.createDataFrame(rows, "_c0 bigint, match_id string, message_id string, "
                                       "match_element string, ingest_ts timestamp")


def test_serve_ledger(feed):
    got = sorted(tuple(r) for r in ledgers.serve_ledger(feed).collect())
    assert got == [
        ("1", 2, 1, "Ann", 0, 1, 0, 0, 0),
        ("1", 4, 2, "Ann", 0, 0, 1, 0, 0),
        ("1", 6, 3, "Ann", 0, 1, 0, 0, 0),
        ("1", 8, 4, "Bea", 0, 0, 0, 0, 1),
        ("1", 10, 5, "Bea", 0, 1, 0, 0, 0),
        ("1", 13, 6, "Bea", 1, 0, 0, 1, 0),
        ("1", 15, 7, "Ann", 0, 1, 0, 0, 0),
        ("2", 2, 1, "Cy", 0, 0, 0, 1, 0),
        ("2", 4, 2, "Di", 0, 0, 0, 0, 0),
    ]


def test_second_serve_flag(feed):
    got = {(r.match_id, r.serve_id): r.second_serve for r in ledgers.second_serve_flag(feed).collect()}
    assert got == {("1", 1): 0, ("1", 2): 1, ("1", 3): 0, ("1", 4): 1, ("1", 5): 0, ("1", 6): 1,
                   ("1", 7): 0, ("2", 1): 0, ("2", 2): 0}


def test_outcome_ledger_and_serve_number(feed):
    got = sorted((r.match_id, r.message_id, r.server_team, r.serve_id, r.serve_number,
                  r.physio_called, r.point_fault, r.point_let, r.team_a_scored, r.team_b_scored)
                 for r in ledgers.serve_number(feed).collect())
    assert got == [
        ("1", 3, "TeamA", 1, 1, 0, 1, 0, 0, 0),
        ("1", 5, "TeamA", 2, 2, 0, 0, 1, 0, 0),
        ("1", 7, "TeamA", 3, 2, 0, 1, 0, 0, 0),
        ("1", 9, "TeamB", 4, 2, 0, 0, 0, 0, 1),
        ("1", 11, "TeamB", 5, 1, 0, 1, 0, 0, 0),
        ("1", 12, None, 6, 2, 1, 0, 0, 0, 0),
        ("1", 14, "TeamB", 7, 1, 0, 0, 0, 1, 0),
        ("1", 16, "TeamA", 8, 1, 0, 1, 0, 0, 0),
        ("2", 3, "TeamA", 1, 1, 0, 0, 0, 1, 0),
        ("3", 2, "TeamA", 1, 1, 0, 0, 0, 0, 1),
    ]
    assert ledgers.outcome_ledger(feed).count() == 10


def test_set_scores(feed):
    derived = {(r.match_id, r.message_id): (r.sets_a, r.sets_b) for r in scores.set_score_derive(feed).collect()}
    assert len(derived) == 22
    assert derived[("1", 14)] == (0, 2) and derived[("2", 3)] == (1, 0)
    assert sum(a + b for a, b in derived.values()) == 3
    repaired = {(r.match_id, r.message_id): (r.sets_a, r.sets_b) for r in scores.set_score_repair(feed).collect()}
    assert repaired == {("1", 9): (0, 0), ("1", 14): (0, 2), ("2", 3): (1, 1), ("3", 2): (1, 0)}


def test_running_aces(feed):
    got = {(r.match_id, r.message_id): r.total_match_aces for r in ledgers.running_aces(feed).collect()}
    for (m, n), v in got.items():
        expected = int((m == "1" and n >= 9) or (m == "2" and n >= 3))
        assert v == expected, (m, n)


def test_edge_cases(spark):
    # Made-up feed: a match id with a letter, two headers, tied seqNum, fault-let-let-scored.
    rows = [
        ("m-1", 1, _payload(1, "MatchStatusUpdate", players=("Eve", "Fay"))),
        ("m-1", 2, _payload(2, "MatchStatusUpdate", players=("EVE ", "Fay"))),
        ("m-1", 3, _payload(3, "PointStarted", "TeamA")),
        ("m-1", 4, _payload(4, "PointFault", "TeamA")),
        ("m-1", 5, _payload(5, "PointStarted", "TeamA")),
        ("m-1", 6, _payload(5, "PointLet", "TeamA")),
        ("m-1", 7, _payload(7, "PointStarted", "TeamA")),
        ("m-1", 8, _payload(8, "PointLet", "TeamA")),
        ("m-1", 9, _payload(9, "PointStarted", "TeamA")),
        ("m-1", 10, _payload(10, "PointScored", "TeamA", "TeamA", None, [], (0, 0))),
    ]
    feed = spark.createDataFrame([(i, m, str(n), t, T0) for i, (m, n, t) in enumerate(rows)],
                                 "_c0 bigint, match_id string, message_id string, match_element string, "
                                 "ingest_ts timestamp")
    ledger = sorted((r.message_id, r.serve_id, r.server, r.point_fault, r.point_let)
                    for r in ledgers.serve_ledger(feed).collect())
    assert ledger == [(3, 1, "Eve", 1, 0), (5, 2, "Eve", 0, 1), (7, 3, "Eve", 0, 1), (9, 4, "Eve", 0, 0)]
    numbers = sorted((r.message_id, r.serve_number) for r in ledgers.serve_number(feed).collect())
    assert numbers == [(4, 1), (6, 2), (8, 2), (10, 2)]


def test_pivot_flags_keeps_unlisted_groups(spark):
    from courtline.operators.encode import pivot_flags

    df = spark.createDataFrame([("a", "x"), ("a", "y"), ("b", "z")], "k string, v string")
    got = {r.k: (r.x, r.y) for r in pivot_flags(df, ["k"], "v", ["x", "y"]).collect()}
    assert got == {"a": (1, 1), "b": (None, None)}
