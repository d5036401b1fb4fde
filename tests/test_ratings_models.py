"""Iterative ratings against plain Python, the score replay on a made-up match, and
the models' held-out behaviour."""

from __future__ import annotations

import datetime as dt
import json
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from courtline.plans import models, ratings, replay
from courtline.plans.feed_sql import FEED_EVENTS, HEADERS, js
from oracle import run_sql

DECIDED_SQL = FEED_EVENTS + HEADERS + """
SELECT match_id, TRY_CAST(trim(player_a_id) AS BIGINT) AS a, TRY_CAST(trim(player_b_id) AS BIGINT) AS b, winner
FROM hdr JOIN win USING (match_id)
WHERE a IS NOT NULL AND b IS NOT NULL AND a <> b AND winner IN ('TeamA', 'TeamB')
ORDER BY header_time NULLS LAST, match_id
"""


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    from conftest import data_root

    return os.path.join(data_root(), request.param)


def test_elo_matches_sequential_loop(spark, folder):
    rating, played = {}, {}
    for _, a, b, w in run_sql(folder, DECIDED_SQL):
        ra, rb = rating.get(a, 1500.0), rating.get(b, 1500.0)
        ea = 1 / (1 + 10 ** ((rb - ra) / 400))
        eb = 1 / (1 + 10 ** ((ra - rb) / 400))
        rating[a], rating[b] = (ra + 32 * (1 - ea), rb - 32 * eb) if w == "TeamA" else (ra - 32 * ea, rb + 32 * (1 - eb))
        played[a], played[b] = played.get(a, 0) + 1, played.get(b, 0) + 1
    got = {r.player_id: (r.rating, r.matches) for r in ratings.player_elo_job(spark, folder).collect()}
    assert set(got) == set(rating)
    for p in rating:
        assert got[p][0] == pytest.approx(rating[p], abs=1e-9) and got[p][1] == played[p]


def test_pagerank_matches_dense_power_iteration(spark, folder):
    decided = run_sql(folder, DECIDED_SQL)
    nodes = sorted({x for _, a, b, _ in decided for x in (a, b)})
    idx = {p: i for i, p in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for _, a, b, win in decided:
        winner, loser = (a, b) if win == "TeamA" else (b, a)
        w[idx[loser], idx[winner]] += 1
    out = w.sum(1)
    p = np.divide(w, out[:, None], out=np.zeros_like(w), where=out[:, None] > 0)
    r = np.full(n, 1 / n)
    for _ in range(10_000):
        nr = 0.15 / n + 0.85 * (r @ p + r[out == 0].sum() / n)
        done = np.abs(nr - r).sum() < 1e-14
        r = nr
        if done:
            break
    got = {x.player_id: x.rank for x in ratings.player_win_rank_job(spark, folder).collect()}
    assert set(got) == set(nodes)
    assert sum(got.values()) == pytest.approx(1.0, abs=1e-9)
    for node in nodes:
        assert got[node] == pytest.approx(r[idx[node]], abs=1e-9)


def test_groups_match_union_find(spark, folder):
    pairs = run_sql(folder, FEED_EVENTS + HEADERS + " SELECT TRY_CAST(trim(player_a_id) AS BIGINT), "
                    "TRY_CAST(trim(player_b_id) AS BIGINT) FROM hdr")
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        if a is not None and b is not None:
            ra, rb = find(a), find(b)
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for x in list(parent):
        groups.setdefault(find(x), []).append(x)
    want = {x: (min(g), len(g)) for g in groups.values() for x in g}
    got = {r.player_id: (r.group_id, r.size) for r in ratings.player_groups_job(spark, folder).collect()}
    assert got == want


def _scored(seq, scorer, pa, pb, ga, gb, sa, sb):
    return {"seqNum": seq, "eventElementType": "PointScored", "details": {"scoredBy": scorer},
            "score": {"currentGameScore": {"pointsA": pa, "pointsB": pb}, "currentSetScore": {"gamesA": ga, "gamesB": gb},
                      "overallSetScore": {"setsA": sa, "setsB": sb}}}


def test_score_replay_follows_tennis_rules(spark):
    # A made-up match: A holds to love, then B wins a deuce game on advantage.
    seq = ["TeamA"] * 4 + ["TeamB", "TeamA", "TeamB", "TeamA", "TeamA", "TeamB", "TeamB", "TeamB"]
    reported = [("15", "0", 0, 0), ("30", "0", 0, 0), ("40", "0", 0, 0), ("0", "0", 1, 0), ("0", "15", 1, 0),
                ("15", "15", 1, 0), ("15", "30", 1, 0), ("30", "30", 1, 0), ("40", "30", 1, 0), ("40", "40", 1, 0),
                ("40", "AD", 1, 0), ("0", "0", 1, 1)]
    rows = [(i, "m", str(i + 1), json.dumps(_scored(i + 1, s, *reported[i], 0, 0)), dt.datetime(2026, 1, 1))
            for i, s in enumerate(seq)]
    feed = spark.createDataFrame(rows, "_c0 bigint, match_id string, message_id string, match_element string, "
                                       "ingest_ts timestamp")
    got = sorted((r.message_id, r.points_a, r.points_b, r.games_a, r.games_b, r.points_agree, r.games_agree)
                 for r in replay.score_replay(feed).collect())
    assert [g[1:5] for g in got] == reported
    assert all(g[5] and g[6] for g in got)


def _played_match(rng, first_message):
    """The scored points of a best-of-three match played at random, as (message, event) with the score after each."""
    sets, events, message = [0, 0], [], first_message
    show = {0: "0", 1: "15", 2: "30", 3: "40"}
    while max(sets) < 2:
        games, over = [0, 0], False
        while not over:
            tiebreak, points = games == [6, 6], [0, 0]
            while max(points) < (7 if tiebreak else 4) or abs(points[0] - points[1]) < 2:
                winner = rng.choice([0, 1])
                points[winner] += 1
                message += rng.randint(1, 3)
                shown = [str(p) for p in points] if tiebreak else [
                    "AD" if min(points) >= 3 and p > o else "40" if p >= 3 else show[p] for p, o in (points, points[::-1])]
                events.append([message, ("TeamA", "TeamB")[winner], *shown, *games, *sets])
            games[winner] += 1
            over = tiebreak or max(games) >= 6 and abs(games[0] - games[1]) >= 2
            sets[winner] += over
            events[-1][2:] = ["0", "0", *games, *sets]
    return events


def test_score_replay_flags_one_place_for_a_missing_scorer(spark):
    rng = random.Random(4)
    with_tiebreak = lambda events: any(e[4:6] == [6, 6] for e in events)
    events = next(filter(with_tiebreak, (_played_match(rng, 0) for _ in range(1000))))
    end = events[-1][0] + 1
    again = _played_match(rng, end)
    ended = {"eventElementType": "MatchStatusUpdate", "matchStatus": {"matchState": {"state": "MatchEnded"}}}
    payloads = {e[0]: _scored(*e) for e in events + again} | {end: ended}
    gap = events[len(events) // 2][0]
    for missing in (None, gap):
        if missing:
            payloads[missing]["details"] = {}
        rows = [(m, "m", str(m), json.dumps(p), dt.datetime(2026, 1, 1)) for m, p in payloads.items()]
        feed = spark.createDataFrame(rows, "_c0 bigint, match_id string, message_id string, match_element string, ingest_ts timestamp")
        got = replay.score_replay(feed).collect()
        assert len(got) == len(events) + len(again)
        assert [r["message_id"] for r in got if not (r["points_agree"] and r["games_agree"] and r["sets_agree"])] == [missing] * bool(missing)


@pytest.mark.parametrize("block", [7, 50_000])
def test_elo_takes_few_rounds_for_a_long_chain_of_matches(spark, monkeypatch, block):
    # Made-up results: two groups of players, the first with 40 matches of one player in a row.
    rng = random.Random(6)
    results = [(1, rng.randrange(2, 6)) for _ in range(40)] + [tuple(rng.sample(range(10, 14), 2)) for _ in range(10)]
    matches = [(f"m{i:02}", i + 1, a, b, rng.choice((a, b))) for i, (a, b) in enumerate(results)]
    rating = {}
    for _, _, a, b, w in matches:
        ra, rb = rating.get(a, 1500.0), rating.get(b, 1500.0)
        won = 32 * ((w == a) - 1 / (1 + 10 ** ((rb - ra) / 400)))
        rating[a], rating[b] = ra + won, rb - won
    kept, keep = [], ratings.RoundState.keep
    monkeypatch.setattr(ratings.RoundState, "keep", lambda self, name, df: kept.append(name) or keep(self, name, df))
    monkeypatch.setattr(ratings, "BLOCK_MATCHES", block)
    monkeypatch.setattr(ratings, "staged_events", lambda raw, fields: raw)
    monkeypatch.setattr(ratings, "_decided_in_order", lambda events: events)
    table = spark.createDataFrame(matches, "match_id string, pos bigint, a bigint, b bigint, w bigint")
    got = {r.player_id: r.rating for r in ratings.player_elo(table).collect()}
    assert got == pytest.approx(rating)
    assert kept.count("ratings") == 1 + -(-40 // block)


@pytest.mark.parametrize("job,label", [("point_win_model", "server_won"), ("match_outcome_model", "a_won")])
def test_outcome_models_score_every_row_and_beat_chance(spark, job, label):
    from conftest import data_root
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    scored = getattr(models, f"{job}_job")(spark, os.path.join(data_root(), "sf0.01")).cache()
    assert scored.where("probability is null or probability not between 0 and 1").count() == 0
    held_out = scored.where("split = 'test'")
    assert 0 < held_out.count() < scored.count()
    # Only a few matches of this small table are held out, so whole matches are judged on all of them.
    judged = held_out if label == "server_won" else scored
    assert BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol=label).evaluate(judged) > 0.5


def test_point_win_model_parses_the_feed_once(spark, sf001, monkeypatch):
    parses, staged = [], models.staged_events
    monkeypatch.setattr(models, "staged_events", lambda raw, fields: parses.append(fields) or staged(raw, fields))
    models.point_win_model_job(spark, sf001)
    assert len(parses) == 1


def test_ace_model_scores_every_serve_and_beats_chance(spark):
    from conftest import data_root
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    folder = os.path.join(data_root(), "sf0.01")
    scored = models.ace_model_job(spark, folder).cache()
    # The point that a double fault scores is no serve of its own.
    serves = run_sql(folder, FEED_EVENTS + f"""
        SELECT count(*) FROM fe2 WHERE event_type = 'PointFault'
        OR event_type = 'PointScored' AND {js('details.pointType')} IS DISTINCT FROM 'DoubleFault'""")
    assert scored.count() == serves[0][0]
    assert scored.where(F.col("probability").isNull() | (F.col("probability") < 0) | (F.col("probability") > 1)).count() == 0
    test = scored.where("split = 'test'")
    auc = BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="is_ace").evaluate(test)
    assert auc > 0.5


def test_match_outcome_model_scores_matches_without_a_finished_set(spark):
    # Made-up matches; in each third one a player gives up in the first set.
    def status(state, **more):
        return {"eventElementType": "MatchStatusUpdate", "timestamp": "2026-01-01T10:00:00.000Z",
                "matchStatus": {"matchState": {"state": state, **more}, "teamAPlayersDetails": {"player1Id": "1"},
                                "teamBPlayersDetails": {"player1Id": "2"}}}

    rows = []
    for m in range(30):
        side = ("TeamA", "TeamB")[m % 2]
        point = _scored(2, side, "15", "0", 0, 0, 0, 0)
        point["score"]["previousSetsScore"] = [{"gamesA": 6 - m % 2 * 3, "gamesB": 3 + m % 2 * 3}] if m % 3 else []
        for i, event in enumerate((status("PlayersArriveOnCourt"), point, status("MatchEnded", won=side)), 1):
            rows.append((len(rows), f"m{m}", str(i), json.dumps(event | {"seqNum": i}), dt.datetime(2026, 1, 1)))
    feed = spark.createDataFrame(rows, "_c0 bigint, match_id string, message_id string, match_element string, ingest_ts timestamp")
    players = spark.createDataFrame([], "player_id bigint, hand string, country string")
    got = {r.match_id: (r.first_set, r.first_set_margin) for r in models.match_outcome_model(feed, players).collect()}
    assert got == {f"m{m}": (("none", None) if m % 3 == 0 else ("A", 3) if m % 2 == 0 else ("B", -3)) for m in range(30)}
