"""Points and serve rates on a few events written by hand."""

from __future__ import annotations

import json
import tempfile

from courtline.plans.points import season_points, serve_rates
from oracle import rows_of

#: Messages of one match made up for the test: header, fault, let, ace on the second serve, double fault, point without a server.
HEADER = {"eventElementType": "MatchStatusUpdate", "seqNum": 1, "matchStatus": {
    "matchState": {"state": "PlayersArriveOnCourt"}, "teamAPlayersDetails": {"player1Id": " 11 "}, "teamBPlayersDetails": {"player1Id": "12"}}}
SCORE = {"currentGameScore": {"pointsA": "15", "pointsB": "0"}, "currentSetScore": {"gamesA": 2, "gamesB": 3}}
MATCH = [
    HEADER,
    {"eventElementType": "PointFault", "server": {"team": "TeamB"}},
    {"eventElementType": "PointLet", "server": {"team": "TeamB"}},
    {"eventElementType": "PointScored", "server": {"team": "TeamB"}, "details": {"pointType": "Ace", "scoredBy": "TeamB"}, "score": SCORE},
    {"eventElementType": "PointFault", "server": {"team": "TeamA"}},
    {"eventElementType": "PointFault", "server": {"team": "TeamA"}},
    {"eventElementType": "PointScored", "server": {"team": "TeamA"}, "details": {"pointType": "DoubleFault", "scoredBy": "TeamB"}},
    {"eventElementType": "PointScored", "details": {"scoredBy": "TeamA"}},
]


def feed(spark, matches):
    rows = [(i, match, str(i + 1), json.dumps(e)) for match in matches for i, e in enumerate(MATCH)]
    return spark.createDataFrame(rows, "_c0 long, match_id string, message_id string, match_element string").selectExpr("*", "timestamp_seconds(_c0) AS ingest_ts")


def stream(spark, matches):
    data = [json.dumps({"match_id": match, "message_id": i + 1, "match_element": e}) for match in matches for i, e in enumerate(MATCH)]
    # A repeat of the last record that differs from it does not count.
    data.append(data[-1].replace("TeamA", "TeamB"))
    return spark.createDataFrame(list(enumerate(data)), "stream_seq long, data string").selectExpr(
        "stream_seq", "'s' AS shard_id", "'' AS partition_key", "timestamp_seconds(stream_seq) AS arrival_ts", "data")


def test_matches_of_both_sources_come_from_the_feed(spark):
    points = [(4, 1, 2, "TeamB", 12, 11, "TeamB", "Ace", "15", "0", 2, 3), (7, 2, 2, "TeamA", 11, 12, "TeamB", "DoubleFault", None, None, None, None),
              (8, 3, 1, None, None, None, "TeamA", None, None, None, None, None)]
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/points"
    got = season_points(spark, feed(spark, ["1", "2"]), stream(spark, ["2", "3"]), path)
    want = [(match, message, source, *rest) for match, source in (("1", "feed"), ("2", "feed"), ("3", "stream")) for message, *rest in points]
    assert sorted(rows_of(got)) == want == sorted(rows_of(spark.read.parquet(path)))


def test_rates_by_player_and_serve(spark):
    assert sorted(rows_of(serve_rates(feed(spark, ["1", "2"])))) == [
        (11, 1, 2, 0, 0, 0.0, 0.0), (11, 2, 2, 0, 2, 0.0, 1.0), (12, 1, 2, 0, 0, 0.0, 0.0), (12, 2, 2, 2, 0, 1.0, 0.0)]
