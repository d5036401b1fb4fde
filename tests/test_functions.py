"""Parsing, flattening, schema inference, CSV export and register rules on small made-up rows."""

from __future__ import annotations

import datetime as dt
import unicodedata

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T
from courtline.functions.payload import parse_strict, with_payload
from courtline.functions.schema_infer import infer_json_schema, schema_rows
from courtline.plans import ingest, players

FEED = "_c0 bigint, match_id string, message_id string, match_element string, ingest_ts timestamp"
T0 = dt.datetime(2026, 5, 1, 10, 0, 0, 123456)


def test_lenient_parse_nulls_broken_text(spark):
    # Made-up payloads: single quotes, an apostrophe in a name, a truncated text, a Python literal.
    rows = [("{'seqNum': 3, 'matchStatus': {'teamAPlayer1': \"D'Ovan\"}}",), ("{'seqNum': 4, 'server'",),
            ("{'seqNum': 5, 'won': None}",), ('{"seqNum": 6,\n "time": 12}',), (None,)]
    df = with_payload(spark.createDataFrame(rows, "t string"), "t", "p")
    got = [(r.p.seqNum, r.p.matchStatus.teamAPlayer1 if r.p.matchStatus else None, r.p.time) if r.p else None
           for r in df.collect()]
    assert got == [(3, "D'Ovan", None), None, None, (6, None, "12"), None]


def test_strict_parse_fails_on_broken_text(spark):
    good = spark.createDataFrame([("{'seqNum': 1}",)], "t string")
    assert good.select(parse_strict("t").alias("p")).first().p.seqNum == 1
    bad = spark.createDataFrame([("{'seqNum': 1}",), ("{'seqNum': 2, 'x",)], "t string")
    with pytest.raises(Exception, match="MALFORMED"):
        bad.select(parse_strict("t").alias("p")).collect()


def test_schema_inference_rules(spark):
    # Made-up payloads covering each widening rule.
    texts = ["{'a': 1, 'b': 'x', 'd': [{'y': 1, 'x': 2}]}", "{'a': 2.5, 'b': 3, 'c': null, 'd': []}",
             "{'f': true, 'g': {'h': 1}}", "{'trunc': 1", "{'py': True}", None]
    df = spark.createDataFrame([(t,) for t in texts], "match_element string")
    rows = dict(schema_rows(infer_json_schema(df, "match_element")))
    assert rows == {"a": "double", "b": "string", "c": "string", "d": "array<struct<x:bigint,y:bigint>>",
                    "f": "boolean", "g.h": "bigint"}


def test_schema_for_type_takes_first_parsed_sample(spark):
    rows = [(0, "1", "1", "{'eventElementType': 'PointStarted', 'seqNum'", T0),
            (1, "1", "2", "{'eventElementType': 'PointScored', 'n': 1}", T0),
            (2, "1", "3", "{'eventElementType': 'PointStarted', 'server': {'team': 'TeamA'}, 'xs': []}", T0),
            (3, "1", "4", "{'eventElementType': 'MatchStatusUpdate', 'r': 1.5, 'z': null}", T0)]
    out = {r.event_type: (r.sample_c0, r.schema)
           for r in ingest.payload_schema_for_type(spark.createDataFrame(rows, FEED)).collect()}
    assert out["PointStarted"] == (2, "STRUCT<eventElementType: STRING, server: STRUCT<team: STRING>, xs: ARRAY<STRING>>")
    assert out["PointScored"] == (1, "STRUCT<eventElementType: STRING, n: BIGINT>")
    assert out["MatchStatusUpdate"] == (3, "STRUCT<eventElementType: STRING, r: DOUBLE, z: STRING>")


def test_sorted_export_orders_numbers_numerically(spark):
    rows = [(0, "a", "10", None, T0), (1, "a", "9", None, T0), (2, "a", None, None, T0), (3, "a", " 9", None,
            T0 - dt.timedelta(seconds=1)), (4, "b", "1", None, T0), (5, "a", "x", None, T0)]
    out = {r._c0: r.sort_pos for r in ingest.sorted_feed_export(spark, spark.createDataFrame(rows, FEED)).collect()}
    assert out == {3: 1, 1: 2, 0: 3, 2: 4, 5: 5, 4: 6}


def test_validation_statuses(spark):
    rows = [(0, "m", " 1", "{'eventElementType': 'PointStarted', 'seqNum': 1}", T0),
            (1, "m", "x", "{'eventElementType': 'PointStarted', 'seqNum': 1}", T0),
            (2, "m", "2", "{'eventElementType': 'PointStarted', 'seqNum'", T0),
            (3, "m", "3", "{'eventElementType': 'pointstarted', 'seqNum': 3}", T0),
            (4, "m", "4", "{'eventElementType': 'PointLet'}", T0),
            (5, "m", "1", "{'eventElementType': 'PointStarted', 'seqNum': 1}", T0 + dt.timedelta(seconds=5)),
            (6, "m", "5", None, T0)]
    got = {r._c0: r.status for r in ingest.validation_status(spark.createDataFrame(rows, FEED)).collect()}
    assert got == {0: "valid", 1: "bad_message_id", 2: "bad_payload", 3: "unknown_event", 4: "missing_seq",
                   5: "repeat", 6: "bad_payload"}


def test_players_dedup_matches_brute_force(spark):
    # Made-up register rows: the same person with case, spacing and composed/decomposed accents.
    base = dt.date(2000, 1, 2)
    rows = [(1, "Éva Kiss", base), (2, "  ÉVA   kiss ", base), (3, unicodedata.normalize("NFD", "Éva Kiss"), base),
            (4, "Éva Kiss", dt.date(2001, 1, 1)), (5, "Éva Kiss", None), (6, "éva kiss", None), (7, "Straße", None),
            (8, "STRASSE", None)]
    df = spark.createDataFrame([(i, n, d, None, None, T0) for i, n, d in rows],
                               "player_id bigint, full_name string, birth_date date, country string, hand string, "
                               "registered_at timestamp")
    got = {r.player_id: (r.canonical_id, r.normal_name) for r in players.players_dedup(df).collect()}
    groups = {}
    for i, n, d in rows:
        groups.setdefault((players.normal_name(n), d), []).append(i)
    want = {i: (min(g), key[0]) for key, g in groups.items() for i in g}
    assert got == want
    assert got[1][0] == got[2][0] == got[3][0] == 1 and got[5][0] == got[6][0] == 5 and got[7][0] == got[8][0] == 7


def test_schema_of_odd_json(spark):
    # Texts made up for the test: conflicts, empty lists, odd names, and ones that are no JSON object.
    texts = ["{'a':1,'b':[1,2.5],'c':{'x':null}}", "{'a':1.5,'c':{'y':'t'},'b':[]}", "{'a':True}", "{'a':1", "[1]", None, "{}",
             "\n{'d':[{'q':1},{'r':2}], 'x y`<:,': 3, 'BIGINT':true, 'n':null,'emp':[]}", "{'d':5}"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert dict(schema_rows(infer_json_schema(df, "t"))) == {
        "a": "double", "b": "array<double>", "c.x": "string", "c.y": "string", "d": "string", "x y`<:,": "bigint", "BIGINT": "boolean",
        "n": "string", "emp": "array<string>"}
    assert schema_rows(infer_json_schema(df.where("t = '{}' or t is null"), "t")) == []


def test_one_hot_event_types_of_a_few_events(spark):
    from courtline.plans.ingest import one_hot_event_types

    # Events made up for the test; the cut payload has no type, and the repeat with an earlier time loses.
    payloads = ["{'eventElementType': 'PointScored', 'details': {'scoredBy': 'TeamB'}}", "{'eventElementType': 'PointLet'}", "{'eventEl",
                "{'eventElementType': 'Overrule'}"]
    feed = spark.createDataFrame([(i, "m", str(i % 3), p, 10 - i) for i, p in enumerate(payloads)],
                                 "_c0 long, match_id string, message_id string, match_element string, t long").selectExpr(
        "*", "timestamp_seconds(t) AS ingest_ts")
    got = one_hot_event_types(feed).orderBy("message_id")
    assert got.columns == ["match_id", "message_id", "eventElementType_PointLet", "eventElementType_PointScored", "details_scoredBy_TeamB"]
    assert [tuple(r) for r in got.collect()] == [("m", 0, 0, 1, 1), ("m", 1, 1, 0, 0), ("m", 2, 0, 0, 0)]
