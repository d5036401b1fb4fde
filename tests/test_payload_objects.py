"""What counts as a payload object, and what a field of another type does to it."""

from __future__ import annotations

import pytest

from courtline.operators.encode import one_hot
from courtline.plans import ingest

#: Made-up payloads.
PAYLOADS = {
    "{'eventElementType':'PointLet','seqNum':7}": (True, 7, "PointLet"),
    "{'eventElementType':'PointLet','seqNum':'x'}": (True, None, "PointLet"),
    "{'eventElementType':'PointLet','seqNum':1.5}": (True, None, "PointLet"),
    "{'eventElementType':'PointLet','seqNum':2,'playerId':'none'}": (True, 2, "PointLet"),
    "": (False, None, None), "  ": (False, None, None), "[]": (False, None, None), "null": (False, None, None),
    "{'eventElementType':'Poi": (False, None, None), None: (False, None, None),
}


def feed(spark, texts):
    return spark.createDataFrame([(i, "1", str(i), t) for i, t in enumerate(texts)], "_c0 long, match_id string, message_id string, match_element string")


def test_lenient(spark):
    rows = ingest.json_parse_lenient(feed(spark, PAYLOADS)).orderBy("_c0").collect()
    assert [(r.parsed, r.seqNum, r.eventElementType) for r in rows] == list(PAYLOADS.values())


def test_strict_stops_any_action(spark):
    good = feed(spark, ["{'seqNum':1}", None])
    assert ingest.json_parse_strict(good).count() == 2
    with pytest.raises(Exception, match="(?i)malformed"):
        ingest.json_parse_strict(feed(spark, ["{'seqNum':1}", "{'seqNum"])).count()


def test_one_hot_keeps_rows(spark):
    df = spark.createDataFrame([(1, "b"), (2, "a"), (3, None)], "k int, v string")
    assert sorted(map(tuple, one_hot(df, ["v"]).collect())) == [(1, 0, 1), (2, 1, 0), (3, 0, 0)]
    assert one_hot(df, ["v"]).columns == ["k", "v_a", "v_b"]
