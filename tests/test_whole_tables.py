"""Jobs without a single SQL statement of their result, checked over whole tables:
an exact CSV round trip, parsing against per-field SQL built from the declared
schema, and approximate answers against exact ones within their stated error."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import types as T
from courtline.plans import ingest, matches
from courtline.plans.feed_sql import FEED_EVENTS, event_time, js
from oracle import assert_same, rows_of, run_sql


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    from conftest import data_root

    return os.path.join(data_root(), request.param)


def test_csv_strings_round_trip_whole_table(spark, folder):
    got = rows_of(ingest.csv_scan_strings_job(spark, folder).select("_c0", "match_id", "message_id", "match_element"))
    want = run_sql(folder, "SELECT CAST(_c0 AS VARCHAR), match_id, message_id, match_element FROM match_feed")
    assert_same(got, want)


def test_quantiles_within_rank_error(spark, folder):
    exact = {}
    for m, d in run_sql(folder, matches.POINT_DURATIONS_SQL.replace("SELECT * FROM d", "SELECT match_id, duration_ms FROM d")):
        if d is not None:
            exact.setdefault(m, []).append(d)
    got = {r.match_id: (r.n, r.p50, r.p90) for r in matches.point_duration_quantiles_job(spark, folder).collect()}
    assert set(got) == set(exact)
    for m, values in exact.items():
        values.sort()
        n = len(values)
        assert got[m][0] == n
        for q, v in ((0.5, got[m][1]), (0.9, got[m][2])):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1, (m, q)


def test_first_event_times_parse_like_sql(spark, folder):
    sql = FEED_EVENTS + f" SELECT match_id, message_id, {event_time(js('timestamp'))} FROM fe2"
    got = rows_of(matches.feed_events(spark.read.parquet(os.path.join(folder, "match_feed.parquet")),
                                      fields=["timestamp"]).select(
        "match_id", "message_id", matches.event_time(matches.F.col("e.timestamp"))))
    assert_same(got, run_sql(folder, sql))
