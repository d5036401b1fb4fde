"""Per-match views of the feed: headers, neighbours, counts, streaks and timings.

Per-match totals are grouped aggregates (Spark combines them map-side, so a
long match never reaches one task whole); anything that depends on event order
goes through the chunked :mod:`courtline.operators.sequence` operators.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtline.functions.payload import event_time, millis_between, seconds_between
from courtline.plans.feed import (
    HEADER_FIELDS, MATCH_ORDER, MESSAGE_ORDER, feed_events, headers, is_status, staged_events, winners,
    with_event_time,
)
from courtline.plans.feed_sql import FEED_EVENTS, HEADERS, event_time as sql_event_time, js
from courtline.schema import ACE, DOUBLE_FAULT, EVENT_TYPES, HEADER_STATE, TEAM_A, TEAM_B, snake_case
from courtline.sources.tables import read_match_feed


def _count_if(cond) -> F.Column:
    return F.count(F.when(cond, F.lit(1))).cast("bigint")


# ------------------------------------------------------------------ first events

def first_event_per_type(raw: DataFrame) -> DataFrame:
    """For each match and event type, the first such event in match order and the count."""
    ev = feed_events(raw, fields=["timestamp"]).where(F.col("event_type").isNotNull())
    first = F.struct(
        F.col("message_id"), F.col("seq_num"), event_time(F.col("e.timestamp")).alias("event_time")
    )
    agg = ev.groupBy("match_id", "event_type").agg(
        F.min_by(first, F.struct("seq_num", "message_id")).alias("f"),
        F.count(F.lit(1)).alias("count"),
    )
    return agg.select("match_id", "event_type", "f.message_id", "f.seq_num", "f.event_time", "count")


FIRST_EVENT_PER_TYPE_SQL = FEED_EVENTS + f"""
SELECT match_id, event_type, message_id, seq_num, {sql_event_time(js('timestamp'))} AS event_time,
       count(*) OVER (PARTITION BY match_id, event_type) AS count
FROM fe2 WHERE event_type IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY match_id, event_type ORDER BY seq_num ASC NULLS FIRST, message_id) = 1
"""


# ----------------------------------------------------------------------- headers

def match_players(raw: DataFrame) -> DataFrame:
    """Each match's players, umpire and court from its header event."""
    h = headers(feed_events(raw, fields=HEADER_FIELDS))
    return h.select("match_id", "header_message_id", "header_count", "player_a", "player_b",
                    "player_a_id", "player_b_id", "umpire", "court_num", "num_sets")


MATCH_PLAYERS_SQL = FEED_EVENTS + HEADERS + """
SELECT match_id, header_message_id, header_count, player_a, player_b, player_a_id, player_b_id,
       umpire, court_num, num_sets
FROM hdr
"""


def matches_without_header(raw: DataFrame) -> DataFrame:
    """Matches whose feed has no header event, with their event count and message range."""
    ev = feed_events(raw, fields=["matchStatus.matchState.state"])
    per_match = ev.groupBy("match_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.min("message_id").alias("first_message_id"),
        F.max("message_id").alias("last_message_id"),
        F.max(is_status(HEADER_STATE).cast("int")).alias("_has_header"),
    )
    return per_match.where(F.coalesce(F.col("_has_header"), F.lit(0)) == 0).drop("_has_header")


MATCHES_WITHOUT_HEADER_SQL = FEED_EVENTS + f"""
SELECT match_id, count(*) AS events, min(message_id) AS first_message_id, max(message_id) AS last_message_id
FROM fe2 GROUP BY match_id
HAVING count(*) FILTER (WHERE event_type = 'MatchStatusUpdate'
                        AND {js('matchStatus.matchState.state')} = 'PlayersArriveOnCourt') = 0
"""


# -------------------------------------------------------------------- neighbours

def event_neighbours(raw: DataFrame) -> DataFrame:
    """Every event with the message number and type of its predecessor and successor in match order."""
    ev = feed_events(raw, fields=[]).select("match_id", "message_id", "seq_num", "event_type")
    out = MATCH_ORDER.neighbours(ev, ["message_id", "event_type"])
    return out.select("match_id", "message_id", "event_type", "prev_message_id", "prev_event_type",
                      "next_message_id", "next_event_type")


EVENT_NEIGHBOURS_SQL = FEED_EVENTS + """
SELECT match_id, message_id, event_type,
       lag(message_id) OVER w AS prev_message_id, lag(event_type) OVER w AS prev_event_type,
       lead(message_id) OVER w AS next_message_id, lead(event_type) OVER w AS next_event_type
FROM fe2 WINDOW w AS (PARTITION BY match_id ORDER BY seq_num ASC NULLS FIRST, message_id)
"""


# ------------------------------------------------------------------------- pivot

def event_type_pivot(raw: DataFrame) -> DataFrame:
    """Each match's events counted by declared type, one column per type, plus ``other``.

    Conditional counts rather than ``pivot``: the columns are fixed by the
    vocabulary, so no pass is needed to discover values and every column exists.
    """
    t = F.col("event_type")
    counts = [_count_if(t == F.lit(name)).alias(snake_case(name)) for name in EVENT_TYPES]
    other = _count_if(t.isNull() | ~t.isin(*EVENT_TYPES)).alias("other")
    return feed_events(raw, fields=[]).groupBy("match_id").agg(*counts, other)


EVENT_TYPE_PIVOT_SQL = FEED_EVENTS + "\nSELECT match_id, " + ", ".join(
    f"count(*) FILTER (WHERE event_type = '{n}') AS {snake_case(n)}" for n in EVENT_TYPES
) + ", count(*) FILTER (WHERE event_type IS NULL OR event_type NOT IN (" + ", ".join(
    f"'{n}'" for n in EVENT_TYPES
) + ")) AS other\nFROM fe2 GROUP BY match_id\n"


# ----------------------------------------------------------------------- summary

def match_summary(raw: DataFrame) -> DataFrame:
    """One row per match: players, points, aces, double faults, faults, lets, physio calls,
    winner and the span of payload times."""
    ev = with_event_time(staged_events(raw, fields=["details", "server.team", *HEADER_FIELDS]))
    t = F.col("event_type")
    scored = t == F.lit("PointScored")
    ptype = F.col("e.details.pointType")
    counts = ev.groupBy("match_id").agg(
        _count_if(scored).alias("points"),
        _count_if(scored & (ptype == ACE) & (F.col("e.details.scoredBy") == TEAM_A)).alias("aces_a"),
        _count_if(scored & (ptype == ACE) & (F.col("e.details.scoredBy") == TEAM_B)).alias("aces_b"),
        _count_if(scored & (ptype == DOUBLE_FAULT) & (F.col("e.server.team") == TEAM_A)).alias("double_faults_a"),
        _count_if(scored & (ptype == DOUBLE_FAULT) & (F.col("e.server.team") == TEAM_B)).alias("double_faults_b"),
        _count_if(t == "PointFault").alias("faults"),
        _count_if(t == "PointLet").alias("lets"),
        _count_if(t == "PhysioCalled").alias("physio_calls"),
        F.min("event_time").alias("first_event_time"),
        F.max("event_time").alias("last_event_time"),
    )
    h = headers(ev).select("match_id", "player_a", "player_b")
    out = counts.join(h, "match_id", "left").join(winners(ev), "match_id", "left")
    return out.select("match_id", "player_a", "player_b", "points", "aces_a", "aces_b",
                      "double_faults_a", "double_faults_b", "faults", "lets", "physio_calls",
                      "winner", "first_event_time", "last_event_time")


MATCH_SUMMARY_SQL = FEED_EVENTS + HEADERS + f"""
, c AS (
  SELECT match_id,
    count(*) FILTER (WHERE event_type = 'PointScored') AS points,
    count(*) FILTER (WHERE event_type = 'PointScored' AND {js('details.pointType')} = 'Ace'
                     AND {js('details.scoredBy')} = 'TeamA') AS aces_a,
    count(*) FILTER (WHERE event_type = 'PointScored' AND {js('details.pointType')} = 'Ace'
                     AND {js('details.scoredBy')} = 'TeamB') AS aces_b,
    count(*) FILTER (WHERE event_type = 'PointScored' AND {js('details.pointType')} = 'DoubleFault'
                     AND {js('server.team')} = 'TeamA') AS double_faults_a,
    count(*) FILTER (WHERE event_type = 'PointScored' AND {js('details.pointType')} = 'DoubleFault'
                     AND {js('server.team')} = 'TeamB') AS double_faults_b,
    count(*) FILTER (WHERE event_type = 'PointFault') AS faults,
    count(*) FILTER (WHERE event_type = 'PointLet') AS lets,
    count(*) FILTER (WHERE event_type = 'PhysioCalled') AS physio_calls,
    min({sql_event_time(js('timestamp'))}) AS first_event_time,
    max({sql_event_time(js('timestamp'))}) AS last_event_time
  FROM fe2 GROUP BY match_id
)
SELECT c.match_id, hdr.player_a, hdr.player_b, points, aces_a, aces_b, double_faults_a, double_faults_b,
       faults, lets, physio_calls, win.winner, first_event_time, last_event_time
FROM c LEFT JOIN hdr USING (match_id) LEFT JOIN win USING (match_id)
"""


# ----------------------------------------------------------------------- streaks

def longest_point_streak(raw: DataFrame) -> DataFrame:
    """Per match and side, the longest run of consecutive points won and where it started.

    Runs are islands of equal scorer among scored points in message order: a run
    starts where the scorer changes, a running sum of starts numbers the runs,
    and runs are then measured by a grouped aggregate.
    """
    ev = feed_events(raw, fields=["details.scoredBy"]).where(F.col("event_type") == F.lit("PointScored")).select(
        "match_id", "message_id", F.col("e.details.scoredBy").alias("scorer")
    )
    ev = MESSAGE_ORDER.restage(MESSAGE_ORDER.neighbours(ev, ["scorer"], next_prefix="_next_"))
    team = F.col("scorer").isin(TEAM_A, TEAM_B)
    starts = ~(team & F.coalesce(F.col("prev_scorer") == F.col("scorer"), F.lit(False)))
    ev = MESSAGE_ORDER.running_sum(ev, starts.cast("int"), "run")
    runs = ev.where(team).groupBy("match_id", "run", "scorer").agg(
        F.count(F.lit(1)).alias("length"), F.min("message_id").alias("start")
    )
    best = runs.groupBy("match_id", F.col("scorer").alias("team")).agg(
        F.max(F.struct(F.col("length"), (-F.col("start")).alias("neg_start"))).alias("b")
    )
    return best.select("match_id", "team", F.col("b.length").cast("bigint").alias("longest"),
                       (-F.col("b.neg_start")).alias("start_message_id"))


LONGEST_POINT_STREAK_SQL = FEED_EVENTS + f"""
, p AS (
  SELECT match_id, message_id, {js('details.scoredBy')} AS scorer FROM fe2 WHERE event_type = 'PointScored'
), s AS (
  SELECT *, CASE WHEN scorer IN ('TeamA', 'TeamB')
                  AND lag(scorer) OVER (PARTITION BY match_id ORDER BY message_id) = scorer
             THEN 0 ELSE 1 END AS st
  FROM p
), r AS (
  SELECT *, sum(st) OVER (PARTITION BY match_id ORDER BY message_id ROWS UNBOUNDED PRECEDING) AS run FROM s
), g AS (
  SELECT match_id, scorer AS team, run, count(*) AS len, min(message_id) AS start
  FROM r WHERE scorer IN ('TeamA', 'TeamB') GROUP BY match_id, scorer, run
)
SELECT match_id, team, CAST(len AS BIGINT) AS longest, start AS start_message_id FROM g
QUALIFY row_number() OVER (PARTITION BY match_id, team ORDER BY len DESC, start) = 1
"""


# ----------------------------------------------------------------------- timings

SETTLING = ("PointFault", "PointLet", "PointScored")


def point_duration_rows(events: DataFrame) -> DataFrame:
    """Serve starts settled by the next event in match order, with ``duration_ms``."""
    ev = with_event_time(events).select("match_id", "message_id", "seq_num", "event_type", "event_time")
    ev = MATCH_ORDER.neighbours(ev, ["event_type", "event_time"], prev_prefix="_prev_")
    ev = ev.where((F.col("event_type") == F.lit("PointStarted")) & F.col("next_event_type").isin(*SETTLING))
    return ev.select(
        "match_id", "message_id", F.col("next_event_type").alias("outcome"),
        millis_between(F.col("next_event_time"), F.col("event_time")).alias("duration_ms"),
    )


def point_durations(raw: DataFrame) -> DataFrame:
    """Time from each serve start to the event that settles it, in milliseconds."""
    return point_duration_rows(feed_events(raw, fields=["timestamp"]))


_DURATIONS_SQL = FEED_EVENTS + f"""
, t AS (
  SELECT match_id, message_id, seq_num, event_type, {sql_event_time(js('timestamp'))} AS ts FROM fe2
), n AS (
  SELECT *, lead(event_type) OVER w AS next_type, lead(ts) OVER w AS next_ts
  FROM t WINDOW w AS (PARTITION BY match_id ORDER BY seq_num ASC NULLS FIRST, message_id)
), d AS (
  SELECT match_id, message_id, next_type AS outcome,
         CAST(epoch_ms(next_ts) - epoch_ms(ts) AS BIGINT) AS duration_ms
  FROM n WHERE event_type = 'PointStarted' AND next_type IN ('PointFault', 'PointLet', 'PointScored')
)"""

POINT_DURATIONS_SQL = _DURATIONS_SQL + "\nSELECT * FROM d\n"


def point_duration_quantiles(raw: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of point duration per match.

    ``percentile_approx`` keeps a mergeable sketch per match, combined map-side,
    so a very long match is summarised in parallel; rank error is 1/accuracy.
    """
    d = point_duration_rows(feed_events(raw, fields=["timestamp"])).where(F.col("duration_ms").isNotNull())
    agg = d.groupBy("match_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("duration_ms", [0.5, 0.9], accuracy).alias("q"),
    )
    return agg.select("match_id", "n", F.col("q")[0].cast("bigint").alias("p50"),
                      F.col("q")[1].cast("bigint").alias("p90"))


def match_durations(raw: DataFrame) -> DataFrame:
    """Per match: events, first and last payload time and the seconds between them."""
    ev = with_event_time(feed_events(raw, fields=["timestamp"]))
    agg = ev.groupBy("match_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.min("event_time").alias("first_event_time"),
        F.max("event_time").alias("last_event_time"),
    )
    return agg.withColumn("duration_seconds", seconds_between("last_event_time", "first_event_time"))


MATCH_DURATIONS_SQL = FEED_EVENTS + f"""
, t AS (SELECT match_id, {sql_event_time(js('timestamp'))} AS ts FROM fe2)
SELECT match_id, count(*) AS events, min(ts) AS first_event_time, max(ts) AS last_event_time,
       (epoch_us(max(ts)) - epoch_us(min(ts))) / 1e6 AS duration_seconds
FROM t GROUP BY match_id
"""


def match_pauses(raw: DataFrame, min_gap_seconds: float = 600.0) -> DataFrame:
    """Consecutive timed events of a match (message order) more than ``min_gap_seconds`` apart."""
    ev = with_event_time(feed_events(raw, fields=["timestamp"])).where(F.col("event_time").isNotNull())
    ev = ev.select("match_id", "message_id", "event_type", "event_time")
    ev = MESSAGE_ORDER.neighbours(ev, ["message_id", "event_time"], next_prefix="_next_")
    gap = seconds_between("event_time", "prev_event_time")
    return ev.select("match_id", "message_id", "event_type", "prev_message_id", gap.alias("gap_seconds")).where(
        F.col("gap_seconds") > F.lit(min_gap_seconds)
    )


MATCH_PAUSES_SQL = FEED_EVENTS + f"""
, t AS (SELECT match_id, message_id, event_type, {sql_event_time(js('timestamp'))} AS ts FROM fe2),
  n AS (
  SELECT *, lag(message_id) OVER w AS prev_message_id, lag(ts) OVER w AS prev_ts
  FROM t WHERE ts IS NOT NULL WINDOW w AS (PARTITION BY match_id ORDER BY message_id)
)
SELECT match_id, message_id, event_type, prev_message_id,
       (epoch_us(ts) - epoch_us(prev_ts)) / 1e6 AS gap_seconds
FROM n WHERE (epoch_us(ts) - epoch_us(prev_ts)) / 1e6 > 600
"""


# ---------------------------------------------------------------------- rankings

def busiest_matches(raw: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` matches with the most feed events, ties to the smaller match id."""
    counts = feed_events(raw, fields=[]).groupBy("match_id").agg(F.count(F.lit(1)).alias("events"))
    # orderBy + limit runs as a per-partition top-k merged once; the ranking
    # window then sees only the ``top`` rows that are left.
    best = counts.orderBy(F.col("events").desc(), F.col("match_id").asc()).limit(top)
    rank = F.row_number().over(Window.orderBy(F.col("events").desc(), F.col("match_id").asc()))
    return best.select(rank.cast("bigint").alias("rank"), "match_id", "events")


BUSIEST_MATCHES_SQL = FEED_EVENTS + """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, match_id) AS BIGINT) AS rank, match_id,
       count(*) AS events
FROM fe2 GROUP BY match_id ORDER BY rank LIMIT 10
"""


def point_type_share(raw: DataFrame) -> DataFrame:
    """Share of scored points by point type and scorer."""
    ev = feed_events(raw, fields=["details"]).where(F.col("event_type") == F.lit("PointScored"))
    counts = ev.groupBy(
        F.col("e.details.pointType").alias("point_type"), F.col("e.details.scoredBy").alias("scorer")
    ).agg(F.count(F.lit(1)).alias("points"))
    # One row per (type, scorer) pair: a handful of rows, so the global total is cheap.
    total = F.sum("points").over(Window.partitionBy())
    return counts.select("point_type", "scorer", "points", (F.col("points") / total).alias("share"))


POINT_TYPE_SHARE_SQL = FEED_EVENTS + f"""
SELECT {js('details.pointType')} AS point_type, {js('details.scoredBy')} AS scorer, count(*) AS points,
       count(*) / sum(count(*)) OVER () AS share
FROM fe2 WHERE event_type = 'PointScored' GROUP BY ALL
"""


# ------------------------------------------------------------------ break points

def break_points(raw: DataFrame) -> DataFrame:
    """Per match and serving side: break points faced, saved and converted.

    The game score before a scored point is the score the previous scored point
    of the match reported (0-0 before the first). A break point is a point in a
    standard game where the receiver needs one more point to win the game: the
    receiver has the advantage, or has 40 while the server has 0, 15 or 30.
    """
    ev = feed_events(raw, fields=["server.team", "details.scoredBy", "score.currentGameScore"]).where(
        F.col("event_type") == F.lit("PointScored")).select(
        "match_id", "message_id",
        F.col("e.server.team").alias("server_team"), F.col("e.details.scoredBy").alias("scored_by"),
        F.struct(F.col("e.score.currentGameScore.pointsA").alias("pa"),
                 F.col("e.score.currentGameScore.pointsB").alias("pb"),
                 F.col("e.score.currentGameScore.gameType").alias("game_type")).alias("after"),
    )
    # Points without a valid server report a score too, so they go only after the scores are carried on.
    ev = MESSAGE_ORDER.last_before(ev, F.col("after"), "before").where(F.col("server_team").isin(TEAM_A, TEAM_B))
    a_first = F.col("server_team") == TEAM_A
    server_pts = F.coalesce(F.when(a_first, F.col("before.pa")).otherwise(F.col("before.pb")), F.lit("0"))
    receiver_pts = F.coalesce(F.when(a_first, F.col("before.pb")).otherwise(F.col("before.pa")), F.lit("0"))
    standard = F.coalesce(F.col("before.game_type"), F.lit("Standard")) != F.lit("TieBreak")
    is_bp = standard & ((receiver_pts == "AD") | ((receiver_pts == "40") & server_pts.isin("0", "15", "30")))
    bp = ev.where(is_bp)
    return bp.groupBy("match_id", "server_team").agg(
        F.count(F.lit(1)).alias("break_points"),
        _count_if(F.col("scored_by") == F.col("server_team")).alias("saved"),
        _count_if(F.col("scored_by").isin(TEAM_A, TEAM_B) & (F.col("scored_by") != F.col("server_team")))
        .alias("converted"),
    )


BREAK_POINTS_SQL = FEED_EVENTS + f"""
, p AS (
  SELECT match_id, message_id, {js('server.team')} AS server_team, {js('details.scoredBy')} AS scored_by,
         lag({js('score.currentGameScore.pointsA')}) OVER w AS pa,
         lag({js('score.currentGameScore.pointsB')}) OVER w AS pb,
         lag({js('score.currentGameScore.gameType')}) OVER w AS gt
  FROM fe2 WHERE event_type = 'PointScored'
  WINDOW w AS (PARTITION BY match_id ORDER BY message_id)
), q AS (
  SELECT *, coalesce(CASE WHEN server_team = 'TeamA' THEN pa ELSE pb END, '0') AS sp,
            coalesce(CASE WHEN server_team = 'TeamA' THEN pb ELSE pa END, '0') AS rp
  FROM p WHERE server_team IN ('TeamA', 'TeamB')
)
SELECT match_id, server_team, count(*) AS break_points,
       count(*) FILTER (WHERE scored_by = server_team) AS saved,
       count(*) FILTER (WHERE scored_by IN ('TeamA', 'TeamB') AND scored_by <> server_team) AS converted
FROM q
WHERE coalesce(gt, 'Standard') <> 'TieBreak' AND (rp = 'AD' OR (rp = '40' AND sp IN ('0', '15', '30')))
GROUP BY match_id, server_team
"""


# ------------------------------------------------------------- jobs over tables

def first_event_per_type_job(spark, folder: str) -> DataFrame:
    return first_event_per_type(read_match_feed(spark, folder))


def match_players_job(spark, folder: str) -> DataFrame:
    return match_players(read_match_feed(spark, folder))


def matches_without_header_job(spark, folder: str) -> DataFrame:
    return matches_without_header(read_match_feed(spark, folder))


def event_neighbours_job(spark, folder: str) -> DataFrame:
    return event_neighbours(read_match_feed(spark, folder))


def event_type_pivot_job(spark, folder: str) -> DataFrame:
    return event_type_pivot(read_match_feed(spark, folder))


def match_summary_job(spark, folder: str) -> DataFrame:
    return match_summary(read_match_feed(spark, folder))


def longest_point_streak_job(spark, folder: str) -> DataFrame:
    return longest_point_streak(read_match_feed(spark, folder))


def point_durations_job(spark, folder: str) -> DataFrame:
    return point_durations(read_match_feed(spark, folder))


def point_duration_quantiles_job(spark, folder: str) -> DataFrame:
    return point_duration_quantiles(read_match_feed(spark, folder))


def match_durations_job(spark, folder: str) -> DataFrame:
    return match_durations(read_match_feed(spark, folder))


def match_pauses_job(spark, folder: str) -> DataFrame:
    return match_pauses(read_match_feed(spark, folder))


def busiest_matches_job(spark, folder: str) -> DataFrame:
    return busiest_matches(read_match_feed(spark, folder))


def point_type_share_job(spark, folder: str) -> DataFrame:
    return point_type_share(read_match_feed(spark, folder))


def break_points_job(spark, folder: str) -> DataFrame:
    return break_points(read_match_feed(spark, folder))
