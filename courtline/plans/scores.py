"""Set scores: recompute, repair and audit the reported score from the set history.

A scored point reports the overall set score and the list of finished sets.
Feeds get the overall score wrong (stale values, tie-break sets recorded 6-6),
so these jobs derive it again from the history. Two counting rules exist:
*strict* (a level set counts for nobody) and *level to B* (every set A did not
win goes to B, the rule of the repair job). All are row-wise projections or
per-match partial aggregates: no window, no ordering, no skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.functions.sets import (
    level_count, scoreline, sets_won_level_to_b, sets_won_strict, tiebreak_count,
)
from courtline.plans.feed import HEADER_FIELDS, feed_events, staged_events, winners
from courtline.plans.feed_sql import FEED_EVENTS, HEADERS, jn
from courtline.sources.tables import read_match_feed

HISTORY = "e.score.previousSetsScore"
REPORTED_A = "e.score.overallSetScore.setsA"
REPORTED_B = "e.score.overallSetScore.setsB"


def set_score_derive(raw: DataFrame) -> DataFrame:
    """Every feed event with sets won recomputed (strict rule) beside the reported score."""
    ev = feed_events(raw, fields=["score.previousSetsScore", "score.overallSetScore"])
    a, b = sets_won_strict(F.col(HISTORY))
    return ev.select(
        "match_id", "message_id", "event_type",
        F.col(REPORTED_A).alias("reported_sets_a"), F.col(REPORTED_B).alias("reported_sets_b"),
        a.alias("sets_a"), b.alias("sets_b"),
    )


def repair_scores(events: DataFrame) -> DataFrame:
    """Scored points with the reported set score replaced by the history tally.

    A non-empty history is tallied with the level-to-B rule; an empty or null
    history keeps the reported values.
    """
    scored = events.where(F.col("event_type") == F.lit("PointScored"))
    hist = F.col(HISTORY)
    a, b = sets_won_level_to_b(hist)
    has = F.coalesce(F.size(hist), F.lit(0)) > 0
    return scored.select(
        "match_id", "message_id", hist.alias("previous_sets"),
        F.when(has, a).otherwise(F.col(REPORTED_A)).alias("sets_a"),
        F.when(has, b).otherwise(F.col(REPORTED_B)).alias("sets_b"),
    )


def set_score_repair(raw: DataFrame) -> DataFrame:
    """Scored points with the reported set score overwritten from the set history."""
    return repair_scores(feed_events(raw, fields=["score.previousSetsScore", "score.overallSetScore"]))


def set_score_audit(raw: DataFrame) -> DataFrame:
    """Scored points whose reported set score disagrees with the strict tally."""
    ev = feed_events(raw, fields=["score.previousSetsScore", "score.overallSetScore"]).where(F.col("event_type") == F.lit("PointScored"))
    a, b = sets_won_strict(F.col(HISTORY))
    out = ev.select(
        "match_id", "message_id",
        F.col(REPORTED_A).alias("reported_sets_a"), F.col(REPORTED_B).alias("reported_sets_b"),
        a.alias("sets_a"), b.alias("sets_b"),
    )
    differs = (
        F.col("reported_sets_a").isNull() | F.col("reported_sets_b").isNull()
        | (F.col("reported_sets_a") != F.col("sets_a")) | (F.col("reported_sets_b") != F.col("sets_b"))
    )
    return out.where(differs)


def last_scored(events: DataFrame) -> DataFrame:
    """Per match, the scored point with the largest message number and its history.

    Columns: ``match_id, last_message_id, history``. A partial aggregate, so a
    long match is reduced map-side.
    """
    scored = events.where(F.col("event_type") == F.lit("PointScored"))
    agg = scored.groupBy("match_id").agg(
        F.max_by(F.struct(F.col("message_id"), F.col(HISTORY).alias("history")), F.col("message_id")).alias("s")
    )
    return agg.select("match_id", F.col("s.message_id").alias("last_message_id"), F.col("s.history").alias("history"))


def tiebreak_sets(raw: DataFrame) -> DataFrame:
    """Per match: finished sets, tie-break sets and sets recorded level, from its last scored point."""
    last = last_scored(feed_events(raw, fields=["score.previousSetsScore"]))
    hist = F.coalesce(F.col("history"), F.array())
    return last.select(
        "match_id", "last_message_id",
        F.size(hist).cast("bigint").alias("finished_sets"),
        tiebreak_count(F.col("history")).alias("tiebreak_sets"),
        level_count(F.col("history")).alias("level_sets"),
    )


def match_results(raw: DataFrame) -> DataFrame:
    """Each match's final scoreline, sets won (strict) and winner."""
    events = staged_events(raw, fields=["score.previousSetsScore", *HEADER_FIELDS])
    last = last_scored(events)
    a, b = sets_won_strict(F.col("history"))
    out = last.select(
        "match_id",
        F.coalesce(F.size("history"), F.lit(0)).cast("bigint").alias("finished_sets"),
        a.alias("sets_a"), b.alias("sets_b"), scoreline(F.col("history")).alias("scoreline"),
    )
    return out.join(winners(events), "match_id", "left")


# ---------------------------------------------------------------- result SQL

_TALLY = """
  CAST(coalesce(len(list_filter(h, lambda x: x.gamesA > x.gamesB)), 0) AS BIGINT) AS sets_a,
  CAST(coalesce(len(list_filter(h, lambda x: x.gamesB > x.gamesA)), 0) AS BIGINT) AS sets_b"""

_HIST = (
    "TRY_CAST(json_extract(j, '$.score.previousSetsScore') AS "
    "STRUCT(gamesA BIGINT, gamesB BIGINT, tieBreakScore STRUCT(pointsA BIGINT, pointsB BIGINT))[])"
)

_EV_HIST = FEED_EVENTS + f"""
, sc AS (
  SELECT match_id, message_id, event_type, {jn('score.overallSetScore.setsA')} AS reported_sets_a,
         {jn('score.overallSetScore.setsB')} AS reported_sets_b, {_HIST} AS h
  FROM fe2
)"""

SET_SCORE_DERIVE_SQL = _EV_HIST + f"""
SELECT match_id, message_id, event_type, reported_sets_a, reported_sets_b, {_TALLY}
FROM sc
"""

SET_SCORE_REPAIR_SQL = _EV_HIST + """
SELECT match_id, message_id, h AS previous_sets,
       CASE WHEN coalesce(len(h), 0) > 0
            THEN CAST(len(list_filter(h, lambda x: x.gamesA > x.gamesB)) AS BIGINT)
            ELSE reported_sets_a END AS sets_a,
       CASE WHEN coalesce(len(h), 0) > 0
            THEN CAST(len(list_filter(h, lambda x: x.gamesA <= x.gamesB)) AS BIGINT)
            ELSE reported_sets_b END AS sets_b
FROM sc WHERE event_type = 'PointScored'
"""

SET_SCORE_AUDIT_SQL = _EV_HIST + f"""
, t AS (SELECT match_id, message_id, reported_sets_a, reported_sets_b, {_TALLY}
        FROM sc WHERE event_type = 'PointScored')
SELECT * FROM t
WHERE reported_sets_a IS NULL OR reported_sets_b IS NULL
   OR reported_sets_a <> sets_a OR reported_sets_b <> sets_b
"""

_LAST_SCORED = _EV_HIST + """
, ls AS (
  SELECT match_id, message_id AS last_message_id, h FROM sc WHERE event_type = 'PointScored'
  QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY message_id DESC) = 1
)"""

TIEBREAK_SETS_SQL = _LAST_SCORED + """
SELECT match_id, last_message_id, CAST(coalesce(len(h), 0) AS BIGINT) AS finished_sets,
       CAST(coalesce(len(list_filter(h, lambda x: x.tieBreakScore IS NOT NULL)), 0) AS BIGINT) AS tiebreak_sets,
       CAST(coalesce(len(list_filter(h, lambda x: x.gamesA = x.gamesB)), 0) AS BIGINT) AS level_sets
FROM ls
"""

MATCH_RESULTS_SQL = _LAST_SCORED + HEADERS + f"""
SELECT ls.match_id, CAST(coalesce(len(h), 0) AS BIGINT) AS finished_sets, {_TALLY},
       coalesce(array_to_string(list_transform(h, lambda x:
           coalesce(CAST(x.gamesA AS VARCHAR), '?') || '-' || coalesce(CAST(x.gamesB AS VARCHAR), '?') ||
           CASE WHEN x.tieBreakScore IS NOT NULL
                THEN '(' || coalesce(CAST(least(x.tieBreakScore.pointsA, x.tieBreakScore.pointsB) AS VARCHAR), '?') || ')'
                ELSE '' END), ' '), '') AS scoreline,
       win.winner
FROM ls LEFT JOIN win USING (match_id)
"""


# ------------------------------------------------------------- jobs over tables

def set_score_derive_job(spark, folder: str) -> DataFrame:
    return set_score_derive(read_match_feed(spark, folder))


def set_score_repair_job(spark, folder: str) -> DataFrame:
    return set_score_repair(read_match_feed(spark, folder))


def set_score_audit_job(spark, folder: str) -> DataFrame:
    return set_score_audit(read_match_feed(spark, folder))


def tiebreak_sets_job(spark, folder: str) -> DataFrame:
    return tiebreak_sets(read_match_feed(spark, folder))


def match_results_job(spark, folder: str) -> DataFrame:
    return match_results(read_match_feed(spark, folder))
