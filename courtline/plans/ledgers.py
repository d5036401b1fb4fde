"""Serve ledgers: per-serve tables built from the ordered events of each match.

Two ledger styles exist side by side because they answer different questions:

* the *start-anchored* ledger (:func:`serve_ledger`) has one row per
  ``PointStarted``, ordered by payload ``seqNum``, naming the server from the
  match header and flagging what happened immediately before and after;
* the *outcome* ledger (:func:`outcome_ledger`) has one row per physio call,
  let, fault or scored point, ordered by message number, with indicator columns
  and the first/second serve number carried through lets.

All ordered steps use :class:`courtline.operators.sequence.Ordering`, so a very
long match is processed in parallel chunks rather than in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtline.plans.feed import MATCH_ORDER, MESSAGE_ORDER, dealt_events, feed_events, is_status
from courtline.plans.feed_sql import FEED_EVENTS, HEADERS, js
from courtline.schema import ACE, HEADER_STATE, OUTCOME_TYPES, TEAM_A, TEAM_B


def _flag(cond: Column) -> Column:
    """0/1 indicator; a null condition gives 0."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0)).cast("bigint")


# ---------------------------------------------------------------- running aces

def running_aces(raw: DataFrame) -> DataFrame:
    """Every feed event with its match's running ace count, in message order."""
    ev = dealt_events(raw, ["details.pointType"], ace=_flag(F.col("e.details.pointType") == F.lit(ACE)))
    out = MESSAGE_ORDER.running_sum(ev, F.col("ace"), "total_match_aces")
    return out.select("match_id", "message_id", "total_match_aces")


RUNNING_ACES_SQL = FEED_EVENTS + f"""
SELECT match_id, message_id,
       CAST(sum(CASE WHEN {js('details.pointType')} = 'Ace' THEN 1 ELSE 0 END)
            OVER (PARTITION BY match_id ORDER BY message_id ROWS UNBOUNDED PRECEDING) AS BIGINT)
         AS total_match_aces
FROM fe2
"""


# ---------------------------------------------------------- start-anchored ledger

def _start_rows(events: DataFrame) -> DataFrame:
    """``PointStarted`` rows with neighbours and serve numbers, still chunk-partitioned.

    The narrow event columns (with the header's player names on header rows)
    are written once and read by every branch (window pass, chunk summaries,
    header), so the feed is parsed a single time.
    """
    ms = "e.matchStatus"
    header_row = is_status(HEADER_STATE)
    ev = MATCH_ORDER.prepare(events.select(
        "match_id", "message_id", "seq_num", "event_type",
        F.col("e.server.team").alias("server_team"),
        F.col("e.details.scoredBy").alias("scored_by"),
        F.when(header_row, F.struct(F.col(f"{ms}.teamAPlayer1").alias("player_a"),
                                    F.col(f"{ms}.teamBPlayer1").alias("player_b"))).alias("header"),
    ))
    players = (ev.where(F.col("header").isNotNull()).groupBy("match_id")
               .agg(F.min_by("header", F.struct("seq_num", "message_id")).alias("h"))
               .select("match_id", "h.player_a", "h.player_b"))
    # One ordered pass: neighbours of every event, and each start's number among starts.
    is_start = (F.col("event_type") == F.lit("PointStarted")).cast("int")
    ev = MATCH_ORDER.scan(ev.drop("header"), neighbours=["event_type", "scored_by"], sums={"serve_id": is_start})
    starts = ev.where(F.col("event_type") == F.lit("PointStarted"))
    starts = MATCH_ORDER.attach(starts, players, "inner")
    nxt = F.col("next_event_type")
    return starts.select(
        "match_id", "message_id", "seq_num", "_chunk", "serve_id",
        F.when(F.col("server_team") == F.lit(TEAM_B), F.col("player_b"))
        .otherwise(F.col("player_a")).alias("server"),
        _flag(F.col("prev_event_type") == F.lit("PhysioCalled")).alias("physio_called"),
        _flag(nxt == F.lit("PointFault")).alias("point_fault"),
        _flag(nxt == F.lit("PointLet")).alias("point_let"),
        _flag((nxt == F.lit("PointScored")) & (F.col("next_scored_by") == F.lit(TEAM_A))).alias("team_a_scored"),
        _flag((nxt == F.lit("PointScored")) & (F.col("next_scored_by") == F.lit(TEAM_B))).alias("team_b_scored"),
    )


LEDGER_COLUMNS = ("physio_called", "point_fault", "point_let", "team_a_scored", "team_b_scored")
# Payload fields the start-anchored ledger reads.
START_FIELDS = ("server.team", "details.scoredBy", "matchStatus.matchState.state",
                "matchStatus.teamAPlayer1", "matchStatus.teamBPlayer1")


def serve_ledger(raw: DataFrame) -> DataFrame:
    """One row per serve start of a match with a header, with server name and flags.

    ``physio_called`` looks at the immediately preceding event; the outcome
    flags at the immediately following one. Any event counts as a neighbour.
    """
    rows = _start_rows(feed_events(raw, fields=START_FIELDS))
    return rows.select("match_id", "message_id", "serve_id", "server", *LEDGER_COLUMNS)


def second_serve_flag(raw: DataFrame) -> DataFrame:
    """The serve ledger plus ``second_serve``: the previous serve of the match was a fault."""
    return second_serves(feed_events(raw, fields=START_FIELDS))


def second_serves(events: DataFrame) -> DataFrame:
    """:func:`second_serve_flag` of parsed feed events."""
    rows = MATCH_ORDER.restage(_start_rows(events))
    rows = MATCH_ORDER.neighbours(rows, ["point_fault"])
    return rows.select(
        "match_id", "serve_id", "server",
        F.coalesce(F.col("prev_point_fault"), F.lit(0)).cast("bigint").alias("second_serve"),
        *LEDGER_COLUMNS,
    )


_START_ROWS_SQL = FEED_EVENTS + HEADERS + f"""
, nb AS (
  SELECT match_id, message_id, seq_num, event_type, {js('server.team')} AS server_team,
         lag(event_type) OVER w AS prev_type, lead(event_type) OVER w AS next_type,
         lead({js('details.scoredBy')}) OVER w AS next_scored_by
  FROM fe2 WINDOW w AS (PARTITION BY match_id ORDER BY seq_num ASC NULLS FIRST, message_id)
), st AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY match_id ORDER BY seq_num ASC NULLS FIRST, message_id)
                 AS BIGINT) AS serve_id
  FROM nb WHERE event_type = 'PointStarted'
), led AS (
  SELECT st.match_id, st.message_id, serve_id,
         CASE WHEN server_team = 'TeamB' THEN player_b ELSE player_a END AS server,
         CAST(coalesce(prev_type = 'PhysioCalled', false) AS BIGINT) AS physio_called,
         CAST(coalesce(next_type = 'PointFault', false) AS BIGINT) AS point_fault,
         CAST(coalesce(next_type = 'PointLet', false) AS BIGINT) AS point_let,
         CAST(coalesce(next_type = 'PointScored' AND next_scored_by = 'TeamA', false) AS BIGINT) AS team_a_scored,
         CAST(coalesce(next_type = 'PointScored' AND next_scored_by = 'TeamB', false) AS BIGINT) AS team_b_scored
  FROM st JOIN hdr USING (match_id)
)"""

SERVE_LEDGER_SQL = _START_ROWS_SQL + """
SELECT match_id, message_id, serve_id, server, physio_called, point_fault, point_let,
       team_a_scored, team_b_scored
FROM led
"""

SECOND_SERVE_FLAG_SQL = _START_ROWS_SQL + """
SELECT match_id, serve_id, server,
       CAST(coalesce(lag(point_fault) OVER (PARTITION BY match_id ORDER BY serve_id), 0) AS BIGINT)
         AS second_serve,
       physio_called, point_fault, point_let, team_a_scored, team_b_scored
FROM led
"""


# ------------------------------------------------------------------ outcome ledger

def _fault_state() -> Column:
    """True on a fault, false on any other non-let row, null on a let (which carries)."""
    t = F.col("event_type")
    return F.when(t != F.lit("PointLet"), t == F.lit("PointFault"))


def outcome_rows(events: DataFrame, serve_numbers: bool = False) -> DataFrame:
    """:func:`number_outcomes` of parsed feed events."""
    return number_outcomes(events.where(F.col("event_type").isin(*OUTCOME_TYPES)).select(
        "match_id", "message_id", *(value.alias(name) for name, value in _outcome_columns("event_type").items())), serve_numbers)


def _outcome_columns(event_type: str) -> dict[str, Column]:
    return {"event_type": F.col(event_type), "server_team": F.col("e.server.team"), "scored_by": F.col("e.details.scoredBy")}


def _stored_outcomes(raw: DataFrame) -> DataFrame:
    return dealt_events(raw, ["eventElementType", "server.team", "details.scoredBy"], F.col("event_type").isin(*OUTCOME_TYPES),
                        **_outcome_columns("e.eventElementType"))


def number_outcomes(ev: DataFrame, serve_numbers: bool = False) -> DataFrame:
    """Outcome-ledger rows (still chunk-partitioned) from the events of those types.

    With ``serve_numbers`` the same ordered pass also adds ``serve_number``:
    2 exactly when the latest earlier non-let row is a fault. A let carries the
    serve number over; a physio row or a scored point resets it to a first
    serve. Nothing carries from one match into another.
    """
    lasts = {"_after_fault": _fault_state()} if serve_numbers else {}
    ev = MESSAGE_ORDER.scan(ev, sums={"serve_id": F.lit(1)}, lasts=lasts)
    t = F.col("event_type")
    scored = t == F.lit("PointScored")
    extra = ([F.when(F.col("_after_fault"), F.lit(2)).otherwise(F.lit(1)).cast("bigint").alias("serve_number")]
             if serve_numbers else [])
    return ev.select(
        "match_id", "message_id", "_chunk", "event_type", "server_team",
        _flag(t == F.lit("PhysioCalled")).alias("physio_called"),
        "serve_id", *extra,
        _flag(t == F.lit("PointFault")).alias("point_fault"),
        _flag(t == F.lit("PointLet")).alias("point_let"),
        _flag(scored & (F.col("scored_by") == F.lit(TEAM_A))).alias("team_a_scored"),
        _flag(scored & (F.col("scored_by") == F.lit(TEAM_B))).alias("team_b_scored"),
    )


OUTCOME_COLUMNS = ("match_id", "message_id", "server_team", "physio_called", "serve_id",
                   "point_fault", "point_let", "team_a_scored", "team_b_scored")
SERVE_NUMBER_COLUMNS = ("match_id", "message_id", "server_team", "physio_called", "serve_id",
                        "serve_number", "point_fault", "point_let", "team_a_scored", "team_b_scored")


def outcome_ledger(raw: DataFrame) -> DataFrame:
    """One numbered, indicator-encoded row per physio call, let, fault or scored point."""
    return number_outcomes(_stored_outcomes(raw)).select(*OUTCOME_COLUMNS)


def serve_number(raw: DataFrame) -> DataFrame:
    """The outcome ledger plus the first/second serve number, carried through lets."""
    return number_outcomes(_stored_outcomes(raw), serve_numbers=True).select(*SERVE_NUMBER_COLUMNS)


def first_serve_stats(raw: DataFrame) -> DataFrame:
    """Per match and serving side: first serves, first-serve faults, in-rate, double faults."""
    rows = number_outcomes(_stored_outcomes(raw), serve_numbers=True)
    rows = rows.where(F.col("server_team").isin(TEAM_A, TEAM_B))
    first = F.col("serve_number") == 1
    t = F.col("event_type")
    out = rows.groupBy("match_id", F.col("server_team").alias("team")).agg(
        F.count(F.when(first & t.isin("PointFault", "PointScored"), 1)).alias("first_serves"),
        F.count(F.when(first & (t == "PointFault"), 1)).alias("first_faults"),
        F.count(F.when((F.col("serve_number") == 2) & (t == "PointFault"), 1)).alias("double_faults"),
    )
    return out.select(
        "match_id", "team", "first_serves", "first_faults",
        F.when(F.col("first_serves") > 0, 1 - F.col("first_faults") / F.col("first_serves")).alias("in_rate"),
        "double_faults",
    )


_OUTCOME_SQL = FEED_EVENTS + f"""
, oc AS (
  SELECT match_id, message_id, event_type, {js('server.team')} AS server_team,
         CAST(event_type = 'PhysioCalled' AS BIGINT) AS physio_called,
         CAST(row_number() OVER (PARTITION BY match_id ORDER BY message_id) AS BIGINT) AS serve_id,
         CAST(event_type = 'PointFault' AS BIGINT) AS point_fault,
         CAST(event_type = 'PointLet' AS BIGINT) AS point_let,
         CAST(coalesce(event_type = 'PointScored' AND {js('details.scoredBy')} = 'TeamA', false) AS BIGINT)
           AS team_a_scored,
         CAST(coalesce(event_type = 'PointScored' AND {js('details.scoredBy')} = 'TeamB', false) AS BIGINT)
           AS team_b_scored
  FROM fe2 WHERE event_type IN ('PhysioCalled', 'PointLet', 'PointFault', 'PointScored')
), sn AS (
  SELECT *, CAST(CASE WHEN last_value(CASE WHEN event_type <> 'PointLet' THEN point_fault END IGNORE NULLS)
                   OVER (PARTITION BY match_id ORDER BY message_id
                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) = 1
                 THEN 2 ELSE 1 END AS BIGINT) AS serve_number
  FROM oc
)"""

OUTCOME_LEDGER_SQL = _OUTCOME_SQL + """
SELECT match_id, message_id, server_team, physio_called, serve_id, point_fault, point_let,
       team_a_scored, team_b_scored
FROM oc
"""

SERVE_NUMBER_SQL = _OUTCOME_SQL + """
SELECT match_id, message_id, server_team, physio_called, serve_id, serve_number, point_fault,
       point_let, team_a_scored, team_b_scored
FROM sn
"""

FIRST_SERVE_STATS_SQL = _OUTCOME_SQL + """
, g AS (
  SELECT match_id, server_team AS team,
         CAST(count(*) FILTER (WHERE serve_number = 1 AND event_type IN ('PointFault', 'PointScored')) AS BIGINT)
           AS first_serves,
         CAST(count(*) FILTER (WHERE serve_number = 1 AND event_type = 'PointFault') AS BIGINT) AS first_faults,
         CAST(count(*) FILTER (WHERE serve_number = 2 AND event_type = 'PointFault') AS BIGINT) AS double_faults
  FROM sn WHERE server_team IN ('TeamA', 'TeamB')
  GROUP BY match_id, server_team
)
SELECT match_id, team, first_serves, first_faults,
       CASE WHEN first_serves > 0 THEN 1 - first_faults / first_serves END AS in_rate, double_faults
FROM g
"""


# ------------------------------------------------------------- jobs over tables

def _feed(spark, folder):
    from courtline.sources.tables import read_match_feed

    return read_match_feed(spark, folder)


def running_aces_job(spark, folder: str) -> DataFrame:
    return running_aces(_feed(spark, folder))


def serve_ledger_job(spark, folder: str) -> DataFrame:
    return serve_ledger(_feed(spark, folder))


def second_serve_flag_job(spark, folder: str) -> DataFrame:
    return second_serve_flag(_feed(spark, folder))


def outcome_ledger_job(spark, folder: str) -> DataFrame:
    return outcome_ledger(_feed(spark, folder))


def serve_number_job(spark, folder: str) -> DataFrame:
    return serve_number(_feed(spark, folder))


def first_serve_stats_job(spark, folder: str) -> DataFrame:
    return first_serve_stats(_feed(spark, folder))
