"""Result SQL (DuckDB dialect) for the feed-event stage.

Tests compare each Spark job with a plain SQL statement of what it computes.
The statements share this prefix, which builds the same feed events as
:mod:`courtline.plans.feed`: integer message numbers, the latest received copy
of each match message, and the payload parsed as JSON. DuckDB reads only
double-quoted JSON, so single-quoted strings are rewritten to double-quoted
ones first; double-quoted strings (which may hold apostrophes) pass unchanged.
"""

from __future__ import annotations

# Rewrites 'text' to "text" and leaves "text" as it is, scanning left to right.
QUOTE_FIX = r"""regexp_replace({text}, '"([^"]*)"|''([^'']*)''', '"\1\2"', 'g')"""

# ISO payload time with milliseconds and Z, as a UTC timestamp; null otherwise.
EVENT_TIME = (
    r"""CASE WHEN regexp_full_match({ts}, '\d{{4}}-\d{{2}}-\d{{2}}T\d{{2}}:\d{{2}}:\d{{2}}\.\d{{3}}Z')"""
    r""" THEN timezone('UTC', try_strptime({ts}, '%Y-%m-%dT%H:%M:%S.%gZ')) END"""
)


def parse_json(text: str) -> str:
    """SQL expression: ``text`` parsed to JSON, null unless it is a JSON object."""
    fixed = QUOTE_FIX.format(text=text)
    return f"CASE WHEN json_type(TRY_CAST({fixed} AS JSON)) = 'OBJECT' THEN TRY_CAST({fixed} AS JSON) END"


def event_time(ts: str) -> str:
    return EVENT_TIME.format(ts=ts)


def js(path: str) -> str:
    """Text field of the parsed payload ``j``."""
    return f"json_extract_string(j, '$.{path}')"


def jn(path: str) -> str:
    """Integer field of the parsed payload ``j``."""
    return f"TRY_CAST(json_extract(j, '$.{path}') AS BIGINT)"


# Feed events: ``fe(_c0, match_id, message_id, match_element, ingest_ts, j, seq_num, event_type)``.
FEED_EVENTS = f"""
WITH keyed AS (
  SELECT _c0, match_id, TRY_CAST(trim(message_id) AS BIGINT) AS message_id, match_element, ingest_ts
  FROM match_feed
  WHERE TRY_CAST(trim(message_id) AS BIGINT) IS NOT NULL
), latest AS (
  SELECT * FROM keyed
  QUALIFY row_number() OVER (PARTITION BY match_id, message_id ORDER BY ingest_ts DESC, _c0 DESC) = 1
), fe AS (
  SELECT _c0, match_id, message_id, match_element, ingest_ts, {parse_json('match_element')} AS j
  FROM latest
), fe2 AS (
  SELECT *, {jn('seqNum')} AS seq_num, {js('eventElementType')} AS event_type FROM fe
)"""

# Header per match (earliest players-arrive status event by seqNum, then message number).
HEADERS = f"""
, hdr_all AS (
  SELECT match_id, message_id, seq_num, j FROM fe2
  WHERE event_type = 'MatchStatusUpdate' AND {js('matchStatus.matchState.state')} = 'PlayersArriveOnCourt'
), hdr AS (
  SELECT match_id, message_id AS header_message_id,
         count(*) OVER (PARTITION BY match_id) AS header_count,
         {js('matchStatus.teamAPlayer1')} AS player_a, {js('matchStatus.teamBPlayer1')} AS player_b,
         {js('matchStatus.teamAPlayersDetails.player1Id')} AS player_a_id,
         {js('matchStatus.teamBPlayersDetails.player1Id')} AS player_b_id,
         {js('matchStatus.umpire')} AS umpire, {js('matchStatus.umpireCode')} AS umpire_code,
         {jn('matchStatus.courtNum')} AS court_num, {jn('matchStatus.numSets')} AS num_sets,
         {event_time(js('timestamp'))} AS header_time
  FROM hdr_all
  QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY seq_num ASC NULLS FIRST, message_id) = 1
), win AS (
  SELECT match_id, {js('matchStatus.matchState.won')} AS winner FROM fe2
  WHERE event_type = 'MatchStatusUpdate' AND {js('matchStatus.matchState.state')} = 'MatchEnded'
  QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY message_id DESC) = 1
)"""
