"""Points and serves with the players behind them, over the feed export and the archived stream."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.functions.payload import int_text
from courtline.plans.feed import HEADER_FIELDS, MESSAGE_ORDER, feed_events, is_status, latest_per_key
from courtline.plans.feed_sql import FEED_EVENTS, HEADERS, jn, js
from courtline.schema import ACE, DOUBLE_FAULT, HEADER_STATE, TEAM_A, TEAM_B
from courtline.sources.tables import read_feed_stream, read_match_feed
from courtline.streaming.live import STREAM_EVENTS_SQL
from courtline.streaming.records import envelope, is_event
from courtline.workspace import run_dir

SERVE_FIELDS = ("server.team", "details", *HEADER_FIELDS)
SCORE_FIELDS = ("score.currentGameScore", "score.currentSetScore")


def numbered_serves(events: DataFrame, *further: Column) -> tuple[DataFrame, DataFrame]:
    """The events that settle a serve, with ``serve_number``, and the players of each match with a header.

    A serve is the second one when the latest earlier physio call, fault or
    scored point of its match is a fault. The first table has ``match_id``,
    ``message_id``, ``event_type``, ``server_team``, ``scored_by``,
    ``point_type``, ``point_number`` (scored points so far) and ``further``; it
    stays dealt out by match and message range. The second has ``match_id``,
    ``player_a`` and ``player_b``, integers or null.
    """
    side = lambda team: F.col(f"e.matchStatus.team{team}PlayersDetails.player1Id")
    header = F.when(is_status(HEADER_STATE), F.struct(side("A").alias("a"), side("B").alias("b")))
    serves = F.col("event_type").isin("PhysioCalled", "PointFault", "PointScored")
    rows = MESSAGE_ORDER.prepare(events.select(
        "match_id", "message_id", "seq_num", "event_type", F.col("e.server.team").alias("server_team"),
        F.col("e.details.scoredBy").alias("scored_by"), F.col("e.details.pointType").alias("point_type"),
        *further, header.alias("header")).where(serves | F.col("header").isNotNull()))
    players = rows.where(F.col("header").isNotNull()).groupBy("match_id").agg(
        F.min_by("header", F.struct("seq_num", "message_id")).alias("h")).select(
        "match_id", int_text("h.a").alias("player_a"), int_text("h.b").alias("player_b"))
    scanned = MESSAGE_ORDER.scan(rows.drop("header", "seq_num"), sums={"point_number": F.col("event_type") == "PointScored"},
                                 lasts={"after_fault": F.when(serves, F.col("event_type") == "PointFault")})
    return scanned.where(serves).withColumn(
        "serve_number", F.when(F.col("after_fault"), 2).otherwise(1).cast("bigint")).drop("after_fault"), players


def _of_side(team: Column, a: str, b: str) -> Column:
    return F.when(team == TEAM_A, F.col(a)).when(team == TEAM_B, F.col(b))


# ------------------------------------------------------------------ season points

POINT_COLUMNS = ("match_id", "message_id", "source", "point_number", "serve_number", "server_team", "server_id", "receiver_id",
                 "scored_by", "point_type", "points_a", "points_b", "games_a", "games_b")


def season_points(spark: SparkSession, raw: DataFrame, records: DataFrame, path: str | None = None) -> DataFrame:
    """One row for each scored point of all matches, written as a table at ``path`` (a new folder by default).

    Matches come from the feed export ``raw``; those that it does not have at
    all come from the archived stream ``records``.
    """
    fields = [*SERVE_FIELDS, *SCORE_FIELDS]
    common = ["match_id", "message_id", "seq_num", "event_type", "e"]
    feed = feed_events(raw, fields=fields).select(*common, F.lit("feed").alias("source"))
    stream = envelope(records, fields)
    stream = latest_per_key(stream.where(is_event(stream)), ["match_id", "message_id"], ["stream_seq"], newest=False)
    stream = stream.withColumn("seq_num", F.col("e.seqNum")).select(*common, F.lit("stream").alias("source")).join(
        raw.select("match_id").distinct(), "match_id", "left_anti")
    score = [F.col(f"e.score.{part}").alias(name) for part, name in (
        ("currentGameScore.pointsA", "points_a"), ("currentGameScore.pointsB", "points_b"),
        ("currentSetScore.gamesA", "games_a"), ("currentSetScore.gamesB", "games_b"))]
    serves, players = numbered_serves(feed.unionByName(stream), F.col("source"), *score)
    points = MESSAGE_ORDER.attach(serves.where("event_type = 'PointScored'"), players, "left")
    team = F.col("server_team")
    points = points.withColumn("server_id", _of_side(team, "player_a", "player_b")).withColumn("receiver_id", _of_side(team, "player_b", "player_a"))
    path = path or run_dir(spark, "season-points")
    points.select(*POINT_COLUMNS).write.parquet(path)
    return spark.read.parquet(path)


_AFTER_FAULT = """last_value({type} = 'PointFault') OVER (PARTITION BY match_id ORDER BY message_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""

SEASON_POINTS_SQL = FEED_EVENTS + "," + STREAM_EVENTS_SQL.replace("WITH", "", 1) + f"""
, every AS (
  SELECT match_id, message_id, 'feed' AS source, seq_num, event_type, j FROM fe2
  UNION ALL
  SELECT match_id, message_id, 'stream', {jn('seqNum')}, event_type, j FROM se WHERE match_id NOT IN (SELECT match_id FROM match_feed)
), ids AS (
  SELECT match_id, TRY_CAST(trim({js('matchStatus.teamAPlayersDetails.player1Id')}) AS BIGINT) AS a,
         TRY_CAST(trim({js('matchStatus.teamBPlayersDetails.player1Id')}) AS BIGINT) AS b
  FROM every WHERE event_type = 'MatchStatusUpdate' AND {js('matchStatus.matchState.state')} = 'PlayersArriveOnCourt'
  QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY seq_num ASC NULLS FIRST, message_id) = 1
), sv AS (
  SELECT *, {js('server.team')} AS server_team, CASE WHEN {_AFTER_FAULT.format(type='event_type')} THEN 2 ELSE 1 END AS serve_number
  FROM every WHERE event_type IN ('PhysioCalled', 'PointFault', 'PointScored')
)
SELECT match_id, message_id, source, row_number() OVER (PARTITION BY match_id ORDER BY message_id) AS point_number, serve_number, server_team,
       CASE server_team WHEN 'TeamA' THEN a WHEN 'TeamB' THEN b END AS server_id,
       CASE server_team WHEN 'TeamA' THEN b WHEN 'TeamB' THEN a END AS receiver_id,
       {js('details.scoredBy')} AS scored_by, {js('details.pointType')} AS point_type,
       {js('score.currentGameScore.pointsA')} AS points_a, {js('score.currentGameScore.pointsB')} AS points_b,
       {jn('score.currentSetScore.gamesA')} AS games_a, {jn('score.currentSetScore.gamesB')} AS games_b
FROM sv LEFT JOIN ids USING (match_id) WHERE event_type = 'PointScored'
"""


# -------------------------------------------------------------------- serve rates

def serve_rates(raw: DataFrame) -> DataFrame:
    """For each player and serve number, the serves, aces and double faults, and the shares of both.

    A double fault is a fault on a second serve. The point that the feed
    reports after it is not another serve. Serves whose server the match's header
    does not name are left out.
    """
    serves, players = numbered_serves(feed_events(raw, fields=SERVE_FIELDS))
    fault, kind = F.col("event_type") == "PointFault", F.col("point_type")
    serves = serves.where(fault | ((F.col("event_type") == "PointScored") & ~kind.eqNullSafe(DOUBLE_FAULT)))
    # A few rows for each match are joined with its players, not every serve.
    per_match = serves.groupBy("match_id", "server_team", "serve_number").agg(
        F.count(F.lit(1)).alias("serves"), F.count_if(~fault & (kind == ACE)).alias("aces"), F.count_if(fault & (F.col("serve_number") == 2)).alias("double_faults"))
    totals = per_match.join(players, "match_id").withColumn("player_id", _of_side(F.col("server_team"), "player_a", "player_b")).where(
        "player_id is not null").groupBy("player_id", "serve_number").agg(*(F.sum(c).alias(c) for c in ("serves", "aces", "double_faults")))
    return totals.select("*", (F.col("aces") / F.col("serves")).alias("ace_rate"), (F.col("double_faults") / F.col("serves")).alias("double_fault_rate"))


SERVE_RATES_SQL = FEED_EVENTS + HEADERS + f"""
, sv AS (
  SELECT match_id, event_type, {js('server.team')} AS side, {js('details.pointType')} AS kind,
         CASE WHEN {_AFTER_FAULT.format(type='event_type')} THEN 2 ELSE 1 END AS serve_number
  FROM fe2 WHERE event_type IN ('PhysioCalled', 'PointFault', 'PointScored')
), pl AS (
  SELECT TRY_CAST(trim(CASE side WHEN 'TeamA' THEN player_a_id WHEN 'TeamB' THEN player_b_id END) AS BIGINT) AS player_id, serve_number,
         event_type, kind
  FROM sv JOIN hdr USING (match_id)
  WHERE event_type = 'PointFault' OR event_type = 'PointScored' AND kind IS DISTINCT FROM 'DoubleFault'
)
SELECT player_id, serve_number, count(*) AS serves, count(*) FILTER (WHERE event_type = 'PointScored' AND kind = 'Ace') AS aces,
       count(*) FILTER (WHERE event_type = 'PointFault' AND serve_number = 2) AS double_faults, aces / serves AS ace_rate,
       double_faults / serves AS double_fault_rate
FROM pl WHERE player_id IS NOT NULL GROUP BY player_id, serve_number
"""


# ------------------------------------------------------------- jobs over tables

def season_points_job(spark: SparkSession, folder: str) -> DataFrame:
    return season_points(spark, read_match_feed(spark, folder), read_feed_stream(spark, folder))


def serve_rates_job(spark: SparkSession, folder: str) -> DataFrame:
    return serve_rates(read_match_feed(spark, folder))
