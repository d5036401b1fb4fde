"""Player-level views: serve statistics, leaderboards, head-to-head and register checks.

Feed events are first reduced per ``(match, serving side)`` (two rows per
match) and only then joined to the match header and the player register, so
the joins move a few rows per match instead of every event.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtline.plans.feed import HEADER_FIELDS, feed_events, headers, player_ids, staged_events, winners
from courtline.plans.feed_sql import FEED_EVENTS, HEADERS, js, jn
from courtline.schema import ACE, DOUBLE_FAULT, TEAM_A, TEAM_B
from courtline.sources.tables import read_match_feed, read_players


def _count_if(cond) -> F.Column:
    return F.count(F.when(cond, F.lit(1))).cast("bigint")


def served_by_side(events: DataFrame) -> DataFrame:
    """Scored points per match and serving side: ``points, aces, double_faults, won``."""
    scored = events.where(F.col("event_type") == F.lit("PointScored")).select(
        "match_id", F.col("e.server.team").alias("side"),
        F.col("e.details.pointType").alias("ptype"), F.col("e.details.scoredBy").alias("scorer"),
    ).where(F.col("side").isin(TEAM_A, TEAM_B))
    return scored.groupBy("match_id", "side").agg(
        F.count(F.lit(1)).alias("points"),
        _count_if(F.col("ptype") == ACE).alias("aces"),
        _count_if(F.col("ptype") == DOUBLE_FAULT).alias("double_faults"),
        _count_if(F.col("scorer") == F.col("side")).alias("won"),
    )


def header_sides(events: DataFrame) -> DataFrame:
    """Two rows per header: ``match_id, side, player_id`` (integer, possibly null), plus
    ``opponent_id``, ``player_text``, ``header_name`` and ``header_time``."""
    h = player_ids(headers(events))
    a = h.select("match_id", F.lit(TEAM_A).alias("side"), F.col("player_a_num").alias("player_id"),
                 F.col("player_b_num").alias("opponent_id"), F.col("player_a_id").alias("player_text"),
                 F.col("player_a").alias("header_name"), "header_time")
    b = h.select("match_id", F.lit(TEAM_B).alias("side"), F.col("player_b_num").alias("player_id"),
                 F.col("player_a_num").alias("opponent_id"), F.col("player_b_id").alias("player_text"),
                 F.col("player_b").alias("header_name"), "header_time")
    return a.unionByName(b)


def serving_players(events: DataFrame) -> DataFrame:
    """Serve totals per (match, serving player id)."""
    sides = header_sides(events).where(F.col("player_id").isNotNull()).select("match_id", "side", "player_id")
    return served_by_side(events).join(sides, ["match_id", "side"])


def player_serve_stats(raw: DataFrame, players: DataFrame) -> DataFrame:
    """Per player named in a header: matches, points served, aces, double faults,
    service points won and win rate, with registered name and country."""
    events = staged_events(raw, fields=["details", "server.team", *HEADER_FIELDS])
    named = header_sides(events).where(F.col("player_id").isNotNull())
    matches = named.groupBy("player_id").agg(F.count_distinct("match_id").alias("matches"))
    served = serving_players(events).groupBy("player_id").agg(
        F.sum("points").alias("points_served"), F.sum("aces").alias("aces"),
        F.sum("double_faults").alias("double_faults"), F.sum("won").alias("service_points_won"),
    )
    out = matches.join(served, "player_id", "left").na.fill(
        0, ["points_served", "aces", "double_faults", "service_points_won"]
    )
    reg = players.select("player_id", "full_name", "country")
    out = out.join(reg, "player_id", "left")
    rate = F.when(F.col("points_served") > 0, F.col("service_points_won") / F.col("points_served"))
    return out.select(
        "player_id", "full_name", "country", F.col("matches").cast("bigint"),
        *[F.col(c).cast("bigint").alias(c) for c in ("points_served", "aces", "double_faults", "service_points_won")],
        rate.alias("service_win_rate"),
    )


_SIDES_SQL = FEED_EVENTS + HEADERS + f"""
, sides AS (
  SELECT match_id, 'TeamA' AS side, TRY_CAST(trim(player_a_id) AS BIGINT) AS player_id,
         TRY_CAST(trim(player_b_id) AS BIGINT) AS opponent_id, player_a_id AS player_text,
         player_a AS header_name, header_time FROM hdr
  UNION ALL
  SELECT match_id, 'TeamB', TRY_CAST(trim(player_b_id) AS BIGINT), TRY_CAST(trim(player_a_id) AS BIGINT),
         player_b_id, player_b, header_time FROM hdr
), served AS (
  SELECT f.match_id, {js('server.team')} AS side, {js('details.pointType')} AS ptype,
         {js('details.scoredBy')} AS scorer
  FROM fe2 f WHERE event_type = 'PointScored' AND {js('server.team')} IN ('TeamA', 'TeamB')
), sp AS (
  SELECT s.player_id, v.* FROM served v JOIN sides s USING (match_id, side) WHERE s.player_id IS NOT NULL
)"""

PLAYER_SERVE_STATS_SQL = _SIDES_SQL + """
, m AS (SELECT player_id, count(DISTINCT match_id) AS matches FROM sides WHERE player_id IS NOT NULL GROUP BY 1),
  t AS (SELECT player_id, count(*) AS points_served, count(*) FILTER (WHERE ptype = 'Ace') AS aces,
               count(*) FILTER (WHERE ptype = 'DoubleFault') AS double_faults,
               count(*) FILTER (WHERE scorer = side) AS service_points_won
        FROM sp GROUP BY 1)
SELECT m.player_id, p.full_name, p.country, m.matches, coalesce(points_served, 0) AS points_served,
       coalesce(aces, 0) AS aces, coalesce(double_faults, 0) AS double_faults,
       coalesce(service_points_won, 0) AS service_points_won,
       CASE WHEN points_served > 0 THEN service_points_won / points_served END AS service_win_rate
FROM m LEFT JOIN t USING (player_id) LEFT JOIN players p USING (player_id)
"""


def ace_leaderboard(raw: DataFrame, players: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` players by aces served (at least one), ties to the smaller id."""
    aces = serving_players(staged_events(raw, fields=["details", "server.team", *HEADER_FIELDS])).groupBy("player_id").agg(F.sum("aces").alias("aces"))
    order = [F.col("aces").desc(), F.col("player_id").asc()]
    # Per-partition top-k merged once; the ranking window sees only ``top`` rows.
    best = aces.where(F.col("aces") > 0).orderBy(*order).limit(top)
    ranked = best.select(F.row_number().over(Window.orderBy(*order)).cast("bigint").alias("rank"),
                         "player_id", F.col("aces").cast("bigint").alias("aces"))
    return ranked.join(players.select("player_id", "full_name"), "player_id", "left").select(
        "rank", "player_id", "full_name", "aces"
    )


ACE_LEADERBOARD_SQL = _SIDES_SQL + """
, a AS (SELECT player_id, count(*) FILTER (WHERE ptype = 'Ace') AS aces FROM sp GROUP BY 1 HAVING aces > 0),
  r AS (SELECT CAST(row_number() OVER (ORDER BY aces DESC, player_id) AS BIGINT) AS rank, player_id, aces FROM a)
SELECT rank, r.player_id, p.full_name, aces FROM r LEFT JOIN players p USING (player_id) WHERE rank <= 10
"""


def aces_by_country(raw: DataFrame, players: DataFrame) -> DataFrame:
    """Aces, points served and serving players per registered country (null for unknown)."""
    per_player = serving_players(staged_events(raw, fields=["details", "server.team", *HEADER_FIELDS])).groupBy("player_id").agg(
        F.sum("points").alias("points"), F.sum("aces").alias("aces")
    )
    with_country = per_player.join(players.select("player_id", "country"), "player_id", "left")
    return with_country.groupBy("country").agg(
        F.count(F.lit(1)).alias("servers"),
        F.sum("points").cast("bigint").alias("points_served"),
        F.sum("aces").cast("bigint").alias("aces"),
    )


ACES_BY_COUNTRY_SQL = _SIDES_SQL + """
SELECT p.country, count(DISTINCT sp.player_id) AS servers, count(*) AS points_served,
       count(*) FILTER (WHERE ptype = 'Ace') AS aces
FROM sp LEFT JOIN players p USING (player_id) GROUP BY p.country
"""


def head_to_head(raw: DataFrame) -> DataFrame:
    """Matches and wins between every pair of players who have met."""
    events = staged_events(raw, fields=HEADER_FIELDS)
    h = player_ids(headers(events)).where(
        F.col("player_a_num").isNotNull() & F.col("player_b_num").isNotNull()
        & (F.col("player_a_num") != F.col("player_b_num"))
    )
    h = h.join(winners(events), "match_id", "left")
    win_id = (F.when(F.col("winner") == TEAM_A, F.col("player_a_num"))
              .when(F.col("winner") == TEAM_B, F.col("player_b_num")))
    low = F.least("player_a_num", "player_b_num")
    high = F.greatest("player_a_num", "player_b_num")
    pairs = h.select(low.alias("player_low"), high.alias("player_high"), win_id.alias("win_id"))
    return pairs.groupBy("player_low", "player_high").agg(
        F.count(F.lit(1)).alias("matches"),
        _count_if(F.col("win_id") == F.col("player_low")).alias("wins_low"),
        _count_if(F.col("win_id") == F.col("player_high")).alias("wins_high"),
    )


HEAD_TO_HEAD_SQL = FEED_EVENTS + HEADERS + """
, h AS (
  SELECT TRY_CAST(trim(player_a_id) AS BIGINT) AS a, TRY_CAST(trim(player_b_id) AS BIGINT) AS b, win.winner
  FROM hdr LEFT JOIN win USING (match_id)
), p AS (
  SELECT least(a, b) AS player_low, greatest(a, b) AS player_high,
         CASE WHEN winner = 'TeamA' THEN a WHEN winner = 'TeamB' THEN b END AS w
  FROM h WHERE a IS NOT NULL AND b IS NOT NULL AND a <> b
)
SELECT player_low, player_high, count(*) AS matches, count(*) FILTER (WHERE w = player_low) AS wins_low,
       count(*) FILTER (WHERE w = player_high) AS wins_high
FROM p GROUP BY ALL
"""


def header_register_mismatch(raw: DataFrame, players: DataFrame) -> DataFrame:
    """Header players whose id is not registered, or whose name differs from the register."""
    sides = header_sides(feed_events(raw)).select(
        "match_id", F.when(F.col("side") == TEAM_A, "A").otherwise("B").alias("side"),
        "player_id", "player_text", "header_name",
    )
    reg = players.select(F.col("player_id").alias("reg_id"), F.col("full_name").alias("register_name"))
    j = sides.join(reg, sides.player_id == reg.reg_id, "left")
    problem = (F.when(F.col("reg_id").isNull(), F.lit("unknown_id"))
               .when(~F.col("register_name").eqNullSafe(F.col("header_name")), F.lit("name_differs")))
    out = j.select("match_id", "side", F.col("player_text").alias("player_id"), "header_name",
                   "register_name", problem.alias("problem"))
    return out.where(F.col("problem").isNotNull())


HEADER_REGISTER_MISMATCH_SQL = _SIDES_SQL + """
, j AS (
  SELECT s.match_id, CASE WHEN s.side = 'TeamA' THEN 'A' ELSE 'B' END AS side, s.player_text AS player_id,
         s.header_name, p.full_name AS register_name,
         CASE WHEN p.player_id IS NULL THEN 'unknown_id'
              WHEN p.full_name IS DISTINCT FROM s.header_name THEN 'name_differs' END AS problem
  FROM sides s LEFT JOIN players p ON p.player_id = s.player_id
)
SELECT * FROM j WHERE problem IS NOT NULL
"""


# ------------------------------------------------------------- register dedup

def normal_name(name: str | None) -> str | None:
    """NFC, trimmed, inner whitespace collapsed to one space, case-folded; accents kept."""
    if name is None:
        return None
    return " ".join(unicodedata.normalize("NFC", name).split()).casefold()


def _normal_names_udf():
    """A pandas UDF applying :func:`normal_name`.

    Defined locally so the function travels to the Python workers by value and
    executors need no copy of this package.
    """
    def normal(names: pd.Series) -> pd.Series:
        import unicodedata as ud

        def one(name):
            if name is None:
                return None
            return " ".join(ud.normalize("NFC", name).split()).casefold()

        return names.map(one)

    return F.pandas_udf(normal, "string")


def players_dedup(players: DataFrame) -> DataFrame:
    """Map every register entry to a canonical id: the smallest id among entries with the
    same normal name and the same birth date (a null date matches only a null date).

    The name normalisation is a vectorised pandas UDF (Unicode NFC and case
    folding have no exact built-in); grouping is a plain Spark aggregate.
    """
    named = players.select("player_id", "birth_date", _normal_names_udf()("full_name").alias("normal_name"))
    w = Window.partitionBy("normal_name", "birth_date")
    return named.select("player_id", F.min("player_id").over(w).alias("canonical_id"), "normal_name")


# -------------------------------------------------------------------- umpires

def umpire_workload(raw: DataFrame) -> DataFrame:
    """Per umpire code: name, matches officiated, overrules and challenges in them."""
    events = staged_events(raw, fields=["numOverrules", *HEADER_FIELDS])
    t = F.col("event_type")
    per_match = events.groupBy("match_id").agg(
        F.sum(F.when(t == "Overrule", F.coalesce(F.col("e.numOverrules"), F.lit(0))).otherwise(0)).alias("overrules"),
        _count_if(t == "ChallengeRequested").alias("challenges"),
    )
    h = headers(events).where(F.col("umpire_code").isNotNull()).select("match_id", "umpire_code", "umpire")
    j = h.join(per_match, "match_id", "left")
    return j.groupBy("umpire_code").agg(
        F.min("umpire").alias("umpire"), F.count(F.lit(1)).alias("matches"),
        F.coalesce(F.sum("overrules"), F.lit(0)).cast("bigint").alias("overrules"),
        F.coalesce(F.sum("challenges"), F.lit(0)).cast("bigint").alias("challenges"),
    )


UMPIRE_WORKLOAD_SQL = FEED_EVENTS + HEADERS + f"""
, pm AS (
  SELECT match_id,
         sum(CASE WHEN event_type = 'Overrule' THEN coalesce({jn('numOverrules')}, 0) ELSE 0 END) AS overrules,
         count(*) FILTER (WHERE event_type = 'ChallengeRequested') AS challenges
  FROM fe2 GROUP BY match_id
)
SELECT umpire_code, min(umpire) AS umpire, count(*) AS matches,
       CAST(coalesce(sum(overrules), 0) AS BIGINT) AS overrules,
       CAST(coalesce(sum(challenges), 0) AS BIGINT) AS challenges
FROM hdr LEFT JOIN pm USING (match_id) WHERE umpire_code IS NOT NULL GROUP BY umpire_code
"""


# -------------------------------------------------------------------- history

def player_match_history(raw: DataFrame) -> DataFrame:
    """Every match of every player: side, opponent, result and date."""
    events = staged_events(raw, fields=HEADER_FIELDS)
    sides = header_sides(events).where(F.col("player_id").isNotNull())
    j = sides.join(winners(events), "match_id", "left")
    other = F.when(F.col("side") == TEAM_A, F.lit(TEAM_B)).otherwise(F.lit(TEAM_A))
    result = (F.when(F.col("winner") == F.col("side"), F.lit("won"))
              .when(F.col("winner") == other, F.lit("lost")))
    day = F.date_from_unix_date(F.floor(F.unix_micros("header_time") / F.lit(86_400_000_000)).cast("int"))
    return j.select("player_id", "match_id", F.when(F.col("side") == TEAM_A, "A").otherwise("B").alias("side"),
                    "opponent_id", result.alias("result"), day.alias("match_date"))


PLAYER_MATCH_HISTORY_SQL = _SIDES_SQL + """
SELECT s.player_id, s.match_id, CASE WHEN s.side = 'TeamA' THEN 'A' ELSE 'B' END AS side, s.opponent_id,
       CASE WHEN win.winner = s.side THEN 'won'
            WHEN win.winner IN ('TeamA', 'TeamB') THEN 'lost' END AS result,
       CAST(s.header_time AT TIME ZONE 'UTC' AS DATE) AS match_date
FROM sides s LEFT JOIN win USING (match_id) WHERE s.player_id IS NOT NULL
"""


def player_incidents(raw: DataFrame) -> DataFrame:
    """Per player: code violations, physio calls and the longest violation reason."""
    ev = feed_events(raw, fields=["playerId", "reason"]).where(F.col("event_type").isin("CodeViolation", "PhysioCalled"))
    ev = ev.where(F.col("e.playerId").isNotNull())
    viol = F.col("event_type") == "CodeViolation"
    return ev.groupBy(F.col("e.playerId").alias("player_id")).agg(
        _count_if(viol).alias("violations"),
        _count_if(F.col("event_type") == "PhysioCalled").alias("physio_calls"),
        F.max(F.when(viol, F.char_length("e.reason"))).cast("bigint").alias("longest_reason"),
    )


PLAYER_INCIDENTS_SQL = FEED_EVENTS + f"""
SELECT {jn('playerId')} AS player_id, count(*) FILTER (WHERE event_type = 'CodeViolation') AS violations,
       count(*) FILTER (WHERE event_type = 'PhysioCalled') AS physio_calls,
       CAST(max(CASE WHEN event_type = 'CodeViolation' THEN length({js('reason')}) END) AS BIGINT) AS longest_reason
FROM fe2 WHERE event_type IN ('CodeViolation', 'PhysioCalled') AND {jn('playerId')} IS NOT NULL
GROUP BY 1
"""


# ------------------------------------------------------------- jobs over tables

def player_serve_stats_job(spark, folder: str) -> DataFrame:
    return player_serve_stats(read_match_feed(spark, folder), read_players(spark, folder))


def ace_leaderboard_job(spark, folder: str) -> DataFrame:
    return ace_leaderboard(read_match_feed(spark, folder), read_players(spark, folder))


def aces_by_country_job(spark, folder: str) -> DataFrame:
    return aces_by_country(read_match_feed(spark, folder), read_players(spark, folder))


def head_to_head_job(spark, folder: str) -> DataFrame:
    return head_to_head(read_match_feed(spark, folder))


def header_register_mismatch_job(spark, folder: str) -> DataFrame:
    return header_register_mismatch(read_match_feed(spark, folder), read_players(spark, folder))


def players_dedup_job(spark, folder: str) -> DataFrame:
    return players_dedup(read_players(spark, folder))


def umpire_workload_job(spark, folder: str) -> DataFrame:
    return umpire_workload(read_match_feed(spark, folder))


def player_match_history_job(spark, folder: str) -> DataFrame:
    return player_match_history(read_match_feed(spark, folder))


def player_incidents_job(spark, folder: str) -> DataFrame:
    return player_incidents(read_match_feed(spark, folder))
