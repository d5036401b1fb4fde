"""Score replay: rebuild the game, set and tie-break score from who won each point.

Each game is counted from the score reported before it, so an error in one place
does not shift what follows. A scored point closes a stretch when the score after
it stands at 0-0, when its scorer is missing, or when it reports no game score; the
next point starts from that report. Stretches are a game at most, so counting
within them is spread over all tasks, also for a match that is replayed endlessly.

Rules: games to four points with a two-point margin (0, 15, 30, 40, AD); a set to
six games with a two-game margin, with a seven-point tie-break (two-point margin)
at six all. After a game the score shows 0-0; after a set it keeps the finished
set's games until the next point.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtline.plans.feed import MESSAGE_ORDER, feed_events, is_status, is_type
from courtline.schema import END_STATE, TEAM_A, TEAM_B
from courtline.sources.tables import read_match_feed

#: Points won in a game as the score shows them; tie-breaks show plain numbers.
SHOWN = {"0": 0, "15": 1, "30": 2, "40": 3, "AD": 4}

REPORTED = {
    "points_a": "currentGameScore.pointsA", "points_b": "currentGameScore.pointsB", "games_a": "currentSetScore.gamesA",
    "games_b": "currentSetScore.gamesB", "sets_a": "overallSetScore.setsA", "sets_b": "overallSetScore.setsB",
}


def _won(a: Column, b: Column, target: Column) -> Column:
    return (F.greatest(a, b) >= target) & (F.abs(a - b) >= 2)


def _set_over(a: Column, b: Column) -> Column:
    return _won(a, b, F.lit(6)) | (F.greatest(a, b) == 7)


def _count(shown: Column, tiebreak: Column) -> Column:
    """How many points a side has, from the text that shows them."""
    in_game = F.element_at(F.create_map(*(F.lit(v) for pair in SHOWN.items() for v in pair)), shown)
    return F.coalesce(F.when(tiebreak, shown.try_cast("int")).otherwise(in_game), F.lit(0))


def _show(own: Column, other: Column, tiebreak: Column) -> Column:
    """The text for ``own`` points against ``other`` in a game that goes on."""
    deuce = (own >= 3) & (other >= 3)
    text = F.when(deuce & (own > other), "AD").when(own >= 3, "40").when(own == 2, "30").when(own == 1, "15").otherwise("0")
    return F.when(tiebreak, own.cast("string")).otherwise(text)


def score_replay(raw: DataFrame) -> DataFrame:
    """Per scored point: the score rebuilt from the points beside the reported one, and whether they agree.

    Where the scorer is missing, nothing can be rebuilt: the point's own row
    disagrees and the next one goes on from its report.
    """
    events = feed_events(raw, fields=["details.scoredBy", "score", "matchStatus.matchState.state"])
    ended = F.coalesce(is_status(END_STATE), F.lit(False))
    rows = events.where(is_type("PointScored") | ended).select(
        "match_id", "message_id", ended.alias("ended"), F.col("e.details.scoredBy").alias("scorer"),
        *(F.col(f"e.score.{path}").alias(f"reported_{name}") for name, path in REPORTED.items()))
    known = F.coalesce(F.col("scorer").isin(TEAM_A, TEAM_B), F.lit(False))
    points = [F.col("reported_points_a"), F.col("reported_points_b")]
    closes = F.col("ended") | ~known | F.coalesce((points[0] == "0") & (points[1] == "0"), F.lit(True))
    report = F.struct("message_id", "ended", *(F.col(f"reported_{name}").alias(name) for name in REPORTED))
    rows = MESSAGE_ORDER.last_before(rows, F.when(closes, report), "start").where(~F.col("ended"))

    # What stood when the stretch began; a match begins at nothing, and a finished set gives way to the next.
    fresh = F.coalesce(F.col("start.ended"), F.lit(True))
    stood = lambda name: F.when(fresh, 0).otherwise(F.coalesce(F.col(f"start.{name}"), F.lit(0)))
    new_set = _set_over(stood("games_a"), stood("games_b"))
    games = {side: F.when(new_set, 0).otherwise(stood(f"games_{side}")).cast("long") for side in "ab"}
    rows = rows.select(
        "*", known.alias("known_scorer"), *(value.alias(f"from_games_{side}") for side, value in games.items()),
        *(stood(f"sets_{side}").cast("long").alias(f"from_sets_{side}") for side in "ab"))
    rows = rows.withColumn("in_tiebreak", (F.col("from_games_a") == 6) & (F.col("from_games_b") == 6))
    so_far = Window.partitionBy("match_id", "start.message_id").orderBy("message_id").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.select("*", *(
        (F.when(fresh, 0).otherwise(_count(F.col(f"start.points_{side}"), F.col("in_tiebreak"))) + F.count_if(F.col("scorer") == team).over(so_far))
        .alias(f"won_{side}") for side, team in (("a", TEAM_A), ("b", TEAM_B))))

    a, b, tiebreak = F.col("won_a"), F.col("won_b"), F.col("in_tiebreak")
    game = _won(a, b, F.when(tiebreak, 7).otherwise(4))
    rows = rows.select("*", game.alias("game"), *(
        (F.col(f"from_games_{side}") + F.when(game & ahead, 1).otherwise(0)).alias(f"games_{side}") for side, ahead in (("a", a > b), ("b", b > a))))
    over = F.col("game") & _set_over(F.col("games_a"), F.col("games_b"))
    rebuilt = {
        "points_a": F.when(F.col("game"), "0").otherwise(_show(a, b, tiebreak)), "points_b": F.when(F.col("game"), "0").otherwise(_show(b, a, tiebreak)),
        "games_a": F.col("games_a"), "games_b": F.col("games_b"),
        "sets_a": F.col("from_sets_a") + F.when(over & (a > b), 1).otherwise(0), "sets_b": F.col("from_sets_b") + F.when(over & (b > a), 1).otherwise(0),
    }
    rows = rows.select("match_id", "message_id", "scorer", "known_scorer", "in_tiebreak", *(f"reported_{name}" for name in REPORTED),
                       *(F.when(F.col("known_scorer"), value).alias(name) for name, value in rebuilt.items()))
    agree = lambda part: F.coalesce((F.col(f"{part}_a") == F.col(f"reported_{part}_a")) & (F.col(f"{part}_b") == F.col(f"reported_{part}_b")), F.lit(False))
    return rows.select("match_id", "message_id", "scorer", "known_scorer", "in_tiebreak", *REPORTED, *(f"reported_{name}" for name in REPORTED),
                       *(agree(part).alias(f"{part}_agree") for part in ("points", "games", "sets")))


def score_replay_job(spark, folder: str) -> DataFrame:
    return score_replay(read_match_feed(spark, folder))
