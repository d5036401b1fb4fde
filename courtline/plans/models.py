"""Learned models over the feed: ace chance, serve-point win chance, match winner.

Each model is a Spark ML pipeline (string indexing, one-hot encoding, vector
assembly, logistic regression). Rows are split by a hash of the match id: one
match in five is held out, so evaluation never sees a match it trained on,
and every row is scored. Player history features only use matches that
started before the one being scored (time order of header times), computed
with chunked running sums per player, so no future result leaks in.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtline.functions.payload import int_text
from courtline.operators.ranking import global_position
from courtline.operators.sequence import Ordering
from courtline.plans.feed import HEADER_FIELDS, MESSAGE_ORDER, decided_matches, headers, staged_events
from courtline.plans.scores import last_scored
from courtline.schema import ACE, DOUBLE_FAULT, OUTCOME_TYPES, TEAM_A, TEAM_B
from courtline.sources.tables import read_match_feed, read_players
from courtline.workspace import materialize

HOLDOUT_BUCKETS = 5


def split_of(match_id: Column) -> Column:
    """``test`` for one match in five (by hash of the id), else ``train``."""
    return F.when(F.pmod(F.xxhash64(match_id), F.lit(HOLDOUT_BUCKETS)) == 0, "test").otherwise("train")


def register_lookup(players: DataFrame) -> DataFrame:
    """What the models use of the player register."""
    return players.select("player_id", "hand", "country")


def fit_and_score(rows: DataFrame, label: str, categorical: list[str], numeric: list[str]) -> DataFrame:
    """Train logistic regression on the ``train`` split and score every row.

    Adds ``probability`` (of label 1). Null categories get their own index;
    null numbers become 0 with a ``<name>_missing`` indicator. The rows are
    written once, as indexing, training and scoring each read them.
    """
    rows = filled = materialize(rows, "model-rows")
    nums = []
    for c in numeric:
        filled = filled.withColumn(f"{c}_missing", F.col(c).isNull().cast("double")).withColumn(
            f"{c}_value", F.coalesce(F.col(c).cast("double"), F.lit(0.0)))
        nums += [f"{c}_value", f"{c}_missing"]
    cats = []
    for c in categorical:
        filled = filled.withColumn(f"{c}_text", F.coalesce(F.col(c).cast("string"), F.lit("<null>")))
        cats.append(f"{c}_text")
    stages = [
        StringIndexer(inputCols=cats, outputCols=[f"{c}_idx" for c in cats], handleInvalid="keep"),
        OneHotEncoder(inputCols=[f"{c}_idx" for c in cats], outputCols=[f"{c}_vec" for c in cats],
                      handleInvalid="keep"),
        VectorAssembler(inputCols=[f"{c}_vec" for c in cats] + nums, outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol=label, maxIter=10_000, tol=1e-6, regParam=0.001),
    ]
    model = Pipeline(stages=stages).fit(filled.where(F.col("split") == "train"))
    scored = model.transform(filled)
    keep = rows.columns
    return scored.select(*keep, vector_to_array("probability")[1].alias("probability"))


def _server_relative(points_a: Column, points_b: Column, server: Column) -> tuple[Column, Column]:
    mine = F.when(server == TEAM_B, points_b).otherwise(points_a)
    theirs = F.when(server == TEAM_B, points_a).otherwise(points_b)
    return mine, theirs


#: What the serve models read of a payload.
SERVE_FIELDS = ("server.team", "details", "score", *HEADER_FIELDS)


def serve_rows(events: DataFrame, players: DataFrame) -> DataFrame:
    """Every serve (a fault or a scored point) of the staged ``events`` with its serve number,
    the score before it, match context and the server's registered hand and country."""
    scored = F.col("event_type") == "PointScored"
    ev = events.where(F.col("event_type").isin(*OUTCOME_TYPES)).select(
        "match_id", "message_id", "event_type",
        F.col("e.server.team").alias("server_team"),
        F.col("e.details.scoredBy").alias("scored_by"),
        F.col("e.details.pointType").alias("point_type"),
        F.when(scored, F.struct(
            F.col("e.score.currentGameScore.pointsA").alias("pa"),
            F.col("e.score.currentGameScore.pointsB").alias("pb"),
            F.col("e.score.currentGameScore.gameType").alias("game_type"),
            F.col("e.score.currentSetScore.gamesA").alias("ga"),
            F.col("e.score.currentSetScore.gamesB").alias("gb"),
            F.coalesce(F.size("e.score.previousSetsScore"), F.lit(0)).alias("sets_done"),
        )).alias("score"),
    )
    t = F.col("event_type")
    ev = MESSAGE_ORDER.scan(ev, lasts={"_after_fault": F.when(t != "PointLet", t == "PointFault"),
                                       "before": F.col("score")})
    ev = ev.withColumn("serve_number", F.when(F.col("_after_fault"), 2).otherwise(1).cast("bigint"))
    serves = ev.where(F.col("event_type").isin("PointFault", "PointScored"))
    h = headers(events).select("match_id", "num_sets", int_text("player_a_id").alias("a_id"),
                               int_text("player_b_id").alias("b_id"))
    serves = MESSAGE_ORDER.attach(serves, h, "left")
    mine, theirs = _server_relative(F.col("before.pa"), F.col("before.pb"), F.col("server_team"))
    out = serves.select(
        "match_id", "message_id", "server_team", "serve_number", "event_type", "point_type", "scored_by",
        F.coalesce(mine, F.lit("0")).alias("server_points"), F.coalesce(theirs, F.lit("0")).alias("receiver_points"),
        (F.col("before.game_type") == "TieBreak").alias("tiebreak"),
        (F.coalesce(F.col("before.sets_done"), F.lit(0)) + 1).alias("set_number"),
        "num_sets",
        F.when(F.col("server_team") == TEAM_A, F.col("a_id")).when(
            F.col("server_team") == TEAM_B, F.col("b_id")).alias("server_id"),
    )
    reg = register_lookup(players)
    return out.join(reg, out.server_id == reg.player_id, "left").drop("player_id")


def ace_model(raw: DataFrame, players: DataFrame) -> DataFrame:
    """Chance that each serve is an ace, from server side, serve number, score before
    the serve, set number, tie-break, match length and the server's hand and country."""
    # The point scored by a double fault follows its second fault and is no serve of its own.
    rows = serve_rows(staged_events(raw, fields=SERVE_FIELDS), players).where((F.col("event_type") == "PointFault") | ~F.col("point_type").eqNullSafe(DOUBLE_FAULT))
    rows = rows.withColumn("is_ace", ((F.col("event_type") == "PointScored") & (F.col("point_type") == ACE))
                           .cast("double")).withColumn("split", split_of(F.col("match_id")))
    scored = fit_and_score(
        rows, "is_ace",
        ["server_team", "server_points", "receiver_points", "tiebreak", "hand", "country"],
        ["serve_number", "set_number", "num_sets"],
    )
    return scored.select("match_id", "message_id", "server_id", "server_team", "serve_number", "server_points",
                         "receiver_points", "set_number", "is_ace", "split", "probability")


def _player_history(events: DataFrame) -> DataFrame:
    """Per (player, match): service points and points won in that match, and the
    same totals over the player's earlier matches (header time order)."""
    h = headers(events).select("match_id", "header_time", int_text("player_a_id").alias("a"),
                               int_text("player_b_id").alias("b"))
    scored = events.where(F.col("event_type") == "PointScored").select(
        "match_id", F.col("e.server.team").alias("side"), F.col("e.details.scoredBy").alias("scorer"),
    ).where(F.col("side").isin(TEAM_A, TEAM_B))
    per_side = scored.groupBy("match_id", "side").agg(
        F.count(F.lit(1)).alias("served"), F.count(F.when(F.col("scorer") == F.col("side"), 1)).alias("won"))
    sides = h.select("match_id", "header_time", F.lit(TEAM_A).alias("side"), F.col("a").alias("player_id")).unionByName(
        h.select("match_id", "header_time", F.lit(TEAM_B).alias("side"), F.col("b").alias("player_id"))
    ).where(F.col("player_id").isNotNull())
    pm = sides.join(per_side, ["match_id", "side"], "left").na.fill(0, ["served", "won"])
    pm = global_position(pm, [F.col("header_time").asc_nulls_last(), F.col("match_id"), F.col("side")])
    order = Ordering.by(["player_id"], ["pos"])
    pm = order.scan(pm, sums={"_served_to": F.col("served"), "_won_to": F.col("won")})
    return pm.select("match_id", "side", "player_id",
                     (F.col("_served_to") - F.col("served")).alias("prior_served"),
                     (F.col("_won_to") - F.col("won")).alias("prior_won"))


def point_win_model(raw: DataFrame, players: DataFrame) -> DataFrame:
    """Chance that the server wins each point, from serve number, the game score before
    the point and the server's service record in earlier matches."""
    events = staged_events(raw, fields=SERVE_FIELDS)
    rows = serve_rows(events, players).where(
        (F.col("event_type") == "PointScored") & F.col("server_team").isin(TEAM_A, TEAM_B)
        & F.col("scored_by").isin(TEAM_A, TEAM_B))
    hist = _player_history(events).select(
        "match_id", F.col("side").alias("server_team"), "prior_served", "prior_won")
    rows = rows.join(hist, ["match_id", "server_team"], "left")
    rows = rows.withColumn("server_won", (F.col("scored_by") == F.col("server_team")).cast("double")).withColumn(
        "prior_rate", F.when(F.col("prior_served") > 0, F.col("prior_won") / F.col("prior_served"))
    ).withColumn("split", split_of(F.col("match_id")))
    scored = fit_and_score(
        rows, "server_won", ["server_team", "server_points", "receiver_points", "tiebreak", "hand"],
        ["serve_number", "set_number", "prior_rate", "prior_served"],
    )
    return scored.select("match_id", "message_id", "server_id", "server_team", "serve_number", "server_points",
                         "receiver_points", "prior_rate", "server_won", "split", "probability")


def match_outcome_model(raw: DataFrame, players: DataFrame) -> DataFrame:
    """Chance that side A wins each decided match, from the first set's result and both
    players' win records in earlier matches."""
    events = staged_events(raw, fields=["score.previousSetsScore", *HEADER_FIELDS])
    decided = decided_matches(events)
    # A match that ended in its first set has no finished set.
    first = last_scored(events).select(
        "match_id", F.get("history", F.lit(0)).alias("s1"))
    rows = decided.join(first, "match_id", "left")
    # Win records before each match, per player, in header time order.
    sides = rows.select("match_id", "header_time", F.col("player_a_num").alias("player_id"),
                        (F.col("winner") == TEAM_A).cast("long").alias("won")).unionByName(
        rows.select("match_id", "header_time", F.col("player_b_num").alias("player_id"),
                    (F.col("winner") == TEAM_B).cast("long").alias("won")))
    sides = global_position(sides, [F.col("header_time").asc_nulls_last(), F.col("match_id"), F.col("player_id")])
    order = Ordering.by(["player_id"], ["pos"])
    sides = order.scan(sides, sums={"_n": F.lit(1), "_w": F.col("won")})
    prior = sides.select("match_id", "player_id", (F.col("_n") - 1).alias("prior_matches"),
                         (F.col("_w") - F.col("won")).alias("prior_wins"))
    pa = prior.select("match_id", F.col("player_id").alias("player_a_num"),
                      F.col("prior_matches").alias("a_matches"), F.col("prior_wins").alias("a_wins"))
    pb = prior.select("match_id", F.col("player_id").alias("player_b_num"),
                      F.col("prior_matches").alias("b_matches"), F.col("prior_wins").alias("b_wins"))
    rows = rows.join(pa, ["match_id", "player_a_num"], "left").join(pb, ["match_id", "player_b_num"], "left")
    s1a, s1b = F.col("s1.gamesA"), F.col("s1.gamesB")
    rows = rows.select(
        "match_id", "player_a_num", "player_b_num", "winner",
        F.when(s1a > s1b, "A").when(s1b > s1a, "B").otherwise("none").alias("first_set"),
        (s1a - s1b).alias("first_set_margin"),
        F.when(F.col("a_matches") > 0, F.col("a_wins") / F.col("a_matches")).alias("a_rate"),
        F.when(F.col("b_matches") > 0, F.col("b_wins") / F.col("b_matches")).alias("b_rate"),
        "a_matches", "b_matches",
        (F.col("winner") == TEAM_A).cast("double").alias("a_won"),
        split_of(F.col("match_id")).alias("split"),
    )
    return fit_and_score(rows, "a_won", ["first_set"],
                         ["first_set_margin", "a_rate", "b_rate", "a_matches", "b_matches"])


# ------------------------------------------------------------- jobs over tables

def ace_model_job(spark, folder: str) -> DataFrame:
    return ace_model(read_match_feed(spark, folder), read_players(spark, folder))


def point_win_model_job(spark, folder: str) -> DataFrame:
    return point_win_model(read_match_feed(spark, folder), read_players(spark, folder))


def match_outcome_model_job(spark, folder: str) -> DataFrame:
    return match_outcome_model(read_match_feed(spark, folder), read_players(spark, folder))
