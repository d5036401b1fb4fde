"""Player ratings over decided matches: Elo, PageRank of who beat whom, and player groups.

All three are iterative. Each round is an ordinary DataFrame job (joins and
aggregates over players and matches); the driver only receives a few numbers
per round to decide whether to stop, and every round's state is checkpointed
to the shared checkpoint folder so plans stay short and a lost executor costs
one round at most.

Elo is inherently sequential per player, but matches between players who are
not linked by any opponents do not interact. Each such group of players is rated
by its own task, in blocks of ``BLOCK_MATCHES`` matches in time order: one round
rates the next block of every group. A task holds one block at most, and the
number of rounds is that of the largest group's blocks.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.operators.ranking import global_position
from courtline.operators.sequence import Ordering
from courtline.plans.feed import HEADER_FIELDS, feed_events, headers, player_ids, staged_events
from courtline.plans.feed import decided_matches as decided
from courtline.sources.tables import read_match_feed
from courtline.workspace import RoundState, cut_lineage

START_RATING = 1500.0
K_FACTOR = 32.0
#: Matches of one group of players that a task rates at a time.
BLOCK_MATCHES = 50_000


def _decided_in_order(events: DataFrame) -> DataFrame:
    """Decided matches with ``pos``, their position in time order (header time, nulls
    last, then match id), and the winner/loser ids."""
    d = decided(events)
    d = d.select(
        "match_id", "header_time", F.col("player_a_num").alias("a"), F.col("player_b_num").alias("b"),
        F.when(F.col("winner") == "TeamA", F.col("player_a_num")).otherwise(F.col("player_b_num")).alias("w"),
    )
    return global_position(d, [F.col("header_time").asc_nulls_last(), F.col("match_id").asc()])


def _linked_players(pairs: DataFrame, state: RoundState) -> DataFrame:
    """``player_id`` and ``label``, the smallest id that links of ``pairs`` (``a``, ``b``) lead to.

    Min-label propagation: every player takes the smallest label among itself
    and its opponents until no label changes.
    """
    links = pairs.select(F.col("a").alias("src"), F.col("b").alias("dst")).unionByName(
        pairs.select(F.col("b").alias("src"), F.col("a").alias("dst"))
    ).where(F.col("src") != F.col("dst")).distinct()
    links = cut_lineage(links)
    labels = cut_lineage(
        pairs.select(F.col("a").alias("player_id")).unionByName(pairs.select(F.col("b").alias("player_id")))
        .distinct().withColumn("label", F.col("player_id"))
    )
    while True:
        offered = links.join(labels.select(F.col("player_id").alias("src"), "label"), "src").groupBy("dst").agg(
            F.min("label").alias("offer")
        )
        new = labels.join(offered.withColumnRenamed("dst", "player_id"), "player_id", "left").select(
            "player_id", F.least("label", F.coalesce("offer", "label")).alias("label"),
            (F.col("offer") < F.col("label")).alias("_changed"),
        )
        new = state.keep("labels", new)
        changed = new.where("_changed").limit(1).count()
        labels = new.drop("_changed")
        if changed == 0:
            return labels


def _rate(matches: pd.DataFrame) -> pd.DataFrame:
    """Ratings after a block of matches, each row with both players' ratings before the block."""
    ratings: dict[int, float] = {}
    for a, b, w, ra, rb in matches.sort_values("pos")[["a", "b", "w", "ra", "rb"]].itertuples(index=False, name=None):
        ra, rb = ratings.get(a, ra), ratings.get(b, rb)
        ea, eb = 1.0 / (1.0 + 10.0 ** ((rb - ra) / 400.0)), 1.0 / (1.0 + 10.0 ** ((ra - rb) / 400.0))
        ratings[a] = ra + K_FACTOR * ((w == a) - ea)
        ratings[b] = rb + K_FACTOR * ((w == b) - eb)
    return pd.DataFrame({"player_id": list(ratings), "new": list(ratings.values())}).astype({"player_id": "int64", "new": "float64"})


def player_elo(raw: DataFrame) -> DataFrame:
    """Final Elo rating (start 1500, K = 32) and matches played for every player of a decided match."""
    matches = _decided_in_order(staged_events(raw, fields=HEADER_FIELDS))
    state = RoundState(raw.sparkSession, "elo")
    groups = _linked_players(matches.select("a", "b"), state).select(F.col("player_id").alias("a"), F.col("label").alias("group"))
    # Each match's block within its group of players, in time order.
    numbered = Ordering.by(["group"], ["pos"]).number(matches.join(groups, "a"), "n")
    blocks = cut_lineage(numbered.select("group", "pos", "a", "b", "w", F.expr(f"(n - 1) div {BLOCK_MATCHES}").alias("block")))
    ratings = state.keep("ratings", blocks.select(F.explode(F.array("a", "b")).alias("player_id")).groupBy("player_id").agg(
        F.lit(START_RATING).alias("rating"), F.count(F.lit(1)).alias("matches")))
    last = blocks.agg(F.max("block")).first()[0]
    for block in range(0 if last is None else last + 1):
        now = blocks.where(F.col("block") == block)
        for side in ("a", "b"):
            now = now.join(ratings.select(F.col("player_id").alias(side), F.col("rating").alias(f"r{side}")), side)
        new = now.groupBy("group").applyInPandas(_rate, "player_id bigint, new double")
        ratings = state.keep("ratings", ratings.join(new, "player_id", "left").select(
            "player_id", F.coalesce("new", "rating").alias("rating"), "matches"))
    return ratings.select("player_id", "rating", "matches")


def player_win_rank(raw: DataFrame, damping: float = 0.85, tol: float = 1e-10) -> DataFrame:
    """Stationary PageRank over loser -> winner edges of decided matches.

    Power iteration until the L1 change falls below ``tol``. Nodes without out
    edges spread their rank evenly over all nodes; every node gets
    ``(1 - damping) / N``.
    """
    d = decided(staged_events(raw, fields=HEADER_FIELDS)).select(
        F.col("player_a_num").alias("a"), F.col("player_b_num").alias("b"), "winner"
    )
    win = F.when(F.col("winner") == "TeamA", F.col("a")).otherwise(F.col("b"))
    lose = F.when(F.col("winner") == "TeamA", F.col("b")).otherwise(F.col("a"))
    edges = d.select(lose.alias("src"), win.alias("dst")).groupBy("src", "dst").agg(F.count(F.lit(1)).alias("w"))
    out_w = edges.groupBy("src").agg(F.sum("w").alias("out_w"))
    edges = cut_lineage(edges.join(out_w, "src").select("src", "dst", (F.col("w") / F.col("out_w")).alias("p")))
    nodes = d.select(F.col("a").alias("player_id")).unionByName(d.select(F.col("b").alias("player_id"))).distinct()
    nodes = nodes.join(out_w.select(F.col("src").alias("player_id"), F.lit(False).alias("dangling")),
                       "player_id", "left").select("player_id", F.coalesce("dangling", F.lit(True)).alias("dangling"))
    n = nodes.count()
    if n == 0:
        return nodes.select("player_id", F.lit(0.0).alias("rank"))
    ranks = cut_lineage(nodes.withColumn("rank", F.lit(1.0 / n)))
    dangling_mass = ranks.where("dangling").agg(F.sum("rank")).first()[0] or 0.0
    state = RoundState(raw.sparkSession, "pagerank")
    while True:
        contrib = (edges.join(ranks.select(F.col("player_id").alias("src"), "rank"), "src")
                   .groupBy("dst").agg(F.sum(F.col("rank") * F.col("p")).alias("c")))
        base = (1.0 - damping) / n + damping * dangling_mass / n
        new = ranks.join(contrib.withColumnRenamed("dst", "player_id"), "player_id", "left").select(
            "player_id", "dangling", (F.lit(base) + damping * F.coalesce("c", F.lit(0.0))).alias("rank"),
            F.col("rank").alias("_old"),
        )
        new = state.keep("ranks", new)
        stats = new.agg(F.sum(F.abs(F.col("rank") - F.col("_old"))).alias("delta"),
                        F.sum(F.when(F.col("dangling"), F.col("rank")).otherwise(0.0)).alias("dm")).first()
        ranks = new.drop("_old")
        dangling_mass = stats["dm"] or 0.0
        if stats["delta"] < tol:
            break
    return ranks.select("player_id", "rank")


def player_groups(raw: DataFrame) -> DataFrame:
    """Connected components of the played-each-other graph, labelled by their smallest id."""
    h = player_ids(headers(feed_events(raw, fields=HEADER_FIELDS))).select(
        F.col("player_a_num").alias("a"), F.col("player_b_num").alias("b")
    ).where(F.col("a").isNotNull() & F.col("b").isNotNull())
    labels = _linked_players(h, RoundState(raw.sparkSession, "player-groups"))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").select("player_id", F.col("label").alias("group_id"),
                                                F.col("size").cast("bigint"))


# ------------------------------------------------------------- jobs over tables

def player_elo_job(spark, folder: str) -> DataFrame:
    return player_elo(read_match_feed(spark, folder))


def player_win_rank_job(spark, folder: str) -> DataFrame:
    return player_win_rank(read_match_feed(spark, folder))


def player_groups_job(spark, folder: str) -> DataFrame:
    return player_groups(read_match_feed(spark, folder))
