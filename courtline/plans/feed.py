"""The feed as usable events: keyed, deduplicated and parsed once.

Every match-level job starts here. A *feed event* is a raw row whose
``message_id`` is an integer after trimming spaces, taken once per
``(match_id, message_id)``: the latest received copy (by ``ingest_ts``, then
``_c0``). Its payload is parsed with the declared schema; text that does not
parse leaves every field null but the event still counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtline.functions.payload import event_time, int_text, with_payload
from courtline.operators.sequence import CHUNK, Ordering
from courtline.schema import END_STATE, HEADER_STATE
from courtline.workspace import bucketed, materialize

GROUP = ("match_id",)

# Match order: payload seqNum (nulls first), ties broken by message number.
MATCH_ORDER = Ordering.by(GROUP, ("seq_num", "message_id"), chunk_column="seq_num", then="message_id")
# Message order: message number alone.
MESSAGE_ORDER = Ordering.by(GROUP, ("message_id",))


def keyed(raw: DataFrame) -> DataFrame:
    """Raw rows with an integer message number, as ``message_id`` (bigint)."""
    return raw.select(
        "_c0", "match_id", int_text("message_id").alias("message_id"),
        F.col("message_id").alias("message_text"), "match_element", "ingest_ts",
    ).where(F.col("message_id").isNotNull())


def latest_per_key(df: DataFrame, keys: list[str], by: list[str], newest: bool = True) -> DataFrame:
    """Keep one row per ``keys``: the one with the largest (``newest``) or smallest
    ``by`` tuple. ``by`` must be unique within a key (a row index breaks ties).

    Written as "equals the group's extreme" rather than a rank filter: Spark
    would otherwise sort every input partition before the shuffle to pre-limit
    groups, which costs more than the few repeated deliveries it removes.
    """
    order = F.struct(*[F.col(c) for c in by])
    w = Window.partitionBy(*keys)
    extreme = (F.max if newest else F.min)(order).over(w)
    return df.withColumn("_pick", order == extreme).where("_pick").drop("_pick")


def latest_copies(raw: DataFrame) -> DataFrame:
    """One raw row per (match_id, message_id): the latest received copy."""
    return latest_per_key(keyed(raw), ["match_id", "message_id"], ["ingest_ts", "_c0"])


# Payload fields the header and end-of-match tables read.
HEADER_FIELDS = ("matchStatus", "timestamp")


def dealt_events(raw: DataFrame, fields, where: Column | None = None, **columns: Column) -> DataFrame:
    """Feed events in narrow rows, stored by match and message range for :data:`MESSAGE_ORDER`.

    The latest copy of a message is found where the rows then lie, so one shuffle
    serves for that and for all that is computed in message order. ``columns``
    are taken from the parsed payload ``e``; of the latest copies, only those
    that meet ``where`` (on ``columns``) are stored.
    """
    buckets = int(raw.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = with_payload(keyed(raw), "match_element", "e", fields).select(
        "match_id", "message_id", "ingest_ts", "_c0", *(value.alias(name) for name, value in columns.items()))
    rows = rows.withColumn(CHUNK, MESSAGE_ORDER.chunk()).repartition(buckets, "match_id", CHUNK)
    latest = latest_per_key(rows, ["match_id", CHUNK, "message_id"], ["ingest_ts", "_c0"]).drop("ingest_ts", "_c0")
    return bucketed(latest if where is None else latest.where(where), ["match_id", CHUNK], "ordered-rows", buckets, dealt=True)


def feed_events(raw: DataFrame, flag_parse: bool = False, fields=None) -> DataFrame:
    """Feed events with the parsed payload in column ``e``.

    Columns: ``_c0, match_id, message_id, ingest_ts, e, seq_num, event_type``;
    with ``flag_parse`` also ``parsed`` (the payload was a JSON object).
    ``fields`` (dotted payload paths) limits the parse to what a job reads,
    besides ``seqNum`` and ``eventElementType``; by default the whole declared
    payload is built.

    Payloads are parsed next to the scan, repeats included, so the shuffle that
    finds the latest copy moves the fields a job reads and not the payload text.
    """
    if fields is not None:
        fields = ["seqNum", "eventElementType", *fields]
    events = with_payload(keyed(raw), "match_element", "e", fields).drop("match_element", "message_text")
    events = latest_per_key(events, ["match_id", "message_id"], ["ingest_ts", "_c0"])
    if flag_parse:
        events = events.withColumn("parsed", F.col("e").isNotNull())
    return events.withColumn("seq_num", F.col("e.seqNum")).withColumn(
        "event_type", F.col("e.eventElementType")
    )


def staged_events(raw: DataFrame, fields=None) -> DataFrame:
    """Feed events parsed once and written to the shared folder, then scanned.

    For jobs that read the events in several branches (per-match counts, the
    header, the winner): without staging, each branch would scan, deduplicate
    and parse the raw feed again. Parquet keeps the parsed payload column by
    column, so each branch reads only the payload fields it uses; ``fields``
    limits the parse (and the table) to the payload paths the job reads.
    """
    cols = ["_c0", "match_id", "message_id", "ingest_ts", "seq_num", "event_type", "e"]
    return materialize(feed_events(raw, fields=fields).select(*cols), "feed-events")


def is_type(name: str) -> Column:
    return F.col("event_type") == F.lit(name)


def is_status(state: str) -> Column:
    return is_type("MatchStatusUpdate") & (F.col("e.matchStatus.matchState.state") == F.lit(state))


def headers(events: DataFrame) -> DataFrame:
    """One row per match with a header: its earliest players-arrive status event.

    Columns: ``match_id, header_message_id, header_count, player_a, player_b,
    player_a_id, player_b_id, umpire, umpire_code, court_num, num_sets,
    header_time``. A partial aggregate per match, so a match with many headers
    is reduced map-side before the shuffle.
    """
    ms = "e.matchStatus"
    fields = F.struct(
        F.col("message_id").alias("header_message_id"),
        F.col(f"{ms}.teamAPlayer1").alias("player_a"),
        F.col(f"{ms}.teamBPlayer1").alias("player_b"),
        F.col(f"{ms}.teamAPlayersDetails.player1Id").alias("player_a_id"),
        F.col(f"{ms}.teamBPlayersDetails.player1Id").alias("player_b_id"),
        F.col(f"{ms}.umpire").alias("umpire"),
        F.col(f"{ms}.umpireCode").alias("umpire_code"),
        F.col(f"{ms}.courtNum").alias("court_num"),
        F.col(f"{ms}.numSets").alias("num_sets"),
        event_time(F.col("e.timestamp")).alias("header_time"),
    )
    agg = (
        events.where(is_status(HEADER_STATE))
        .groupBy("match_id")
        .agg(F.min_by(fields, F.struct("seq_num", "message_id")).alias("h"),
             F.count(F.lit(1)).alias("header_count"))
    )
    return agg.select("match_id", "header_count", "h.*")


def player_ids(header: DataFrame) -> DataFrame:
    """Header players read as integers after trimming: ``player_a_num``, ``player_b_num``."""
    return header.withColumn("player_a_num", int_text("player_a_id")).withColumn(
        "player_b_num", int_text("player_b_id")
    )


def winners(events: DataFrame) -> DataFrame:
    """One row per match with an end event: ``winner`` from the latest one by message number."""
    return (
        events.where(is_status(END_STATE))
        .groupBy("match_id")
        .agg(F.max_by(F.col("e.matchStatus.matchState.won"), F.col("message_id")).alias("winner"))
    )


def decided_matches(events: DataFrame) -> DataFrame:
    """Matches with a header naming two distinct integer player ids and a winner side.

    Columns: ``match_id, header_time, player_a_num, player_b_num, winner``.
    """
    h = player_ids(headers(events)).select("match_id", "header_time", "player_a_num", "player_b_num")
    h = h.where(
        F.col("player_a_num").isNotNull() & F.col("player_b_num").isNotNull()
        & (F.col("player_a_num") != F.col("player_b_num"))
    )
    w = winners(events).where(F.col("winner").isin("TeamA", "TeamB"))
    return h.join(w, "match_id")


def with_event_time(events: DataFrame) -> DataFrame:
    return events.withColumn("event_time", event_time(F.col("e.timestamp")))
