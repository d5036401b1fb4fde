"""Declared payload schema and vocabulary of the match-event feed.

The feed carries one event per message as JSON text. Every field is optional, so
the schema is declared once here instead of being inferred on every run: a
declared schema costs no extra pass over the data and keeps output columns
stable whatever a given day's feed happens to contain.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Spark DDL of the payload: 50 leaves, counting the set history array as one.
PAYLOAD_DDL = """
delayStatus STRING,
details STRUCT<pointType: STRING, scoredBy: STRING>,
eventElementType STRING,
faultType STRING,
matchStatus STRUCT<
  courtNum: BIGINT, firstServer: STRING,
  matchState: STRUCT<
    challengeEnded: STRING, evaluationStarted: STRING, locationTimestamp: STRING,
    playerId: BIGINT, state: STRING, team: STRING, treatmentEnded: STRING,
    treatmentLocation: STRING, treatmentStarted: STRING, won: STRING>,
  numSets: BIGINT, scoringType: STRING,
  teamAPlayer1: STRING, teamAPlayersDetails: STRUCT<player1Country: STRING, player1Id: STRING>,
  teamBPlayer1: STRING, teamBPlayersDetails: STRUCT<player1Country: STRING, player1Id: STRING>,
  tieBreakType: STRING, tossChooser: STRING, tossWinner: STRING,
  umpire: STRING, umpireCode: STRING, umpireCountry: STRING>,
matchTime STRING,
nextServer STRUCT<team: STRING>,
numOverrules BIGINT,
playerId BIGINT,
reason STRING,
score STRUCT<
  currentGameScore: STRUCT<gameType: STRING, pointsA: STRING, pointsB: STRING>,
  currentSetScore: STRUCT<gamesA: BIGINT, gamesB: BIGINT>,
  overallSetScore: STRUCT<setsA: BIGINT, setsB: BIGINT>,
  previousSetsScore: ARRAY<STRUCT<
    gamesA: BIGINT, gamesB: BIGINT, tieBreakScore: STRUCT<pointsA: BIGINT, pointsB: BIGINT>>>>,
seqNum BIGINT,
server STRUCT<team: STRING>,
team STRING,
time STRING,
timestamp STRING,
won STRING
"""

# Name of the field that receives the raw text of a payload that does not parse.
CORRUPT_FIELD = "_corrupt_record"

# The twelve event types of the feed, in the order the feed documents them.
EVENT_TYPES = (
    "MatchStatusUpdate",
    "PointStarted",
    "PointFault",
    "PointLet",
    "PointScored",
    "PhysioCalled",
    "CodeViolation",
    "ChallengeRequested",
    "Overrule",
    "TimeAnnouncement",
    "PlayDelayed",
    "PlayResumed",
)

# Event types that settle a serve or interrupt play between serves.
OUTCOME_TYPES = ("PhysioCalled", "PointLet", "PointFault", "PointScored")

# Team labels, match states and point types the pipelines test for.
TEAM_A = "TeamA"
TEAM_B = "TeamB"
HEADER_STATE = "PlayersArriveOnCourt"
END_STATE = "MatchEnded"
ACE = "Ace"
DOUBLE_FAULT = "DoubleFault"

# Columns of the raw feed export, in export order.
FEED_COLUMNS = ("_c0", "match_id", "message_id", "match_element", "ingest_ts")
FEED_DDL = "_c0 BIGINT, match_id STRING, message_id STRING, match_element STRING, ingest_ts TIMESTAMP"

# Columns of a live stream record.
STREAM_DDL = (
    "stream_seq BIGINT, shard_id STRING, partition_key STRING, arrival_ts TIMESTAMP, data STRING"
)


def payload_schema() -> T.StructType:
    """The declared payload schema as a StructType."""
    return T.DataType.fromDDL(PAYLOAD_DDL)


def prune_schema(schema: T.StructType, paths) -> T.StructType:
    """The part of ``schema`` holding the given dotted paths, nesting kept.

    A path that names a struct keeps the whole struct; arrays are kept whole.
    Unknown paths are an error, so a typo cannot silently read nulls.
    """
    tree: dict = {}
    for path in paths:
        node = tree
        parts = path.split(".")
        for i, part in enumerate(parts):
            if node is True:
                break
            node = node.setdefault(part, True if i == len(parts) - 1 else {})
            if i == len(parts) - 1:
                parent = tree
                for q in parts[:-1]:
                    parent = parent[q]
                parent[part] = True

    def walk(st: T.StructType, node: dict, prefix: str) -> T.StructType:
        names = {f.name: f for f in st.fields}
        for name in node:
            if name not in names:
                raise KeyError(f"payload has no field {prefix}{name}")
        out = []
        for f in st.fields:
            if f.name not in node:
                continue
            sub = node[f.name]
            if sub is True or not isinstance(f.dataType, T.StructType):
                out.append(f)
            else:
                out.append(T.StructField(f.name, walk(f.dataType, sub, f"{prefix}{f.name}."), f.nullable))
        return T.StructType(out)

    return walk(schema, tree, "")


def payload_schema_with_corrupt(fields=None) -> T.StructType:
    """The payload schema (or its part holding ``fields``) plus a text field that
    holds unparseable input."""
    schema = payload_schema() if fields is None else prune_schema(payload_schema(), fields)
    return T.StructType(schema.fields + [T.StructField(CORRUPT_FIELD, T.StringType())])


def snake_case(name: str) -> str:
    """MatchStatusUpdate -> match_status_update."""
    out = []
    for i, ch in enumerate(name):
        if ch.isupper() and i > 0:
            out.append("_")
        out.append(ch.lower())
    return "".join(out)
