"""The feed's jobs on an existing CSV file: set scores, running aces and the second-serve ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.functions.sets import sets_won_strict
from courtline.plans.feed import MESSAGE_ORDER, feed_events
from courtline.plans.ledgers import START_FIELDS, second_serves
from courtline.schema import ACE
from courtline.sources.csv_export import read_feed_csv_by_name
from courtline.workspace import run_dir

SCORES_AND_ACES = "scores_and_aces"
SECOND_SERVES = "second_serves"


def scores_and_aces(events: DataFrame) -> DataFrame:
    """Every event with the sets that its history gives each side and its match's aces so far, in message order."""
    a, b = sets_won_strict(F.col("e.score.previousSetsScore"))
    rows = events.select("match_id", "message_id", "event_type", a.alias("sets_a"), b.alias("sets_b"),
                         (F.col("e.details.pointType") == ACE).cast("int").alias("ace"))
    return MESSAGE_ORDER.running_sum(rows, F.col("ace"), "total_aces").select(
        "match_id", "message_id", "event_type", "sets_a", "sets_b", "total_aces")


def process_feed_file(spark: SparkSession, path: str, base: str | None = None) -> DataFrame:
    """Read the CSV file at ``path`` by its header and write two tables under ``base``, a new run folder by default.

    ``scores_and_aces`` has a row for each event and is returned;
    ``second_serves`` has one for each serve. The file is read and parsed once
    for both. A file without ``match_id``, ``message_id`` or ``match_element``
    stops the job before it writes anything.
    """
    raw = read_feed_csv_by_name(spark, path)
    base = base or run_dir(spark, "feed-file")
    events = feed_events(raw, fields=[*START_FIELDS, "details.pointType", "score.previousSetsScore"])
    events.select("match_id", "message_id", "seq_num", "event_type", "e").write.parquet(f"{base}/events")
    events = spark.read.parquet(f"{base}/events")
    second_serves(events).write.parquet(f"{base}/{SECOND_SERVES}")
    scores_and_aces(events).write.parquet(f"{base}/{SCORES_AND_ACES}")
    return spark.read.parquet(f"{base}/{SCORES_AND_ACES}")
