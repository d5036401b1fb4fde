"""Parquet tables of the feed: the raw export, the live stream and the player register."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_match_feed(spark: SparkSession, folder: str) -> DataFrame:
    """The raw feed export: one row per received message."""
    return read_table(spark, folder, "match_feed")


def read_feed_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Records read from the live message stream, as a bounded table."""
    return read_table(spark, folder, "feed_stream")


def read_players(spark: SparkSession, folder: str) -> DataFrame:
    """The player register."""
    return read_table(spark, folder, "players")
