"""Jobs whose work includes writing tables leave the tables they promise."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from courtline.plans import ingest, ledgers, scores
from oracle import assert_same, rows_of


def _feed(spark, folder):
    return spark.read.parquet(os.path.join(folder, "match_feed.parquet"))


def test_validate_writes_valid_and_quarantine_tables(spark, sf0001):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    raw = _feed(spark, sf0001)
    status = {r._c0: r.status for r in ingest.feed_validate(spark, raw, base).collect()}
    valid = spark.read.parquet(f"{base}/validated")
    quarantine = spark.read.parquet(f"{base}/quarantine")
    assert valid.count() + quarantine.count() == raw.count() == len(status)
    assert "payload" in valid.columns and valid.where(F.col("payload").isNull()).count() == 0
    assert {r.status for r in quarantine.select("status").distinct().collect()} <= {
        "bad_message_id", "bad_payload", "unknown_event", "missing_seq", "repeat"}
    # Quarantined rows keep the raw columns unchanged.
    assert_same(rows_of(quarantine.select("_c0", "match_id", "message_id", "match_element", "ingest_ts")),
                [tuple(r) for r in raw.join(quarantine.select("_c0"), "_c0")
                 .select("_c0", "match_id", "message_id", "match_element", "ingest_ts").collect()])


def test_curated_table_keeps_each_match_in_one_folder(spark, sf0001):
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "curated")
    ingest.feed_curate(spark, _feed(spark, sf0001), buckets=4, path=path)
    table = spark.read.parquet(path)
    folders = table.groupBy("match_id").agg(F.countDistinct("match_bucket").alias("n"))
    assert folders.where("n > 1").count() == 0
    assert "payload" in table.columns


def test_match_feed_job_writes_both_outputs(spark, sf0001):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    raw = _feed(spark, sf0001)
    ingest.match_feed_job(spark, raw, base)
    assert_same(rows_of(spark.read.parquet(f"{base}/serve_number")), rows_of(ledgers.serve_number(raw)))
    assert_same(rows_of(spark.read.parquet(f"{base}/set_score_repair")), rows_of(scores.set_score_repair(raw)))


def test_sorted_export_files_in_name_order_hold_the_order(spark, sf0001):
    import pyarrow.parquet as pq

    from oracle import run_sql

    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "sorted")
    ingest.sorted_feed_export(spark, _feed(spark, sf0001), path=path)
    files = sorted(f for f in os.listdir(path) if f.endswith(".parquet"))
    order = [c for f in files for c in pq.read_table(os.path.join(path, f), columns=["_c0"]).column("_c0").to_pylist()]
    want = [r[0] for r in run_sql(sf0001, "SELECT _c0 FROM match_feed ORDER BY match_id, "
                                          "TRY_CAST(trim(message_id) AS BIGINT) ASC NULLS LAST, ingest_ts, _c0")]
    assert order == want


def test_dedup_table_holds_the_kept_rows(spark, sf0001):
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "dedup")
    raw = _feed(spark, sf0001)
    ingest.feed_dedup(spark, raw, path=path)
    table = spark.read.parquet(path)
    assert table.where("_c0 <> kept_c0").count() == 0
    assert table.groupBy("match_id", "message_id").count().where("count > 1").count() == 0
    assert "match_element" in table.columns
