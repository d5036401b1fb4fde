"""Jobs that keep progress survive a stop and restart without loss or duplicates."""

from __future__ import annotations

import os
import tempfile

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from courtline.plans import ingest
from oracle import assert_same, rows_of, run_sql


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_upsert_merge_resumes_and_is_idempotent(spark, sf0001, scratch):
    raw = spark.read.parquet(os.path.join(sf0001, "match_feed.parquet"))
    times = sorted(r[0] for r in raw.select("ingest_ts").distinct().collect())
    base = os.path.join(scratch, "merge")
    # Stops in the middle of an hour lose nothing that the hour still brings.
    mid_hour = [t for t, before in zip(times[1:], times, strict=False) if t.hour == before.hour and t.date() == before.date()]
    for share in (4, 2):
        ingest.apply_hourly_batches(spark, raw, base, until=mid_hour[len(mid_hour) // share])
    half = ingest.keyed_table(spark, base).count()
    ingest.apply_hourly_batches(spark, raw, base)
    ingest.apply_hourly_batches(spark, raw, base)
    expected = run_sql(sf0001, ingest.FEED_UPSERT_MERGE_SQL)
    assert 0 < half < len(expected)
    assert_same(rows_of(ingest.keyed_table(spark, base)), expected)


def _landing(sf0001: str, scratch: str, parts: int = 3) -> tuple[str, list]:
    table = pq.read_table(os.path.join(sf0001, "feed_stream.parquet")).sort_by("stream_seq")
    step = -(-table.num_rows // parts)
    chunks = [table.slice(i * step, step) for i in range(parts)]
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    return landing, chunks


def _drop(landing: str, chunk, i: int) -> None:
    tmp = os.path.join(landing, f".part-{i}.tmp")
    pq.write_table(chunk, tmp)
    os.rename(tmp, os.path.join(landing, f"part-{i:03d}.parquet"))
