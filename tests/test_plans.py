"""What the jobs shuffle: the fields they read, once, and never the payload text."""

from __future__ import annotations

import os
import re

from courtline.plans import feed, ledgers, scores


def exchanges(df, capsys) -> list[str]:
    df.explain("formatted")
    plan = capsys.readouterr().out
    return re.findall(r"\(\d+\) Exchange\nInput \[\d+\]: \[(.*)\]", plan)


def test_set_scores_shuffle_no_payload(spark, sf0001, capsys):
    raw = spark.read.parquet(os.path.join(sf0001, "match_feed.parquet"))
    [moved] = exchanges(scores.set_score_derive(raw), capsys)
    assert "match_element" not in moved and "previousSetsScore" in moved


def test_ordered_jobs_shuffle_events_once(spark, sf0001, capsys, monkeypatch):
    raw = spark.read.parquet(os.path.join(sf0001, "match_feed.parquet"))
    stored = []
    keep = feed.bucketed
    monkeypatch.setattr(feed, "bucketed", lambda df, *args, **options: stored.append(df) or keep(df, *args, **options))
    for job in (ledgers.running_aces, ledgers.serve_number):
        result = job(raw)
        [moved] = exchanges(stored.pop(), capsys)
        assert "match_element" not in moved
        # After that, only the summaries of message ranges move.
        assert not any("message_id" in columns for columns in exchanges(result, capsys))
