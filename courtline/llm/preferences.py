"""Preference formatting: one prompt and two masked completions from a chosen and a rejected conversation.

The turns that both conversations begin with are rendered once as the prompt;
what follows in each is its completion. The mask of a completion lists the
stretches that a model should learn from: the text and end mark of assistant turns.

A null role or text counts as empty. Turns are read in order of their number,
then role, then text, and repeated rows count once. Where one side has no turns,
its completion is empty and so is the prompt; equal conversations are all
prompt.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, AFTER_ROLE, END = "<|", "|>\n", "<|end|>\n"


def _render(turns: Column) -> Column:
    return F.array_join(F.transform(turns, lambda t: F.concat(F.lit(OPEN), t["role"], F.lit(AFTER_ROLE), t["text"], F.lit(END))), "")


def _mask(turns: Column) -> Column:
    """``start`` and ``end`` (characters, end exclusive) of what assistant turns say, end mark included."""
    begin = lambda i: F.char_length(_render(F.slice(turns, 1, i)))
    spans = F.transform(turns, lambda t, i: F.struct(
        (begin(i) + F.char_length(t["role"]) + len(OPEN + AFTER_ROLE)).alias("start"), begin(i + 1).alias("end"), t["role"].alias("role")))
    return F.transform(F.filter(spans, lambda s: s["role"] == "assistant"), lambda s: F.struct(s["start"], s["end"]))


def format_preferences(turns: DataFrame) -> DataFrame:
    """One row per ``pair_id`` of ``turns`` (``pair_id``, ``side``: chosen or rejected, ``turn``, ``role``, ``text``).

    Columns: ``pair_id``, ``prompt``, ``n_prompt_turns``, and ``chosen``, ``chosen_mask``, ``rejected``, ``rejected_mask``.
    """
    said = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    of = lambda side: F.array_sort(F.collect_set(F.when(F.col("side") == side, said)))
    pairs = turns.groupBy("pair_id").agg(of("chosen").alias("c"), of("rejected").alias("r"))
    same = F.zip_with("c", "r", lambda a, b: F.coalesce((a["role"] == b["role"]) & (a["text"] == b["text"]), F.lit(False)))
    first = F.array_position(same, F.lit(False)).cast("int")
    pairs = pairs.withColumn("n", F.when(first == 0, F.size("c")).otherwise(first - 1))
    after = lambda side: F.slice(side, F.col("n") + 1, F.size(side))
    return pairs.select(
        "pair_id", _render(F.slice("c", 1, F.col("n"))).alias("prompt"), F.col("n").cast("long").alias("n_prompt_turns"),
        _render(after("c")).alias("chosen"), _mask(after("c")).alias("chosen_mask"),
        _render(after("r")).alias("rejected"), _mask(after("r")).alias("rejected_mask"))
