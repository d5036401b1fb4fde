"""Global positions: number rows 1..n in a total order without a single-task window.

``orderBy`` range-partitions the rows so the sort runs in parallel; each row's
position is then its index inside its partition plus the row count of all
earlier partitions. The per-partition table has one row per partition, so
broadcasting it is bounded by the partition count, not by the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtline.workspace import cut_lineage


def global_position(df: DataFrame, order: list[Column], name: str = "pos") -> DataFrame:
    """Add ``name``: the row's 1-based position in ``order`` (which must break all ties)."""
    ranked = df.orderBy(*order).select(
        "*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_mono")
    )
    # Freeze partition ids and row ids before anything re-executes the sort.
    ranked = cut_lineage(ranked)
    per_part = ranked.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_mono").alias("_m0"))
    offsets = per_part.select(
        "_part", "_m0",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_before"),
    )
    out = ranked.join(F.broadcast(offsets), "_part")
    pos = (F.col("_before") + F.col("_mono") - F.col("_m0") + 1).cast("bigint")
    return out.select(*df.columns, pos.alias(name))
