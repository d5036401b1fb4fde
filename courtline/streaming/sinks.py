"""Exactly-once sinks for stream jobs and the compacted views read from them.

A *changelog* sink writes each micro-batch's output rows to its own folder
``<path>/_batch=<id>`` with overwrite. Spark commits a batch to the query's
checkpoint only after the sink returns, so a batch replayed after a crash
rewrites the same folder: nothing is lost and nothing is stored twice. The
current table is the compacted view: per key, the row from the latest batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtline.keyed_table import KeyedTable

BATCH = "_batch"

#: Map and timer state needs RocksDB. Timers ask for batches without end, so a run over what is there takes only those with data.
STATEFUL = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}


def changelog_writer(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` sink writing each batch to ``<path>/_batch=<id>``.

    The only files it ever replaces are a batch folder it wrote itself for the
    same batch id, when Spark replays an uncommitted batch after a failure.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/{BATCH}={batch_id}")

    return write


def upsert_writer(table: KeyedTable) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` sink merging each batch's rows into ``table``, whose ``order`` is the column ``_batch``.

    The table records the batch with the rows, so a batch that Spark replays is not merged again.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        done = table.state().progress
        if done is None or int(done) < batch_id:
            table.merge(batch.withColumn(BATCH, F.lit(batch_id)), str(batch_id))

    return write


def run_to_end(stream_df: DataFrame, checkpoint: str, *, sink: Callable | None = None,
               output_mode: str = "append", fmt: str | None = None, path: str | None = None,
               partition_by: list[str] | None = None, query_name: str | None = None, rocksdb: bool = False) -> None:
    """Run a stream over everything available now, then stop.

    Progress and state live under ``checkpoint``; running again with the same
    checkpoint continues after the last committed batch. ``rocksdb`` gives this
    stream the settings that map and timer state needs.
    """
    w = stream_df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    if query_name:
        w = w.queryName(query_name)
    if sink is not None:
        w = w.foreachBatch(sink)
    else:
        w = w.format(fmt or "parquet").option("path", path)
        if partition_by:
            w = w.partitionBy(*partition_by)
    conf = stream_df.sparkSession.conf
    before = {name: conf.get(name, None) for name in STATEFUL} if rocksdb else {}
    for name in before:
        conf.set(name, STATEFUL[name])
    try:
        # A stream keeps the settings that it starts with.
        q = w.trigger(availableNow=True).start()
    finally:
        for name, value in before.items():
            conf.unset(name) if value is None else conf.set(name, value)
    q.awaitTermination()


def read_changelog(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    reader = spark.read
    if schema:
        reader = reader.schema(f"{schema}, {BATCH} BIGINT")
    return reader.parquet(path)


def compacted(log: DataFrame, keys: list[str]) -> DataFrame:
    """One row per ``keys``: the row from the latest batch that wrote the key."""
    w = Window.partitionBy(*keys)
    latest = log.withColumn("_last", F.max(BATCH).over(w))
    return latest.where(F.col(BATCH) == F.col("_last")).drop("_last", BATCH)
