"""A stored table with one row for each key, kept current by merges.

Rows lie in buckets by a hash of their key. A merge rewrites the buckets that its
rows fall into, in new folders, and leaves all others as they are. A manifest
then names the folder of every bucket; it is one small file, and until it is
there, readers and later merges see the table as it was. So a merge takes effect
whole or not at all, and reading is a plain scan: every key has one row.

One job at a time may merge into a table. Folders that no manifest names any
more are kept; they are what readers of an earlier state still read.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from courtline.workspace import materialize

BUCKET = "bucket"
_MANIFEST_DDL = "commit long, bucket int, folder string, progress string"


@dataclass(frozen=True)
class State:
    """One committed state: its number, the folder of each bucket, and how far the merged input went."""
    commit: int
    folders: dict[int, str]
    progress: str | None


class KeyedTable:
    """The table stored under ``base``.

    Of two rows with the same ``keys``, the one with the larger ``order`` (a
    tuple of columns) stays. ``buckets`` is fixed when the table is first
    written; choose it so that one bucket is a convenient size for a task.
    ``spread`` are the columns that choose the bucket, by default the keys:
    with fewer of them, rows that are read together lie together.
    """

    def __init__(self, spark: SparkSession, base: str, schema: StructType | str, keys: list[str], order: list[str], buckets: int = 64,
                 spread: list[str] | None = None):
        self.spark, self.base, self.keys, self.order, self.buckets = spark, base, keys, order, buckets
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.spread = spread or keys

    def state(self) -> State:
        """The latest committed state."""
        path = f"{self.base}/manifest"
        try:
            rows = self.spark.read.schema(_MANIFEST_DDL).option("recursiveFileLookup", "true").parquet(path)
        except Exception as error:
            if "PATH_NOT_FOUND" not in str(error):
                raise
            return State(0, {}, None)
        last = rows.agg(F.max("commit")).first()[0]
        named = rows.where(F.col("commit") == last).collect() if last else []
        return State(last or 0, {r["bucket"]: r["folder"] for r in named if r["bucket"] is not None}, named[0]["progress"] if named else None)

    def _scan(self, folders: dict[int, str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        paths = [f"{self.base}/data/{folder}/{BUCKET}={bucket}" for bucket, folder in sorted(folders.items())]
        return self.spark.read.schema(self.schema).parquet(*paths)

    def read(self) -> DataFrame:
        """The table as of the last merge."""
        return self._scan(self.state().folders)

    def read_buckets_of(self, rows: DataFrame) -> DataFrame:
        """The part of the table that lies in the same buckets as ``rows``, which hold the columns of ``spread``."""
        state, touched = self.state(), self._touched(rows.withColumn(BUCKET, self._bucket()))
        return self._scan({b: f for b, f in state.folders.items() if b in touched})

    def lookup(self, **key: object) -> DataFrame:
        """The rows with these values in the columns of ``spread``; reads one bucket."""
        wanted = self.spark.range(1).select(*(F.lit(value).alias(name) for name, value in key.items()))
        return self.read_buckets_of(wanted).where(reduce(Column.__and__, (F.col(name).eqNullSafe(value) for name, value in key.items())))

    def _bucket(self) -> Column:
        # A hash depends on the type, so rows from elsewhere are read as the table's.
        typed = (F.col(c).cast(self.schema[c].dataType) for c in self.spread)
        return F.pmod(F.xxhash64(*typed), F.lit(self.buckets)).cast("int")

    @staticmethod
    def _touched(rows: DataFrame) -> set[int]:
        """The buckets that ``rows`` fall into; there are at most ``buckets``."""
        return {r[0] for r in rows.select(BUCKET).distinct().collect()}

    def merge(self, rows: DataFrame, progress: str | None = None) -> None:
        """Insert ``rows`` and replace those that they supersede; ``progress`` is stored with the new state.

        Merging rows a second time changes nothing.
        """
        state = self.state()
        rows = rows.select(*(F.col(f.name).cast(f.dataType) for f in self.schema.fields)).withColumn(BUCKET, self._bucket())
        if state.folders:
            # Written once, because the buckets must be known before the stored rows can be read.
            rows = materialize(rows, "merge-input")
            stored = self._scan({b: f for b, f in state.folders.items() if b in self._touched(rows)})
            rows = rows.unionByName(stored.withColumn(BUCKET, self._bucket()))
        # Rows dealt out by bucket are also dealt out by bucket and key: one shuffle, one file for each bucket.
        newest = Window.partitionBy(BUCKET, *self.keys).orderBy(*(F.desc_nulls_last(c) for c in self.order))
        kept = rows.repartition(self.buckets, BUCKET).withColumn("_place", F.row_number().over(newest)).where("_place = 1").drop("_place")
        folder = uuid.uuid4().hex[:12]
        kept.write.partitionBy(BUCKET).parquet(f"{self.base}/data/{folder}")
        written = self._touched(self.spark.read.schema(f"{BUCKET} int").parquet(f"{self.base}/data/{folder}"))
        self._commit(State(state.commit + 1, state.folders | dict.fromkeys(written, folder), progress))

    def _commit(self, state: State) -> None:
        named = [(state.commit, b, f, state.progress) for b, f in state.folders.items()] or [(state.commit, None, None, state.progress)]
        self.spark.createDataFrame(named, _MANIFEST_DDL).coalesce(1).write.parquet(f"{self.base}/manifest/{uuid.uuid4().hex[:12]}")
