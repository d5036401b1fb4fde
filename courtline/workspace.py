"""Where jobs write intermediate and output tables.

Jobs that persist tables or cut lineage write under the shared folder the
cluster names in ``spark.checkpoint.dir``. Each run takes a fresh sub-folder, so
concurrent or repeated runs never overwrite each other and nothing is deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as configured on the session."""
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/courtline/{job}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably in the shared checkpoint folder.

    Iterative jobs call this every few rounds so that plans stay short and a
    lost executor only costs the work since the last checkpoint.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def materialize(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once as parquet in a new run folder and return a scan of it.

    Used where a plan reads the same parsed rows in several branches: Spark
    prunes columns per branch, so the branches would not share one shuffle and
    would each scan and parse the raw feed again. A written table is read
    column-pruned by every branch instead, and survives executor loss.
    """
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def bucketed(df: DataFrame, keys: list[str], job: str, buckets: int | None = None, dealt: bool = False) -> DataFrame:
    """Write ``df`` once as a table bucketed by ``keys`` and return a scan of it.

    A bucketed scan is already hash-partitioned by ``keys``, so every later
    window, aggregate or join on those keys reads its bucket in place instead
    of shuffling the rows again, however many branches read the table. The
    table lives under a new run folder and is registered under a unique name.
    ``buckets`` defaults to the session's shuffle partition count. ``dealt``
    says that ``df`` is already partitioned by ``keys`` into as many partitions.
    """
    spark = df.sparkSession
    path = run_dir(spark, job)
    name = "courtline_" + path.rsplit("/", 1)[-1].replace("-", "_")
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Hash-partitioning by the bucket keys into as many partitions as buckets
    # sends each bucket to one writer: one file per bucket instead of one per
    # bucket and task.
    ((df if dealt else df.repartition(n, *keys)).write.bucketBy(n, *keys).option("path", path).saveAsTable(name))
    return spark.table(name)


class RoundState:
    """Keeps an iterative job's state from one round to the next as written tables.

    Each round's state is written as parquet to a new folder under the job's
    run folder and read back. That cuts the lineage every round (the next
    round's plan starts from a file scan, so plans do not grow with the number
    of rounds), survives executor loss, and costs one write of the (small)
    state per round.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.base = run_dir(spark, job)
        self.rounds: dict[str, int] = {}

    def keep(self, name: str, df: DataFrame) -> DataFrame:
        n = self.rounds.get(name, 0) + 1
        self.rounds[name] = n
        path = f"{self.base}/{name}/round={n}"
        df.write.parquet(path)
        return self.spark.read.parquet(path)
