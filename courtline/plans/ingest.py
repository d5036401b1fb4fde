"""Ingest jobs: export and read the feed, infer and parse payloads, validate and deduplicate.

These jobs work on raw feed rows (every delivery, repeats included) and are the
front door for everything else: the curated table they can write is what the
match-level jobs would read in production instead of the raw export.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtline.functions.flatten import flatten_struct, leaf_columns
from courtline.functions.payload import (
    event_time, int_text, parse_flagged, parse_strict, parsed_ok, with_payload,
)
from courtline.functions.schema_infer import contains, infer_json_schema, schema_of_sample, schema_table
from courtline.keyed_table import KeyedTable
from courtline.operators.encode import one_hot
from courtline.plans.feed import feed_events, keyed, latest_copies, latest_per_key
from courtline.plans.feed_sql import FEED_EVENTS, QUOTE_FIX, event_time as sql_event_time, js, jn
from courtline.plans.ledgers import SERVE_NUMBER_COLUMNS, outcome_rows
from courtline.plans.scores import repair_scores
from courtline.schema import CORRUPT_FIELD, EVENT_TYPES, payload_schema
from courtline.sources.csv_export import (
    feed_columns, read_csv_strings, read_feed_csv_typed, write_csv,
)
from courtline.sources.tables import read_match_feed
from courtline.workspace import run_dir

# ----------------------------------------------------------------------- CSV scans


def export_feed_csv(spark: SparkSession, raw: DataFrame) -> str:
    """Write the raw feed as a CSV export in a new run folder; returns its path."""
    path = run_dir(spark, "feed-csv")
    write_csv(raw.select(*feed_columns()), path)
    return path


def csv_scan_strings(spark: SparkSession, raw: DataFrame) -> DataFrame:
    """Export the feed as CSV and read it back with every column as text."""
    path = export_feed_csv(spark, raw)
    return read_csv_strings(spark, path, feed_columns())


def csv_scan_typed(spark: SparkSession, raw: DataFrame) -> DataFrame:
    """Export the feed as CSV and read it back with declared column types."""
    path = export_feed_csv(spark, raw)
    return read_feed_csv_typed(spark, path)


CSV_SCAN_TYPED_SQL = """
SELECT _c0, match_id, TRY_CAST(trim(message_id) AS BIGINT) AS message_id, match_element, ingest_ts
FROM match_feed
"""

# ---------------------------------------------------------------- payload schema


def payload_schema_infer(raw: DataFrame) -> DataFrame:
    """The merged schema of every payload, one row per leaf: ``path, type``."""
    schema = infer_json_schema(raw, "match_element")
    return schema_table(raw.sparkSession, schema)


SAMPLE_TYPES = ("PointStarted", "PointScored", "MatchStatusUpdate")


def payload_schema_for_type(raw: DataFrame, event_types=SAMPLE_TYPES) -> DataFrame:
    """For each event type, the schema of the first payload (smallest ``_c0``) whose
    text names the type and parses as a JSON object.

    One pass finds the sample row of every type; only those few payloads reach
    the driver, where ``schema_of_json`` describes them.
    """
    spark = raw.sparkSession
    ok = parsed_ok(F.col("match_element"), parse_flagged("match_element"))
    firsts = raw.agg(*[
        F.min(F.when(contains("match_element", t) & ok, F.col("_c0"))).alias(f"t{i}")
        for i, t in enumerate(event_types)
    ]).first()
    rows = []
    for i, t in enumerate(event_types):
        c0 = firsts[f"t{i}"]
        if c0 is None:
            raise ValueError(f"no payload names event type {t!r}")
        text = raw.where(F.col("_c0") == F.lit(c0)).select("match_element").first()[0]
        rows.append((t, int(c0), schema_of_sample(spark, text)))
    return spark.createDataFrame(rows, "event_type string, sample_c0 bigint, schema string")


# -------------------------------------------------------------------- parsing


def json_parse_lenient(raw: DataFrame) -> DataFrame:
    """Every row with its payload parsed into one column per leaf, plus ``parsed``."""
    p = with_payload(raw.select("_c0", "match_id", "message_id", "match_element"), "match_element", "p")
    p = p.withColumn("parsed", F.col("p").isNotNull())
    return p.select("_c0", "match_id", "message_id",
                    *leaf_columns(F.col("p"), payload_schema()), "parsed")


def json_parse_strict(raw: DataFrame) -> DataFrame:
    """Every row's payload parsed strictly: the job fails at the first payload that is
    not a JSON object (truncated text, Python literals)."""
    p = raw.select("_c0", "match_id", "message_id", parse_strict("match_element").alias("p"))
    # True for every row, and needs the parsed payload: without it an action that
    # reads no payload column, such as count(), would skip the check.
    p = p.where(F.hash("p") >= F.lit(-2**31))
    return p.select("_c0", "match_id", "message_id", *leaf_columns(F.col("p"), payload_schema()))


def payload_text_search(raw: DataFrame, needle: str = "Ace") -> DataFrame:
    """Rows whose raw payload text contains ``needle`` (case-sensitive), anywhere."""
    return raw.where(contains("match_element", needle)).select("_c0", "match_id", "message_id")


PAYLOAD_TEXT_SEARCH_SQL = """
SELECT _c0, match_id, message_id FROM match_feed WHERE contains(match_element, 'Ace')
"""


def flatten_feed(raw: DataFrame) -> DataFrame:
    """Every row with its payload expanded into ``match_element_<path>`` columns."""
    p = with_payload(raw, "match_element", "match_element")
    return flatten_struct(p, "match_element", sep="_",
                          keep=["_c0", "match_id", "message_id", "ingest_ts"])


def flatten_payload(raw: DataFrame) -> DataFrame:
    """Row keys plus the payload expanded into one column per leaf path, no prefix."""
    p = with_payload(raw.select("match_id", "message_id", "match_element"), "match_element", "match_element")
    return flatten_struct(p, "match_element", prefix="", sep="_", keep=["match_id", "message_id"])


# --------------------------------------------------------------------- one-hot

def one_hot_event_types(raw: DataFrame) -> DataFrame:
    """Each feed event with indicator columns for every event type and scorer in the data."""
    ev = feed_events(raw, fields=["details.scoredBy"]).select(
        "match_id", "message_id", F.col("event_type").alias("eventElementType"),
        F.col("e.details.scoredBy").alias("scoredBy"),
    )
    return one_hot(ev, ["eventElementType", "scoredBy"], ["eventElementType", "details_scoredBy"])


# -------------------------------------------------------------------- export


def sort_keys():
    msg = int_text("message_id")
    return [F.col("match_id").asc(), msg.asc_nulls_last(), F.col("ingest_ts").asc(), F.col("_c0").asc()]


def sorted_feed_export(spark: SparkSession, raw: DataFrame, path: str | None = None) -> DataFrame:
    """Write the feed sorted by match, numeric message number, receive time and row index.

    ``orderBy`` range-partitions the rows, so the sort runs in parallel and the
    files, read in name order, hold the global order. ``sort_pos`` is then read
    back from the files: each row's index inside its file plus the row count of
    the files before it (a table with one row per file, so it is tiny).
    """
    path = path or run_dir(spark, "sorted-feed")
    raw.orderBy(*sort_keys()).write.parquet(path)
    files = spark.read.parquet(path).select(
        "_c0", "match_id", "message_id",
        F.col("_metadata.file_name").alias("_file"), F.col("_metadata.row_index").alias("_row"),
    )
    per_file = files.groupBy("_file").agg(F.count(F.lit(1)).alias("_n"))
    offsets = per_file.select(
        "_file",
        F.coalesce(F.sum("_n").over(Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_before"),
    )
    out = files.join(F.broadcast(offsets), "_file")
    return out.select("_c0", "match_id", "message_id",
                      (F.col("_before") + F.col("_row") + 1).cast("bigint").alias("sort_pos"))


SORTED_FEED_EXPORT_SQL = """
SELECT _c0, match_id, message_id,
       CAST(row_number() OVER (ORDER BY match_id, TRY_CAST(trim(message_id) AS BIGINT) ASC NULLS LAST,
                               ingest_ts, _c0) AS BIGINT) AS sort_pos
FROM match_feed
"""

# ----------------------------------------------------------------- validation

STATUSES = ("bad_message_id", "bad_payload", "unknown_event", "missing_seq", "repeat", "valid")


def validation_status(raw: DataFrame) -> DataFrame:
    """Every raw row with ``status``, its first failing rule, and the parsed payload ``p``.

    A repeat is a row for which an earlier-received row (``ingest_ts``, then
    ``_c0``) has the same match, message number and identical text; ranking
    within that key finds them without a self-join.
    """
    msg = int_text("message_id")
    df = raw.withColumn("_msg", msg).withColumn("_pf", parse_flagged("match_element"))
    ok = parsed_ok(F.col("match_element"), F.col("_pf"))
    w = Window.partitionBy("match_id", "_msg", "match_element").orderBy("ingest_ts", "_c0")
    df = df.withColumn("_copy", F.row_number().over(w))
    etype = F.col("_pf.eventElementType")
    status = (
        F.when(F.col("_msg").isNull(), F.lit("bad_message_id"))
        .when(~ok, F.lit("bad_payload"))
        .when(etype.isNull() | ~etype.isin(*EVENT_TYPES), F.lit("unknown_event"))
        .when(F.col("_pf.seqNum").isNull(), F.lit("missing_seq"))
        .when(F.col("_copy") > 1, F.lit("repeat"))
        .otherwise(F.lit("valid"))
    )
    return df.withColumn("status", status).withColumn(
        "p", F.col("_pf").dropFields(CORRUPT_FIELD)
    ).drop("_pf", "_copy")


def feed_validate(spark: SparkSession, raw: DataFrame, base: str | None = None) -> DataFrame:
    """Validate every row; write valid rows (parsed) and quarantined rows (with their
    status) as two tables under ``base`` (a new run folder by default), and return
    ``_c0, match_id, message_id, status`` for all."""
    base = base or run_dir(spark, "feed-validate")
    checked = validation_status(raw)
    checked.where(F.col("status") == "valid").select(
        "_c0", "match_id", "message_id", F.col("_msg").alias("message_number"), "ingest_ts",
        F.col("p").alias("payload"),
    ).write.parquet(f"{base}/validated")
    checked.where(F.col("status") != "valid").select(*feed_columns(), "status").write.parquet(
        f"{base}/quarantine"
    )
    good = spark.read.parquet(f"{base}/validated").select(
        "_c0", "match_id", "message_id", F.lit("valid").alias("status")
    )
    bad = spark.read.parquet(f"{base}/quarantine").select("_c0", "match_id", "message_id", "status")
    return good.unionByName(bad)


_RAW_PARSED_SQL = f"""
WITH r AS (
  SELECT _c0, match_id, message_id, match_element, ingest_ts,
         TRY_CAST(trim(message_id) AS BIGINT) AS msg,
         CASE WHEN json_type(TRY_CAST({QUOTE_FIX.format(text='match_element')} AS JSON)) = 'OBJECT'
              THEN TRY_CAST({QUOTE_FIX.format(text='match_element')} AS JSON) END AS j
  FROM match_feed
)"""

FEED_VALIDATE_SQL = _RAW_PARSED_SQL + f"""
SELECT _c0, match_id, message_id,
  CASE WHEN msg IS NULL THEN 'bad_message_id'
       WHEN j IS NULL THEN 'bad_payload'
       WHEN {js('eventElementType')} IS NULL OR {js('eventElementType')} NOT IN ({", ".join(f"'{t}'" for t in EVENT_TYPES)})
         THEN 'unknown_event'
       WHEN {jn('seqNum')} IS NULL THEN 'missing_seq'
       WHEN row_number() OVER (PARTITION BY match_id, msg, match_element ORDER BY ingest_ts, _c0) > 1
         THEN 'repeat'
       ELSE 'valid' END AS status
FROM r
"""

# ------------------------------------------------------------------- dedup


def dedup_summary(raw: DataFrame) -> DataFrame:
    """One row per (match_id, message_id) with the kept copy and copy statistics."""
    k = keyed(raw)
    order = F.struct("ingest_ts", "_c0")
    return k.groupBy("match_id", "message_id").agg(
        F.max_by("_c0", order).alias("kept_c0"),
        F.count(F.lit(1)).alias("copies"),
        (F.count_distinct("match_element")
         + F.max(F.col("match_element").isNull().cast("int"))).cast("bigint").alias("distinct_payloads"),
        F.min("ingest_ts").alias("first_ingest_ts"),
        F.max("ingest_ts").alias("last_ingest_ts"),
    )


def feed_dedup(spark: SparkSession, raw: DataFrame, path: str | None = None) -> DataFrame:
    """Collapse repeated deliveries to the latest copy per match message and write them
    as a table, with copy counts; returns the per-key summary read from that table."""
    path = path or run_dir(spark, "feed-dedup")
    kept = latest_copies(raw).drop("message_text")
    stats = dedup_summary(raw)
    kept.join(stats, ["match_id", "message_id"]).write.parquet(path)
    return spark.read.parquet(path).select(
        "match_id", "message_id", "kept_c0", "copies", "distinct_payloads",
        "first_ingest_ts", "last_ingest_ts",
    )


FEED_DEDUP_SQL = """
WITH k AS (
  SELECT *, TRY_CAST(trim(message_id) AS BIGINT) AS msg FROM match_feed
  WHERE TRY_CAST(trim(message_id) AS BIGINT) IS NOT NULL
)
SELECT match_id, msg AS message_id, arg_max(_c0, (ingest_ts, _c0)) AS kept_c0, count(*) AS copies,
       count(DISTINCT match_element) + max(CASE WHEN match_element IS NULL THEN 1 ELSE 0 END) AS distinct_payloads,
       min(ingest_ts) AS first_ingest_ts, max(ingest_ts) AS last_ingest_ts
FROM k GROUP BY match_id, msg
"""

# ------------------------------------------------------------------- curate


def curated_events(raw: DataFrame) -> DataFrame:
    """Feed events that parsed, with the main fields lifted out and the payload kept."""
    ev = feed_events(raw).where(F.col("e").isNotNull())
    return ev.select(
        "match_id", "message_id", "seq_num", "event_type",
        event_time(F.col("e.timestamp")).alias("event_time"),
        F.col("e.server.team").alias("server_team"),
        F.col("e.details.scoredBy").alias("scored_by"),
        F.col("e.details.pointType").alias("point_type"),
        "ingest_ts", F.col("e").alias("payload"),
    )


CURATED_COLUMNS = ("match_id", "message_id", "seq_num", "event_type", "event_time", "server_team",
                   "scored_by", "point_type", "ingest_ts")


def feed_curate(spark: SparkSession, raw: DataFrame, buckets: int = 64, path: str | None = None) -> DataFrame:
    """Write the curated event table, parsed once, with each match's events together.

    Rows go to folder ``match_bucket=<hash of match_id mod buckets>``, so a
    reader looking for one match opens one folder, and the folder count stays
    fixed however many matches there are. Writers are split by match bucket
    *and* message range, so a very long match is written by many tasks (into
    the same folder), and each file is sorted by match and message.
    """
    path = path or run_dir(spark, "curated-feed")
    cur = curated_events(raw).withColumn("match_bucket", F.pmod(F.xxhash64("match_id"), F.lit(buckets)))
    span = F.floor(F.col("message_id") / F.lit(65_536))
    (cur.repartition("match_bucket", span).sortWithinPartitions("match_id", "message_id")
     .write.partitionBy("match_bucket").parquet(path))
    return spark.read.parquet(path).select(*CURATED_COLUMNS)


FEED_CURATE_SQL = FEED_EVENTS + f"""
SELECT match_id, message_id, seq_num, event_type, {sql_event_time(js('timestamp'))} AS event_time,
       {js('server.team')} AS server_team, {js('details.scoredBy')} AS scored_by,
       {js('details.pointType')} AS point_type, ingest_ts
FROM fe2 WHERE j IS NOT NULL
"""

# ------------------------------------------------------------- upsert merge

MESSAGE_TABLE_DDL = "match_id string, message_id long, kept_c0 long, ingest_ts timestamp, match_element string"


def message_table(spark: SparkSession, base: str, buckets: int = 64) -> KeyedTable:
    """The table of messages under ``base``: for each match and message number the latest-received row."""
    return KeyedTable(spark, base, MESSAGE_TABLE_DDL, ["match_id", "message_id"], ["ingest_ts", "kept_c0"], buckets)


def apply_hourly_batches(spark: SparkSession, raw: DataFrame, base: str, until=None) -> None:
    """Merge the feed's rows that are not merged yet into the message table at ``base``.

    Batches are UTC hours of ``ingest_ts``; those received before ``until`` (all
    when None) are due. All due batches go in one merge, which gives the same
    table as one merge for each and rewrites every bucket once at most. The merge
    records the last row it took, in order of receipt, in the same step that
    puts it into effect. A restart goes on after that row, also in the middle of
    an hour, and a merge that was cut off is as if it had never begun.
    """
    rows = keyed(raw).select("match_id", "message_id", F.col("_c0").alias("kept_c0"), "ingest_ts", "match_element")
    received = F.struct(F.unix_micros("ingest_ts").alias("at"), F.col("kept_c0").alias("row"))
    if until is not None:
        rows = rows.where(F.col("ingest_ts") < F.lit(until))
    table = message_table(spark, base)
    if done := table.state().progress:
        at, row = map(int, done.split(":"))
        rows = rows.where(received > F.struct(F.lit(at).alias("at"), F.lit(row).alias("row")))
    last = rows.agg(F.max(received)).first()[0]
    if last is not None:
        table.merge(rows, f"{last['at']}:{last['row']}")


def keyed_table(spark: SparkSession, base: str) -> DataFrame:
    """The merged messages: one stored row for each match and message number."""
    return message_table(spark, base).read()


def feed_upsert_merge(spark: SparkSession, raw: DataFrame, base: str | None = None) -> DataFrame:
    """Apply the feed in hourly batches as upserts into a keyed message table and
    return the final table. Calling again with the same ``base`` resumes after
    the batches already applied."""
    base = base or run_dir(spark, "feed-upsert")
    apply_hourly_batches(spark, raw, base)
    return keyed_table(spark, base)


FEED_UPSERT_MERGE_SQL = """
WITH k AS (
  SELECT *, TRY_CAST(trim(message_id) AS BIGINT) AS msg FROM match_feed
  WHERE TRY_CAST(trim(message_id) AS BIGINT) IS NOT NULL
)
SELECT match_id, msg AS message_id, _c0 AS kept_c0, ingest_ts, match_element FROM k
QUALIFY row_number() OVER (PARTITION BY match_id, msg ORDER BY ingest_ts DESC, _c0 DESC) = 1
"""


# ------------------------------------------------------------ the CSV job


def match_feed_job(spark: SparkSession, raw: DataFrame, base: str | None = None) -> DataFrame:
    """From the CSV export: parse once, write the serve-number ledger and the repaired
    set scores as two tables, and return the ledger.

    The parsed events are written once to the run folder and both outputs read
    that table, so payloads are not parsed twice and the two writes do not
    recompute the CSV scan.
    """
    base = base or run_dir(spark, "match-feed-job")
    csv_path = export_feed_csv(spark, raw)
    typed = read_feed_csv_typed(spark, csv_path).withColumn("message_id", F.col("message_id").cast("string"))
    events = feed_events(typed)
    events.write.parquet(f"{base}/events")
    parsed = spark.read.parquet(f"{base}/events")
    outcome_rows(parsed, serve_numbers=True).select(*SERVE_NUMBER_COLUMNS).write.parquet(f"{base}/serve_number")
    repair_scores(parsed).write.parquet(f"{base}/set_score_repair")
    return spark.read.parquet(f"{base}/serve_number")


# ------------------------------------------------------------- jobs over tables

def csv_scan_strings_job(spark, folder: str) -> DataFrame:
    return csv_scan_strings(spark, read_match_feed(spark, folder))


def csv_scan_typed_job(spark, folder: str) -> DataFrame:
    return csv_scan_typed(spark, read_match_feed(spark, folder))


def payload_schema_infer_job(spark, folder: str) -> DataFrame:
    return payload_schema_infer(read_match_feed(spark, folder))


def payload_schema_for_type_job(spark, folder: str) -> DataFrame:
    return payload_schema_for_type(read_match_feed(spark, folder))


def json_parse_lenient_job(spark, folder: str) -> DataFrame:
    return json_parse_lenient(read_match_feed(spark, folder))


def json_parse_strict_job(spark, folder: str) -> DataFrame:
    return json_parse_strict(read_match_feed(spark, folder))


def payload_text_search_job(spark, folder: str) -> DataFrame:
    return payload_text_search(read_match_feed(spark, folder))


def flatten_feed_job(spark, folder: str) -> DataFrame:
    return flatten_feed(read_match_feed(spark, folder))


def flatten_payload_job(spark, folder: str) -> DataFrame:
    return flatten_payload(read_match_feed(spark, folder))


def one_hot_event_types_job(spark, folder: str) -> DataFrame:
    return one_hot_event_types(read_match_feed(spark, folder))


def sorted_feed_export_job(spark, folder: str) -> DataFrame:
    return sorted_feed_export(spark, read_match_feed(spark, folder))


def feed_validate_job(spark, folder: str) -> DataFrame:
    return feed_validate(spark, read_match_feed(spark, folder))


def feed_dedup_job(spark, folder: str) -> DataFrame:
    return feed_dedup(spark, read_match_feed(spark, folder))


def feed_curate_job(spark, folder: str) -> DataFrame:
    return feed_curate(spark, read_match_feed(spark, folder))


def feed_upsert_merge_job(spark, folder: str) -> DataFrame:
    return feed_upsert_merge(spark, read_match_feed(spark, folder))


def match_feed_job_run(spark, folder: str) -> DataFrame:
    return match_feed_job(spark, read_match_feed(spark, folder))


# The CSV job returns the serve-number ledger of the same data.
from courtline.plans.ledgers import SERVE_NUMBER_SQL as MATCH_FEED_JOB_SQL
