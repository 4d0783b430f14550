"""Structured Streaming jobs over live messages.

Every job reads a streaming DataFrame of live messages (``msg_id,
event_time, ingest_time, source, value``) from any source, keeps its
progress in a checkpoint folder and can be stopped and restarted from it.

Redelivered copies of a message share ``msg_id``.  The id of every message
stays in the query's state, about 20 bytes each on the executors' disks, so a
copy is recognised however long after the first delivery it comes, and no
message is ever too late however old its times are.

Outputs are written from ``foreachBatch`` into folders keyed by the batch id
with dynamic partition overwrite: when a batch is replayed after a failure
it rewrites exactly its own files, so nothing is lost or written twice.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, LongType, StringType, TimestampType

from erawise import N_FEATURES
from erawise.functions.format import window_label
from erawise.operators import records as rec
from erawise.plans.live import LABEL_PREFIX, WINDOW, report_line
from erawise.sinks.text import SHARDS, dealt_shard, fill_missing_shards, shard_column
from erawise.streaming.batches import BATCH_ID, Snapshots, overwrite, read_output, schema_of, start_query

FINAL_AFTER = "7 days"
MESSAGE_COLUMNS = ("msg_id", "event_time", "ingest_time", "source")

# Output tables as the jobs write them (partition columns last).
RECORDS_SCHEMA = schema_of(
    ("msg_id", LongType()), ("event_time", TimestampType()), ("ingest_time", TimestampType()),
    ("source", StringType()), ("id", StringType()), ("era", StringType()), ("data_type", StringType()),
    ("features", ArrayType(DoubleType())), ("target", IntegerType()), (BATCH_ID, IntegerType()))
QUARANTINE_SCHEMA = schema_of(("msg_id", LongType()), ("value", StringType()), ("reason", StringType()),
                              (BATCH_ID, IntegerType()))
ERA_MEANS_SCHEMA = schema_of(("era", StringType()), ("lines", LongType()), ("means", ArrayType(DoubleType())))
REPORT_SCHEMA = schema_of(
    ("window_start", TimestampType()), ("window_end", TimestampType()), ("window_label", StringType()),
    ("era", StringType()), ("lines", LongType()), ("means", ArrayType(DoubleType())), (BATCH_ID, IntegerType()))
MANIFEST_SCHEMA = schema_of(
    ("msg_id", LongType()), ("window_start", TimestampType()), ("window_end", TimestampType()),
    ("window_label", StringType()), ("value", StringType()), ("shard", IntegerType()), ("batch", IntegerType()))


def unique_messages(stream: DataFrame) -> DataFrame:
    """Drop redelivered copies of a message, across micro-batches and however late they come."""
    return stream.dropDuplicates(["msg_id"])


# -- typed records and quarantine -------------------------------------------

def start_records_ingest(stream: DataFrame, records_dir: str, quarantine_dir: str,
                         checkpoint: str, trigger: dict | None = None,
                         state_partitions: int | None = None) -> StreamingQuery:
    """Parse live messages into an appended records table and a quarantine.

    Records hold ``msg_id, event_time, ingest_time, source`` and the parsed
    record; the quarantine holds ``msg_id, value, reason``.
    """
    parsed = rec.parse_lines(unique_messages(stream), keep=MESSAGE_COLUMNS + ("value",))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.withColumn(BATCH_ID, F.lit(batch_id)).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            overwrite(rec.accepted(batch).drop("value")).partitionBy(BATCH_ID).parquet(records_dir)
            overwrite(rec.rejected(batch).select("msg_id", "value", "reason", BATCH_ID)) \
                .partitionBy(BATCH_ID).parquet(quarantine_dir)
        finally:
            batch.unpersist()

    return start_query(parsed, "live_records_ingest", checkpoint, write, "append", trigger, state_partitions)


def read_records(spark: SparkSession, records_dir: str) -> DataFrame:
    """The ingested records table, without its batch bookkeeping."""
    return read_output(spark, records_dir, RECORDS_SCHEMA).drop(BATCH_ID)


def read_quarantine(spark: SparkSession, quarantine_dir: str) -> DataFrame:
    """The quarantined messages: ``msg_id, value, reason``."""
    return read_output(spark, quarantine_dir, QUARANTINE_SCHEMA).drop(BATCH_ID)


# -- running per-era means --------------------------------------------------

def start_era_means(stream: DataFrame, table_dir: str, checkpoint: str,
                    trigger: dict | None = None,
                    n_features: int = N_FEATURES, state_partitions: int | None = None) -> StreamingQuery:
    """Keep per-era feature means of accepted messages current in a table.

    Running sums per era live in the streaming state; each micro-batch emits
    only the eras it changed, and those rows are upserted into the table by
    writing a new snapshot (previous snapshot with the changed eras
    replaced).  The table has one row per era, so snapshots stay small.
    """
    parsed = rec.parse_lines(unique_messages(stream).select("value"))
    sums = [F.sum(F.col("features")[i]).alias(f"s{i}") for i in range(n_features)]
    running = rec.accepted(parsed).groupBy("era").agg(F.count(F.lit(1)).alias("lines"), *sums)
    current = running.select("era", "lines", F.array(
        *[F.col(f"s{i}") / F.col("lines") for i in range(n_features)]).alias("means"))
    snapshots = Snapshots(f"{table_dir}/snapshots", ERA_MEANS_SCHEMA)

    def upsert(changed: DataFrame, batch_id: int) -> None:
        # The changed rows feed both sides of the merge; compute the batch once.
        changed = changed.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            previous = snapshots.latest(changed.sparkSession, before=batch_id)
            snapshots.write(previous.join(changed.select("era"), "era", "left_anti").unionByName(changed), batch_id)
        finally:
            changed.unpersist()

    return start_query(current, "live_era_means", checkpoint, upsert, "update", trigger, state_partitions)


def read_era_means(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current per-era means table: ``era, lines, means``."""
    return Snapshots(f"{table_dir}/snapshots", ERA_MEANS_SCHEMA).latest(spark)


# -- per-window report, written once each window is final ------------------

def start_window_report(stream: DataFrame, out_dir: str, checkpoint: str,
                        trigger: dict | None = None, final_after: str = FINAL_AFTER,
                        n_features: int = N_FEATURES, state_partitions: int | None = None) -> StreamingQuery:
    """Per one-day window and era, the mean vector of accepted messages.

    A window is final once an event time ``final_after`` past its end has been
    seen (the event-time watermark); only then is it written, once, as typed
    rows under ``<out_dir>/table`` and as report lines in three shards under
    ``<out_dir>/lines/window_start_ms=.../window_label=.../shard=k``.
    Messages arriving after their window was final are left out.
    """
    zone = stream.sparkSession.conf.get("spark.sql.session.timeZone")
    # Watermark on the last moment of each message's window, so that no message is late while
    # its window is open.  One more window covers the rest of the day that closes it.
    window = F.window("event_time", WINDOW)
    timed = (stream.where(F.col("event_time").isNotNull()).withColumn("_window", window)
             .withColumns({"_start": F.col("_window.start"),
                           "_last": F.col("_window.end") - F.expr("INTERVAL 1 MILLISECOND")})
             .withWatermark("_last", f"{final_after} {WINDOW}")
             .dropDuplicates(["msg_id", "_last"]))
    parsed = rec.parse_lines(timed, keep=["_start", "_last"])
    sums = [F.sum(F.col("features")[i]).alias(f"s{i}") for i in range(n_features)]
    windows = (rec.accepted(parsed).groupBy("_last", "_start", "era")
               .agg(F.count(F.lit(1)).alias("lines"), *sums))
    report = windows.select(
        F.col("_start").alias("window_start"),
        (F.col("_last") + F.expr("INTERVAL 1 MILLISECOND")).alias("window_end"),
        "era", "lines",
        F.array(*[F.col(f"s{i}") / F.col("lines") for i in range(n_features)]).alias("means"))

    def write(final: DataFrame, batch_id: int) -> None:
        rows = final.withColumn("window_label", window_label(
            LABEL_PREFIX, F.col("window_start"), F.col("window_end"), zone))
        rows = rows.select("window_start", "window_end", "window_label", "era", "lines", "means")
        rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            overwrite(rows.withColumn(BATCH_ID, F.lit(batch_id))).partitionBy(BATCH_ID) \
                .parquet(f"{out_dir}/table")
            lines = rows.select(
                report_line().alias("value"),
                F.unix_millis("window_start").alias("window_start_ms"), "window_label",
                dealt_shard("window_start", F.col("era"), SHARDS).alias("shard"))
            overwrite(lines.repartition("window_start_ms", "shard")) \
                .partitionBy("window_start_ms", "window_label", "shard").text(f"{out_dir}/lines")
            written = [r[0] for r in rows.select(F.unix_millis("window_start")).distinct().collect()]
            fill_missing_shards(final.sparkSession, f"{out_dir}/lines", SHARDS, starts=written)
        finally:
            rows.unpersist()

    return start_query(report, "live_window_report", checkpoint, write, "append", trigger, state_partitions)


def read_window_report(spark: SparkSession, out_dir: str) -> DataFrame:
    """Typed rows of the windows written so far."""
    return read_output(spark, f"{out_dir}/table", REPORT_SCHEMA).drop(BATCH_ID)


# -- raw line archive -------------------------------------------------------

def start_line_archive(stream: DataFrame, out_dir: str, checkpoint: str,
                       trigger: dict | None = None,
                       state_partitions: int | None = None) -> StreamingQuery:
    """Archive raw lines by one-day event-time window, late ones included.

    Each micro-batch appends its lines under ``<out_dir>/lines/window_start_ms=
    .../window_label=.../batch=<id>/`` in at most three files per window, and
    the archived rows to ``<out_dir>/manifest``.  Messages without an event
    time are not written.
    """
    zone = stream.sparkSession.conf.get("spark.sql.session.timeZone")
    unique = unique_messages(stream).where(F.col("event_time").isNotNull())
    window = F.window("event_time", WINDOW)
    archived = unique.select("msg_id", window.alias("w"), "value").select(
        "msg_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "value")

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("window_label", window_label(
            LABEL_PREFIX, F.col("window_start"), F.col("window_end"), zone))
        rows = rows.withColumn("shard", shard_column(F.col("msg_id"), SHARDS)) \
            .withColumn("batch", F.lit(batch_id)).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            lines = rows.select("value", F.unix_millis("window_start").alias("window_start_ms"),
                                "window_label", "shard", "batch")
            overwrite(lines.repartition("window_start_ms", "shard").drop("shard")) \
                .partitionBy("window_start_ms", "window_label", "batch").text(f"{out_dir}/lines")
            overwrite(rows.select("msg_id", "window_start", "window_end", "window_label", "value",
                                   "shard", "batch")).partitionBy("batch").parquet(f"{out_dir}/manifest")
        finally:
            rows.unpersist()

    return start_query(archived, "live_line_archive", checkpoint, write, "append", trigger, state_partitions)


def read_line_archive(spark: SparkSession, out_dir: str) -> DataFrame:
    """Archived rows: ``msg_id, window_start, window_end, window_label, value``."""
    return read_output(spark, f"{out_dir}/manifest", MANIFEST_SCHEMA).select(
        "msg_id", "window_start", "window_end", "window_label", "value")
