"""Stream jobs fed file by file in arrival order, stopped and restarted half way."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from erawise.sources.tables import live_lines
from erawise.streaming import live as jobs
from erawise.testing import diff_rows

CHUNKS = 6


@pytest.fixture(scope="module")
def messages(spark, tables):
    return live_lines(spark, tables("sf0.01"))


def staged_chunks(spark, messages, folder):
    """Arrival-ordered chunk folders, plus a late redelivery of the first message."""
    ordered = messages.repartitionByRange(CHUNKS, "ingest_time", "msg_id") \
        .withColumn("chunk", F.spark_partition_id())
    ordered.write.partitionBy("chunk").parquet(str(folder / "staged"))
    first = messages.orderBy("ingest_time").limit(1)
    return [str(folder / "staged" / f"chunk={k}") for k in range(CHUNKS)], first


def run_stream(spark, messages, folder, start):
    parts, first = staged_chunks(spark, messages, folder)
    source, out, checkpoint = str(folder / "source"), str(folder / "out"), str(folder / "ckpt")
    schema = messages.schema
    half = CHUNKS // 2
    for group in (parts[:half], parts[half:]):
        for part in group:
            spark.read.schema(schema).parquet(part).coalesce(1).write.mode("append").parquet(source)
        if group is parts[half:]:
            # The first message delivered again, in a later micro-batch.
            first.coalesce(1).write.mode("append").parquet(source)
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(source)
        start(stream, out, checkpoint).awaitTermination()
    return out


def test_records_ingest_stream(spark, messages, tmp_path):
    out = run_stream(spark, messages, tmp_path,
                     lambda s, o, c: jobs.start_records_ingest(s, f"{o}/records", f"{o}/quarantine", c))
    records = jobs.read_records(spark, f"{out}/records")
    quarantine = jobs.read_quarantine(spark, f"{out}/quarantine")
    unique = messages.dropDuplicates(["msg_id"]).count()
    assert records.count() + quarantine.count() == unique
    assert records.select("msg_id").distinct().count() == records.count()
    assert set(quarantine.columns) == {"msg_id", "value", "reason"}


def test_era_means_stream_matches_batch(spark, messages, tmp_path):
    from erawise.operators import records as rec
    from erawise.operators.aggregate import mean_vectors

    out = run_stream(spark, messages, tmp_path, jobs.start_era_means)
    parsed = rec.parse_lines(messages.dropDuplicates(["msg_id"]))
    expected = mean_vectors(rec.accepted(parsed), ["era"], count_name="lines", guard=False).collect()
    assert not diff_rows(jobs.read_era_means(spark, out).collect(), expected)


def test_stream_outputs_read_empty_before_any_write(spark, tmp_path):
    assert jobs.read_records(spark, str(tmp_path / "r")).columns == [
        "msg_id", "event_time", "ingest_time", "source", "id", "era", "data_type", "features", "target"]
    assert jobs.read_quarantine(spark, str(tmp_path / "q")).count() == 0
    assert jobs.read_era_means(spark, str(tmp_path / "m")).columns == ["era", "lines", "means"]
    assert jobs.read_window_report(spark, str(tmp_path / "w")).count() == 0
    assert jobs.read_line_archive(spark, str(tmp_path / "a")).count() == 0


def message(spark, msg_id, event, ingest):
    """One made-up live message with a well-formed line."""
    value = f"n{msg_id},era1,live," + ",".join(["0.5"] * 50) + ","
    return spark.createDataFrame(
        [(msg_id, dt.datetime.fromisoformat(event), dt.datetime.fromisoformat(ingest), "relay", value)],
        "msg_id long, event_time timestamp, ingest_time timestamp, source string, value string")


def run_messages(spark, folder, batches, start):
    """Feed one message per micro-batch, each after a restart from the checkpoint."""
    for batch in batches:
        batch.coalesce(1).write.mode("append").parquet(str(folder / "source"))
        stream = spark.readStream.schema(batch.schema).parquet(str(folder / "source"))
        start(stream, str(folder / "out"), str(folder / "ckpt"), state_partitions=2).awaitTermination()
    return str(folder / "out")


def test_late_messages_are_kept_and_copies_dropped_after_restarts(spark, tmp_path):
    times = [(1, "12:00"), (2, "18:01"), (3, "10:30"), (4, "18:02"), (1, "12:00"), (3, "10:30")]
    batches = [message(spark, i, f"2026-03-05 {t}", f"2026-03-05 {t}") for i, t in times]
    out = run_messages(spark, tmp_path, batches, lambda s, o, c, **kw: jobs.start_records_ingest(
        s, f"{o}/records", f"{o}/quarantine", c, **kw))
    assert sorted(r.msg_id for r in jobs.read_records(spark, f"{out}/records").collect()) == [1, 2, 3, 4]


def test_report_counts_late_messages_of_open_windows(spark, tmp_path):
    # 7.5 days after the first window's middle that window is open; it closes 7 days past its end.
    times = ["2026-03-02 12:00", "2026-03-09 23:59", "2026-03-02 06:00", "2026-03-02 06:00", "2026-03-10 00:01",
             "2026-03-10 00:02"]
    batches = [message(spark, 3 if i == 3 else i + 1, t, "2026-03-10 01:00") for i, t in enumerate(times)]
    run_messages(spark, tmp_path, batches[:4], jobs.start_window_report)
    assert jobs.read_window_report(spark, str(tmp_path / "out")).count() == 0
    out = run_messages(spark, tmp_path, batches[4:], jobs.start_window_report)
    assert [(r.window_start.day, r.lines) for r in jobs.read_window_report(spark, out).collect()] == [(2, 2)]
