"""Readers for the tournament tables and for raw dataset text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def spread(frame: DataFrame, minimum: int | None = None) -> DataFrame:
    """Deal a batch input over ``minimum`` tasks (default: all cores) when it
    would leave most of them idle.

    A table stored as one row group, or a handful of large archives, scans as
    one task; the line parse after it is CPU-bound, so such input is dealt
    round-robin over the cores first.  Input with at least half as many
    partitions as cores, as any large table has, is returned unchanged, with
    no shuffle added.
    """
    minimum = minimum or frame.sparkSession.sparkContext.defaultParallelism
    if 2 * frame.rdd.getNumPartitions() >= minimum:
        return frame
    return frame.repartition(minimum)


def data_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines of delivered dataset files: ``file_path, line_no, value``."""
    return read_table(spark, tables_dir, "data_lines")


def feature_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed records: ``id, era, data_type, features, target``."""
    return read_table(spark, tables_dir, "feature_rows")


def dataset_drops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zipped dataset downloads as a binary file listing."""
    return read_table(spark, tables_dir, "dataset_drops")


def live_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered live messages: ``msg_id, event_time, ingest_time, source, value``."""
    return read_table(spark, tables_dir, "live_lines")


def read_lines(spark: SparkSession, pattern: str) -> DataFrame:
    """One row per line of every text file matching ``pattern``: ``file_path, value``.

    Line endings LF, CRLF and CR are removed and ``.gz`` files are decompressed
    by extension.  Spark splits large plain files across tasks, so line numbers
    are not available here.  A pattern that matches nothing fails the read.
    Spark skips files whose names start with ``_`` or ``.``.
    """
    return spark.read.text(pattern).select(
        F.col("_metadata.file_path").alias("file_path"), "value")
