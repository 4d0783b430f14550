"""Intermediate tables in the shared folder, so later steps survive lost executors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from erawise.session import fresh_dir


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write ``frame`` once as Parquet and return the table read back.

    Later steps scan the files instead of repeating the work, the planner knows
    their size, and nothing is lost with an executor.
    """
    spark = frame.sparkSession
    path = fresh_dir(spark, name)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table of a folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")
