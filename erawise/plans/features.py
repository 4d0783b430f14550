"""Queries over typed records (the ``feature_rows`` table).

Every row counts, repeated rows and reused ids each time, and keys are
compared exactly (case, spaces and empty strings kept).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erawise import N_FEATURES
from erawise.functions.format import csv_line, labelled_line
from erawise.operators import records as rec
from erawise.operators.aggregate import feature_mean, feature_means_long, mean_vectors
from erawise.operators.cogroup import assemble_vector, cogroup_tagged
from erawise.session import fresh_dir
from erawise.sinks.text import write_lines
from erawise.sources.tables import feature_rows

# The key and feature the registered single-feature queries use.
DEFAULT_KEY_NAME = "era"
DEFAULT_INDEX = 0


def record_keys(spark: SparkSession, tables_dir: str, key_name: str = DEFAULT_KEY_NAME) -> DataFrame:
    """Each record's grouping key for ``key_name``: ``id, era, data_type, key``."""
    records = feature_rows(spark, tables_dir)
    return rec.with_key(records, key_name).select("id", "era", "data_type", "key")


def keyed_feature_values(spark: SparkSession, tables_dir: str, key_name: str = DEFAULT_KEY_NAME,
                         index: int = DEFAULT_INDEX) -> DataFrame:
    """Each record as ``key, value``: its grouping key and feature ``index``."""
    return rec.key_feature(feature_rows(spark, tables_dir), key_name, index)


def era_feature_mean(spark: SparkSession, tables_dir: str, index: int = DEFAULT_INDEX) -> DataFrame:
    """Mean of feature ``index`` per era: ``era, mean``."""
    return feature_mean(feature_rows(spark, tables_dir), "era", index) \
        .select("era", "mean")


def era_mean_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Element-wise mean of all features per era: ``era, rows, means``."""
    return mean_vectors(feature_rows(spark, tables_dir), ["era"])


def data_type_mean_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Element-wise mean of all features per data split: ``data_type, rows, means``."""
    return mean_vectors(feature_rows(spark, tables_dir), ["data_type"])


def era_split_mean_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Element-wise mean of all features per era and data split: ``era, data_type, rows, means``.

    Puts the training and validation rows of an era side by side; one
    aggregate keyed by both columns, partial sums before its one exchange.
    """
    return mean_vectors(feature_rows(spark, tables_dir), ["era", "data_type"])


def id_mean_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Element-wise mean of all features per record id: ``id, rows, means``.

    Ids are close to unique, so map-side partial sums barely shrink the data;
    the one exchange carries about one row per record.  A hot id (the empty
    id may be common) is still folded inside each map task first.
    """
    return mean_vectors(feature_rows(spark, tables_dir), ["id"])


def assembled_means(records: DataFrame, key: str = "era", n_features: int = N_FEATURES) -> DataFrame:
    """Per-key means of each feature, co-grouped by key and assembled in index order.

    The ``n_features`` keyed means are computed together in one aggregate and
    handed to the co-group as one long table tagged by feature index, so the
    whole query scans the records once and shuffles once (the co-group reuses
    the aggregate's partitioning).  Assembly fails the job on any bag that is
    empty or holds more than one value.
    """
    long = feature_means_long(records, key, n_features=n_features)
    names = [f"feature_{i}" for i in range(n_features)]
    grouped = cogroup_tagged(long, key, "feature_idx", "mean", names)
    return assemble_vector(grouped, key, names)


def assembled_era_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-era means of the 50 features, co-grouped and assembled: ``era, means``."""
    return assembled_means(feature_rows(spark, tables_dir))


def era_means_csv_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-era mean vectors rendered as ``era,m0,...,m49``: ``era, means, line``."""
    means = mean_vectors(feature_rows(spark, tables_dir), ["era"])
    return means.select("era", "means", csv_line(F.col("era"), F.col("means")).alias("line"))


def split_counts(records: DataFrame) -> DataFrame:
    """Rows per era and data split with a labelled line: ``era, data_type, rows, line``."""
    counts = records.groupBy("era", "data_type").agg(F.count(F.lit(1)).alias("rows"))
    line = labelled_line({"era": F.col("era"), "data_type": F.col("data_type"), "rows": F.col("rows")})
    return counts.select("era", "data_type", "rows", line.alias("line"))


def labelled_split_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the labelled per-era, per-split counts as text; return them as a table."""
    table = fresh_dir(spark, "split_counts")
    counts = split_counts(feature_rows(spark, tables_dir))
    counts.write.parquet(table)
    result = spark.read.schema(counts.schema).parquet(table)
    write_lines(result, fresh_dir(spark, "split_count_lines"))
    return result
