"""Queries and jobs over zipped dataset drops (the ``dataset_drops`` listing).

Jobs with several outputs unpack the drops once into a columnar table of entries
(lines, member listing and unreadable archives; see ``erawise.sources.archives``),
so each archive is decompressed once.  Single aggregates read the archives directly.
The lines go through the same parse and aggregates as plain data files.  Source
archives are only read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from erawise.functions.format import csv_line
from erawise.operators import records as rec
from erawise.operators.aggregate import mean_vectors
from erawise.plans.lines import (JobResult, observe_rejects, outcome_counts, read_accepted,
                                 read_rejected, write_outcomes)
from erawise.session import fresh_dir
from erawise.sources.archives import DAMAGED, LINE, MEMBER, UNREADABLE, archive_entries, is_data_member
from erawise.sources.tables import dataset_drops, spread

_MEMBER_KEYS = ("archive", "member", "line_no")


# The unpacked table as written: entry columns, then the ``kind`` partition.
ENTRY_TABLE_SCHEMA = StructType([
    StructField("archive", StringType()), StructField("member", StringType()),
    StructField("line_no", LongType()), StructField("value", StringType()),
    StructField("size", LongType()), StructField("kind", StringType())])


def unpack(drops: DataFrame, path: str, keep_cr: bool = False) -> str:
    """Write every archive's entries once, partitioned by ``kind``; return ``path``.

    Archives are first dealt over the cores when they sit in fewer partitions,
    so each is expanded in parallel with the others.
    """
    archive_entries(spread(drops.select("path", "content")), keep_cr).write.partitionBy("kind").parquet(path)
    return path


def unpacked(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """One kind of entry (``line``, ``member``, ``damaged`` or ``unreadable``) of an unpacked table."""
    entries = spark.read.schema(ENTRY_TABLE_SCHEMA).parquet(path).where(F.col("kind") == kind)
    if kind == LINE:
        return entries.select("archive", "member", "line_no", "value")
    if kind == MEMBER:
        return entries.select("archive", "member", "size")
    if kind == DAMAGED:
        return entries.select("archive", "member")
    return entries.select("archive")


def run_member_lines_job(drops: DataFrame, out_dir: str) -> JobResult:
    """Unpack every non-example member into a lines table; list unreadable archives.

    ``<out_dir>/entries/kind=line`` is the lines table and
    ``<out_dir>/entries/kind=unreadable`` the unreadable archives.
    """
    spark = drops.sparkSession
    entries = unpack(drops, f"{out_dir}/entries")
    return JobResult(unpacked(spark, entries, LINE),
                     {"lines": f"{entries}/kind={LINE}", "unreadable": f"{entries}/kind={UNREADABLE}",
                      "entries": entries})


def drop_member_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per line of every non-example member: ``archive, member, line_no, value``."""
    return run_member_lines_job(dataset_drops(spark, tables_dir), fresh_dir(spark, "drop_member_lines")).result


def data_member_lines(spark: SparkSession, entries: str) -> DataFrame:
    """Lines of data members only (base name ending in ``_data.csv``), spread
    over the cores when a few archives left them in a few files."""
    return spread(unpacked(spark, entries, LINE).where(is_data_member()))


def run_drop_era_means_job(drops: DataFrame, out_dir: str) -> JobResult:
    """Per archive, the mean vector of each era over its data members.

    Unpacks the drops to ``<out_dir>/entries`` (whose ``kind=unreadable`` part
    lists the archives that are not zips), writes the typed result to
    ``<out_dir>/table`` and one folder of ``era,m0,...,m49`` text lines per
    archive under ``<out_dir>/lines``; the rejected-line count is a job metric.
    """
    spark = drops.sparkSession
    entries = unpack(drops, f"{out_dir}/entries")
    parsed, metrics = observe_rejects(
        rec.parse_lines(data_member_lines(spark, entries), keep=["archive"]), "drop_parse_errors")
    means = mean_vectors(rec.accepted(parsed), ["archive", "era"], count_name="lines", guard=False)
    table = f"{out_dir}/table"
    means.write.parquet(table)
    result = spark.read.schema(means.schema).parquet(table)
    (result.select("archive", csv_line(F.col("era"), F.col("means")).alias("value"))
        .repartition("archive")
        .write.partitionBy("archive").text(f"{out_dir}/lines"))
    return JobResult(result, {"table": table, "lines": f"{out_dir}/lines",
                              "unreadable": f"{entries}/kind={UNREADABLE}"}, metrics())


def drop_era_means_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the per-archive era means job; return ``archive, era, lines, means``."""
    return run_drop_era_means_job(dataset_drops(spark, tables_dir),
                                  fresh_dir(spark, "drop_era_means")).result


def data_member_entries(drops: DataFrame, *kinds: str) -> DataFrame:
    """Entries of data members, read straight from the archives for jobs that need them once."""
    return archive_entries(spread(drops.select("path", "content"))).where(
        F.col("kind").isin(*kinds) & is_data_member())


def member_era_means(drops: DataFrame) -> DataFrame:
    """Mean vectors per archive, data member and era: ``archive, member, era, lines, means``.

    Puts a drop's training and tournament files side by side, in one pass over the archives.
    """
    parsed = rec.parse_lines(data_member_entries(drops, LINE), keep=["archive", "member"])
    return mean_vectors(rec.accepted(parsed), ["archive", "member", "era"], count_name="lines", guard=False)


def drop_member_era_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean vectors per archive, data member and era."""
    return member_era_means(dataset_drops(spark, tables_dir))


def reject_summary(drops: DataFrame) -> DataFrame:
    """Per data member of each readable archive: lines, accepted and rejects by reason.

    Each member's own listing entry goes into the same aggregate as its lines, so empty
    members get a row of zeros without a join.
    """
    parsed = rec.parse_lines(data_member_entries(drops, LINE, MEMBER), keep=["archive", "member", "kind"])
    return parsed.groupBy("archive", "member").agg(*outcome_counts(F.col("kind") == LINE))


def drop_reject_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcome counts per data member of every readable archive."""
    return reject_summary(dataset_drops(spark, tables_dir))


def run_drop_ingest_job(drops: DataFrame, out_dir: str) -> JobResult:
    """Load the data members of all drops into one typed records table.

    Unpacks to ``<out_dir>/entries``, then writes ``<out_dir>/parsed`` in one
    pass: its ``outcome=accepted`` part is the records table and its
    ``outcome=rejected`` part the quarantine (``archive, member, line_no,
    value, reason``).  Unreadable archives are in ``entries/kind=unreadable``.
    """
    spark = drops.sparkSession
    entries = unpack(drops, f"{out_dir}/entries")
    parsed, metrics = observe_rejects(
        rec.parse_lines(data_member_lines(spark, entries), keep=_MEMBER_KEYS + ("value",)),
        "drop_parse_errors")
    table = f"{out_dir}/parsed"
    schema = write_outcomes(parsed, table, _MEMBER_KEYS)
    records = read_accepted(spark, table, _MEMBER_KEYS, schema)
    return JobResult(records,
                     {"records": f"{table}/outcome=accepted", "quarantine": f"{table}/outcome=rejected",
                      "parsed": table, "unreadable": f"{entries}/kind={UNREADABLE}"},
                     metrics(),
                     {"records": records, "quarantine": read_rejected(spark, table, _MEMBER_KEYS, schema)})


def drop_records_ingest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the drop ingest job; return the typed records table."""
    return run_drop_ingest_job(dataset_drops(spark, tables_dir),
                               fresh_dir(spark, "drop_ingest")).result
