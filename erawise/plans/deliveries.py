"""Queries that compare whole dataset drops: repeated downloads, a clean refresh, and changes.

Archives are compared by the SHA-256 of their bytes, so their content is never shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from erawise.functions.format import csv_line
from erawise.operators import records as rec
from erawise.plans.drops import data_member_lines, unpack, unpacked
from erawise.plans.lines import JobResult, era_means, observe_rejects
from erawise.session import fresh_dir
from erawise.sinks.text import write_lines
from erawise.sources.archives import LINE, UNREADABLE, is_data_member
from erawise.sources.tables import dataset_drops, spread


# -- repeated downloads ---------------------------------------------------------

def duplicate_archives(drops: DataFrame, listing: str) -> DataFrame:
    """Archives stored under several paths: ``path, first_path, copies``.

    ``first_path`` is the earliest copy (ties: the smallest path).  The narrow list of digests is
    written to the folder ``listing``, so archives are read once.
    """
    digests = drops.select("path", "modification_time", F.sha2("content", 256).alias("digest"))
    digests.write.parquet(listing)
    digests = drops.sparkSession.read.schema(digests.schema).parquet(listing)
    copies = digests.groupBy("digest").agg(
        F.min(F.struct("modification_time", "path")).path.alias("first_path"),
        F.count(F.lit(1)).alias("copies")).where("copies > 1")
    return digests.join(copies, "digest").select("path", "first_path", "copies")


def drop_duplicate_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Re-downloaded archives with the copy to keep."""
    return duplicate_archives(dataset_drops(spark, tables_dir), fresh_dir(spark, "archive_digests"))


# -- refresh ----------------------------------------------------------------------

def run_refresh_job(drops: DataFrame, out_dir: str) -> JobResult:
    """Unpack each distinct archive into text files and average all data files per era.

    ``<out_dir>/files/archive=<path>/member=<name>`` holds a member's text, ``entries`` lists the
    unreadable archives, ``table`` has the result and ``lines`` its text lines.  The number of
    rejected lines is a job metric.
    """
    spark = drops.sparkSession
    repeated = duplicate_archives(drops, f"{out_dir}/digests").where("path <> first_path")
    entries = unpack(drops.join(repeated, "path", "left_anti"), f"{out_dir}/entries", keep_cr=True)
    lines, files = unpacked(spark, entries, LINE), f"{out_dir}/files"
    # An archive is unpacked by one task, so its lines already lie together; the sort keeps their order.
    (lines.repartition("archive", "member").sortWithinPartitions("archive", "member", "line_no")
     .select("archive", "member", "value").write.partitionBy("archive", "member").text(files))
    if lines.where(is_data_member()).isEmpty():
        text = spark.createDataFrame([], "value string")
    else:
        text = spark.read.text(f"{files}/archive=*/member=*_data.csv")
    parsed, metrics = observe_rejects(rec.parse_lines(spread(text.select("value"))), "refresh_parse_errors")
    means, table = era_means(parsed), f"{out_dir}/table"
    means.write.parquet(table)
    result = spark.read.schema(means.schema).parquet(table)
    write_lines(result.select(csv_line(F.col("era"), F.col("means")).alias("line")), f"{out_dir}/lines")
    return JobResult(result, {"files": files, "table": table, "lines": f"{out_dir}/lines",
                              "unreadable": f"{entries}/kind={UNREADABLE}"}, metrics())


def dataset_refresh_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean vectors per era over every distinct drop: ``era, lines, means``."""
    return run_refresh_job(dataset_drops(spark, tables_dir), fresh_dir(spark, "dataset_refresh")).result


# -- changes ----------------------------------------------------------------------

def record_digest():
    """A digest of a record's values: numbers count by value, so -0.0 is 0.0."""
    return F.unhex(F.sha2(F.to_json(F.struct(
        "id", "era", "data_type", F.transform("features", lambda x: x + F.lit(0.0)).alias("features"), "target")), 256))


def readable_archives(drops: DataFrame, entries: str) -> DataFrame:
    """``path, modification_time`` of the archives that open, given the folder of the unpacked drops."""
    return drops.select("path", "modification_time").join(
        unpacked(drops.sparkSession, entries, UNREADABLE).withColumnRenamed("archive", "path"), "path", "left_anti")


def drop_changes(drops: DataFrame, entries: str) -> DataFrame:
    """What each readable archive brings, next to the one before it.

    ``entries`` is the folder of the unpacked drops.  Each distinct record of a drop is counted in
    its own drop and in the next one's comparison; grouping by drop, id and record then tells kept,
    added and removed records apart, without a join of the drops.
    """
    spark = drops.sparkSession
    # One narrow row per archive, so a single ordered task is enough.
    in_time = Window.orderBy("modification_time", "path")
    order = readable_archives(drops, entries).select(F.col("path").alias("archive"), F.lag("path").over(in_time).alias("previous"),
                            F.lead("path").over(in_time).alias("following"))
    parsed = rec.accepted(rec.parse_lines(data_member_lines(spark, entries), keep=["archive"]))
    records = parsed.select("archive", "id", record_digest().alias("record")).distinct()
    seen = records.join(order, "archive").select("id", "record", F.inline(F.array(
        F.struct(F.col("archive"), F.lit(True).alias("here")),
        F.struct(F.col("following").alias("archive"), F.lit(False).alias("here"))))).where("archive is not null")
    here, before = F.bool_or("here"), F.bool_or(~F.col("here"))
    ids = (seen.groupBy("archive", "id", "record").agg(here.alias("here"), before.alias("before"))
           .groupBy("archive", "id").agg(
               F.count_if(F.expr("here and before")).alias("kept"), F.count_if(F.expr("not before")).alias("added"),
               F.count_if(F.expr("not here")).alias("removed")))
    changed = F.expr("kept + added > 0 and kept + removed > 0 and added + removed > 0")
    counts = ids.groupBy("archive").agg(*[F.sum(c).alias(c) for c in ("kept", "added", "removed")],
                                        F.count_if(changed).alias("changed_ids"))
    names = ("kept", "added", "removed", "changed_ids")
    return order.join(counts, "archive", "left").select(
        "archive", "previous", *[F.coalesce(c, F.lit(0).cast("bigint")).alias(c) for c in names])


def drop_changes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records kept, added and removed by each drop, and ids whose records changed."""
    drops = dataset_drops(spark, tables_dir)
    return drop_changes(drops, unpack(drops, fresh_dir(spark, "drop_entries")))


# -- history ----------------------------------------------------------------------

def run_versions_job(drops: DataFrame, out_dir: str) -> JobResult:
    """The history of all records: from which drop to which each version was valid.

    A version is an unbroken run of readable archives, in order of time, that hold the same record.
    Returns the record with ``first_archive, last_archive, valid_from`` (time of the first) and
    ``valid_to`` (time of the archive after the last, null if there is none), as written to
    ``<out_dir>/versions``.  A record is shuffled once per archive that holds it, and its runs are
    found in the list of these archives' numbers.
    """
    spark = drops.sparkSession
    entries = unpack(drops, f"{out_dir}/entries")
    # One narrow row per archive, so a single ordered task is enough.
    in_time = Window.orderBy("modification_time", "path")
    numbered = readable_archives(drops, entries).select(
        F.col("path").alias("archive"), F.row_number().over(in_time).alias("place"),
        F.col("modification_time").alias("start"), F.lead("modification_time").over(in_time).alias("end"))
    numbered.write.parquet(f"{out_dir}/archives")
    order = spark.read.schema(numbered.schema).parquet(f"{out_dir}/archives")
    parsed = rec.accepted(rec.parse_lines(data_member_lines(spark, entries), keep=["archive"]))
    # Adding 0.0 turns -0.0 into 0.0.
    held = parsed.join(order.select("archive", "place"), "archive").select(
        "id", "era", "data_type", F.transform("features", lambda x: x + F.lit(0.0)).alias("features"), "target", "place")
    seen = held.groupBy(*rec.RECORD_COLUMNS).agg(F.array_sort(F.collect_set("place")).alias("places"))
    places = F.col("places")
    runs = F.arrays_zip(
        F.filter(places, lambda x, i: ~F.coalesce(F.get(places, i - 1) == x - 1, F.lit(False))).alias("first"),
        F.filter(places, lambda x, i: ~F.coalesce(F.get(places, i + 1) == x + 1, F.lit(False))).alias("last"))
    versions = seen.select(*rec.RECORD_COLUMNS, F.inline(runs).alias("first", "last"))
    first = order.select(F.col("place").alias("first"), F.col("archive").alias("first_archive"), F.col("start").alias("valid_from"))
    last = order.select(F.col("place").alias("last"), F.col("archive").alias("last_archive"), F.col("end").alias("valid_to"))
    history = versions.join(first, "first").join(last, "last").select(
        *rec.RECORD_COLUMNS, "first_archive", "last_archive", "valid_from", "valid_to")
    history.write.parquet(f"{out_dir}/versions")
    return JobResult(spark.read.schema(history.schema).parquet(f"{out_dir}/versions"), {"versions": f"{out_dir}/versions"})


def record_versions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of every record, with the drops and times between which it was valid."""
    return run_versions_job(dataset_drops(spark, tables_dir), fresh_dir(spark, "record_versions")).result
