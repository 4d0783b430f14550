"""Text sinks: plain line files, labelled reports and per-window sharded folders.

Every sink writes through Spark's file committer, so a lost executor's task is
re-run and only committed files appear in the output.
"""

from __future__ import annotations

from collections.abc import Iterable

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from erawise.functions.format import labelled_line

SHARDS = 3


def write_lines(lines: DataFrame, path: str, column: str = "line", mode: str = "errorifexists") -> None:
    """Write one string column as text part files under ``path``; no header.

    Order and file count are Spark's choice.  ``path`` is required; by default
    an existing folder is an error, so a run never mixes into an old output.
    """
    if not path:
        raise ValueError("an output folder is required")
    lines.select(F.col(column).alias("value")).write.mode(mode).text(path)


def report_lines(rows: DataFrame, fields: Mapping[str, Column], out: str = "line") -> DataFrame:
    """Add a labelled report line ``label: value, ...`` built from ``fields``."""
    return rows.withColumn(out, labelled_line(fields))


def write_report(rows: DataFrame, fields: Mapping[str, Column], path: str, windowed: bool = False,
                 shard: Column | None = None, shards: int = SHARDS, mode: str = "errorifexists") -> None:
    """Render ``label: value, ...`` lines from ``fields`` and write them as text.

    With ``windowed`` the rows must carry ``window_start`` and
    ``window_label`` (see ``erawise.plans.live.with_window``) and go to
    ``write_windowed``, shard chosen by ``shard`` (default: a hash of the
    line); otherwise they go to ``write_lines``.
    """
    lines = report_lines(rows, fields, out="line")
    if not windowed:
        write_lines(lines, path, mode=mode)
        return
    write_windowed(lines, path, shard if shard is not None else shard_column(F.col("line"), shards),
                   shards=shards, mode=mode)


def shard_column(key: Column, shards: int = SHARDS) -> Column:
    """Stable shard number in ``[0, shards)`` from a hash of ``key``."""
    return F.pmod(F.xxhash64(key), F.lit(shards)).cast("int")


def dealt_shard(window: str, order: Column, shards: int = SHARDS) -> Column:
    """Shard by rank within the window: every shard gets a line once there are enough.

    Ranking sorts each window's rows in one task, so use it only for small
    per-window outputs such as reports; hash large ones with ``shard_column``.
    """
    rank = F.row_number().over(Window.partitionBy(window).orderBy(order))
    return F.pmod(rank - 1, F.lit(shards)).cast("int")


def write_windowed(lines: DataFrame, path: str, shard: Column, column: str = "line",
                   start: str = "window_start", label: str = "window_label",
                   shards: int = SHARDS, mode: str = "errorifexists") -> None:
    """Write each window's lines to its own folder, split into ``shards`` files.

    Folders are ``window_start_ms=<epoch ms>/window_label=<label>/shard=<k>``:
    the start keeps windows with equal labels apart.  ``shard`` gives each
    line's shard number; all lines of one (window, shard) are shuffled to one
    task, so every shard folder holds exactly one file, and a shard left
    without lines (a window with few lines) gets an empty file.  Input
    without a window start is refused.
    """
    if start not in lines.columns or label not in lines.columns:
        raise ValueError(f"windowed output needs columns {start!r} and {label!r}")
    staged = lines.select(
        F.col(column).alias("value"),
        F.unix_millis(F.col(start)).alias("window_start_ms"),
        F.col(label).alias("window_label"),
        shard.alias("shard"))
    (staged.repartition("window_start_ms", "shard")
        .write.mode(mode)
        .partitionBy("window_start_ms", "window_label", "shard")
        .text(path))
    fill_missing_shards(lines.sparkSession, path, shards)


def fill_missing_shards(spark: SparkSession, path: str, shards: int = SHARDS,
                        sub_folder: str | None = None, starts: Iterable[int] | None = None) -> int:
    """Give window folders under ``path`` all ``shards`` shard files.

    Visits the windows that start at ``starts`` (epoch milliseconds), or lists
    all window folders without it, and creates an empty part file in each missing ``shard=k`` folder (under
    ``sub_folder`` inside it when given).  Returns the number created.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(conf)
    created = 0
    folders = fs.listStatus(root) if starts is None else [
        fs.getFileStatus(jvm.org.apache.hadoop.fs.Path(root, f"window_start_ms={start}")) for start in starts]
    for start_dir in folders:
        if not start_dir.isDirectory() or not start_dir.getPath().getName().startswith("window_start_ms="):
            continue
        for label_dir in fs.listStatus(start_dir.getPath()):
            if not label_dir.isDirectory():
                continue
            for k in range(shards):
                shard_dir = jvm.org.apache.hadoop.fs.Path(label_dir.getPath(), f"shard={k}")
                if sub_folder:
                    shard_dir = jvm.org.apache.hadoop.fs.Path(shard_dir, sub_folder)
                if not fs.exists(shard_dir):
                    fs.create(jvm.org.apache.hadoop.fs.Path(shard_dir, "part-00000-empty.txt"), False).close()
                    created += 1
    return created
