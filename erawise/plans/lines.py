"""Queries and jobs over raw dataset lines (the ``data_lines`` table or text files).

Each public function taking ``(spark, tables_dir)`` reads the tables under
``tables_dir`` and returns its result as a DataFrame.  The ``run_*`` functions
are the reusable jobs behind them: they take a lines DataFrame and an output
folder, so the same job runs over ``read_lines(spark, glob)`` of real files.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from fnmatch import fnmatchcase

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from erawise import N_FEATURES
from erawise.functions.format import bracketed, csv_line, labelled_line
from erawise.functions.parse import BAD_FEATURE, BAD_TARGET, SHORT_ROW
from erawise.functions.paths import DATA_FILE_GLOB, file_name, middle_segments, name_matches
from erawise.operators import records as rec
from erawise.operators.aggregate import mean_vectors
from erawise.operators.cogroup import cogroup_tagged
from erawise.session import fresh_dir
from erawise.sinks.text import write_lines
from erawise.sources.tables import data_lines, spread


@dataclass
class JobResult:
    """What a job wrote, its result table, the metrics it recorded and further tables by name."""

    result: DataFrame
    outputs: dict[str, str] = field(default_factory=dict)
    metrics: dict[str, int] = field(default_factory=dict)
    tables: dict[str, DataFrame] = field(default_factory=dict)


def data_files(lines: DataFrame, glob: str = DATA_FILE_GLOB, path: str = "file_path",
               require_match: bool = False) -> DataFrame:
    """Rows of files whose name matches ``glob``; optionally fail when none match."""
    matched = lines.where(name_matches(F.col(path), glob))
    if require_match and matched.select(path).isEmpty():
        raise FileNotFoundError(f"no data file matches {glob!r}")
    return matched


def outcome_counts(is_line: Column | None = None) -> list[Column]:
    """Aggregates of accepted lines and of each reject reason over parsed rows (those that are lines)."""
    reason = F.col("reason")
    is_line = F.lit(True) if is_line is None else is_line
    return [
        F.count_if(is_line).alias("lines"),
        F.count_if(is_line & reason.isNull()).alias("accepted"),
        *[F.count_if(is_line & (reason == name)).alias(name) for name in (SHORT_ROW, BAD_FEATURE, BAD_TARGET)],
    ]


def with_metrics(frame: DataFrame, name: str, **counts: Column) -> tuple[DataFrame, Callable[[], dict[str, int]]]:
    """Count rows on the same pass that uses them: the frame to use, and a reader of the counts.

    When no row gets past a later shuffle, adaptive execution can drop the observed subtree,
    metrics included.  The counts are then taken from the frame on their own.
    """
    columns = [count.alias(metric) for metric, count in counts.items()]
    observation = Observation(name)

    def read() -> dict[str, int]:
        try:
            if found := dict(observation.get):
                return found
        except Py4JJavaError as error:
            if "AssertionError" not in str(error):
                raise
        return frame.agg(*columns).first().asDict()

    return frame.observe(observation, *columns), read


def observe_rejects(parsed: DataFrame, name: str) -> tuple[DataFrame, Callable[[], dict[str, int]]]:
    """Attach the parse-error metric (lines read and rejected) to a parsed table."""
    return with_metrics(parsed, name, lines=F.count(F.lit(1)), rejected=F.count_if(F.col("reason").isNotNull()))


def era_means(parsed: DataFrame, n_features: int = N_FEATURES) -> DataFrame:
    """Per-era mean vectors of the accepted rows of a parsed table: ``era, lines, means``."""
    return mean_vectors(rec.accepted(parsed), ["era"], n_features=n_features,
                        count_name="lines", guard=False)


# -- queries over every line ------------------------------------------------

def parsed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed records of every well-formed line in ``data_lines``, repeats included."""
    return rec.parsed_records(spread(data_lines(spark, tables_dir)))


def rejected_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every malformed line of ``data_lines`` with the first reason it failed."""
    return rec.rejected_lines(spread(data_lines(spark, tables_dir)))


# -- queries over data files --------------------------------------------------

def parse_error_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: data-file lines read, accepted and rejected (the parse-error count)."""
    parsed = rec.parse_lines(spread(data_files(data_lines(spark, tables_dir))))
    return parsed.agg(F.count(F.lit(1)).alias("lines"),
                      F.count_if(F.col("reason").isNull()).alias("accepted")) \
        .select("lines", "accepted", (F.col("lines") - F.col("accepted")).alias("rejected"))


def data_file_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line count of every data file; fails when no file matches the data-file pattern."""
    lines = data_files(data_lines(spark, tables_dir), require_match=True)
    return lines.groupBy("file_path").agg(F.count(F.lit(1)).alias("lines"))


def per_drop_era_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-era mean vectors computed separately for each delivered drop."""
    lines = data_files(data_lines(spark, tables_dir)) \
        .withColumn("drop", middle_segments(F.col("file_path")))
    parsed = rec.parse_lines(spread(lines), keep=["drop"])
    return mean_vectors(rec.accepted(parsed), ["drop", "era"], count_name="lines", guard=False)


def era_means_by_file_kind(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-era mean vectors of training and of tournament files, co-grouped by era.

    Each file kind gets its own mean vector per era from one aggregate keyed
    by (kind, era); the co-group then regroups those few rows by era, one bag
    per kind, empty where the era is missing.  One scan, two small shuffles.
    """
    kinds = {"training": "training_data.csv", "tournament": "tournament_data.csv"}
    lines = data_lines(spark, tables_dir)
    name = file_name(F.col("file_path"))
    kind = F.when(name == kinds["training"], "training").when(name == kinds["tournament"], "tournament")
    tagged = lines.where(name.isin(*kinds.values())).withColumn("kind", kind)
    parsed = rec.parse_lines(spread(tagged), keep=["kind"])
    vectors = mean_vectors(rec.accepted(parsed), ["kind", "era"], count_name="lines", guard=False)
    names = list(kinds)
    tag = F.when(F.col("kind") == names[0], 0).otherwise(1)
    return cogroup_tagged(vectors.withColumn("tag", tag), "era", "tag", "means", names)


# -- jobs -------------------------------------------------------------------

def run_era_means_job(lines: DataFrame, output: str, glob: str = DATA_FILE_GLOB,
                      result_dir: str | None = None, require_match: bool = True) -> JobResult:
    """The batch job: one text line ``era,m0,...,m49`` per era into ``output``.

    Reads the lines of files whose name matches ``glob`` (failing when none
    does, unless ``require_match`` is off), parses them, averages the accepted ones per era and writes the
    lines as text part files.  The rejected-line count is recorded as a job
    metric.  The typed result (``era, means``) is written beside it, under
    ``result_dir`` when given, and returned.
    """
    if not output:
        raise ValueError("an output folder is required")
    spark = lines.sparkSession
    parsed, metrics = observe_rejects(
        rec.parse_lines(spread(data_files(lines, glob, require_match=require_match))), "parse_errors")
    means = era_means(parsed).select("era", "means")
    table = result_dir or fresh_dir(spark, "era_means")
    means.write.parquet(table)
    result = spark.read.schema(means.schema).parquet(table)
    write_lines(result.select(csv_line(F.col("era"), F.col("means")).alias("line")), output)
    return JobResult(result, {"lines": output, "table": table}, metrics())


def run_era_means_files(spark: SparkSession, input_pattern: str, output: str,
                        glob: str = DATA_FILE_GLOB) -> JobResult:
    """The batch job over text files: ``input_pattern`` (a path glob) in, era lines out.

    Files are read by Spark's text reader (``.gz`` decompressed, LF, CRLF and
    CR line ends); of those, only files whose name matches ``glob`` are data
    files.  A pattern matching no file, or no data file, fails the job; empty
    data files give an empty result.
    """
    from erawise.sources.tables import read_lines

    if not output:
        raise ValueError("an output folder is required")
    lines = read_lines(spark, input_pattern)
    literal = glob.replace("[", "[[]")
    if not any(fnmatchcase(path.rsplit("/", 1)[-1], literal) for path in lines.inputFiles()):
        raise FileNotFoundError(f"no data file matches {glob!r}")
    return run_era_means_job(lines, output, glob, require_match=False)


def era_means_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the era-means job over ``data_lines``; return ``era, means`` as written."""
    job = run_era_means_job(data_lines(spark, tables_dir), fresh_dir(spark, "era_means_lines"))
    return job.result


def era_report(means: DataFrame) -> DataFrame:
    """Labelled report rows ``era: <era>, mean_factor_scores: [m0, ...]``."""
    line = labelled_line({"era": F.col("era"), "mean_factor_scores": bracketed(F.col("means"))})
    return means.select("era", "means", line.alias("line"))


def run_era_report_job(lines: DataFrame, output: str, glob: str = DATA_FILE_GLOB,
                       result_dir: str | None = None) -> JobResult:
    """Per-era means written as a labelled text report, one line per era."""
    if not output:
        raise ValueError("an output folder is required")
    spark = lines.sparkSession
    parsed, metrics = observe_rejects(rec.parse_lines(spread(data_files(lines, glob))), "parse_errors")
    table = result_dir or fresh_dir(spark, "era_report")
    report = era_report(era_means(parsed).select("era", "means"))
    report.write.parquet(table)
    result = spark.read.schema(report.schema).parquet(table)
    write_lines(result, output)
    return JobResult(result, {"lines": output, "table": table}, metrics())


def era_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the report job over ``data_lines``; return ``era, means, line``."""
    return run_era_report_job(data_lines(spark, tables_dir), fresh_dir(spark, "era_report_lines")).result


OUTCOME = "outcome"


def write_outcomes(parsed: DataFrame, path: str, keep: tuple[str, ...]) -> StructType:
    """Write parsed lines once, as a table partitioned by ``outcome``.

    ``outcome=accepted`` holds the typed records, ``outcome=rejected`` the
    quarantined lines with their reason: one scan, one parse and one write
    feed both, with nothing cached.  The raw ``value`` is kept only for
    rejected lines and the record columns only for accepted ones.
    """
    good = F.col("reason").isNull()
    outcome = F.when(good, F.lit("accepted")).otherwise(F.lit("rejected"))
    record = [F.when(good, F.col(c)).alias(c) for c in rec.RECORD_COLUMNS]
    table = parsed.select(*keep, *record, F.when(~good, F.col("value")).alias("value"), "reason",
                          outcome.alias(OUTCOME))
    table.write.partitionBy(OUTCOME).parquet(path)
    return table.schema


def _read(spark: SparkSession, path: str, schema: StructType | None) -> DataFrame:
    """A written table, read with its known schema when given (an empty
    partitioned table has no files to take one from)."""
    return (spark.read.schema(schema) if schema is not None else spark.read).parquet(path)


def read_accepted(spark: SparkSession, path: str, keep: tuple[str, ...],
                  schema: StructType | None = None) -> DataFrame:
    """The typed records of a table written by ``write_outcomes``."""
    table = _read(spark, path, schema)
    return table.where(F.col(OUTCOME) == "accepted").select(*keep, *rec.RECORD_COLUMNS)


def read_rejected(spark: SparkSession, path: str, keep: tuple[str, ...],
                  schema: StructType | None = None) -> DataFrame:
    """The quarantined lines of a table written by ``write_outcomes``."""
    table = _read(spark, path, schema)
    return table.where(F.col(OUTCOME) == "rejected").select(*keep, "value", "reason")


def run_parse_quarantine_job(lines: DataFrame, out_dir: str, glob: str = DATA_FILE_GLOB,
                             keep: tuple[str, ...] = ("file_path", "line_no"),
                             group: tuple[str, ...] = ("file_path",)) -> JobResult:
    """Parse data files into a typed records table and a quarantine of bad lines.

    Writes ``<out_dir>/parsed`` (see ``write_outcomes``: its
    ``outcome=accepted`` part is the records table and its
    ``outcome=rejected`` part the quarantine) in one pass, with the
    rejected-line count as a job metric.  The outcome counts per ``group``
    (per file by default) are then computed from the two narrow columns they
    need, written to ``<out_dir>/counts`` and returned.  ``tables`` has the
    records and the quarantine with just their own columns.
    """
    spark = lines.sparkSession
    parsed, metrics = observe_rejects(
        rec.parse_lines(spread(data_files(lines, glob, path=group[0])), keep=keep + ("value",)),
        "parse_errors")
    table = f"{out_dir}/parsed"
    schema = write_outcomes(parsed, table, keep)
    counts = _read(spark, table, schema).select(*group, "reason").groupBy(*group).agg(*outcome_counts())
    counts.write.parquet(f"{out_dir}/counts")
    return JobResult(spark.read.schema(counts.schema).parquet(f"{out_dir}/counts"),
                     {"records": f"{table}/{OUTCOME}=accepted",
                      "quarantine": f"{table}/{OUTCOME}=rejected", "parsed": table,
                      "counts": f"{out_dir}/counts"}, metrics(),
                     {"records": read_accepted(spark, table, keep, schema),
                      "quarantine": read_rejected(spark, table, keep, schema)})


def parse_quarantine_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the quarantine job over ``data_lines``; return per-file outcome counts."""
    job = run_parse_quarantine_job(data_lines(spark, tables_dir), fresh_dir(spark, "parse_quarantine"))
    return job.result
