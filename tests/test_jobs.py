import os

import pytest
from pyspark.sql import functions as F

from erawise.operators import records as rec
from erawise.plans import features, lines
from erawise.sources.tables import data_lines, feature_rows
from erawise.testing import diff_rows


def read_csv_lines(spark, folder):
    text = spark.read.text(folder)
    parts = F.split("value", ",")
    return text.select(parts[0].alias("era"),
                       F.slice(parts, 2, 1000).cast("array<double>").alias("means")).collect()


def test_era_means_job_writes_what_it_returns(spark, tables, tmp_path):
    source = data_lines(spark, tables("odd"))
    job = lines.run_era_means_job(source, str(tmp_path / "out"))
    result = job.result.collect()
    assert not diff_rows(read_csv_lines(spark, job.outputs["lines"]), result, places=15)
    rejected = rec.rejected_lines(lines.data_files(source)).count()
    assert job.metrics == {"lines": lines.data_files(source).count(), "rejected": rejected}
    assert all(f.startswith("part-") or f.startswith("_") or f.startswith(".")
               for f in os.listdir(job.outputs["lines"]))


def test_era_means_job_needs_output_and_matching_files(spark, tables, tmp_path):
    source = data_lines(spark, tables("sf0.001"))
    with pytest.raises(ValueError):
        lines.run_era_means_job(source, "")
    with pytest.raises(FileNotFoundError):
        lines.run_era_means_job(source, str(tmp_path / "x"), glob="*_nothing.csv")
    with pytest.raises(FileNotFoundError):
        lines.data_files(source.where("false"), require_match=True)


def test_job_runs_over_text_files(spark, tables, tmp_path):
    """The same job reads real files by glob; example files are left out by the pattern."""
    from erawise.sources.tables import read_lines

    rows = data_lines(spark, tables("sf0.001")).collect()
    drop = tmp_path / "drop"
    drop.mkdir()
    by_file = {}
    for r in sorted(rows, key=lambda r: (r.file_path, r.line_no)):
        by_file.setdefault(r.file_path.rsplit("/", 1)[-1], {})[r.line_no] = r.value
    for name, numbered in by_file.items():
        (drop / name).write_text("\n".join(numbered.values()) + "\n", newline="")
    from_files = lines.run_era_means_job(read_lines(spark, str(drop / "*.csv")), str(tmp_path / "o1"))
    import gzip
    gz = tmp_path / "gz"
    gz.mkdir()
    for path in drop.iterdir():
        (gz / (path.name + ".gz")).write_bytes(gzip.compress(path.read_bytes()))
    from_gzip = lines.run_era_means_files(spark, str(gz / "*"), str(tmp_path / "o3"), glob="*_data.csv.gz")
    assert not diff_rows(from_gzip.result.collect(), from_files.result.collect())
    with pytest.raises(Exception, match="PATH_NOT_FOUND|does not exist"):
        lines.run_era_means_files(spark, str(tmp_path / "nothing" / "*.csv"), str(tmp_path / "o4"))
    unique = spark.createDataFrame([(f"x/{n}", k, v) for n, d in by_file.items() for k, v in d.items()],
                                   "file_path string, line_no bigint, value string")
    from_table = lines.run_era_means_job(unique, str(tmp_path / "o2"))
    assert not diff_rows(from_files.result.collect(), from_table.result.collect())


def test_report_job_lines(spark, tables, tmp_path):
    job = lines.run_era_report_job(data_lines(spark, tables("sf0.001")), str(tmp_path / "report"))
    written = sorted(r.value for r in spark.read.text(job.outputs["lines"]).collect())
    assert written == sorted(r.line for r in job.result.collect())
    assert all(w.startswith("era: ") and ", mean_factor_scores: [" in w and w.endswith("]") for w in written)


def test_quarantine_job_counts_reconcile(spark, tables, tmp_path):
    source = data_lines(spark, tables("odd"))
    job = lines.run_parse_quarantine_job(source, str(tmp_path / "q"))
    for r in job.result.collect():
        assert r.accepted + r.short_row + r.bad_feature + r.bad_target == r.lines
    keys = ("file_path", "line_no")
    records = lines.read_accepted(spark, job.outputs["parsed"], keys)
    quarantine = lines.read_rejected(spark, job.outputs["parsed"], keys)
    assert not diff_rows(records.collect(), rec.parsed_records(lines.data_files(source)).collect())
    assert not diff_rows(quarantine.collect(), rec.rejected_lines(lines.data_files(source)).collect())
    assert records.count() == job.result.agg(F.sum("accepted")).first()[0]
    assert quarantine.count() == job.metrics["rejected"]
    assert job.tables["records"].columns == ["file_path", "line_no", "id", "era", "data_type", "features", "target"]
    assert job.tables["quarantine"].columns == ["file_path", "line_no", "value", "reason"]


def test_empty_data_file_gives_an_empty_result(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "training_data.csv").write_text("")
    assert lines.run_era_means_files(spark, str(tmp_path / "in" / "*"), str(tmp_path / "out")).result.count() == 0
    with pytest.raises(FileNotFoundError):
        lines.run_era_means_files(spark, str(tmp_path / "in" / "*"), str(tmp_path / "o2"), glob="other_*.csv")


def test_split_count_lines(spark, tables):
    counts = features.split_counts(feature_rows(spark, tables("odd"))).collect()
    for r in counts:
        assert r.line == f"era: {r.era}, data_type: {r.data_type}, rows: {r.rows}"


def test_spread_deals_only_inputs_that_leave_cores_idle(spark, tables):
    from erawise.sources.tables import spread

    one = data_lines(spark, tables("sf0.001")).coalesce(1)
    assert spread(one, 8).rdd.getNumPartitions() == 8
    many = one.repartition(6)
    assert spread(many, 8) is many


def test_lines_that_all_fail_are_still_counted(spark, tmp_path):
    bad = spark.createDataFrame([("drops/one/training_data.csv", n, "a,b") for n in range(5)],
                                "file_path string, line_no long, value string")
    job = lines.run_era_means_job(bad, str(tmp_path / "out"))
    assert job.result.count() == 0 and job.metrics == {"lines": 5, "rejected": 5}


def test_read_lines_handles_line_endings(spark, tmp_path):
    from erawise.sources.tables import read_lines

    lines_in = ["a,b", "", "c"]
    for name, sep, tail in [("lf", "\n", "\n"), ("crlf", "\r\n", "\r\n"), ("cr", "\r", "\r"),
                            ("no_final", "\n", "")]:
        folder = tmp_path / name
        folder.mkdir()
        (folder / "x_data.csv").write_bytes((sep.join(lines_in) + tail).encode())
        got = [r.value for r in read_lines(spark, str(folder / "*.csv")).collect()]
        assert got == lines_in, (name, got)
