import io
import zipfile

import pytest

from erawise.plans import drops
from erawise.plans.lines import read_accepted, read_rejected
from erawise.sources.archives import archive_lines, archive_members, unreadable_archives
from erawise.sources.tables import dataset_drops
from erawise.testing import diff_rows
from line_rule import parse


def brute_lines(rows):
    out = []
    for r in rows:
        try:
            archive = zipfile.ZipFile(io.BytesIO(r.content))
        except zipfile.BadZipFile:
            continue
        for info in archive.infolist():
            if info.is_dir() or info.filename.rsplit("/", 1)[-1].startswith("example"):
                continue
            text = archive.read(info).decode("utf-8")
            if not text:
                continue
            parts = text.split("\n")
            if parts[-1] == "":
                parts.pop()
            for n, line in enumerate(parts, 1):
                out.append((r.path, info.filename, n, line[:-1] if line.endswith("\r") else line))
    return out


@pytest.fixture(scope="module")
def drop_rows(spark, tables):
    return dataset_drops(spark, tables("odd"))


def test_archive_lines_against_zipfile(drop_rows):
    expected = brute_lines(drop_rows.collect())
    got = archive_lines(drop_rows).collect()
    assert len(got) == len(expected) > 0
    assert not diff_rows(got, expected)


def test_unreadable_archives_are_listed(drop_rows):
    bad = [r.archive for r in unreadable_archives(drop_rows).collect()]
    expected = []
    for r in drop_rows.collect():
        try:
            zipfile.ZipFile(io.BytesIO(r.content))
        except zipfile.BadZipFile:
            expected.append(r.path)
    assert sorted(bad) == sorted(expected) and expected


def test_synthetic_archive_members(spark, tmp_path):
    # Made-up archive: CRLF lines, no final newline, an empty data member,
    # an example member and a nested folder.
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("d/training_data.csv", "h\r\na,b\r\nlast")
        z.writestr("d/empty_data.csv", "")
        z.writestr("d/example_predictions.csv", "x\n")
        z.writestr("d/tournament_data.csv", "t1\n\nt3\n")
    df = spark.createDataFrame([("one.zip", bytearray(buf.getvalue())), ("bad.zip", bytearray(b"PK\x03\x04cut"))],
                               "path string, content binary")
    lines = sorted(tuple(r) for r in archive_lines(df).collect())
    assert lines == [("one.zip", "d/tournament_data.csv", 1, "t1"), ("one.zip", "d/tournament_data.csv", 2, ""),
                     ("one.zip", "d/tournament_data.csv", 3, "t3"), ("one.zip", "d/training_data.csv", 1, "h"),
                     ("one.zip", "d/training_data.csv", 2, "a,b"), ("one.zip", "d/training_data.csv", 3, "last")]
    members = sorted(r.member for r in archive_members(df).collect())
    assert members == ["d/empty_data.csv", "d/tournament_data.csv", "d/training_data.csv"]
    entries = drops.unpack(df, str(tmp_path / "entries"))
    summary = {r.member: r.lines for r in drops.reject_summary(df).collect()}
    unreadable = [r.archive for r in drops.unpacked(spark, entries, "unreadable").collect()]
    assert unreadable == ["bad.zip"]
    assert summary == {"d/empty_data.csv": 0, "d/tournament_data.csv": 3, "d/training_data.csv": 3}


def test_reject_summary_against_brute_force(drop_rows):
    expected = {}
    for archive, member, _, value in brute_lines(drop_rows.collect()):
        if not member.endswith("_data.csv"):
            continue
        counts = expected.setdefault((archive, member), [0, 0, 0, 0, 0])
        reason = parse(value)[5]
        counts[0] += 1
        counts[{None: 1, "short_row": 2, "bad_feature": 3, "bad_target": 4}[reason]] += 1
    got = {(r.archive, r.member): [r.lines, r.accepted, r.short_row, r.bad_feature, r.bad_target]
           for r in drops.reject_summary(drop_rows).collect()}
    for key, counts in got.items():
        if key not in expected:
            assert counts == [0, 0, 0, 0, 0]
    assert {k: v for k, v in got.items() if k in expected} == expected


def test_drop_era_means_job(spark, drop_rows, tmp_path):
    job = drops.run_drop_era_means_job(drop_rows, str(tmp_path / "out"))
    sums = {}
    for archive, member, _, value in brute_lines(drop_rows.collect()):
        if not member.endswith("_data.csv"):
            continue
        record = parse(value)
        if record[5] is None:
            n, vec = sums.get((archive, record[1]), (0, [0.0] * 50))
            sums[(archive, record[1])] = (n + 1, [a + b for a, b in zip(vec, record[3])])
    expected = [(a, e, n, [v / n for v in vec]) for (a, e), (n, vec) in sums.items()]
    assert not diff_rows(job.result.collect(), expected)
    assert job.metrics["rejected"] > 0
    written = spark.read.text(job.outputs["lines"]).count()
    assert written == len(expected)
    assert spark.read.parquet(job.outputs["unreadable"]).count() == 1


def test_drop_ingest_job_splits_lines(spark, drop_rows, tmp_path):
    job = drops.run_drop_ingest_job(drop_rows, str(tmp_path / "ingest"))
    keys = ("archive", "member", "line_no")
    records = read_accepted(spark, job.outputs["parsed"], keys)
    quarantine = read_rejected(spark, job.outputs["parsed"], keys)
    data_lines = [b for b in brute_lines(drop_rows.collect()) if b[1].endswith("_data.csv")]
    assert records.count() + quarantine.count() == len(data_lines)
    assert records.columns == ["archive", "member", "line_no", "id", "era", "data_type", "features", "target"]
    assert set(quarantine.columns) == {"archive", "member", "line_no", "value", "reason"}
    assert quarantine.count() == job.metrics["rejected"]


def test_member_era_means_against_brute_force(drop_rows):
    sums = {}
    for archive, member, _, value in brute_lines(drop_rows.collect()):
        if not member.endswith("_data.csv"):
            continue
        record = parse(value)
        if record[5] is None:
            key = (archive, member, record[1])
            n, vec = sums.get(key, (0, [0.0] * 50))
            sums[key] = (n + 1, [a + b for a, b in zip(vec, record[3])])
    expected = [(a, m, e, n, [v / n for v in vec]) for (a, m, e), (n, vec) in sums.items()]
    got = drops.member_era_means(drop_rows).collect()
    assert not diff_rows(got, expected)


@pytest.mark.parametrize("compression", [zipfile.ZIP_STORED, zipfile.ZIP_DEFLATED])
def test_damaged_member_gives_no_lines_and_stops_nothing(spark, compression):
    # Made-up archives; the first one's member is deliberately damaged in the middle.
    def archive(text):
        buf = io.BytesIO()
        with zipfile.ZipFile(buf, "w", compression=compression) as z:
            z.writestr("d/training_data.csv", text)
            z.writestr("d/tournament_data.csv", "whole\n")
        return bytearray(buf.getvalue())

    text = "".join(f"line {i * i}\n" for i in range(500))
    bad = archive(text)
    middle = zipfile.ZipFile(io.BytesIO(bad)).infolist()[0].compress_size // 2
    bad[middle:middle + 20] = b"\xff" * 20
    df = spark.createDataFrame([("bad.zip", bad), ("good.zip", archive(text))], "path string, content binary")
    from erawise.sources.archives import archive_entries

    entries = archive_entries(df).collect()
    assert [(r.archive, r.member) for r in entries if r.kind == "damaged"] == [("bad.zip", "d/training_data.csv")]
    assert not [r for r in entries if r.kind == "unreadable"]
    lines = [(r.archive, r.member) for r in entries if r.kind == "line"]
    assert lines.count(("good.zip", "d/training_data.csv")) == 500
    assert lines.count(("bad.zip", "d/training_data.csv")) == 0
    assert lines.count(("bad.zip", "d/tournament_data.csv")) == 1
