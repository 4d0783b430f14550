"""Whole drops against each other, checked with plain Python over small archives made up here."""

import datetime
import io
import zipfile

import pytest

from erawise.plans import deliveries, drops
from erawise.sources.tables import dataset_drops
from line_rule import parse


def line(record, era="era1", first="0.5", target="1"):
    return ",".join([record, era, "train", first] + ["0.25"] * 49 + [target])


def zipped(members):
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as archive:
        for name, text in members.items():
            archive.writestr(zipfile.ZipInfo(name), text)
    return out.getvalue()


def listing(spark, contents):
    """Archives in order of time; the rows are made up for the tests."""
    rows = [(path, datetime.datetime(2026, 1, 1 + day), len(content), bytearray(content))
            for path, day, content in contents]
    return spark.createDataFrame(rows, "path string, modification_time timestamp, length bigint, content binary")


def test_changes_between_drops(spark, tmp_path):
    first = zipped({"d/training_data.csv": "\n".join([line("a"), line("a"), line("b", first="0.0"), line("c")])})
    second = zipped({"d/training_data.csv": "\n".join([line("a"), line("b", first="-0.0"), line("c", first="9"), line("e")])})
    archives = listing(spark, [("p2", 1, second), ("p1", 0, first), ("bad", 2, b"not a zip"), ("p3", 3, second),
                               ("p4", 4, zipped({"example.csv": "x"}))])
    entries = drops.unpack(archives, str(tmp_path / "entries"))
    got = sorted(tuple(r) for r in deliveries.drop_changes(archives, entries).collect())
    assert got == [("p1", None, 0, 3, 0, 0), ("p2", "p1", 2, 2, 1, 1), ("p3", "p2", 4, 0, 0, 0),
                   ("p4", "p3", 0, 0, 4, 0)]


def test_refresh_counts_equal_archives_once(spark, tmp_path):
    text = line("a", first="1") + "\r\n" + line("b", first="3") + "\r" + line("c", "era2") + "\nshort"
    content = zipped({"d/training_data.csv": text, "d/example_data.csv": line("x"), "d/notes.txt": line("y")})
    archives = listing(spark, [("a/one.zip", 0, content), ("a/again.zip", 1, content), ("a/bad.zip", 2, b"no")])
    job = deliveries.run_refresh_job(archives, str(tmp_path / "out"))
    assert {r.era: (r.lines, r.means[0]) for r in job.result.collect()} == {"era1": (2, 2.0), "era2": (1, 0.5)}
    assert job.metrics == {"lines": 4, "rejected": 1}
    assert len(list((tmp_path / "out" / "files").glob("archive=*"))) == 1
    assert [r.archive for r in spark.read.parquet(job.outputs["unreadable"]).collect()] == ["a/bad.zip"]


@pytest.mark.parametrize("table_set", ["sf0.001", "odd"])
def test_refresh_against_zipfile(spark, tables, tmp_path, table_set):
    archives = dataset_drops(spark, tables(table_set))
    counts = {}
    for content in {bytes(r.content) for r in archives.collect()}:
        try:
            archive = zipfile.ZipFile(io.BytesIO(content))
        except zipfile.BadZipFile:
            continue
        for name in archive.namelist():
            base = name.rsplit("/", 1)[-1]
            if base.endswith("_data.csv") and not base.startswith("example"):
                for text in archive.read(name).decode().replace("\r\n", "\n").replace("\r", "\n").split("\n"):
                    _, era, *_, reason = parse(text)
                    if reason is None:
                        counts[era] = counts.get(era, 0) + 1
    job = deliveries.run_refresh_job(archives, str(tmp_path / "out"))
    assert {r.era: r.lines for r in job.result.collect()} == counts


def test_no_archives(spark, tmp_path):
    none = listing(spark, [])
    assert deliveries.run_refresh_job(none, str(tmp_path / "out")).result.count() == 0
    assert deliveries.drop_changes(none, drops.unpack(none, str(tmp_path / "entries"))).count() == 0
