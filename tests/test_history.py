"""Record versions, known drops and distributions, against plain Python over whole small tables."""

import datetime
import io
import math
import zipfile
from collections import defaultdict

import numpy as np
import pytest

from erawise.plans import analysis, deliveries
from erawise.sources.tables import data_lines, dataset_drops, live_lines
from line_rule import parse


def plain_records(content):
    """The distinct records of an archive's data files, or None if it doesn't open."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
    except zipfile.BadZipFile:
        return None
    found = set()
    for name in archive.namelist():
        base = name.rsplit("/", 1)[-1]
        if base.endswith("_data.csv") and not base.startswith("example"):
            for text in archive.read(name).decode().split("\n"):
                record, era, split, features, target, reason = parse(text.removesuffix("\r"))
                if reason is None:
                    found.add((record, era, split, tuple("nan" if math.isnan(x) else x + 0.0 for x in features), target))
    return found


def as_key(row):
    return row.id, row.era, row.data_type, tuple("nan" if math.isnan(x) else x for x in row.features), row.target


@pytest.mark.parametrize("table_set", ["sf0.001", "odd"])
def test_versions_give_back_every_drop(spark, tables, tmp_path, table_set):
    archives = dataset_drops(spark, tables(table_set))
    opened = [(r.modification_time, r.path, plain_records(bytes(r.content))) for r in archives.collect()]
    order = sorted((row for row in opened if row[2] is not None), key=lambda row: row[:2])
    expected = defaultdict(list)
    for place, (_, _, records) in enumerate(order):
        for record in records:
            runs = expected[record]
            if runs and runs[-1][1] == place - 1:
                runs[-1][1] = place
            else:
                runs.append([place, place])
    found = defaultdict(list)
    for row in deliveries.run_versions_job(archives, str(tmp_path / "out")).result.collect():
        found[as_key(row)].append((row.first_archive, row.last_archive, row.valid_from, row.valid_to))
    times = [time for time, *_ in order] + [None]
    assert {record: sorted(runs) for record, runs in found.items()} == {
        record: sorted((order[a][1], order[b][1], times[a], times[b + 1]) for a, b in runs) for record, runs in expected.items()}


def zipped(*records):
    """A made-up archive with these ids in its training file."""
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as archive:
        archive.writestr("d/training_data.csv", "\n".join(",".join([r, "era1", "train", "-0.0"] + ["1"] * 49 + ["0"]) for r in records))
    return out.getvalue()


def test_a_record_that_comes_back_has_two_versions(spark, tmp_path):
    contents = [zipped("a", "b"), zipped("a"), zipped(), b"broken", zipped("a", "b"), zipped("b")]
    rows = [(f"p{i}", datetime.datetime(2026, 1, 1 + i), bytearray(c)) for i, c in enumerate(contents)]
    archives = spark.createDataFrame(rows, "path string, modification_time timestamp, content binary")
    found = deliveries.run_versions_job(archives, str(tmp_path / "out")).result.collect()
    day = {None: None} | {r[1]: r[0] for r in rows}
    assert sorted((r.id, r.first_archive, r.last_archive, day[r.valid_from], day[r.valid_to]) for r in found) == [
        ("a", "p0", "p1", "p0", "p2"), ("a", "p4", "p4", "p4", "p5"), ("b", "p0", "p0", "p0", "p1"), ("b", "p4", "p5", "p4", None)]
    assert all(str(r.features[0]) == "0.0" for r in found)


@pytest.mark.parametrize("table_set", ["sf0.001", "odd"])
def test_distribution_drift(spark, tables, tmp_path, table_set):
    messages, lines = live_lines(spark, tables(table_set)), data_lines(spark, tables(table_set))
    trained, days = defaultdict(list), defaultdict(list)
    for r in lines.collect():
        _, _, split, features, _, reason = parse(r.value)
        if r.file_path.endswith("_data.csv") and reason is None and split == "train":
            for i, x in enumerate(features):
                trained[i].append(x)
    for event_time, value in {r.msg_id: (r.event_time, r.value) for r in messages.collect()}.values():
        *_, features, _, reason = parse(value)
        if reason is None and event_time is not None:
            for i, x in enumerate(features):
                if math.isfinite(x):
                    days[event_time.replace(hour=0, minute=0, second=0, microsecond=0), i].append(x)
                    days[None, i].append(x)
    found = {(r.window_start, r.feature): r for r in analysis.run_distribution_drift_job(messages, lines, str(tmp_path / "out")).result.collect()}
    assert found.keys() == days.keys()
    for (day, i), values in days.items():
        known = np.sort([x for x in trained[i] if math.isfinite(x)])
        values = np.sort(values)
        at = np.concatenate([known, values])
        distance = np.abs(np.searchsorted(values, at, "right") / len(values) - np.searchsorted(known, at, "right") / len(known)).max()
        assert found[day, i].live_values == len(values) and abs(found[day, i].distance - distance) <= 0.01
