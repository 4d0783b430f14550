"""Linear models against direct solutions over whole small tables."""

import math
import re

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from erawise.plans import models
from erawise.sources.tables import data_lines, feature_rows
from line_rule import parse


def finite(records):
    return [r for r in records if all(math.isfinite(x) for x in r.features)]


@pytest.mark.parametrize("table_set", ["sf0.001", "odd"])
def test_walk_forward_models_equal_a_direct_solution(spark, tables, tmp_path, table_set):
    records = feature_rows(spark, tables(table_set))
    rows = [r for r in finite(records.collect()) if re.fullmatch("era[0-9]{1,9}", r.era)]
    eras = np.array([int(r.era[3:]) for r in rows])
    x = np.array([[1.0, *r.features] for r in rows])
    y = np.array([math.nan if r.target is None else r.target for r in rows])
    job = models.run_walk_forward_job(records, str(tmp_path / "out"))
    found = {r.era: r for r in job.result.collect()}
    penalty = np.diag([0.0] + [1.0] * 50)
    for era in np.unique(eras):
        past = (eras < era) & ~np.isnan(y)
        if not past.any():
            assert era not in found
            continue
        best = np.linalg.solve(x[past].T @ x[past] + penalty, x[past].T @ y[past])
        row, now = found.pop(era), (eras == era) & ~np.isnan(y)
        assert row.train_rows == past.sum()
        assert np.allclose([row.intercept, *row.weights], best, atol=1e-9, rtol=0)
        error = ((y[now] - x[now] @ best) ** 2).mean() if now.any() else None
        assert (row.mse is None) == (error is None) and (error is None or abs(row.mse - error) < 1e-9)
    assert not found
    assert job.tables["predictions"].count() == sum(eras > eras[~np.isnan(y)].min())


@pytest.mark.parametrize("table_set", ["sf0.001", "odd"])
def test_components_equal_a_direct_decomposition(spark, tables, table_set):
    records = feature_rows(spark, tables(table_set))
    by_split = {}
    for r in finite(records.collect()):
        by_split.setdefault(r.data_type, []).append(r.features)
    found = {}
    for r in models.feature_components(records).collect():
        found.setdefault(r.data_type, {})[r.component] = r
    assert found.keys() == by_split.keys()
    for split, features in by_split.items():
        covariance = np.cov(np.array(features).T, bias=True) if len(features) > 1 else np.zeros((50, 50))
        rows = [found[split][k] for k in range(1, 51)]
        directions = np.array([r.direction for r in rows])
        variances = np.array([r.variance for r in rows])
        assert np.allclose(variances, np.linalg.eigvalsh(covariance)[::-1], atol=1e-9)
        assert np.allclose(directions @ directions.T, np.eye(50), atol=1e-9)
        assert np.allclose(directions @ covariance @ directions.T, np.diag(variances), atol=1e-9)


def newton(x, y, penalty):
    """Weights that minimise the mean log loss plus the penalty, intercept first."""
    w = np.zeros(x.shape[1])
    ridge = np.diag([0.0] + [2 * penalty] * (x.shape[1] - 1))
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ w))
        w -= np.linalg.solve((x.T * (p * (1 - p))) @ x / len(x) + ridge, x.T @ (p - y) / len(x) + ridge @ w)
    return w


@pytest.mark.parametrize("table_set", ["sf0.001", "odd"])
def test_submission_equals_newton_steps(spark, tables, tmp_path, table_set):
    lines = data_lines(spark, tables(table_set))
    training, wanted = [], {}
    for r in lines.collect():
        record, _, _, features, target, reason = parse(r.value)
        name = r.file_path.rsplit("/", 1)[-1]
        if reason is None and name == "training_data.csv" and target in (0, 1):
            training.append((features, target))
        elif reason is None and name == "tournament_data.csv":
            wanted[r.file_path, r.line_no] = record, features
    x, y = np.array([f for f, _ in training]), np.array([t for _, t in training])
    means = np.array([column[np.isfinite(column)].mean() for column in x.T])

    def filled(features):
        return np.hstack([np.ones((len(features), 1)), np.where(np.isfinite(features), features, means)])

    weights = newton(filled(x), y, 0.01)
    job = models.run_submission_job(lines, str(tmp_path / "out"))
    found = {(r.file_path, r.line_no): r for r in job.result.collect()}
    assert found.keys() == wanted.keys()
    expected = 1 / (1 + np.exp(-filled(np.array([f for _, f in wanted.values()])) @ weights))
    for (place, (record, _)), probability in zip(wanted.items(), expected):
        assert found[place].id == record and abs(found[place].probability - probability) < 1e-7
    files = {path for path, _ in wanted}
    folders = list((tmp_path / "out" / "submissions").glob("file_path=*"))
    assert len(folders) == len(files)
    assert all(part.read_text().startswith("id,probability\n") for folder in folders for part in folder.glob("part-*"))


def test_submission_needs_both_targets(spark, tmp_path):
    line = ",".join(["n1", "era1", "train"] + ["0.5"] * 50 + ["1"])
    lines = spark.createDataFrame([("d/training_data.csv", 1, line)], "file_path string, line_no bigint, value string")
    with pytest.raises(ValueError, match="both targets"):
        models.run_submission_job(lines, str(tmp_path / "out"))


def test_submission_in_a_session_that_has_observed_metrics(spark, tmp_path):
    spark.range(3).observe(Observation(), F.count(F.lit(1)).alias("rows")).collect()

    def line(name, number, first, target):
        return f"d/{name}_data.csv", number, ",".join(["n1", "era1", "train", first] + ["0.5"] * 49 + [target])

    lines = spark.createDataFrame(
        [line("training", 1, "0.0", "0"), line("training", 2, "1.0", "1"),
         line("tournament", 1, "0.0", ""), line("tournament", 2, "0.5", ""), line("tournament", 3, "1.0", "")],
        "file_path string, line_no bigint, value string")
    found = {r.line_no: r.probability for r in models.run_submission_job(lines, str(tmp_path / "out")).result.collect()}
    intercept, weight = newton(np.array([[1.0, 0.0], [1.0, 1.0]]), np.array([0, 1]), 0.01)
    expected = [1 / (1 + math.exp(-intercept - weight * x)) for x in (0.0, 0.5, 1.0)]
    assert np.allclose([found[n] for n in (1, 2, 3)], expected, atol=1e-7, rtol=0)
