import math

import pytest
from pyspark.sql import functions as F

from erawise.operators import records as rec
from erawise.operators.aggregate import feature_mean, mean_vectors
from erawise.operators.cogroup import assemble_vector, cogroup
from erawise.plans.features import assembled_means
from erawise.sources.tables import feature_rows
from erawise.testing import diff_rows


def brute_means(rows, key):
    groups = {}
    for r in rows:
        groups.setdefault(r[key], []).append(r.features)
    out = []
    for k, vectors in groups.items():
        n = len(vectors)
        out.append((k, n, [math.fsum(v[i] for v in vectors) / n if all(math.isfinite(v[i]) for v in vectors)
                           else sum(v[i] for v in vectors) / n for i in range(50)]))
    return out


@pytest.mark.parametrize("key", ["era", "data_type", "id"])
def test_mean_vectors_against_brute_force(spark, tables, key):
    records = feature_rows(spark, tables("odd"))
    expected = brute_means(records.collect(), key)
    got = mean_vectors(records, [key]).collect()
    assert not diff_rows(got, expected), diff_rows(got, expected)


def test_small_golden_means(spark):
    rows = [("a", "era1", "train", [0.25, 1.0]), ("a", "era1", "validation", [0.75, 2.0]),
            ("b", "era2", "train", [0.0001, 1e7]), ("c", "era3", "test", [math.nan, math.inf]),
            ("d", "era3", "live", [1.0, 1.0]), ("e", "era4", "live", [1.0, math.inf]),
            ("f", "era4", "live", [1.0, -math.inf])]
    df = spark.createDataFrame(rows, "id string, era string, data_type string, features array<double>")
    got = {r.era: r.means for r in mean_vectors(df, ["era"], n_features=2).collect()}
    assert got["era1"] == [0.5, 1.5]
    assert got["era2"] == [0.0001, 1e7]
    assert math.isnan(got["era3"][0]) and got["era3"][1] == math.inf
    assert math.isnan(got["era4"][1])
    assert mean_vectors(df.limit(0), ["era"], n_features=2).count() == 0


def test_null_element_fails_instead_of_shifting_a_mean(spark):
    df = spark.createDataFrame([("era1", [1.0, None])], "era string, features array<double>")
    with pytest.raises(Exception, match="null element"):
        mean_vectors(df, ["era"], n_features=2).collect()


def test_feature_mean_equals_vector_element(spark, tables):
    records = feature_rows(spark, tables("sf0.001"))
    vectors = {r.era: r.means for r in mean_vectors(records, ["era"]).collect()}
    for index in (0, 17, 49):
        for r in feature_mean(records, "era", index).collect():
            assert math.isclose(r.mean, vectors[r.era][index], rel_tol=1e-12)
    with pytest.raises(IndexError):
        feature_mean(records, "era", 50)
    with pytest.raises(IndexError):
        rec.key_feature(records, "era", -1)


def test_assembled_means_equal_vector_means(spark, tables):
    records = feature_rows(spark, tables("odd"))
    expected = mean_vectors(records, ["era"]).select("era", "means").collect()
    assert not diff_rows(assembled_means(records).collect(), expected)


def test_cogroup_bags_and_assembly_failures(spark):
    left = spark.createDataFrame([("a", 1.0), ("b", 2.0), ("c", 3.0), ("c", 4.0)], "key string, v double")
    right = spark.createDataFrame([("a", 10.0), ("c", 30.0), ("d", 40.0)], "key string, v double")
    grouped = cogroup([left, right], "key", "v", ["x", "y"])
    bags = {r.key: (sorted(r.x), sorted(r.y)) for r in grouped.collect()}
    assert bags == {"a": ([1.0], [10.0]), "b": ([2.0], []), "c": ([3.0, 4.0], [30.0]), "d": ([], [40.0])}
    assert assemble_vector(grouped.where("key = 'a'"), "key", ["x", "y"]).first().means == [1.0, 10.0]
    for key in ("b", "c", "d"):
        with pytest.raises(Exception, match="not one"):
            assemble_vector(grouped.where(F.col("key") == key), "key", ["x", "y"]).collect()


def test_key_names_are_exact(spark, tables):
    records = feature_rows(spark, tables("sf0.001"))
    for name, column in [("era", "era"), ("data_type", "data_type"), ("ERA", "id"), ("Era", "id"),
                         ("", "id"), ("other", "id")]:
        keyed = rec.with_key(records, name)
        assert keyed.where(F.col("key") != F.col(column)).count() == 0


def test_era_means_plan_is_one_scan_one_split_one_exchange(spark, tables):
    from erawise.plans import lines
    from erawise.sources.tables import data_lines

    source = data_lines(spark, tables("sf0.01"))
    means = lines.era_means(rec.parse_lines(lines.data_files(source)))
    means.collect()
    plan = means._jdf.queryExecution().executedPlan().toString()
    final = plan.split("+- == Initial Plan ==")[0]
    assert final.count("Exchange hashpartitioning(era") == 1
    assert final.count("Exchange ") == 1
    assert final.count("FileScan parquet") == 1
    assert final.count("split(rtrim(") == 1
    assert "partial_sum" in final and "partial_count" in final
    assert "PythonUDF" not in plan and "ArrowEval" not in plan and "BatchEvalPython" not in plan


def test_repartitioning_moves_means_only_within_rounding(spark, tables):
    records = feature_rows(spark, tables("sf0.01"))
    base = mean_vectors(records, ["era"]).collect()
    for parts in (1, 7, 31):
        again = mean_vectors(records.repartition(parts), ["era"]).collect()
        assert not diff_rows(again, base)


def test_hot_key_holding_a_third_of_rows(spark):
    # Made-up records: one era holds a third of all rows, the empty id is hot too.
    rows = []
    for i in range(3000):
        era = "hot" if i % 3 == 0 else f"era{i % 97}"
        rows.append(("" if i % 5 == 0 else f"n{i}", era, "train", [float(i % 7) / 4, float(i % 11)]))
    df = spark.createDataFrame(rows, "id string, era string, data_type string, features array<double>") \
        .repartition(12)
    for key in ("era", "id"):
        expected = {}
        for r in rows:
            k = r[0] if key == "id" else r[1]
            n, s0, s1 = expected.get(k, (0, 0.0, 0.0))
            expected[k] = (n + 1, s0 + r[3][0], s1 + r[3][1])
        want = [(k, n, [a / n, b / n]) for k, (n, a, b) in expected.items()]
        got = mean_vectors(df, [key], n_features=2).collect()
        assert not diff_rows(got, want)
