import math
import random
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from erawise.functions.format import (bracketed, csv_line, java_double_string, labelled_line,
                                      window_label)


def java_text(x: float) -> str:
    """Java's Double.toString layout around Python's shortest round-trip digits."""
    if math.isnan(x):
        return "NaN"
    if math.isinf(x):
        return "Infinity" if x > 0 else "-Infinity"
    if x == 0:
        return "-0.0" if math.copysign(1, x) < 0 else "0.0"
    d = Decimal(repr(x))
    sign = "-" if x < 0 else ""
    t = d.as_tuple()
    digits = "".join(map(str, t.digits)).rstrip("0") or "0"
    exp = t.exponent + len(t.digits) - 1
    if 1e-3 <= abs(x) < 1e7:
        if exp >= 0:
            return f"{sign}{digits[:exp + 1].ljust(exp + 1, '0')}.{digits[exp + 1:] or '0'}"
        return f"{sign}0.{'0' * (-exp - 1)}{digits}"
    return f"{sign}{digits[0]}.{digits[1:] or '0'}E{exp}"


def test_numbers_print_like_java_with_shortest_digits(spark):
    rng = random.Random(7)
    values = [1e-4, 1e7, 1.0e23, 2e23, 2.82879384806159e17, 0.1 + 0.2, 1e-3, 9999999.999999998,
              123.0, -2.5e-7, 1.7976931348623157e308, 0.0, -0.0, math.nan, math.inf, -math.inf,
              5e-324, 1e-320, -3.5e-315, 2.2250738585072014e-308, 2.225073858507201e-308]
    for _ in range(3000):
        q = sum(rng.randint(-8, 8) for _ in range(rng.randint(1, 40))) / 4.0
        values.append(q / rng.randint(1, 5000) * rng.choice([1, 1e-5, 1e9, -3.3, 1e-300, 1e300]))
    df = spark.createDataFrame([(v,) for v in values], "x double")
    rows = df.select("x", java_double_string(F.col("x")).alias("s")).collect()
    bad = [(r.x, r.s, java_text(r.x)) for r in rows if r.s != java_text(r.x)]
    assert not bad, bad[:5]
    assert {r.x: r.s for r in rows if r.x in (1e-4, 1e7)} == {1e-4: "1.0E-4", 1e7: "1.0E7"}


def test_csv_and_labelled_lines(spark):
    df = spark.createDataFrame([("era1", [0.5, 1.5]), ("era3", [math.nan, math.inf]), (None, [1e-4])],
                               "era string, means array<double>")
    out = df.select(csv_line(F.col("era"), F.col("means")).alias("csv"),
                    labelled_line({"era": F.col("era"), "mean_factor_scores": bracketed(F.col("means"))})
                    .alias("label")).collect()
    assert [r.csv for r in out] == ["era1,0.5,1.5", "era3,NaN,Infinity", "null,1.0E-4"]
    assert out[0].label == "era: era1, mean_factor_scores: [0.5, 1.5]"
    assert out[2].label == "era: null, mean_factor_scores: [1.0E-4]"


def test_window_labels_follow_pacific_daylight_saving(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    rows = [("2024-01-01 00:00:00", "2024-01-02 00:00:00"),
            ("2024-07-01 00:00:00", "2024-07-02 00:00:00"),
            ("2024-11-03 08:00:00", "2024-11-03 08:30:00"),
            ("2024-11-03 09:00:00", "2024-11-03 09:30:00")]
    df = spark.createDataFrame(rows, "s string, e string").select(
        F.to_utc_timestamp(F.to_timestamp("s"), "UTC").alias("s"),
        F.to_utc_timestamp(F.to_timestamp("e"), "UTC").alias("e"))
    labels = [r[0] for r in df.select(window_label("out", F.col("s"), F.col("e"), zone)).collect()]
    assert labels == [
        "out-2023-12-31 16:00:00.000-2024-01-01 16:00:00.000",
        "out-2024-06-30 17:00:00.000-2024-07-01 17:00:00.000",
        "out-2024-11-03 01:00:00.000-2024-11-03 01:30:00.000",
        "out-2024-11-03 01:00:00.000-2024-11-03 01:30:00.000",
    ]


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.floats(width=64), min_size=50, max_size=200))
def test_any_double_prints_like_java(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    rows = df.select("x", java_double_string(F.col("x")).alias("s")).collect()
    bad = [(r.x, r.s, java_text(r.x)) for r in rows if r.s != java_text(r.x)]
    assert not bad, bad[:5]


def test_powers_of_two_have_the_fewest_digits(spark):
    values = [sign * 2.0 ** n for n in range(-1022, 1024) for sign in (1, -1)]
    frame = spark.createDataFrame([(v,) for v in values], "v double")
    for v, text in frame.select("v", java_double_string(F.col("v"))).collect():
        digits = [t.lower().split("e")[0].replace(".", "").strip("-0") for t in (text, repr(v))]
        assert float(text) == v and len(digits[0]) <= len(digits[1]), (text, repr(v))
