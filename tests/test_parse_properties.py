"""Random lines from a grammar of field forms: Spark's parse equals the plain-Python rule."""

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from erawise.operators import records as rec
from line_rule import parse

PAD = st.sampled_from(["", " ", "\t", "\r", "\x01", " \t", " "])
NUMBERS = st.one_of(
    st.floats(allow_nan=False, allow_infinity=False, width=64).map(repr),
    st.integers(-10**6, 10**6).map(str),
    st.sampled_from(["NaN", "-NaN", "+NaN", "Infinity", "-Infinity", "+Infinity", "inf", "nan",
                     "INFINITY", "NAN", "0x1p-1", "0X1.8P3", "-0x.8p1", "0x1p3d", "0x1", "0x.p1",
                     ".5", "5.", ".", "5E-1", "5e+1", "1e", "e5", "1.5d", "1.5F", "1.5dd", "1_0",
                     "abc", "", "\"0.5\"", "−0.5", "１", "0.5x", "+-1", "--1", "NaNd", "Infinityf"]),
)
FIELD = st.tuples(PAD, NUMBERS, PAD).map("".join)
KEY = st.text(alphabet=st.sampled_from(list("abe r09_\t​")), max_size=6)
TARGET = st.one_of(st.sampled_from(["", "0", "1", "-7", "+5", "1.0", " ", "2147483647", "2147483648",
                                    "-2147483648", "-2147483649", "１", "1\r", "x"]),
                   st.integers(-3 * 10**9, 3 * 10**9).map(str))


@st.composite
def lines(draw):
    keys = draw(st.lists(KEY, min_size=3, max_size=3))
    width = draw(st.sampled_from([48, 49, 50, 50, 50]))
    features = [draw(st.sampled_from(["0.5", " 0.25\t", "1e-3", "-2"]))] * width
    for _ in range(draw(st.integers(0, 2))):
        features[draw(st.integers(0, width - 1))] = draw(FIELD)
    tail = draw(st.lists(TARGET, max_size=2))
    commas = "," * draw(st.integers(0, 2))
    return ",".join(keys + features + tail) + commas


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture,
                                                                 HealthCheck.large_base_example,
                                                                 HealthCheck.data_too_large,
                                                                 HealthCheck.too_slow])
@given(st.lists(lines(), min_size=20, max_size=40))
def test_random_lines_follow_the_rule(spark, batch):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(batch)], "line_no bigint, value string")
    got = {r.line_no: r for r in rec.parse_lines(df, keep=["line_no"]).collect()}
    for i, line in enumerate(batch):
        expected = parse(line)
        row = got[i]
        assert row.reason == expected[5], (line, row.reason, expected[5])
        if expected[5] is None:
            assert (row.id, row.era, row.data_type, row.target) == (*expected[:3], expected[4])
            for a, b in zip(row.features, expected[3]):
                assert (math.isnan(a) and math.isnan(b)) or a == b, (line, a, b)
