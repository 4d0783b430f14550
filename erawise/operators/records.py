"""Turn tables of raw lines into typed records, and pick grouping keys.

``parse_lines`` is the one place lines are parsed.  It evaluates the line rule
once per line and keeps the outcome behind a generator, so Catalyst cannot
copy the parse into the filters that split accepted from rejected lines (a
filter pushed below a projection re-evaluates every expression it mentions).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erawise import N_FEATURES
from erawise.functions.parse import feature_values, line_fields, parse_fields

RECORD_COLUMNS = ("id", "era", "data_type", "features", "target")

_FIELDS = "__fields"
_VALUES = "__values"


def parse_lines(lines: DataFrame, keep: Sequence[str] = (), value: str = "value",
                n_features: int = N_FEATURES) -> DataFrame:
    """Parse every line; return ``keep`` columns plus the record and its reason.

    One output row per input row, repeats included.  ``reason`` is null for an
    accepted line and one of short_row, bad_feature, bad_target otherwise.
    """
    carried = list(keep) + ([] if value in keep else [value])
    split = lines.select(*carried, line_fields(F.col(value)).alias(_FIELDS))
    cast = split.select(*carried, _FIELDS, feature_values(F.col(_FIELDS), n_features).alias(_VALUES))
    parsed = parse_fields(F.col(value), F.col(_FIELDS), F.col(_VALUES), n_features)
    return cast.select(*keep, F.inline(F.array(parsed)))


def accepted(parsed: DataFrame) -> DataFrame:
    """Rows of ``parse_lines`` output whose line passed the rule, without ``reason``."""
    return parsed.where(F.col("reason").isNull()).drop("reason")


def rejected(parsed: DataFrame) -> DataFrame:
    """Rows of ``parse_lines`` output whose line failed the rule."""
    return parsed.where(F.col("reason").isNotNull())


def parsed_records(lines: DataFrame, keep: Sequence[str] = ("file_path", "line_no"),
                   n_features: int = N_FEATURES) -> DataFrame:
    """Typed records of the well-formed lines, with the ``keep`` columns first."""
    return accepted(parse_lines(lines, keep=keep, n_features=n_features))


def rejected_lines(lines: DataFrame, keep: Sequence[str] = ("file_path", "line_no"),
                   n_features: int = N_FEATURES) -> DataFrame:
    """Every malformed line, unchanged, with the first reason it failed."""
    parsed = parse_lines(lines, keep=tuple(keep) + ("value",), n_features=n_features)
    return rejected(parsed).select(*keep, "value", "reason")


def key_column(key_name: str) -> Column:
    """The grouping key chosen by name.

    ``era`` and ``data_type`` select those columns; any other name, compared
    exactly and case-sensitively, falls back to the record ``id``.  The name
    is resolved here, once, not per row.
    """
    if key_name == "era":
        return F.col("era")
    if key_name == "data_type":
        return F.col("data_type")
    return F.col("id")


def with_key(records: DataFrame, key_name: str, out: str = "key") -> DataFrame:
    """Add the grouping key chosen by ``key_name`` as column ``out``."""
    return records.withColumn(out, key_column(key_name))


def feature_at(index: int, features: str = "features", n_features: int = N_FEATURES) -> Column:
    """Element ``index`` (0-based) of the feature array; out of range is an error."""
    if not 0 <= index < n_features:
        raise IndexError(f"feature index {index} outside 0 to {n_features - 1}")
    return F.col(features)[index]


def key_feature(records: DataFrame, key_name: str, index: int,
                n_features: int = N_FEATURES) -> DataFrame:
    """Project each record to ``(key, value)``: its grouping key and one feature."""
    return records.select(key_column(key_name).alias("key"),
                          feature_at(index, n_features=n_features).alias("value"))
