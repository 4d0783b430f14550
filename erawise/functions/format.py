"""Text rendering of numbers, vectors, labelled report rows and window labels.

Numbers print the way Java's ``Double.toString`` defines them: the shortest
decimal that reads back as the same double, with at least one digit after the
point, plain for magnitudes in [1e-3, 1e7) and ``d.dddE<n>`` otherwise;
``NaN``, ``Infinity`` and ``-Infinity`` as such.  Spark's own cast to string
uses the JVM's formatter, which on some runtimes emits a digit or two more
than the shortest form (1.0E23 comes out as 9.999999999999999E22), so the
shortest digits are found explicitly from the 15-, 16- and 17-digit
roundings.  This runs only over aggregated output rows.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Most significant digits a double can need to round-trip.
_MAX_DIGITS = 17

# Smallest positive normal double; below it precision shrinks.
_MIN_NORMAL = 2.2250738585072014e-308

# Label zone for window bounds, and their layout.
LABEL_ZONE = "America/Los_Angeles"
LABEL_LAYOUT = "yyyy-MM-dd HH:mm:ss.SSS"


def _shortest_scientific(x: Column) -> Column:
    """``d.ddde±nn`` text of a finite, non-zero double with the shortest digits.

    Decimals of 15 significant digits are spaced wider than normal doubles, so
    if any decimal of 15 or fewer digits reads back as ``x``, the 15-digit
    rounding of ``x`` is that decimal padded with zeros (stripped later).
    Otherwise 16 digits may do, and 17 always do.  Below a power of two doubles lie closer than
    above it, so the nearest 16 digits may miss it where the next decimal up reads back.
    """
    rounded = [F.format_string(f"%.{digits - 1}e", x) for digits in (15, 16)]
    rounded.append(_next_decimal(rounded[-1]))
    checked = [F.when(text.try_cast("double") == x, text) for text in rounded]
    normal = F.coalesce(*checked, F.format_string("%.16e", x))
    return F.when(F.abs(x) < F.lit(_MIN_NORMAL), _shortest_subnormal(x)).otherwise(normal)


def _next_decimal(text: Column) -> Column:
    """The 16-digit decimal after ``text``, away from zero."""
    mantissa = F.substring_index(text, "e", 1).try_cast("decimal(18,15)")
    step = F.lit("0.000000000000001").cast("decimal(18,15)")
    following = F.when(mantissa < 0, mantissa - step).otherwise(mantissa + step)
    return F.concat(following.cast("decimal(18,15)").cast("string"), F.lit("e"), F.substring_index(text, "e", -1))


def _shortest_subnormal(x: Column) -> Column:
    """Subnormals carry fewer digits, so every precision is tried, shortest first."""
    texts = F.transform(F.sequence(F.lit(0), F.lit(_MAX_DIGITS - 1)), lambda p: F.call_function(
        "format_string", F.concat(F.lit("%."), p.cast("string"), F.lit("e")), x))
    return F.filter(texts, lambda t: t.try_cast("double") == x)[0]


def java_double_string(x: Column) -> Column:
    """Render a double column as Java's ``Double.toString`` with shortest digits."""
    sci = _shortest_scientific(x)
    mantissa = F.substring_index(sci, "e", 1)
    exponent = F.substring_index(sci, "e", -1).cast("int")
    digits = F.regexp_replace(F.regexp_replace(mantissa, r"[-.]", ""), r"0+$", "")
    sign = F.when(x < 0, F.lit("-")).otherwise(F.lit(""))
    rest = F.substring(digits, 2, _MAX_DIGITS)
    scientific = F.concat(sign, F.substring(digits, 1, 1), F.lit("."),
                          F.when(rest == "", F.lit("0")).otherwise(rest),
                          F.lit("E"), exponent.cast("string"))
    whole = F.rpad(F.substring(digits, F.lit(1), exponent + 1), exponent + 1, "0")
    fraction = F.substring(digits, exponent + 2, _MAX_DIGITS)
    plain_big = F.concat(sign, whole, F.lit("."),
                         F.when(fraction == "", F.lit("0")).otherwise(fraction))
    plain_small = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -exponent - 1), digits)
    magnitude = F.abs(x)
    return (
        F.when(x.isNull(), F.lit(None).cast("string"))
        .when(F.isnan(x), F.lit("NaN"))
        .when(x == float("inf"), F.lit("Infinity"))
        .when(x == float("-inf"), F.lit("-Infinity"))
        .when(x == 0, x.cast("string"))
        .when((magnitude >= 1e-3) & (magnitude < 1e7),
              F.when(exponent >= 0, plain_big).otherwise(plain_small))
        .otherwise(scientific)
    )


def null_text(value: Column) -> Column:
    """A value as report text; null prints as ``null``."""
    return F.coalesce(value.cast("string"), F.lit("null"))


def vector_text(vector: Column, separator: str) -> Column:
    """Join the elements of a double array as Java-style numbers."""
    return F.array_join(F.transform(vector, java_double_string), separator, "null")


def csv_line(key: Column, vector: Column) -> Column:
    """``key,m0,...,mN``: no quoting, no header, any vector width."""
    return F.concat_ws(",", null_text(key), vector_text(vector, ","))


def bracketed(vector: Column) -> Column:
    """A double array as ``[a, b, ...]`` with Java-style numbers."""
    return F.concat(F.lit("["), vector_text(vector, ", "), F.lit("]"))


def labelled_line(fields: Mapping[str, Column]) -> Column:
    """``label: value, label: value`` in the order given; null prints as ``null``.

    Values must already be text, or anything ``cast("string")`` renders the way
    the report wants; use ``bracketed`` for vectors of doubles.
    """
    parts = [F.concat(F.lit(f"{label}: "), null_text(value)) for label, value in fields.items()]
    return F.concat_ws(", ", *parts)


def local_time_text(ts: Column, session_zone: str, zone: str = LABEL_ZONE) -> Column:
    """An instant as ``yyyy-MM-dd HH:mm:ss.SSS`` wall time in ``zone``.

    ``session_zone`` is the session's time zone, in which Spark turns an
    instant into a wall time; naming it keeps the label independent of it.
    """
    wall = F.convert_timezone(F.lit(session_zone), F.lit(zone), ts.cast("timestamp_ntz"))
    return F.date_format(wall, LABEL_LAYOUT)


def window_label(prefix: str, start: Column, end: Column, session_zone: str,
                 zone: str = LABEL_ZONE) -> Column:
    """``<prefix>-<start>-<end>`` with both bounds as local wall time in ``zone``.

    Labels of different windows can coincide when clocks fall back; keep the
    window start next to the label to tell them apart.
    """
    return F.concat_ws("-", F.lit(prefix), local_time_text(start, session_zone, zone),
                       local_time_text(end, session_zone, zone))
