"""Column expressions for the dataset line rule.

A data-file line reads ``id,era,data_type,f1,...,f50[,target]``.  The rule:

* Split at every comma (quotes are ordinary characters), then drop trailing
  empty fields.  Fewer than ``3 + n_features`` fields is ``short_row``.
* Each feature field, stripped of leading and trailing characters U+0000 to
  U+0020, must be a floating literal: optional sign, then ``NaN`` or
  ``Infinity`` (exact case), decimal digits with optional point and exponent,
  or the hexadecimal ``0x..p..`` form, optionally suffixed d, D, f or F.
  Otherwise ``bad_feature``.
* With exactly ``4 + n_features`` fields the last one, stripped, must be an
  optional sign and ASCII digits within the 32-bit signed range, else
  ``bad_target``.  With any other count the target is null (extra fields are
  ignored).
* The keys are the first three fields, stripped the same way; case, inner
  spaces and other characters are kept, and they may be empty.

Everything is built from Spark built-ins, with no Python in the data path.
The feature values come from one array cast, which also decides validity on
almost every line; a full pattern over the line settles the rare lines whose
feature text holds letters that might spell a non-Java infinity or NaN.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from erawise import N_FEATURES

KEY_FIELDS = 3

# Reasons a line is rejected, in the order they are tested.
SHORT_ROW = "short_row"
BAD_FEATURE = "bad_feature"
BAD_TARGET = "bad_target"
REASONS = (SHORT_ROW, BAD_FEATURE, BAD_TARGET)

# Characters stripped from both ends of a field: U+0000 to U+0020.
STRIP_CHARS = "".join(chr(code) for code in range(0x21))

_PAD = r"[\x00-\x20]*"

# A floating literal: sign, then NaN, Infinity, a decimal or a hexadecimal form,
# the last two with an optional d/D/f/F suffix.
FLOAT_LITERAL = (
    r"[+-]?(?:NaN|Infinity"
    r"|(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?[fFdD]?"
    r"|0[xX](?:[0-9a-fA-F]+\.?|[0-9a-fA-F]*\.[0-9a-fA-F]+)[pP][+-]?[0-9]+[fFdD]?)"
)

# A 32-bit target before its range check: sign and ASCII digits.
INT_LITERAL = r"^[+-]?[0-9]+\z"


def features_pattern(n_features: int = N_FEATURES) -> str:
    """Regex that holds when fields 4 to 3 + n_features are all floating literals.

    The keys are skipped as any comma-free text; each feature may carry the
    strippable padding and must be followed by a comma or the end of the line.
    """
    return (
        "^(?:[^,]*,){%d}(?:%s%s%s(?:,|\\z)){%d}"
        % (KEY_FIELDS, _PAD, FLOAT_LITERAL, _PAD, n_features)
    )


def strip_field(field: Column) -> Column:
    """Remove characters U+0000 to U+0020 from both ends of a field."""
    return F.btrim(field, F.lit(STRIP_CHARS))


def line_fields(value: Column) -> Column:
    """Split a line at commas, dropping trailing empty fields.

    The two-argument SQL ``rtrim`` takes the characters to trim first.
    """
    return F.split(F.call_function("rtrim", F.lit(","), F.coalesce(value, F.lit(""))), ",", -1)


def feature_values(fields: Column, n_features: int = N_FEATURES) -> Column:
    """The feature fields cast to doubles; null where a field does not parse.

    Spark's string to double cast strips U+0000 to U+0020 and then uses Java's
    parser, which accepts exactly the floating literals of the rule, and
    additionally accepts case-insensitive ``inf``, ``infinity`` and ``nan``.
    """
    return F.slice(fields, KEY_FIELDS + 1, n_features).try_cast("array<double>")


def features_valid(value: Column, fields: Column, values: Column,
                   n_features: int = N_FEATURES) -> Column:
    """True when every feature field is a floating literal of the rule.

    Every field must cast; and since the cast's extra spellings all contain
    an ``n``, ``N``, ``i`` or ``I`` (which no decimal or hexadecimal literal
    does), only lines with one of those letters after the keys are checked
    against the full pattern.  That keeps the costly pattern off almost every
    line while deciding exactly the same rule.
    """
    after_keys = F.get(F.split(F.coalesce(value, F.lit("")), ",", KEY_FIELDS + 1), KEY_FIELDS)
    all_cast = F.forall(values, lambda v: v.isNotNull())
    letters = F.coalesce(after_keys.rlike("[nNiI]"), F.lit(False))
    strict = F.coalesce(value, F.lit("")).rlike(features_pattern(n_features))
    return all_cast & (~letters | strict)


def parse_fields(value: Column, fields: Column, values: Column,
                 n_features: int = N_FEATURES) -> Column:
    """Parse one line into a struct of its record fields and reject reason.

    ``fields`` must be ``line_fields(value)`` and ``values`` must be
    ``feature_values(fields)``; they are passed separately so a caller can
    compute them once in projections below the parse.  The struct has
    ``id, era, data_type, features, target, reason``; ``reason`` is null for
    an accepted line, and the other fields are only meaningful then.
    """
    count = F.size(fields)
    width = KEY_FIELDS + n_features
    target_text = strip_field(F.get(fields, F.lit(width)))
    target_value = F.when(target_text.rlike(INT_LITERAL), target_text.try_cast("int"))
    has_target = count == width + 1
    reason = (
        F.when(count < width, F.lit(SHORT_ROW))
        .when(~features_valid(value, fields, values, n_features), F.lit(BAD_FEATURE))
        .when(has_target & target_value.isNull(), F.lit(BAD_TARGET))
    )
    return F.struct(
        strip_field(F.get(fields, F.lit(0))).alias("id"),
        strip_field(F.get(fields, F.lit(1))).alias("era"),
        strip_field(F.get(fields, F.lit(2))).alias("data_type"),
        values.alias("features"),
        F.when(has_target, target_value).alias("target"),
        reason.alias("reason"),
    )
