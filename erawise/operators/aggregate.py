"""Per-key means of the feature vector.

All of these are a single hash aggregate: Spark adds up partial sums inside
each map task, shuffles one small row per key and task, and finishes after
the one exchange.  A hot key (one era may hold a large share of all rows)
therefore costs no more than any other key: it is pre-aggregated before the
shuffle.

The vector mean is written as ``n_features`` sums over one shared
``count(*)`` instead of ``n_features`` averages: each average carries two
buffer fields, and 50 of them pass Spark's limit on fields per generated
class, which silently turns off code generation for the whole aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erawise import N_FEATURES
from erawise.operators.records import feature_at


def _element(features: str, index: int, guard: bool) -> Column:
    value = F.col(features)[index]
    if not guard:
        return value
    return F.coalesce(value, F.raise_error(
        F.lit(f"feature vector with a null element or fewer than {index + 1} elements")))


def mean_vectors(records: DataFrame, keys: Sequence[str | Column], features: str = "features",
                 n_features: int = N_FEATURES, count_name: str = "rows",
                 means_name: str = "means", guard: bool = True) -> DataFrame:
    """Element-wise arithmetic mean of the feature vector per key.

    One row per key combination present: the keys, ``count_name`` (rows in the
    group) and ``means_name`` (array of ``n_features`` doubles in feature
    order).  NaN and infinities follow IEEE arithmetic.  With ``guard`` a null
    element fails the job instead of silently shifting a mean; parsed records
    never hold one, so the parse path turns the guard off.
    """
    sums = [F.sum(_element(features, i, guard)).alias(f"__s{i}") for i in range(n_features)]
    grouped = records.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name), *sums)
    key_names = [c for c in grouped.columns if c != count_name and not c.startswith("__s")]
    means = F.array(*[F.col(f"__s{i}") / F.col(count_name) for i in range(n_features)])
    return grouped.select(*key_names, count_name, means.alias(means_name))


def feature_mean(records: DataFrame, key: str | Column, index: int,
                 features: str = "features", n_features: int = N_FEATURES) -> DataFrame:
    """Arithmetic mean of feature ``index`` (0-based) per key: ``key, mean``."""
    value = feature_at(index, features, n_features)
    key_col = F.col(key) if isinstance(key, str) else key
    return records.groupBy(key_col).agg(F.avg(value).alias("mean"))


def feature_means_long(records: DataFrame, key: str, features: str = "features",
                       n_features: int = N_FEATURES, guard: bool = True) -> DataFrame:
    """Per-key mean of every feature as long rows ``key, feature_idx, mean``.

    Computes all ``n_features`` keyed means in one pass and one exchange, then
    unpivots; the unpivot keeps the key partitioning, so a later grouping by
    the key needs no second shuffle.
    """
    wide = mean_vectors(records, [key], features, n_features, count_name="__rows",
                        means_name="__means", guard=guard)
    return wide.select(key, F.posexplode("__means").alias("feature_idx", "mean")) \
        .withColumn("feature_idx", F.col("feature_idx").cast("int"))
