"""Co-group keyed tables and assemble co-grouped values into vectors.

A co-group puts, for every key seen in any input, one bag of values per
input side by side.  It is one shuffle on the key, whatever the number of
inputs (a chain of full outer joins would take one per input).  Bags are
materialised per key, so this is meant for keyed results with a bounded
number of values per key, such as the output of a per-key aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_TAG = "__tag"


def cogroup(inputs: Sequence[DataFrame], key: str, value: str,
            names: Sequence[str] | None = None) -> DataFrame:
    """Co-group ``inputs`` (each with ``key`` and ``value``) by ``key``.

    One row per key seen in any input, with one array column per input
    (named by ``names``, default ``bag0, bag1, ...``) holding that input's
    values for the key, empty where the key is absent.  Order within a bag is
    unspecified.
    """
    names = list(names) if names is not None else [f"bag{i}" for i in range(len(inputs))]
    if len(names) != len(inputs):
        raise ValueError("one name per input is required")
    if not inputs:
        raise ValueError("at least one input is required")
    tagged = None
    for i, df in enumerate(inputs):
        part = df.select(F.col(key).alias(key), F.col(value).alias("__value"), F.lit(i).alias(_TAG))
        tagged = part if tagged is None else tagged.unionByName(part)
    return cogroup_tagged(tagged, key, _TAG, "__value", names)


def cogroup_tagged(tagged: DataFrame, key: str, tag: str, value: str,
                   names: Sequence[str]) -> DataFrame:
    """Co-group one long table whose ``tag`` column (0 to n-1) names the input."""
    bags = [F.collect_list(F.when(F.col(tag) == i, F.col(value))).alias(name)
            for i, name in enumerate(names)]
    return tagged.groupBy(key).agg(*bags)


def assemble_vector(grouped: DataFrame, key: str, bags: Sequence[str],
                    out: str = "means") -> DataFrame:
    """Collapse co-grouped bags into one array in bag order.

    Every bag must hold exactly one value; an empty or multi-valued bag fails
    the job with the key and bag named in the error.
    """
    elements = []
    for name in bags:
        bag = F.col(name)
        message = F.concat(F.lit(f"bag {name} of key "), F.coalesce(F.col(key).cast("string"), F.lit("null")),
                           F.lit(" holds "), F.size(bag).cast("string"), F.lit(" values, not one"))
        elements.append(F.when(F.size(bag) == 1, bag[0]).otherwise(F.raise_error(message)))
    return grouped.select(key, F.array(*elements).alias(out))
