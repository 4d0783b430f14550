"""Sums of products of vector components per key, from which linear models and variances follow.

Each task adds up its own rows with NumPy and sends one number per key and pair of components,
so a key with a third of all rows costs no more than others.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The functions below run on executors, which need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Keys whose sums a task holds at once (about 11 KB each for 52 components).
HELD_KEYS = 2000


def pair_sums(rows: DataFrame, key: str, width: int, vector: str = "vector", weight: str = "weight") -> DataFrame:
    """Weighted sums of the products of every two components: ``key, pair, total``.

    ``vector`` has ``width`` numbers, none null.  Pairs are numbered row by row through the upper
    triangle of the matrix of products (see ``symmetric``).  A key whose rows all have weight 0
    gets zeros.
    """
    kind = rows.select(key).schema[0].dataType.simpleString()

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        upper = np.triu_indices(width)
        sums: dict = {}

        def found() -> pa.RecordBatch:
            totals = pa.array([total[upper] for total in sums.values()], pa.list_(pa.float64()))
            return pa.record_batch({"key": pa.array(list(sums), keys.type), "totals": totals})

        for batch in batches:
            keys = batch.column("key")
            codes = keys.dictionary_encode(null_encoding="encode")
            place = codes.indices.to_numpy()
            vectors = batch.column("vector").flatten().to_numpy().reshape(-1, width)
            weighted = vectors * batch.column("weight").to_numpy()[:, None]
            for number, name in enumerate(codes.dictionary.to_pylist()):
                own = place == number
                sums[name] = sums.get(name, 0.0) + weighted[own].T @ vectors[own]
            if len(sums) >= HELD_KEYS:
                yield found()
                sums.clear()
        if sums:
            yield found()

    parts = rows.select(F.col(key).alias("key"), F.col(vector).cast("array<double>").alias("vector"),
                        F.col(weight).cast("double").alias("weight"))
    return (parts.mapInArrow(add_up, f"key {kind}, totals array<double>")
            .select(F.col("key").alias(key), F.posexplode("totals").alias("pair", "total"))
            .groupBy(key, "pair").agg(F.sum("total").alias("total")))


def in_order(pair: str = "pair", total: str = "total"):
    """Aggregate: a key's totals as one array, by number of the pair."""
    return F.transform(F.array_sort(F.collect_list(F.struct(pair, total))), lambda x: x[total])


def symmetric(totals: np.ndarray, width: int) -> np.ndarray:
    """The whole matrix of products from its upper triangle."""
    matrix = np.zeros((width, width))
    matrix[np.triu_indices(width)] = totals
    return matrix + np.triu(matrix, 1).T
