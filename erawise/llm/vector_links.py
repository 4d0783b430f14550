"""Link near-duplicate embeddings found by cross-polytope hashing.

A vector is turned by random signs and fast Hadamard transforms, three times over.  Its hash
is the axis, with its sign, that it then lies nearest to.  Several hashes make a bucket, and
several tables of buckets find nearly all close pairs.  A vector also goes to the bucket that
it misses most narrowly, which saves tables.  Vectors of the same bucket are compared exactly.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erawise.llm.linking import link_candidates
from erawise.llm.storage import stored, table
from erawise.llm.text_arrays import mixed

BLOCK_ROWS = 1024
#: Vectors whose hashes tell how often two of the table share one.
SAMPLE = 512


def hadamard(x: np.ndarray) -> np.ndarray:
    """The Walsh-Hadamard transform of each row; the width is a power of two."""
    width = x.shape[1]
    half = 1
    while half < width:
        x = x.reshape(len(x), -1, 2, half)
        x = np.stack([x[:, :, 0] + x[:, :, 1], x[:, :, 0] - x[:, :, 1]], 2).reshape(-1, width)
        half *= 2
    return x / math.sqrt(width)


def buckets(vectors: np.ndarray, hashes: int, tables: int) -> np.ndarray:
    """Two buckets per table for each vector: its own and the one missed most narrowly."""
    count, size = vectors.shape
    width = max(2, 1 << (size - 1).bit_length())
    padded = np.zeros((count, width))
    padded[:, :size] = vectors
    found, rows = [], np.arange(count)
    for number in range(tables):
        draw = np.random.default_rng([number, size])
        own, gaps, second = [], [], []
        for _ in range(hashes):
            turned = padded
            for _ in range(3):
                turned = hadamard(turned * draw.choice([-1.0, 1.0], width))
            strength = np.abs(turned)
            best = strength.argmax(1)
            top = strength[rows, best]
            strength[rows, best] = -1
            other = strength.argmax(1)
            own.append(2 * best + (turned[rows, best] > 0))
            second.append(2 * other + (turned[rows, other] > 0))
            gaps.append(top - strength[rows, other])
        own, second, gaps = np.array(own), np.array(second), np.array(gaps)
        near, least = own.copy(), gaps.argmin(0)
        near[least, rows] = second[least, rows]
        for axes in (own, near):
            key = mixed(np.full(count, (number + 1) * 1_000_003 + size, np.uint64))
            for axis in axes:
                key = mixed(key + axis.astype(np.uint64))
            found.append(key)
    return np.array(found).T


@functools.cache
def tables_needed(size: int, hashes: int, cosine: float, recall: float) -> int:
    """Tables in which pairs at the cosine limit meet with the chance ``recall``.

    The chance to meet in one table falls with the vectors' size and the number of hashes, so
    it is measured on random pairs.  Two standard errors are taken off.
    """
    pairs, tables = 512, 32
    draw = np.random.default_rng(size)
    one, other = draw.normal(size=(2, pairs, size))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    other -= (other * one).sum(1, keepdims=True) * one
    other /= np.maximum(np.linalg.norm(other, axis=1, keepdims=True), 1e-9)
    other = cosine * one + math.sqrt(max(0.0, 1 - cosine ** 2)) * other
    first, second = (buckets(v, hashes, tables).reshape(pairs, tables, 2) for v in (one, other))
    met = int((first[:, :, :, None] == second[:, :, None, :]).any((2, 3)).sum())
    chance = max(met - 2 * math.sqrt(met), 1) / (pairs * tables)
    return math.ceil(math.log(1 - recall) / math.log(1 - chance))


def hashes_needed(sample: np.ndarray, count: int, cosine: float) -> int:
    """Hashes per bucket so that a vector shares a table's bucket with few of ``count`` that aren't close.

    How often two vectors share a hash depends on the table, as most are alike in some ways.  So it
    is measured on a sample: by the pair, because the pairs that share most make the crowds.
    """
    tries = 64
    keys = buckets(sample, 1, tries)[:, ::2]
    shared = sum((keys[:, [k]] == keys[:, k]).astype(float) for k in range(tries)) / tries
    apart = shared[np.triu(sample @ sample.T < cosine, 1)]
    hashes = 2
    while hashes < 12 and len(apart) and 10 * count * (apart ** hashes).mean() > 1:
        hashes += 1
    return hashes


def unit(vectors: np.ndarray) -> np.ndarray:
    """Each row at length 1; scaled first, so that squares stay finite."""
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def close_vectors(cosine: float):
    """A function that tells which vectors of a group are close, as a matrix."""
    def linked(group: pa.Table) -> np.ndarray:
        vectors = group.column("vector").combine_chunks().flatten().to_numpy()
        vectors = unit(vectors.reshape(group.num_rows, -1).astype(np.float64))
        return vectors @ vectors.T >= cosine
    return linked


def close_embeddings(embeddings: DataFrame, cosine: float = 0.95, recall: float = 0.999) -> DataFrame:
    """Classes of vectors linked by a cosine of at least ``cosine``, in double precision.

    ``embeddings`` has vec_id and embedding; other columns are ignored.  Returns one row per
    input row: vec_id, n_links (other rows linked directly), component_id (the smallest
    vec_id that links lead to) and kept (vec_id = component_id).  Vectors that are null, empty
    or zero, or hold nulls or non-finite numbers, link with nothing, and vectors of different
    lengths never link.  The number of hashes follows the number of rows and a sample of ``SAMPLE``
    vectors, so that others than close vectors rarely meet; ``recall`` is the chance that a pair
    at the cosine limit meets.
    """
    vector = F.col("embedding").cast("array<double>")
    sound = (F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
             & F.exists(vector, lambda x: x != 0))
    rows = stored(embeddings.select(F.col("vec_id").cast("long"), F.when(sound, vector).alias("vector"))
                  .withColumn("row", F.monotonically_increasing_id()), "vectors")
    own = stored(rows.where("vector is not null").groupBy("vector").agg(
        F.min("row").alias("row"), F.min("vec_id").alias("first"), F.count(F.lit(1)).alias("copies")), "equal-vectors")
    size = F.size("vector").cast("long")
    widths = own.groupBy(size.alias("size")).count().orderBy(F.desc("count"), "size").limit(1).collect()
    hashes = 2
    if widths:
        sample = own.where(size == widths[0]["size"]).orderBy(F.xxhash64("vector"), "row").limit(SAMPLE)
        sample = np.array([r.vector for r in sample.select("vector").collect()])
        hashes = hashes_needed(unit(sample), own.count(), cosine)

    def hashed(rows: DataFrame | None, level: int) -> DataFrame:
        strict = hashes + 2 * level

        def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                lists = batch.column("vector")
                sizes = np.diff(lists.offsets.to_numpy())
                values = lists.flatten().to_numpy()
                starts = np.cumsum(sizes) - sizes
                for size in np.unique(sizes):
                    same = np.flatnonzero(sizes == size)
                    tables = tables_needed(int(size), strict, cosine, recall)
                    for part in np.array_split(same, len(same) // 2048 + 1):
                        keys = buckets(unit(values[starts[part][:, None] + np.arange(size)]), strict, tables)
                        yield pa.record_batch({
                            "row": np.repeat(batch.column("row").to_numpy()[part], keys.shape[1]),
                            "path": keys.reshape(-1).view(np.int64)})

        chosen = own if rows is None else own.join(rows, "row", "left_semi")
        return chosen.select("row", "vector").mapInArrow(read, "row long, path long").distinct()

    found = link_candidates(hashed, own.drop("vector").withColumn("source_row", F.col("row")), own.select("row", size.alias("size"), "vector"),
                            close_vectors(cosine), close_vectors(cosine), BLOCK_ROWS, 1 << 24)
    equal = own.select("vector", F.col("row").alias("source_row"))
    classes = stored(found.join(equal, "source_row").drop("source_row"), "vector-classes")
    component = F.coalesce("class_first", "vec_id")
    return rows.join(classes, "vector", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"))


def close_document_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate classes of all embeddings."""
    return close_embeddings(table(spark, tables_dir, "embeddings"))
