"""Compare candidates that share a bucket, and put linked ones into classes.

Rows that meet in a bucket, directly or through others, form a candidate group, and each row is
in one group at most.  The rows of a large group are hashed again, more strictly each time, which
parts those that are not alike.  A sample tells beforehand which groups are alike throughout and
would only stay together.  A group is compared by brute
force, each pair once; a large one is dealt out in blocks, so no task holds more than two blocks.
Links are counted where they are found, never listed.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erawise.llm.components import components
from erawise.llm.storage import stored

#: Groups with more rows are hashed again.
LARGE = 1024
#: How often that is done, at most.
STRICTER = 3
#: About so many rows of a large group show whether it is alike throughout.
PROBE = 200


def smallest_reached(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix of links, the first row that it can reach."""
    label = np.arange(len(linked))
    rows, columns = np.nonzero(linked)
    while len(rows):
        nearest = label.copy()
        np.minimum.at(nearest, rows, label[columns])
        nearest = np.minimum(nearest, nearest[nearest])
        if (nearest == label).all():
            break
        label = nearest
    return label


def compare_block(similar: Callable[[pa.Table], np.ndarray]):
    """A function that compares one candidate group, or two blocks of a large group."""
    def compare(group: pa.Table) -> pa.Table:
        group = group.combine_chunks().sort_by("row")
        rows, block, copies = (group.column(c).to_numpy() for c in ("row", "block", "copies"))
        linked = similar(group)
        np.fill_diagonal(linked, False)
        if block.min() != block.max():  # pairs within a block are compared on their own
            linked &= block[:, None] != block[None, :]
        return pa.table({"row": rows, "first": rows[smallest_reached(linked)],
                         "links": (linked @ copies.astype(np.float64)).astype(np.int64)})
    return compare


def alike_groups(found: DataFrame, large: DataFrame, held: DataFrame,
                 alike: Callable[[pa.Table], np.ndarray], block_size: int) -> DataFrame:
    """The ``large`` groups of which most rows are alike, directly or through others, so that hashing can't part them.

    A sample of each group's rows is compared, chosen by a hash of the row.  It only decides
    whether hashing again is worth its cost; all rows of a group are compared in either case.
    """
    def alike_mostly(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        most = np.bincount(smallest_reached(alike(group))).max()
        return group.select(["component"]).slice(0, int(2 * most > group.num_rows))

    every = F.ceil(F.greatest(F.col("rows") / PROBE, F.col("size") / block_size))
    # Stored, so that a small sample is known to be small before the join, which then shuffles no other rows.
    sample = stored(found.select("row", "component").join(large, "component")
                    .where(F.pmod(F.xxhash64("row", F.lit("probe")), every) == 0).select("row", "component"), "group-samples")
    return sample.join(held, "row").groupBy("component").applyInArrow(alike_mostly, "component long")


def candidate_groups(hashed: Callable[[DataFrame | None, int], DataFrame], held: DataFrame,
                     alike: Callable[[pa.Table], np.ndarray], block_size: int) -> DataFrame:
    """Groups of rows to compare: ``row, component, size``; the arguments are those of ``link_candidates``.

    ``hashed`` gives the buckets (row, path) of some rows, or of all for None, at a level of
    strictness from 0.  Rows of large groups that aren't alike go on to the next level, where
    similar ones meet again, until there are none or hardly fewer than before.
    """
    groups, rows, before = None, None, None
    for level in range(STRICTER + 1):
        met = stored(hashed(rows, level), "bucket-rows")
        buckets = stored(met.groupBy("path").agg(F.min("row").alias("lowest"), F.count(F.lit(1)).alias("rows"))
                         .where("rows > 1").drop("rows"), "buckets")
        found = stored(components(met.join(buckets, "path").select("row", "lowest")).withColumnRenamed("node", "row")
                       .join(held.select("row", "size"), "row"), "groups-found")
        large = stored(found.groupBy("component").agg(F.count(F.lit(1)).alias("rows"), F.sum("size").alias("size"))
                       .where(F.col("rows") > LARGE), "large-groups")
        left = 0
        if level < STRICTER and not large.isEmpty():
            large = stored(large.join(alike_groups(found, large, held, alike, block_size), "component", "left_anti")
                           .select("component", "rows"), "groups-to-part")
            left = large.agg(F.sum("rows")).first()[0] or 0
        last = not left or (before is not None and left > 0.7 * before)
        kept = found if last else found.join(large, "component", "left_anti")
        kept = kept.select("row", "component", "size")
        groups = kept if groups is None else groups.unionByName(kept)
        if last:
            return groups
        rows = stored(found.join(large, "component", "left_semi").select("row"), "rows-left")
        before = left


def link_candidates(hashed: Callable[[DataFrame | None, int], DataFrame], own: DataFrame, held: DataFrame,
                    similar: Callable[[pa.Table], np.ndarray], alike: Callable[[pa.Table], np.ndarray],
                    block_rows: int, block_size: int) -> DataFrame:
    """Classes and numbers of links of the rows in ``own`` that have any.

    ``hashed`` gives the rows' buckets (see ``candidate_groups``).  ``own`` has row, copies (how
    many input rows it stands for), first (the first of them, by any order) and columns that
    identify it.  ``held`` has row, size and what ``similar`` needs to compare a group's rows.
    ``alike`` tells which rows would meet again at a stricter level.
    Returns the identifying columns with class_first (the first row that links lead to) and n_links.
    """
    keys = [c for c in own.columns if c not in ("row", "copies", "first")]
    placed = stored(candidate_groups(hashed, held, alike, block_size).join(own.select("row", "copies"), "row"),
                    "candidate-groups")
    heavy = stored(placed.groupBy("component").agg(F.ceil(F.greatest(
        F.count(F.lit(1)) / block_rows, F.sum("size") / block_size)).alias("blocks")), "group-blocks")
    blocks = placed.drop("size").join(heavy, "component").withColumn(
        "block", F.pmod(F.xxhash64("row"), F.col("blocks")))
    # A block meets every other block once, and itself once.
    dealt = blocks.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    compared = stored(
        dealt.join(held, "row")
        .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
        .drop("blocks", "other").groupBy("component", "low", "high")
        .applyInArrow(compare_block(similar), "row long, first long, links long"), "links-found")

    classes = components(compared.select("row", "first")).withColumnRenamed("node", "row")
    links = compared.groupBy("row").agg(F.sum("links").alias("links"))
    linked = stored(own.join(links, "row", "left").join(classes, "row", "left").select(
        *keys, "first", F.coalesce("component", "row").alias("class"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")).where("n_links > 0"), "linked-rows")
    named = stored(linked.groupBy("class").agg(F.min("first").alias("class_first")), "class-names")
    return stored(linked.join(named, "class").select(*keys, "class_first", "n_links"), "classes")
