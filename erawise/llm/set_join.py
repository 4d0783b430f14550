"""Find texts that share most of their word n-grams, by a chosen-path similarity join.

A text is the set of its runs of five words.  In each run of the join, a set picks about
``1 / similarity`` of its members by a hash that all sets share, then again for each pick,
down to a fixed depth.  A path of picks is a bucket.  Similar sets pick the same members, so
they meet in a bucket with a probability that doesn't depend on the number of texts; others
part on the way.  Runs are repeated until a pair at the limit meets with the target recall.

Texts of the same bucket are compared by brute force with exact Jaccard similarities.  Where a
bucket is crowded, as when many texts share one passage, its texts are split again by longer
paths in more runs, which part all but similar texts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erawise.llm.linking import link_candidates
from erawise.llm.storage import stored, table
from erawise.llm.text_arrays import mixed, text_blocks

BLOCK_SETS = 1024
BLOCK_MEMBERS = 2_000_000


def meeting_chance(depth: int) -> float:
    """The chance that two sets at the similarity limit share a path in one run.

    They share one pick on average at each step, so this is the chance that a branching
    process with one child on average lives for ``depth`` generations.
    """
    chance = 1.0
    for _ in range(depth):
        chance = 1 - math.exp(-chance)
    return chance


def runs_for(recall: float, depth: int) -> int:
    return math.ceil(math.log(1 - recall) / math.log(1 - meeting_chance(depth)))


def shingle_sets(owner: np.ndarray, words: np.ndarray, count: int, width: int
                 ) -> tuple[np.ndarray, np.ndarray]:
    """Distinct word n-grams of each text, text after text, and how many each text has.

    A text with fewer words has one n-gram, all of its words.
    """
    each = np.bincount(owner, minlength=count)
    starts = np.cumsum(each) - each
    padded = np.concatenate([words, np.zeros(width, np.uint64)])
    place = np.arange(len(words)) - starts[owner]
    left = each[owner] - place
    grams = np.zeros(len(words), np.uint64)
    for k in range(width):
        step = mixed(padded[k:k + len(words)] + np.uint64(k + 1))
        grams += np.where(left > k, step, np.uint64(0))
    whole = (left >= width) | (place == 0)
    grams, texts = mixed(grams[whole]), owner[whole]
    order = np.lexsort((grams, texts))
    grams, texts = grams[order], texts[order]
    new = np.ones(len(grams), bool)
    new[1:] = (grams[1:] != grams[:-1]) | (texts[1:] != texts[:-1])
    return grams[new], np.bincount(texts[new], minlength=count)


def chosen_paths(members: np.ndarray, each: np.ndarray, similarity: float, depth: int, runs: int
                 ) -> tuple[np.ndarray, np.ndarray]:
    """Each set's paths of picks over all runs, as (set, path hash) sorted by set.

    Paths of different depths have nothing in common.
    """
    starts = np.cumsum(each) - each
    # A member is picked if its hash is among the lowest 1 / (similarity * size) of all hashes.
    below = np.minimum(2.0 ** 64 / (similarity * np.maximum(each, 1)), 2.0 ** 64 - 4096).astype(np.uint64)
    sets, paths = [], []
    for run in range(runs):
        at = np.flatnonzero(each)
        path = np.full(len(at), mixed(np.array([(depth << 32) + run + 1], np.uint64))[0])
        for _ in range(depth):
            sizes = each[at]
            ahead = np.cumsum(sizes) - sizes
            place = np.repeat(starts[at] - ahead, sizes) + np.arange(sizes.sum())
            draw = (members[place] ^ np.repeat(path, sizes)) * np.uint64(0xD6E8FEB86659FD93)
            draw ^= draw >> np.uint64(32)
            draw *= np.uint64(0xD6E8FEB86659FD93)
            picked = np.flatnonzero(draw <= np.repeat(below[at], sizes))
            at = np.repeat(at, sizes)[picked]
            path = mixed(draw[picked] + np.uint64(run))
        sets.append(at)
        paths.append(path)
    at, path = np.concatenate(sets), np.concatenate(paths)
    order = np.argsort(at, kind="stable")
    return at[order], path[order]


def list_array(values: np.ndarray, each: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(each)]).astype(np.int32), values)


def text_sets(documents: DataFrame, width: int, similarity: float, depth: int, runs: int,
              keys: Sequence[str] = ()) -> DataFrame:
    """Per text its set's 128-bit key, size, 32-bit members and paths, after the columns ``keys``."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                members, each = shingle_sets(block.owner, block.hashes(), block.count, width)
                owner = np.repeat(np.arange(block.count), each)
                marks = []
                for salt in (3, 5):
                    sums = np.concatenate([[np.uint64(0)], np.cumsum(mixed(members + np.uint64(salt)))])
                    ends = np.cumsum(each)
                    marks.append((sums[ends] - sums[ends - each]).view(np.int64))
                short = np.sort((owner.astype(np.uint64) << np.uint64(32)) | (members >> np.uint64(32)))
                short = short.astype(np.uint32)
                at, paths = chosen_paths(mixed(short.astype(np.uint64)), each, similarity, depth, runs)
                yield pa.record_batch({
                    **{name: batch.column(name).slice(block.first, block.count) for name in ("doc_id", *keys)},
                    "key_a": marks[0], "key_b": marks[1], "size": each.astype(np.int64),
                    "members": list_array(short.view(np.int32), each),
                    "paths": list_array(paths.view(np.int64), np.bincount(at, minlength=block.count)),
                })

    kinds = [f"{field.name} {field.dataType.simpleString()}" for field in documents.select(*keys).schema]
    return documents.select(F.col("doc_id").cast("long"), "text", *keys).mapInArrow(read, ", ".join(
        ["doc_id long", *kinds, "key_a long, key_b long, size long, members array<int>, paths array<long>"]))


def longer_paths(sets: DataFrame, similarity: float, depth: int, runs: int) -> DataFrame:
    """The buckets (row, path) of some sets for paths of another depth."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("members")
            each = np.diff(lists.offsets.to_numpy())
            members = mixed(lists.flatten().to_numpy().view(np.uint32).astype(np.uint64))
            at, paths = chosen_paths(members, each, similarity, depth, runs)
            yield pa.record_batch({"row": batch.column("row").to_numpy()[at], "path": paths.view(np.int64)})

    return sets.select("row", "members").mapInArrow(read, "row long, path long").distinct()


def shared_members(members: np.ndarray, owner: np.ndarray, count: int) -> np.ndarray:
    """How many members each two of ``count`` sets share, as a square matrix."""
    values, column, times = np.unique(members, return_inverse=True, return_counts=True)
    column_of = np.cumsum(times > 1) - 1
    often = times[column] > 1
    column, owner = column_of[column[often]], owner[often]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    shared = np.zeros((count, count), np.float32)
    width = 4096
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        low, high = np.searchsorted(column, [first, first + width])
        held = np.zeros((count, width), np.float32)
        held[owner[low:high], column[low:high] - first] = 1
        shared += held @ held.T
    return shared


def similar_sets(similarity: float):
    """A function that tells which sets of a group are similar, as a matrix."""
    def linked(group: pa.Table) -> np.ndarray:
        size = group.column("size").to_numpy()
        members = group.column("members").combine_chunks().flatten().to_numpy()
        shared = shared_members(members, np.repeat(np.arange(len(size)), size), len(size)).astype(np.float64)
        return shared >= similarity * (size[:, None] + size[None, :] - shared) - 1e-9
    return linked


def similar_texts(documents: DataFrame, width: int = 5, similarity: float = 0.8, recall: float = 0.995,
                  depth: int = 3, keys: Sequence[str] = ()) -> DataFrame:
    """Classes of texts linked by Jaccard similarity of their word n-grams.

    Returns one row per input row: the columns ``keys``, doc_id, class_id (the smallest doc_id
    that links lead to), n_links (other rows at or above ``similarity``), size (distinct n-grams)
    and kept, which is true for one row of each class: the one with the smallest doc_id, and one
    of those that repeat it.  A null doc_id comes last.  Words are split at ASCII white space and
    compared in lower case.  Texts without words, null ones included, link with nothing.  A text
    of fewer than ``width`` words is one n-gram.  Members are compared by 32-bit hashes, which may
    add a shared n-gram to a pair of very long texts.
    """
    sets = stored(text_sets(documents, width, similarity, depth, runs_for(recall, depth), keys)
                  .withColumn("row", F.monotonically_increasing_id()), "text-sets")
    first = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")
    # One row stands for all rows with the same set.
    own = stored(sets.where("size > 0").groupBy("key_a", "key_b")
                 .agg(F.min("row").alias("row"), F.min(first).alias("first"),
                      F.count(F.lit(1)).alias("copies")), "equal-sets")
    firsts = own.select("row")

    def hashed(rows: DataFrame | None, level: int) -> DataFrame:
        if rows is None:
            return sets.select("row", F.explode("paths").alias("path")).join(firsts, "row", "left_semi").distinct()
        longer = depth << level
        return longer_paths(sets.join(rows, "row", "left_semi"), similarity, longer, runs_for(recall, longer))

    # Sets that share this much pick one common member or more on average at each step, however long the path.
    alike = similarity / (2 - similarity)
    found = link_candidates(hashed, own, sets.select("row", "size", "members"), similar_sets(similarity), similar_sets(alike),
                            block_rows=BLOCK_SETS, block_size=BLOCK_MEMBERS)
    own_first = F.coalesce("class_first", first)
    return (sets.join(found, ["key_a", "key_b"], "left").withColumn("class_first", own_first)
            .select(*keys, "doc_id", F.col("class_first.doc_id").alias("class_id"),
                    F.coalesce("n_links", F.lit(0)).alias("n_links"), "size",
                    (F.col("row") == F.col("class_first.row")).alias("kept")))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate classes of all documents."""
    return similar_texts(table(spark, tables_dir, "documents"))
