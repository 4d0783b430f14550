"""Find stretches of words that repeat with a period, as the words are appended to a text.

A run is a stretch with smallest period p (words p apart are equal) that is at least two
periods long and that no neighbouring word extends.  Every such stretch holds a completed
block of words, as long as a power of two, whose copy follows p words later.  So each completed
block of m words becomes a catcher, which waits for its copy among the words that come 2 m to
4 m later; shorter and longer periods belong to the catchers of other sizes.  An appended word
ends one suffix of m words, which is compared with the few catchers of this size that wait for
it.  A catch is a square in the making: it is extended on both sides, and all squares of a
period that touch merge into one run.

Suffixes are compared by 64-bit names, a name of 2 m words being made from two of m words, so
a text of n words takes n comparisons for each of its log n block sizes.  NumPy makes those of
one size for all appended words together.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erawise.llm.text_arrays import mixed

#: Comparisons made at once, which bounds the memory of one step.
CELLS = 1 << 22
#: Words of short texts that are searched together.
TOGETHER = 1 << 18


class Runs(NamedTuple):
    """Runs sorted by start: first word, number of words, smallest period."""

    start: np.ndarray
    length: np.ndarray
    period: np.ndarray


def catches(names: np.ndarray, size: int, shortest: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Blocks of ``size`` words whose copy follows ``shortest`` to ``4 size - 2`` words later.

    ``names`` has the name of the ``size`` words from each place on.  Neighbouring blocks with
    the same distance to their copies are one catch: period, start, and end of the last block.
    """
    periods = np.arange(shortest, 4 * size - 1)
    padded = np.concatenate([names, np.zeros(4 * size, np.uint64)])
    ahead = np.lib.stride_tricks.sliding_window_view(padded, len(periods))[shortest::size]
    blocks = names[::size]
    step = max(1, CELLS // len(periods))
    for first in range(0, len(blocks), step):
        own = blocks[first:first + step]
        met = np.zeros((len(own) + 2, len(periods)), bool)
        met[1:-1] = own[:, None] == ahead[first:first + len(own)]
        # A copy must lie within the text.
        last = len(names) - (first + np.arange(len(own))) * size
        if last[-1] <= periods[-1]:
            met[1:-1] &= periods < last[:, None]
        edges = met[1:] != met[:-1]
        if edges.any():
            at, edge = np.nonzero(edges.T)
            yield periods[at[::2]], (first + edge[::2]) * size, (first + edge[1::2]) * size


def reach(words: np.ndarray, at: np.ndarray, period: np.ndarray, step: int) -> np.ndarray:
    """How many words from ``at`` on, in direction ``step``, equal those a period later."""
    done, alive, width = np.zeros(len(at), np.int64), np.arange(len(at)), 8
    while len(alive):
        going = []
        for part in np.array_split(alive, len(alive) * width // CELLS + 1):
            here = (at[part] + step * done[part])[:, None] + step * np.arange(width)
            there = here + period[part][:, None]
            inside = (here >= 0) & (there < len(words))
            same = inside & (words[np.where(inside, here, 0)] == words[np.where(inside, there, 0)])
            whole = same.all(1)
            done[part] += np.where(whole, width, same.argmin(1))
            going.append(part[whole])
        alive, width = np.concatenate(going), min(2 * width, 1 << 16)
    return done


def find_runs(words: np.ndarray, least: int = 12, longest_text: int | None = None) -> Runs:
    """All runs of at least ``least`` words in an array of word numbers.

    With ``longest_text`` no run can be longer than that, as when many texts lie in ``words``
    with a number of its own between any two.
    """
    count = min(len(words), longest_text or len(words))
    size = 1
    while 4 * size - 1 <= (least + 1) // 2:  # so many matches hold a block of twice the size
        size *= 2
    names, width = mixed(words.astype(np.uint64) + np.uint64(1)), 1
    found = np.zeros((3, 0), np.int64)  # start, end and period of stretches, longest last
    owner = np.full(len(words), -1)  # the longest stretch known at each word
    shortest = 1
    while 2 * shortest <= count and len(names) > 0:
        while width < size:
            names = mixed(names[:-width] * np.uint64(0x9E3779B97F4A7C15) + names[width:]) if len(names) > width else names[:0]
            width *= 2
        fresh = []
        for period, first, last in catches(names, size, shortest) if len(names) else ():
            # Within a stretch that has a divisor as its period there is nothing new.
            known = owner[first]
            old = (known >= 0) & (last + period <= found[1, known]) & (period % found[2, known] == 0) if found.size else known >= 0
            period, first, last = period[~old], first[~old], last[~old]
            start = first - reach(words, first - 1, period, -1)
            end = last + reach(words, last, period, 1) + period
            long = end - start >= np.maximum(least, 2 * period)
            fresh.append(np.array([start, end, period])[:, long])
        if fresh:
            new = np.unique(np.concatenate(fresh, 1), axis=1)
            new = new[:, np.argsort(new[1] - new[0], kind="stable")]
            number = found.shape[1]
            found = np.concatenate([found, new], 1)
            lengths = found[1] - found[0]
            for start, end in new[:2].T.tolist():
                part = owner[start:end]
                part[(part < 0) | (lengths[part] < end - start)] = number
                number += 1
        shortest, size = 4 * size - 1, 2 * size
    start, end, period = found[:, np.lexsort((found[2], found[1], found[0]))]
    smallest = np.ones(len(start), bool)  # of equal stretches, the one with the smallest period
    smallest[1:] = (start[1:] != start[:-1]) | (end[1:] != end[:-1])
    start, end, period = start[smallest], end[smallest], period[smallest]
    order = np.lexsort((period, start))
    return Runs(start[order], (end - start)[order], period[order])


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts, split at ASCII white space, and how many each text has."""
    lists = pc.ascii_split_whitespace(pc.fill_null(texts.cast(pa.large_string()), ""))
    words = lists.flatten()
    real = pc.greater(pc.binary_length(words), 0)
    ends = np.concatenate([[0], np.cumsum(real.to_numpy(zero_copy_only=False))])
    offsets = lists.offsets.to_numpy() - lists.offsets[0].as_py()
    return words.filter(real), np.diff(ends[offsets])


def text_runs(numbers: np.ndarray, each: np.ndarray, least: int) -> tuple[np.ndarray, Runs]:
    """Runs of many texts whose words lie end to end, with the text of each run."""
    starts = np.cumsum(each) - each
    order = np.argsort(each, kind="stable")  # texts of like length together
    order = order[each[order] >= least]
    texts, parts = [], []
    groups = np.cumsum(each[order]) // TOGETHER
    for group in np.split(order, np.flatnonzero(np.diff(groups)) + 1) if len(order) else ():
        sizes = each[group]
        begins = np.cumsum(sizes + 1) - sizes - 1
        laid = -1 - np.arange(int(sizes.sum()) + len(group))  # a number of its own after each text
        place = np.repeat(begins - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
        laid[place] = numbers[place + np.repeat(starts[group] - begins, sizes)]
        runs = find_runs(laid, least, int(sizes.max()))
        text = np.searchsorted(begins, runs.start, "right") - 1
        texts.append(group[text])
        parts.append(np.array([runs.start - begins[text], runs.length, runs.period]))
    if not parts:
        return np.zeros(0, np.int64), Runs(*np.zeros((3, 0), np.int64))
    text, (start, length, period) = np.concatenate(texts), np.concatenate(parts, 1)
    order = np.lexsort((period, start, text))
    return text[order], Runs(start[order], length[order], period[order])


RUN = "struct<start:bigint,length:bigint,period:bigint>"


def repeated_runs(documents: DataFrame, least: int = 12) -> DataFrame:
    """The periodic runs of each text, and the text with each run cut to its first period.

    ``documents`` has doc_id and text; other columns are ignored.  Returns one row per input row:
    doc_id, n_words, runs (start, length and period in words, by start, then period) and collapsed
    (the words in no run's repeats, joined by single spaces).  Words are split at ASCII white
    space and compared exactly.  A null or empty text has no words and collapses to an empty one.
    Rows that repeat a doc_id are searched like any others.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, each = split_words(batch.column("text"))
            numbers = words.dictionary_encode().indices.to_numpy().astype(np.int64)
            text, runs = text_runs(numbers, each, least)
            starts = np.cumsum(each) - each
            change = np.zeros(len(words) + 1, np.int64)
            from_word = starts[text] + runs.start
            np.add.at(change, from_word + runs.period, 1)
            np.add.at(change, from_word + runs.length, -1)
            kept = np.cumsum(change)[:-1] == 0
            ends = np.concatenate([[0], np.cumsum(kept)])[np.concatenate([[0], np.cumsum(each)])]
            left = pa.ListArray.from_arrays(ends.astype(np.int32), words.filter(pa.array(kept)))
            listed = pa.StructArray.from_arrays([pa.array(column) for column in runs], names=runs._fields)
            offsets = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=len(each)))]).astype(np.int32)
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"), "n_words": each.astype(np.int64),
                "runs": pa.ListArray.from_arrays(offsets, listed),
                "collapsed": pc.binary_join(left, pa.scalar(" ", pa.large_string())).cast(pa.string())})

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        search, f"doc_id long, n_words long, runs array<{RUN}>, collapsed string")


def run_digests(found: DataFrame) -> DataFrame:
    """Per row of ``repeated_runs``: number of runs, the longest run, and digests of all runs and
    of the collapsed text.

    Of equally long runs the first counts, then the one with the shortest period.  Columns:
    doc_id, n_runs, start, length, period, exponent_milli (1000 times the number of periods,
    rounded down), runs_sha256 (of a line ``start,length,period`` per run) and collapsed_sha256.
    """
    best = F.array_min(F.transform("runs", lambda r: F.struct((-r.length).alias("shorter"), r.start, r.period)))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r.start, r.length, r.period))
    listed = F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise(""))
    return found.withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), F.col("best.start").alias("start"),
        (-F.col("best.shorter")).alias("length"), F.col("best.period").alias("period"),
        F.floor(-1000 * F.col("best.shorter") / F.col("best.period")).alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
