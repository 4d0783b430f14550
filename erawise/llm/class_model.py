"""Score texts with a Brown class-based trigram model trained on the corpus itself.

Exchange clustering puts words that stand between similar neighbours into classes.  A word's
probability is that of its class after the two classes before it, times that of the word
within its class.  The most frequent words are clustered one by one.  Every other word of the
learned texts then joins the class that best fits the classes of all its neighbours.  Words
that no learned text has take the class of words that end in the same letters.  There are
more classes, and more words clustered one by one, the more distinct words there are.

Word counts and classes stay in tables.  Only those of the most frequent words are broadcast;
the few other words of each text are looked up by a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erawise.llm.storage import stored, table
from erawise.llm.text_arrays import Block, mixed, text_blocks

CLASSES = 64  # at least; the last holds only the end of a text
CLUSTERED_WORDS = 1024  # with that many classes, and in proportion with more
ENDINGS = 512
BROADCAST_WORDS = 1 << 18
ADDED = 0.1
COUNTED_AT_ONCE = 2_000_000


class Words(NamedTuple):
    """The most frequent words, most frequent first."""

    hashes: np.ndarray
    counts: np.ndarray
    endings: np.ndarray
    order: np.ndarray  # sorts the hashes

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The rank of each word, or -1."""
        if not len(self.hashes):
            return np.full(len(hashes), -1)
        at = np.searchsorted(self.hashes, hashes, sorter=self.order)
        ranks = self.order[np.minimum(at, len(self.order) - 1)]
        return np.where(self.hashes[ranks] == hashes, ranks, -1)


def endings(block: Block) -> np.ndarray:
    """A number from 0 to ENDINGS - 1 for the last three bytes of each word."""
    value = np.zeros(len(block.ends), np.uint64)
    for back in (1, 2, 3):
        at = np.maximum(block.ends - back, block.starts)
        letter = np.where(block.ends - back >= block.starts, block.data[at], 0)
        value = value * np.uint64(257) + letter.astype(np.uint64)
    return (mixed(value) % np.uint64(ENDINGS)).astype(np.int64)


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of distinct words over some MB of text at a time."""
    def summed() -> pa.RecordBatch:
        words, first, counts = np.unique(np.concatenate(hashes), return_index=True, return_counts=True)
        return pa.record_batch({"word": words.view(np.int64), "ending": np.concatenate(ends)[first],
                                "n": counts})

    hashes, ends = [], []
    for batch in batches:
        for block in text_blocks(batch.column("text")):
            hashes.append(block.hashes())
            ends.append(endings(block))
            if sum(map(len, hashes)) > COUNTED_AT_ONCE:
                yield summed()
                hashes, ends = [], []
    if hashes:
        yield summed()


def frequent_words(vocabulary: DataFrame) -> tuple[Words, int]:
    """As many of the most frequent words as may be broadcast, and the least count among them."""
    size = F.floor(F.log2("n") * 16)
    sizes = vocabulary.groupBy(size.alias("size")).agg(F.count(F.lit(1)).alias("words")).collect()
    room, least = BROADCAST_WORDS, None
    for row in sorted(sizes, reverse=True):
        room -= row.words
        if room < 0:
            break
        least = row["size"]
    found = vocabulary.where(size >= (least if least is not None else 1 << 30)).toArrow().to_pandas()
    found = found.sort_values(["n", "word"], ascending=[False, True])
    hashes, counts = found["word"].to_numpy(np.int64).view(np.uint64), found["n"].to_numpy(np.int64)
    words = Words(hashes, counts, found["ending"].to_numpy(np.int64), np.argsort(hashes))
    return words, int(counts[-1]) if len(counts) else 1 << 62


def place_words(documents: DataFrame, words: Words) -> DataFrame:
    """Each text as places: the ranks of frequent words, and after these one place for each
    ending of the other words, which are also listed."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                hashes = block.hashes()
                places = words.find(hashes)
                rare = places < 0
                places[rare] = len(words.hashes) + endings(block)[rare]
                bounds = np.concatenate([[0], np.cumsum(block.words_each())])
                listed = np.concatenate([[0], np.cumsum(np.bincount(block.owner[rare], minlength=block.count))])
                yield pa.record_batch({
                    "doc_id": batch.column("doc_id").slice(block.first, block.count),
                    "learned": batch.column("learned").slice(block.first, block.count),
                    "places": pa.ListArray.from_arrays(bounds.astype(np.int32), places.astype(np.int32)),
                    "rare": pa.ListArray.from_arrays(listed.astype(np.int32), hashes[rare].view(np.int64))})

    return documents.mapInArrow(run, "doc_id long, learned boolean, places array<int>, rare array<long>")


def with_ends(column: pa.Array, end: int, before: int) -> tuple[np.ndarray, np.ndarray]:
    """All lists of a column in a row, with ``before`` ends before each and one after it.

    Also gives the text of every entry.
    """
    sizes = np.diff(column.offsets.to_numpy())
    owner = np.repeat(np.arange(len(sizes)), sizes + before + 1)
    starts = np.cumsum(sizes + before + 1) - (sizes + before + 1)
    values = np.full(len(owner), end, np.int64)
    inside = np.arange(len(owner)) - starts[owner]
    values[(inside >= before) & (inside < before + sizes[owner])] = column.flatten().to_numpy()
    return values, owner


def count_runs(placed: DataFrame, length: int, classes: np.ndarray) -> np.ndarray:
    """How often each run of ``length`` classes occurs, as an array with ``length`` axes.

    ``classes`` maps places to classes, the last one being the end of a text.
    """
    width = int(classes.max()) + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(width ** length, np.int32)
        for batch in batches:
            for first in range(0, batch.num_rows, 512):
                values, owner = with_ends(batch.column("places").slice(first, 512), len(classes) - 1, length - 1)
                values = classes[values]
                code = values[:len(values) - length + 1].copy()
                for step in range(1, length):
                    code = code * width + values[step:len(values) - length + 1 + step]
                whole = owner[:len(code)] == owner[length - 1:]
                runs, times = np.unique(code[whole], return_counts=True)
                total[runs] += times.astype(np.int32)
        runs = np.flatnonzero(total)
        yield pa.record_batch({"run": runs.astype(np.int32), "n": total[runs].astype(np.int64)})

    # Bounded by the number of possible runs, whatever the size of the corpus.
    counts = (placed.where("learned").select("places").mapInArrow(run, "run int, n long")
              .groupBy("run").agg(F.sum("n").alias("n")).toArrow().to_pandas())
    total = np.zeros(width ** length)
    total[counts["run"].to_numpy(np.int64)] = counts["n"]
    return total.reshape((width,) * length)


def exchange_clusters(pairs: np.ndarray, classes: int, sweeps: int = 12) -> np.ndarray:
    """Classes of the places whose neighbour counts are ``pairs``; the last keeps its own.

    Each place in turn moves to the class that raises the likelihood of the class bigrams
    most, until none moves.
    """
    def gain(n: np.ndarray) -> np.ndarray:
        return n * np.log(np.maximum(n, 1))

    count = len(pairs)
    seen = np.argsort(-pairs.sum(0)[:-1], kind="stable")
    own = np.zeros(count, np.int64)
    own[seen] = np.arange(count - 1) % (classes - 1)
    own[-1] = classes - 1
    member = np.eye(classes)[own]
    after, before = pairs @ member, pairs.T @ member
    grid = member.T @ after
    for _ in range(sweeps):
        moved = 0
        for place in seen:
            if not after[place].any() and not before[place].any():
                continue
            old, itself = own[place], pairs[place, place]
            right, left = after[place].copy(), before[place].copy()
            right[old] -= itself
            left[old] -= itself
            grid[old] -= right
            grid[:, old] -= left
            grid[old, old] -= itself
            now, diagonal = gain(grid), np.diag(grid)
            across, down = gain(grid + right) - now, gain(grid.T + left) - now.T
            value = across.sum(1) - np.diag(across) + down.sum(1) - np.diag(down)
            value += gain(diagonal + right + left + itself) - np.diag(now)
            # The neighbours' totals grow wherever the place goes; its own class gains its count.
            for sums, own_count in ((grid.sum(1) + left, right.sum()), (grid.sum(0) + right, left.sum())):
                value -= gain(sums + own_count + itself) - gain(sums)
            new = int(value[:-1].argmax())
            if value[new] <= value[old] + 1e-9:
                new = old
            grid[new] += right
            grid[:, new] += left
            grid[new, new] += itself
            if new != old:
                own[place] = new
                moved += 1
                for table_, way in ((after, pairs[:, place]), (before, pairs[place])):
                    table_[:, old] -= way
                    table_[:, new] += way
        if not moved:
            break
    return own


def neighbour_counts(placed: DataFrame, words: Words, clustered: int, classes: np.ndarray) -> DataFrame:
    """How often each word that wasn't clustered stands between which two classes.

    ``classes`` maps places to classes.  Both neighbours are one number, ``between``.
    """
    width = int(classes[-1]) + 1

    def summed(found: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        word, between = (np.concatenate(part) for part in zip(*found))
        order = np.lexsort((between, word))
        word, between = word[order], between[order]
        new = np.ones(len(word), bool)
        new[1:] = (word[1:] != word[:-1]) | (between[1:] != between[:-1])
        first = np.flatnonzero(new)
        return pa.record_batch({"word": word[first], "between": between[first].astype(np.int32),
                                "n": np.diff(np.append(first, len(word)))})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, size = [], 0
        for batch in batches:
            for first in range(0, batch.num_rows, 512):
                part = batch.slice(first, 512)
                values, _ = with_ends(part.column("places"), len(classes) - 1, 1)
                at = np.flatnonzero((values >= clustered) & (values < len(classes) - 1))
                own, near = values[at], classes[values]
                word, rare = np.zeros(len(at), np.int64), own >= len(words.hashes)
                word[rare] = part.column("rare").flatten().to_numpy()
                word[~rare] = words.hashes[own[~rare]].view(np.int64)
                found.append((word, near[at - 1] * width + near[at + 1]))
                size += len(at)
                if size > COUNTED_AT_ONCE:
                    yield summed(found)
                    found, size = [], 0
        if found:
            yield summed(found)

    return placed.where("learned").select("places", "rare").mapInArrow(run, "word long, between int, n long")


def fit_words(counts: DataFrame, grid: np.ndarray) -> DataFrame:
    """The class that makes each word's neighbours likeliest, and the word's count.

    ``grid`` has the counts of class pairs.
    """
    width = len(grid)
    fits = np.concatenate([pair_logs(grid.T), pair_logs(grid)], axis=1).T[:, :-1]

    def fitted(word: np.ndarray, between: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
        words, own = np.unique(word, return_inverse=True)
        near = np.zeros(len(words) * 2 * width)
        for column in (between // width, width + between % width):
            near += np.bincount(own * 2 * width + column, n, len(near))
        return pa.record_batch({"word": words, "class": (near.reshape(-1, 2 * width) @ fits).argmax(1).astype(np.int16),
                                "n": np.bincount(own, n).astype(np.int64)})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = [np.zeros(0, np.int64)] * 3
        for batch in batches:
            waiting = [np.concatenate([old, new.to_numpy()]) for old, new in zip(waiting, batch.columns)]
            # The last word may go on in the next batch.
            whole = int(np.searchsorted(waiting[0], waiting[0][-1])) if len(waiting[0]) else 0
            if whole:
                yield fitted(*(part[:whole] for part in waiting))
                waiting = [part[whole:] for part in waiting]
        if len(waiting[0]):
            yield fitted(*waiting)

    return (counts.repartition("word").sortWithinPartitions("word")
            .mapInArrow(run, "word long, class short, n long"))


def class_texts(placed: DataFrame, fitted: DataFrame, words: Words, classes: np.ndarray) -> DataFrame:
    """Each text as the classes of its words, with the number of known words and the sum of
    the logarithms of all words' counts.

    ``classes`` maps places to classes; ``fitted`` has the words that aren't broadcast.
    """
    found = (placed.select("row", F.posexplode("rare").alias("at", "word")).join(fitted, "word")
             .groupBy("row").agg(F.collect_list(F.struct("at", "class", "n")).alias("found")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        logs = np.log10(np.append(words.counts, np.zeros(ENDINGS)) + ADDED)
        for batch in batches:
            places, rare, found = (batch.column(name) for name in ("places", "rare", "found"))
            bounds = places.offsets.to_numpy() - places.offsets[0].as_py()
            owner = np.repeat(np.arange(batch.num_rows), np.diff(bounds))
            values = places.flatten().to_numpy()
            own, log, known = classes[values], logs[values], values < len(words.hashes)
            at, fit, n = (part.to_numpy() for part in found.flatten().flatten())
            starts = rare.offsets.to_numpy()[:-1] - rare.offsets[0].as_py()
            at = np.flatnonzero(~known)[np.repeat(starts, np.diff(found.offsets.to_numpy())) + at]
            own[at], log[at], known[at] = fit, np.log10(n + ADDED), True
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"), "learned": batch.column("learned"),
                "known": np.bincount(owner[known], minlength=batch.num_rows),
                "logs": np.bincount(owner, log, batch.num_rows).astype(float),
                "places": pa.ListArray.from_arrays(bounds.astype(np.int32), own.astype(np.int16))})

    return placed.join(found, "row", "left").mapInArrow(
        run, "doc_id long, learned boolean, known long, logs double, places array<short>")


def pair_logs(pairs: np.ndarray, weight: float = 4.0) -> np.ndarray:
    """log10 P(class | class before), smoothed with the classes' own chances."""
    single = (pairs.sum(0) + 1) / (pairs.sum() + len(pairs))
    return np.log10((pairs + weight * single) / (pairs.sum(1, keepdims=True) + weight))


def transition_logs(runs: np.ndarray, weight: float = 4.0) -> np.ndarray:
    """log10 P(class | two classes before), smoothed with the shorter histories."""
    pair = 10 ** pair_logs(runs.sum(0), weight)
    return np.log10((runs + weight * pair) / (runs.sum(2, keepdims=True) + weight))


def class_scores(classed: DataFrame, steps: np.ndarray, within: np.ndarray) -> DataFrame:
    """Per text the log10 probability of its classes, less the size of each word's class."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 512):
                part = batch.slice(first, 512)
                values, owner = with_ends(part.column("places"), len(within) - 1, 2)
                step = steps[values[:-2], values[1:-1], values[2:]] - within[values[2:]]
                whole = owner[:-2] == owner[2:]
                yield pa.record_batch({
                    "doc_id": part.column("doc_id"), "learned": part.column("learned"),
                    "known": part.column("known"), "logs": part.column("logs"),
                    "n_words": np.diff(part.column("places").offsets.to_numpy()).astype(np.int64),
                    "steps": np.bincount(owner[2:][whole], step[whole], part.num_rows)})

    return classed.mapInArrow(run, "doc_id long, learned boolean, known long, logs double, n_words long, steps double")


def score_texts(documents: DataFrame) -> DataFrame:
    """Score every text under a model of the texts marked ``learned``.

    ``documents`` has doc_id, text and a boolean learned.  Words are split at ASCII white
    space and compared with A to Z in lower case; an end follows the last word and counts as
    a token.  Returns one row per input row: doc_id, learned, n_tokens, n_known (tokens that
    learned texts have), train_tokens, base_score (log10 probability by word counts alone) and
    score (by the class model).  A null or empty text is an end alone.  Without learned texts
    all words are equally unknown.  Words are told apart by 64-bit hashes.
    """
    texts = documents.select(F.col("doc_id").cast("long"), "text", "learned")
    vocabulary = stored(
        texts.where("learned").select("text").mapInArrow(count_words, "word long, ending long, n long")
        .groupBy("word").agg(F.min("ending").alias("ending"), F.sum("n").alias("n")), "words")
    words, least = frequent_words(vocabulary)
    placed = stored(place_words(texts, words).withColumn("row", F.monotonically_increasing_id()), "placed-words")

    ends = placed.where("learned").count()
    seen = vocabulary.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count(F.lit(1)).alias("words")).first()
    tokens, types = ends + seen.n, bool(ends) + seen.words

    # The table of class triples then grows with the square root of the vocabulary.
    count = max(CLASSES, round(8 * types ** (1 / 6)))
    clustered = min(CLUSTERED_WORDS * count // CLASSES, len(words.hashes))
    # Until they are fitted, the other words share a place with those of the same ending.
    shared = np.concatenate([np.arange(clustered), clustered + words.endings[clustered:],
                             clustered + np.arange(ENDINGS + 1)])
    pairs = count_runs(placed, 2, shared)
    own = exchange_clusters(pairs, count)
    member, classes = np.eye(count)[own], own[shared]
    fitted = stored(fit_words(neighbour_counts(placed, words, clustered, classes), member.T @ pairs @ member),
                    "word-classes")
    frequent = fitted.where(F.col("n") >= least).select("word", "class").toArrow()
    classes[words.find(frequent["word"].to_numpy().view(np.uint64))] = frequent["class"].to_numpy()
    classed = stored(class_texts(placed, fitted.where(F.col("n") < least), words, classes), "classed-words")
    steps = transition_logs(count_runs(classed, 3, np.arange(count)))

    # Tokens and distinct words of each class.
    class_tokens = np.bincount(classes[:clustered], words.counts[:clustered], count)
    class_types = np.bincount(classes[:clustered], minlength=count)
    for row in fitted.groupBy("class").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("words")).collect():
        class_tokens[row["class"]] += row.n
        class_types[row["class"]] += row.words
    within = np.log10(class_tokens + ADDED * (class_types + 1))
    within[-1] = 0  # the end is sure within its class

    size = float(np.log10(tokens + ADDED * (types + 1)))
    return class_scores(classed, steps, within).select(
        "doc_id", "learned", (F.col("n_words") + 1).alias("n_tokens"),
        (F.col("known") + int(ends > 0)).alias("n_known"), F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("logs") + float(np.log10(ends + ADDED)) - (F.col("n_words") + 1) * size).alias("base_score"),
        (F.col("logs") + F.col("steps")).alias("score"))


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of all documents; one in ten, by a checksum of its id, is held out."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 10 == 0, F.lit(False))
    scores = score_texts(table(spark, tables_dir, "documents").withColumn("learned", ~held_out))
    return scores.select("doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known",
                         "train_tokens", "base_score", "score")
