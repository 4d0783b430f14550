"""Rate the quality of texts without labelled examples.

Simple heuristics each call a text poor or abstain.  Their votes overlap, so expectation
maximisation can tell from the agreement over all texts how accurate each one is, and how
likely a text with given votes is good.  These posterior labels train a linear scorer over
hashed pairs of characters, which also judges texts on which the heuristics abstain.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erawise.llm.storage import table
from erawise.llm.text_arrays import Block, mixed, text_blocks

BUCKETS = 1024
LABELLERS = ("capitals", "symbols", "lone_marks", "mark_runs", "echoes", "far_echoes",
             "word_length")
UPPER, SYMBOL = np.zeros(256), np.zeros(256)
UPPER[ord("A"):ord("Z") + 1] = 1
SYMBOL[[c for c in range(33, 127) if not chr(c).isalnum() and chr(c) not in ".,'-"]] = 1


class Model(NamedTuple):
    """What the votes and the hashed characters say about a text."""

    prior: float
    accuracy: np.ndarray  # per labeller: chances of each vote for poor and for good texts
    weights: np.ndarray
    bias: float


def votes(block: Block) -> np.ndarray:
    """Each labeller's vote on each text: 1 poor, 0 none."""
    each = block.words_each()
    some = np.maximum(each, 1)
    sizes = np.maximum(np.bincount(block.owner, block.ends - block.starts, block.count), 1)
    sums = lambda marks: np.concatenate([[0], np.cumsum(marks[block.raw])])
    share = lambda total: np.bincount(block.owner, total[block.ends] - total[block.starts], block.count) / sizes
    hashes = block.hashes()
    echo = [np.zeros(len(hashes), bool) for _ in range(4)]
    for back, same in enumerate(echo, 1):
        same[back:] = (hashes[back:] == hashes[:-back]) & (block.owner[back:] == block.owner[:-back])
    runs = np.zeros(len(block.raw), np.uint8)  # marks right after the same mark
    runs[1:] = (block.raw[1:] == block.raw[:-1]) & (SYMBOL[block.raw[1:]] > 0)
    run_sums = np.concatenate([[0], np.cumsum(runs, dtype=np.int64)])
    lone = (block.ends - block.starts == 1) & (SYMBOL[block.raw[block.starts]] > 0)
    length = sizes / some
    #: For each labeller a measure and the limit above which a text is poor.
    measures = [(share(sums(UPPER)), 0.4), (share(sums(SYMBOL)), 0.12),
                (np.bincount(block.owner, lone, block.count) / some, 0.2),
                (share(run_sums), 0.05),
                (np.bincount(block.owner, echo[0], block.count) / some, 0.3),
                (np.bincount(block.owner, echo[1] | echo[2] | echo[3], block.count) / some, 0.4),
                (np.abs(length - 6.5), 6.0)]
    found = np.array([measure > limit for measure, limit in measures]).T
    return np.where(each[:, None] >= 5, found, False).astype(np.int64)


def hashed_shares(block: Block) -> np.ndarray:
    """Each text's shares of hashed character pairs and of words said twice, as square roots."""
    owner = np.repeat(np.arange(block.count), np.diff(block.bounds))
    codes = block.raw[:-1].astype(np.uint64) * np.uint64(256) + block.raw[1:]
    inside = owner[:-1] == owner[1:]
    bucket = BUCKET_OF[codes[inside].astype(np.int64)]
    counts = np.bincount(owner[:-1][inside] * BUCKETS + bucket, minlength=block.count * BUCKETS)
    counts = counts.reshape(block.count, BUCKETS).astype(np.float32)
    hashes = block.hashes()
    echo = np.flatnonzero((hashes[1:] == hashes[:-1]) & (block.owner[1:] == block.owner[:-1]))
    shares = counts / np.maximum(counts.sum(1, keepdims=True), 1)
    shares[:, 0] += np.bincount(block.owner[echo], minlength=block.count) / np.maximum(block.words_each(), 1)
    return np.sqrt(shares)


BUCKET_OF = (mixed(np.arange(1 << 16, dtype=np.uint64) + np.uint64(1)) % np.uint64(BUCKETS)).astype(np.int64)


def estimate_accuracies(patterns: np.ndarray, counts: np.ndarray, passes: int = 200) -> tuple[float, np.ndarray]:
    """Expectation maximisation over the distinct vote patterns and their numbers of texts.

    Votes are 0 for none, 1 for poor and 2 for good.  Starts from labellers that are right four
    times in five when they vote.  Returns the share of good texts
    and, per labeller, the chances of votes 0, 1 and 2 for poor and good texts.
    """
    accuracy = np.tile(np.array([[0.3, 0.56, 0.14], [0.3, 0.14, 0.56]]), (patterns.shape[1], 1, 1))
    prior = 0.7
    for _ in range(passes):
        good = posterior(patterns, prior, accuracy)
        prior = float((good * counts).sum() / counts.sum())
        for labeller in range(patterns.shape[1]):
            for kind, weight in enumerate(((1 - good) * counts, good * counts)):
                seen = np.bincount(patterns[:, labeller], weight, 3) + 0.5
                accuracy[labeller, kind] = seen / seen.sum()
    return prior, accuracy


def posterior(patterns: np.ndarray, prior: float, accuracy: np.ndarray) -> np.ndarray:
    """The chance that a text with each vote pattern is good."""
    logs = np.log([[max(1 - prior, 1e-9)], [max(prior, 1e-9)]]) + sum(
        np.log(accuracy[k][:, patterns[:, k]]) for k in range(patterns.shape[1]))
    return 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -50, 50)))


def voted(documents: DataFrame) -> DataFrame:
    """Every text's votes as one number, a digit in base 3 for each labeller."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                yield pa.record_batch({"votes": votes(block) @ 3 ** np.arange(len(LABELLERS))})
    return documents.select("text").mapInArrow(run, "votes long")


def vote_digits(numbers: np.ndarray) -> np.ndarray:
    return numbers[:, None] // 3 ** np.arange(len(LABELLERS)) % 3


def train_model(documents: DataFrame, most_texts: int = 8000, passes: int = 400) -> Model:
    """Estimate the labellers over all texts; train the scorer on at most ``most_texts``."""
    found = voted(documents).groupBy("votes").count().toArrow().to_pandas().sort_values("votes")
    patterns, counts = vote_digits(found["votes"].to_numpy(np.int64)), found["count"].to_numpy(float)
    if not len(patterns):
        return Model(0.5, np.full((len(LABELLERS), 2, 3), 1 / 3), np.zeros(BUCKETS), 0.0)
    prior, accuracy = estimate_accuracies(patterns, counts)
    chosen = documents.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_texts)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                pairs = hashed_shares(block)
                yield pa.record_batch({
                    "good": posterior(votes(block), prior, accuracy),
                    "pairs": pa.array([row.tobytes() for row in pairs], pa.binary())})

    # The sample of ids is bounded, so it can be broadcast.
    rows = (documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id", "left_semi").select("text")
            .mapInArrow(run, "good double, pairs binary").toArrow())
    good = rows.column("good").to_numpy()
    x = np.frombuffer(b"".join(rows.column("pairs").to_pylist()), np.float32).reshape(-1, BUCKETS)
    weights, bias, speed = np.zeros(BUCKETS, np.float32), 0.0, np.zeros(BUCKETS, np.float32)
    for _ in range(passes):
        error = ((1 / (1 + np.exp(-(x @ weights + bias))) - good) / len(good)).astype(np.float32)
        speed = 0.9 * speed + x.T @ error + 1e-5 * weights
        weights = weights - 4 * speed
        bias -= 4 * float(error.sum())
    return Model(prior, accuracy, weights, bias)


def rate_texts(documents: DataFrame, model: Model) -> DataFrame:
    """Every row's doc_id, label (chance by votes alone), score (0 to 1) and kept (from 0.5).

    Texts of fewer than five words, null and empty ones included, get no votes.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                score = 1 / (1 + np.exp(-(hashed_shares(block) @ model.weights + model.bias).astype(float)))
                yield pa.record_batch({
                    "doc_id": batch.column("doc_id").slice(block.first, block.count),
                    "label": posterior(votes(block), model.prior, model.accuracy),
                    "score": score, "kept": score >= 0.5})

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, label double, score double, kept boolean")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of all documents."""
    documents = table(spark, tables_dir, "documents")
    return rate_texts(documents, train_model(documents))
