"""Score texts for toxicity with a factorization machine over hashed terms.

Terms are the words of a text and their first four, five and six bytes, so inflected and
compounded insults are known by their stems.  The terms that tell toxic from other texts
best get a weight and a short vector each.  The score adds the weights of the terms in a text
and the dot products of their vectors, so a pair of terms, such as an insult and the mention
of a group, can count for more than its parts.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from erawise.llm.storage import table
from erawise.llm.text_arrays import Block, text_blocks

STEMS = (4, 5, 6)
BUCKET_BITS = 20
REJECT_FROM = 0.7

LETTERS = np.zeros(256, bool)
LETTERS[[*range(ord("a"), ord("z") + 1), *range(128, 256)]] = True


class Model(NamedTuple):
    """A trained factorization machine; ``terms`` are the 64-bit hashes of its terms."""

    terms: np.ndarray
    weights: np.ndarray
    vectors: np.ndarray
    bias: float

    def scores(self, texts: np.ndarray, slots: np.ndarray, count: int) -> np.ndarray:
        """Scores of ``count`` texts from (text, slot) pairs without repeats."""
        total = self.bias + np.bincount(texts, self.weights[slots], count)
        for vector in self.vectors.T:
            values = vector[slots]
            total += (np.bincount(texts, values, count) ** 2 - np.bincount(texts, values ** 2, count)) / 2
        return 1 / (1 + np.exp(-np.clip(total, -50, 50)))


def term_hashes(block: Block) -> Iterator[np.ndarray]:
    """For whole words and each stem length, every word's hash (short words have no stem)."""
    yield block.hashes()
    for length in STEMS:
        stem = block.hashes(np.minimum(block.starts + length, block.ends)) + np.uint64(length)
        yield np.where(block.ends - block.starts > length, stem, np.uint64(0))


def distinct_pairs(texts: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((values, texts))
    texts, values = texts[order], values[order]
    new = np.ones(len(texts), bool)
    new[1:] = (texts[1:] != texts[:-1]) | (values[1:] != values[:-1])
    return texts[new], values[new]


def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many toxic and other texts each term occurs, for each block of texts."""
    for batch in batches:
        toxic = batch.column("toxic").to_numpy(zero_copy_only=False)
        for block in text_blocks(batch.column("text"), ~LETTERS):
            texts = np.tile(block.owner, 1 + len(STEMS))
            texts, terms = distinct_pairs(texts, np.concatenate(list(term_hashes(block))))
            found, place = np.unique(terms, return_inverse=True)
            hits = np.bincount(place, toxic[block.first + texts], len(found)).astype(np.int64)
            yield pa.record_batch({"term": found.view(np.int64), "toxic": hits,
                                   "other": np.bincount(place, minlength=len(found)) - hits})


def term_finder(terms: np.ndarray):
    """A function giving the distinct (text, slot) pairs of known terms in a block."""
    slot_of = np.full(1 << BUCKET_BITS, -1, np.int16)
    slot_of[terms >> np.uint64(64 - BUCKET_BITS)] = np.arange(len(terms))

    def find(block: Block) -> tuple[np.ndarray, np.ndarray]:
        texts, slots = [np.zeros(0, np.int64)], [np.zeros(0, np.int16)]
        for hashes in term_hashes(block):
            slot = slot_of[hashes >> np.uint64(64 - BUCKET_BITS)]
            known = np.flatnonzero(slot >= 0)
            known = known[terms[slot[known]] == hashes[known]]
            texts.append(block.owner[known])
            slots.append(slot[known])
        return distinct_pairs(np.concatenate(texts), np.concatenate(slots))
    return find


def telling_terms(counts: DataFrame, toxic: int, other: int, most: int) -> np.ndarray:
    """The terms whose presence says most about toxicity, by the log-likelihood ratio."""
    def part(seen, expected):
        return F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0)

    a, b = F.col("toxic"), F.col("other")
    share = (a + b) / F.lit(float(toxic + other))
    ratio = 2 * (part(a, share * toxic) + part(toxic - a, (1 - share) * toxic)
                 + part(b, share * other) + part(other - b, (1 - share) * other))
    best = (counts.where("toxic + other >= 3 and term != 0").withColumn("ratio", ratio)
            .where("ratio > 8").orderBy(F.desc("ratio"), "term").limit(most).select("term").toArrow().to_pandas())
    terms = best["term"].to_numpy(np.int64).view(np.uint64)
    _, first = np.unique(terms >> np.uint64(64 - BUCKET_BITS), return_index=True)
    return terms[np.sort(first)]  # one term for each bucket, the most telling


def fit(rows: list[np.ndarray], toxic: np.ndarray, terms: np.ndarray, factors: int,
        epochs: int, seed: int) -> Model:
    """Train by AdaGrad on texts given as arrays of slots; the classes weigh the same."""
    draw = np.random.default_rng(seed)
    w, v, bias = np.zeros(len(terms)), draw.normal(0, 0.05, (len(terms), factors)), 0.0
    sum_w, sum_v, sum_b = np.full(w.shape, 1e-6), np.full(v.shape, 1e-6), 1e-6
    balance = np.where(toxic == 1, 0.5 / max(toxic.mean(), 1e-9), 0.5 / max(1 - toxic.mean(), 1e-9))
    for _ in range(epochs):
        for part in np.array_split(draw.permutation(len(rows)), max(1, len(rows) // 256)):
            x = np.zeros((len(part), len(terms)))
            for i, row in enumerate(part):
                x[i, rows[row]] = 1
            sums = x @ v
            total = bias + x @ w + ((sums ** 2).sum(1) - x @ (v ** 2).sum(1)) / 2
            error = (1 / (1 + np.exp(-np.clip(total, -50, 50))) - toxic[part]) * balance[part] / len(part)
            seen = x.any(axis=0)[:, None]
            step_w = x.T @ error + 1e-5 * w
            step_v = x.T @ (error[:, None] * sums) - v * (x.T @ error)[:, None] + seen * 1e-4 * v
            step_b = error.sum()
            sum_w, sum_v, sum_b = sum_w + step_w ** 2, sum_v + step_v ** 2, sum_b + step_b ** 2
            w = w - 0.2 * step_w / np.sqrt(sum_w)
            v = v - 0.02 * step_v / np.sqrt(sum_v)
            bias -= 0.2 * step_b / np.sqrt(sum_b)
    return Model(terms, w, v, bias)


def train_model(documents: DataFrame, labels: DataFrame, most_texts: int = 20_000,
                most_terms: int = 4096, factors: int = 6, epochs: int = 30, seed: int = 1) -> Model:
    """Learn from ``labels`` (doc_id, toxic); rows with a null or other label are left out.

    At most ``most_texts`` labelled texts are used, half of them toxic if there are enough,
    chosen by a hash of doc_id.  Without texts of both classes the model scores nothing: its
    scores are all next to 0.
    """
    chosen = [labels.where(F.col("toxic") == toxic).select("doc_id", F.col("toxic").cast("double").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_texts // 2) for toxic in (0, 1)]
    # The sample is bounded, so it can be broadcast and the documents stay where they are.
    texts = documents.select("doc_id", "text").join(F.broadcast(chosen[0].union(chosen[1])), "doc_id")
    sizes = {row.toxic: row["count"] for row in texts.groupBy("toxic").count().collect()}
    nothing = Model(np.zeros(0, np.uint64), np.zeros(0), np.zeros((0, factors)), -np.inf)
    if len(sizes) < 2:
        return nothing
    counts = texts.select("text", "toxic").mapInArrow(count_terms, "term long, toxic long, other long")
    terms = telling_terms(counts.groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other")),
                          sizes[1.0], sizes[0.0], most_terms)

    def known_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = term_finder(terms)
        for batch in batches:
            for block in text_blocks(batch.column("text"), ~LETTERS):
                owner, slots = find(block)
                ends = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=block.count))])
                yield pa.record_batch({
                    "doc_id": batch.column("doc_id").slice(block.first, block.count),
                    "toxic": batch.column("toxic").slice(block.first, block.count),
                    "slots": pa.ListArray.from_arrays(ends.astype(np.int32), slots.astype(np.int32))})

    found = (texts.select("doc_id", "text", "toxic")
             .mapInArrow(known_terms, "doc_id long, toxic double, slots array<int>").toArrow().to_pandas()
             .sort_values("doc_id", kind="stable"))
    return fit([np.asarray(s, np.int64) for s in found["slots"]], found["toxic"].to_numpy(), terms,
               factors, epochs, seed)


def score_texts(documents: DataFrame, model: Model, keys: Sequence[str] = ()) -> DataFrame:
    """Every row's columns ``keys``, doc_id, score from 0 to 1 and predicted (1 from 0.7).

    The score depends on the text alone.  Null, empty and wordless texts get the score of a
    text without known terms.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = term_finder(model.terms)
        for batch in batches:
            for block in text_blocks(batch.column("text"), ~LETTERS):
                score = model.scores(*find(block), block.count)
                yield pa.record_batch({
                    **{name: batch.column(name).slice(block.first, block.count) for name in (*keys, "doc_id")},
                    "score": score, "predicted": (score >= REJECT_FROM).astype(np.int32)})

    kinds = [f"{field.name} {field.dataType.simpleString()}" for field in documents.select(*keys).schema]
    return documents.select(*keys, F.col("doc_id").cast("long"), "text").mapInArrow(
        run, ", ".join([*kinds, "doc_id long, score double, predicted int"]))


def held_out() -> Column:
    """One document in three, by its id; its label is never learned from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of all documents, learned from two thirds of the labels."""
    documents = table(spark, tables_dir, "documents")
    model = train_model(documents, table(spark, tables_dir, "labels").where(~held_out()))
    return score_texts(documents, model).select("doc_id", held_out().alias("held_out"), "score", "predicted")
