"""Pack token sequences under several limits at once, by the dot-product heuristic.

An example takes tokens, one segment and some loss-bearing tokens of a training sequence,
and a sequence has a limit for each.  The next example is the one whose demands point most
in the direction of what the sequence has left: the largest dot product of the two vectors,
each counted in shares of the limits.  When no example fits whole, one is cut to fill the
sequence.  Every task packs the documents that it reads, so nothing is shuffled.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erawise.llm.byte_tokens import ByteTokenizer
from erawise.llm.storage import table

ID_BYTES = 4


class Limits(NamedTuple):
    """What one training sequence may hold."""

    tokens: int = 2048
    segments: int = 2048
    loss_tokens: int = 2048


class Piece(NamedTuple):
    """Tokens ``start`` to ``end`` of an example."""

    example: object
    start: int
    end: int


def loss_tokens(start: int, end: int, prompt: int) -> int:
    """Loss-bearing tokens in a piece of an example whose first ``prompt`` tokens bear none."""
    return max(0, end - max(start, prompt))


class Waiting:
    """Examples, or what is left of them, that wait for a sequence."""

    def __init__(self, limits: Limits, most: int):
        self.limits = np.array(limits, float)
        self.needs = np.zeros((most, 3))
        self.items: list = []  # (example, start, length, prompt)
        self.tokens = 0

    def put(self, example: object, start: int, length: int, prompt: int) -> None:
        self.needs[len(self.items)] = length - start, 1, loss_tokens(start, length, prompt)
        self.items.append((example, start, length, prompt))
        self.tokens += length - start

    def take(self, at: int) -> tuple:
        item, last = self.items[at], self.items.pop()
        if at < len(self.items):
            self.items[at] = last
            self.needs[at] = self.needs[len(self.items)]
        self.tokens -= item[2] - item[1]
        return item

    def best(self, left: np.ndarray, whole: bool) -> int | None:
        """The example nearest to what is left, among those that fit if ``whole``."""
        needs = self.needs[:len(self.items)]
        match = needs @ (left / self.limits ** 2)
        if whole:
            match[(needs > left).any(axis=1)] = -1
        at = int(match.argmax()) if len(match) else 0
        return at if len(match) and match[at] >= 0 else None


def fill_sequence(waiting: Waiting, limits: Limits) -> list[Piece]:
    """Take pieces for one sequence from the waiting examples."""
    left, pieces = np.array(limits, float), []
    while left[0] and left[1] and waiting.items:
        # The last segment should use up the tokens, so it may be a cut example.
        at = waiting.best(left, whole=left[1] > 1)
        if at is None:
            at = waiting.best(left, whole=False)
        example, start, length, prompt = waiting.take(at)
        end = min(length, start + int(left[0]))
        if loss_tokens(start, end, prompt) > left[2]:
            end = max(start, prompt) + int(left[2])
        if end < length:
            waiting.put(example, end, length, prompt)
        if end == start:
            break
        left -= end - start, 1, loss_tokens(start, end, prompt)
        pieces.append(Piece(example, start, end))
    return pieces


def pack(examples: Iterable[tuple[object, int, int]], limits: Limits = Limits(),
         most_waiting: int = 1024) -> Iterator[list[Piece]]:
    """Pack (example, length, prompt length) into sequences of pieces, each token once.

    A sequence is filled once ``most_waiting`` examples wait, or more if these are too short to fill it.
    At the end the last sequence is dealt into sequences whose lengths are powers of two,
    which need no padding.
    """
    if min(limits) < 1:
        raise ValueError("every limit must be at least 1")
    waiting = Waiting(limits, max(most_waiting, limits.tokens) + 1)
    for example, length, prompt in examples:
        start = 0
        while length - start >= limits.tokens and loss_tokens(start, start + limits.tokens, prompt) <= limits.loss_tokens:
            yield [Piece(example, start, start + limits.tokens)]
            start += limits.tokens
        if start < length:
            waiting.put(example, start, length, prompt)
        while len(waiting.items) >= most_waiting and waiting.tokens >= limits.tokens:
            yield fill_sequence(waiting, limits)
    while waiting.items:
        pieces = fill_sequence(waiting, limits)
        if waiting.items:
            yield pieces
        else:
            yield from powers_of_two(pieces)


def powers_of_two(pieces: list[Piece]) -> Iterator[list[Piece]]:
    """Cut a sequence into sequences whose lengths are powers of two, longest first."""
    left = sum(piece.end - piece.start for piece in pieces)
    pieces = pieces[::-1]
    while left:
        room = 1 << (left.bit_length() - 1)
        left -= room
        part = []
        while room:
            piece = pieces.pop()
            end = min(piece.end, piece.start + room)
            room -= end - piece.start
            part.append(piece._replace(end=end))
            if end < piece.end:
                pieces.append(piece._replace(start=end))
        yield part


def packed_documents(documents: DataFrame, rank_file: str, limits: Limits = Limits(),
                     end_id: int = 1, prompt_lengths: str | None = None) -> DataFrame:
    """Tokenize documents and pack them into training sequences.

    Returns one row per piece: doc_id, start, length, ids (little-endian 32-bit), doc_tokens
    (with ``end_id``, which ends every document), sequence_id and offset in the sequence.  A
    null or empty text is the end id alone.  All tokens of a document bear loss, except as many
    first ones as the column named by ``prompt_lengths`` says; null means none.  Rows that
    repeat a doc_id are packed like any others.  Sequences are made per task: their ids are
    unique, and equal between runs that read the input in the same splits.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = ByteTokenizer(rank_file)
        end = np.array([end_id], np.uint32).tobytes()

        def examples() -> Iterator[tuple[object, int, int]]:
            for batch in batches:
                for doc_id, text, prompt in zip(*batch.columns):
                    ids = tokenizer.encode(text.as_py() or "") + end
                    yield (doc_id.as_py(), ids), len(ids) // ID_BYTES, prompt.as_py()

        rows: list[tuple] = []
        for number, pieces in enumerate(pack(examples(), limits), TaskContext.get().partitionId() << 32):
            offset = 0
            for (doc_id, ids), start, stop in pieces:
                rows.append((doc_id, start, stop - start, ids[start * ID_BYTES:stop * ID_BYTES],
                             len(ids) // ID_BYTES, number, offset))
                offset += stop - start
            if len(rows) >= 2000:
                yield as_batch(rows)
                rows = []
        if rows:
            yield as_batch(rows)

    prompt = F.coalesce(F.col(prompt_lengths).cast("long"), F.lit(0)) if prompt_lengths else F.lit(0)
    return documents.select(F.col("doc_id").cast("long"), "text", prompt.alias("prompt")).mapInArrow(run, PIECES)


PIECES = ("doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, "
          "offset long")


def as_batch(rows: list[tuple]) -> pa.RecordBatch:
    names = [column.split()[0] for column in PIECES.split(", ")]
    kinds = [pa.binary() if name == "ids" else pa.int64() for name in names]
    return pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)


def document_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in sequences of 2048 tokens; a checksum stands for each piece's ids.

    The vocabulary is ``byte_bpe_50k`` in the folder that TOKENIZER_DIR names.
    """
    rank_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    pieces = packed_documents(table(spark, tables_dir, "documents"), rank_file)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")
