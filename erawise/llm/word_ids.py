"""Byte-level BPE encoding that encodes each distinct word of a corpus once, and decoding.

A vocabulary's split pattern cuts a text into pre-tokens, here called words, which are encoded
apart from each other.  Most words come again and again.  So texts are cut in blocks, and each
block keeps its distinct words and, for every position, the number of the word that stands
there.  The distinct words of all blocks are shuffled and sorted, which brings equal ones
together: each is encoded once and its ids go back to every block that asked.  There the
positions put them in order.

A word takes at most one row per block, so a word that fills a third of the corpus is no
heavier than others.  The blocks themselves stay where they were written: their table is
bucketed by block, and only words and ids move.
"""

from __future__ import annotations

import base64
import os
import uuid
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erawise.llm.byte_tokens import SPLIT
from erawise.llm.storage import table
from erawise.session import fresh_dir

BLOCK_CHARACTERS = 1 << 24
#: Answers that a task gathers before it sends them to their blocks.
ANSWERS = 1 << 21
ID_BYTES = 4


def token_bytes(rank_file: str) -> list[bytes]:
    """The bytes of every token, by id."""
    with open(rank_file, "rb") as lines:
        ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}
    return [ranks[rank] for rank in range(len(ranks))]


def joined(parts: pa.BinaryArray, ends: np.ndarray) -> pa.BinaryArray:
    """Neighbouring elements put together: the first ends before element ``ends[0]``."""
    parts = parts.cast(pa.large_binary())
    _, offsets, data = parts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[parts.offset:parts.offset + len(parts) + 1]
    places = offsets[np.concatenate([[0], ends])]
    return pa.Array.from_buffers(pa.large_binary(), len(ends), [None, pa.py_buffer(places), data])


def packed(values: np.ndarray) -> bytes:
    """Compressed integers: their first bytes, then their second ones and so on."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T
    return pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def unpacked(data: bytes, count: int, kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(data, count * width, codec="zstd", asbytes=True) if count else b"", np.uint8)
    return np.ascontiguousarray(planes.reshape(width, count).T).view(kind).reshape(-1)


# -- blocks of texts --------------------------------------------------------------

def text_blocks(documents: DataFrame, split: str = SPLIT, characters: int = BLOCK_CHARACTERS) -> DataFrame:
    """Texts in blocks of about so many ``characters``: ``block``, its documents' ids and numbers of words, its distinct words,
    and the word number at every position."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = regex.compile(split)
        block = TaskContext.get().partitionId() << 32
        docs, counts, places, size, numbers = [], [], [], 0, numbering()
        for batch in batches:
            for doc_id, text in zip(*(batch.column(name) for name in ("doc_id", "text"))):
                text = text.as_py() or ""
                found = np.fromiter(map(numbers.__getitem__, words.findall(text)), np.uint32)
                docs.append(doc_id.as_py())
                counts.append(len(found))
                places.append(found)
                size += len(text)
                if size >= characters:
                    yield as_block(block, docs, counts, places, numbers)
                    block, docs, counts, places, size, numbers = block + 1, [], [], [], 0, numbering()
        if docs:
            yield as_block(block, docs, counts, places, numbers)

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        cut, "block long, docs array<long>, counts array<long>, places binary, words array<string>")


def numbering() -> defaultdict:
    """Gives each new key the next number."""
    numbers = defaultdict()
    numbers.default_factory = numbers.__len__
    return numbers


def as_block(block: int, docs: list, counts: list, places: list, numbers: dict) -> pa.RecordBatch:
    """A block whose words are numbered by falling frequency, then by spelling, which compresses well."""
    places, words = np.concatenate(places), list(numbers)
    often = np.bincount(places, minlength=len(words)).tolist()
    order = sorted(range(len(words)), key=lambda number: (-often[number], words[number]))
    rank = np.empty(len(words), np.uint32)
    rank[order] = np.arange(len(words))
    return pa.record_batch({
        "block": pa.array([block]), "docs": pa.array([docs], pa.list_(pa.int64())),
        "counts": pa.array([counts], pa.list_(pa.int64())), "places": pa.array([packed(rank[places])]),
        "words": pa.array([[words[number] for number in order]], pa.list_(pa.string()))})


def bucketed(frame: DataFrame, key: str) -> DataFrame:
    """Write ``frame`` once in buckets by ``key``, so that joins on it don't move its rows.

    Only the catalog knows of buckets, so the table is entered there for as long as it takes to
    read it back.  Its files stay in the shared folder.
    """
    spark = frame.sparkSession
    name = f"blocks_{uuid.uuid4().hex}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    frame.write.options(path=fresh_dir(spark, "text-blocks"), compression="zstd").bucketBy(buckets, key).saveAsTable(name)
    table = spark.table(name)
    spark.sql(f"DROP TABLE {name}")
    return table


# -- one encoding per distinct word --------------------------------------------------

def encoded_words(blocks: DataFrame, rank_file: str, split: str = SPLIT, most_answers: int = ANSWERS) -> DataFrame:
    """The ids of each block's words: ``block``, ``count``, the steps from one word number to the
    next, and the sizes and bytes of the words' ids.  A block gets its answers in several rows."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = token_bytes(rank_file)
        encoding = tiktoken.Encoding("words", pat_str=split, mergeable_ranks={t: i for i, t in enumerate(tokens)},
                                     special_tokens={})
        waiting, held, last, ids = [], 0, None, b""
        for batch in batches:
            answers = []
            for word in batch.column("word").to_pylist():
                if word != last:
                    last, ids = word, encoding.encode_to_numpy(word).astype("<u4").tobytes()
                answers.append(ids)
            waiting.append(pa.table({"block": batch.column("block"), "place": batch.column("place"),
                                     "ids": pa.array(answers, pa.binary())}))
            held += len(answers)
            if held >= most_answers:
                yield from by_block(waiting)
                waiting, held = [], 0
        if waiting:
            yield from by_block(waiting)

    asked = blocks.select("block", F.posexplode("words").alias("place", "word"))
    return asked.repartition("word").sortWithinPartitions("word").mapInArrow(
        encode, "block long, count long, steps binary, sizes binary, ids binary")


def by_block(answers: list[pa.Table]) -> Iterator[pa.RecordBatch]:
    """One row per block with the answers to it."""
    found = pa.concat_tables(answers).sort_by([("block", "ascending"), ("place", "ascending")]).combine_chunks()
    block = found.column("block").to_numpy()
    starts = np.flatnonzero(np.concatenate([[True], block[1:] != block[:-1]]))
    for start, end in zip(starts, [*starts[1:], len(block)]):
        own = found.slice(start, end - start)
        ids = own.column("ids").combine_chunks()
        together = joined(ids, np.array([len(ids)]))
        yield pa.record_batch({
            "block": [int(block[start])], "count": [len(ids)],
            "steps": [packed(np.diff(own.column("place").to_numpy(), prepend=0).astype(np.uint32))],
            "sizes": [packed(pc.binary_length(ids).to_numpy().astype(np.uint32))],
            "ids": [packed(np.frombuffer(together[0].as_buffer(), "<u4"))]})


def encode_texts(documents: DataFrame, rank_file: str, split: str = SPLIT,
                 characters: int = BLOCK_CHARACTERS, most_answers: int = ANSWERS) -> DataFrame:
    """The token ids of each text: ``doc_id, ids`` (little-endian 32-bit integers), one row per
    input row.

    ``documents`` has doc_id and text; other columns are ignored.  Null and empty texts have no
    ids.  Rows that repeat a doc_id are encoded like any others.  There are no special tokens:
    text that looks like one is ordinary text.  ``characters`` and ``most_answers`` bound the
    memory of a task, not the result.
    """
    blocks = bucketed(text_blocks(documents, split, characters), "block")

    def put_in_order(own: pa.Table, answers: pa.Table) -> pa.Table:
        total = sum(answers.column("count").to_pylist())
        parts, numbers = [], []
        for count, steps, sizes, ids in zip(*(answers.column(c).to_pylist() for c in ("count", "steps", "sizes", "ids"))):
            sizes = unpacked(sizes, count, np.uint32)
            ends = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
            data = pa.py_buffer(unpacked(ids, int(ends[-1]) // ID_BYTES, np.uint32))
            parts.append(pa.Array.from_buffers(pa.large_binary(), count, [None, pa.py_buffer(ends), data]))
            numbers.append(np.cumsum(unpacked(steps, count, np.uint32), dtype=np.int64))
        row = own.to_pylist()[0]
        ends = np.cumsum(row["counts"])
        places = unpacked(row["places"], int(ends[-1]), np.uint32)
        if total:
            order = np.empty(total, np.uint32)
            order[np.concatenate(numbers)] = np.arange(total)
            ids = joined(pa.concat_arrays(parts).take(pa.array(order[places])), ends)
        else:
            ids = pa.array([b""] * len(ends), pa.large_binary())
        return pa.table({"doc_id": pa.array(row["docs"], pa.int64()), "ids": ids.cast(pa.binary())})

    return (blocks.select("block", "docs", "counts", "places").groupBy("block")
            .cogroup(encoded_words(blocks, rank_file, split, most_answers).groupBy("block"))
            .applyInArrow(put_in_order, "doc_id long, ids binary"))


# -- decoding --------------------------------------------------------------------------

def decode_ids(encoded: DataFrame, rank_file: str) -> DataFrame:
    """Join each id with the bytes of its token: adds ``text``, the bytes of all ids, to ``doc_id, ids``.

    The vocabulary bounds the table of tokens, so every task holds it.
    """
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = pa.array(token_bytes(rank_file), pa.large_binary())
        for batch in batches:
            ids = batch.column("ids")
            ends = np.cumsum(pc.binary_length(ids).to_numpy(), dtype=np.int64) // ID_BYTES
            whole = joined(ids, np.array([len(ids)]))[0].as_buffer() if len(ids) else b""
            text = joined(tokens.take(pa.array(np.frombuffer(whole, "<u4"))), ends)
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "ids": ids, "text": text.cast(pa.binary())})

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids binary, text binary")


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of tokens of all documents, with digests of their ids and of the bytes decoded from them.

    The vocabulary is ``byte_bpe_50k`` in the folder that TOKENIZER_DIR names.
    """
    rank_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    decoded = decode_ids(encode_texts(table(spark, tables_dir, "documents"), rank_file), rank_file)
    return decoded.select("doc_id", (F.octet_length("ids") / ID_BYTES).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))
