"""Prepare a corpus for training: each stage works on what the one before it kept.

Toxic documents go, then exact copies, then near copies.  What stays is mixed by source
weights and packed into training sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erawise.llm.chunk_dedup import exact_duplicates
from erawise.llm.packing import packed_documents
from erawise.llm.set_join import similar_texts
from erawise.llm.source_mix import mix_sources
from erawise.llm.storage import stored, table
from erawise.llm.toxicity import score_texts, train_model


#: Tell rows apart, as a doc_id may be null or repeated.
ROW = ["_file", "_place"]


def with_places(docs: DataFrame) -> DataFrame:
    """Name each row by its file and its place in it, which are the same whenever it is read."""
    if not docs.inputFiles():
        docs = stored(docs, "documents")
    return docs.withColumns({"_file": F.xxhash64("_metadata.file_path"), "_place": F.col("_metadata.row_index")})


def without(rows: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents whose row isn't listed; the list is narrow, and stored so that its size is
    known when the join is planned."""
    return rows.join(stored(dropped.select(*ROW), "dropped"), ROW, "left_anti").drop(*ROW)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents not predicted to be toxic; the model learns from the ``labels`` table."""
    rows = with_places(docs)
    scores = score_texts(rows, train_model(docs, table(spark, sf_dir, "labels")), keys=ROW)
    return without(rows, scores.where("predicted = 1"))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group with identical texts: the largest doc_id, null ones last."""
    rows = with_places(docs)
    found = exact_duplicates(rows.withColumn("_row", F.struct("doc_id", *ROW)), id_col="_row")
    return without(rows, found.where("not kept").select("doc_id.*"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of similar texts: the smallest doc_id, null ones last."""
    rows = with_places(docs)
    return without(rows, similar_texts(rows, keys=ROW).where("not kept"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Whole documents, as often as the source weights ask for: up to three times, or not."""
    rows = with_places(docs)
    copies = stored(mix_sources(rows, keys=ROW).where("copies > 0").select(*ROW, "copies"), "mix-copies")
    # The list grows with the documents, so it is never broadcast.
    return (rows.join(copies.hint("merge"), ROW).withColumn("_copy", F.explode(F.sequence(F.lit(1), "copies")))
            .select(docs.columns))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences of 2048 tokens: the pieces of documents in each, with their ids."""
    return packed_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_copies),
    ("n-gram Jaccard join", drop_near_copies),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, storing each result for the next."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
