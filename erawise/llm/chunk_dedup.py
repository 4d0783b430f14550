"""Exact duplicate texts, found by comparing recipes of content-defined chunks.

A text is cut where its content says so: at the first sentence or line end after
512 characters, or after 4096 characters without one.  Each chunk gets a 64-bit
identifier.  All chunks of the corpus are then deduplicated by identifier, and
their SHA-256 digests verify that no identifier stands for two different chunks.
Texts are equal exactly when their ordered lists of verified identifiers are, so
only these short lists are shuffled, never a document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from erawise.llm.storage import stored, table

CHUNK_PATTERN = r"(?s).{512,4096}?(?:[.!?\n]\s|\z)|.{1,4096}"


def chunks(text: Column) -> Column:
    """The text's chunks in order; joined they give the text, an empty text has none."""
    return F.regexp_extract_all(text, F.lit(CHUNK_PATTERN), F.lit(0))


def chunk_recipes(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document its text's SHA-256 and the (identifier, digest) of each chunk in order."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    parts = F.transform(chunks(text), lambda chunk: F.struct(
        F.xxhash64(chunk).alias("chunk_id"), F.unhex(F.sha2(chunk, 256)).alias("digest")))
    return documents.select(F.col(id_col).alias("doc_id"), F.sha2(text, 256).alias("text_sha256"),
                            parts.alias("parts"))


def misleading_identifiers(recipes: DataFrame) -> DataFrame:
    """Chunk identifiers that stand for more than one chunk, by digest."""
    seen = recipes.select(F.explode("parts").alias("part")).select("part.*")
    return (seen.groupBy("chunk_id").agg(F.min("digest").alias("first"), F.max("digest").alias("last"))
            .where(F.col("first") != F.col("last")).select("chunk_id"))


def exact_duplicates(documents: DataFrame, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """Group documents with identical texts; the largest id of a group stays.

    Returns one row per input row: doc_id, keep_id, group_size, kept, text_sha256.
    A null text counts as empty, and all empty texts are equal.  Rows that repeat an
    id with the same text are in one group and share its decision.  Other columns of
    the input are ignored.  An empty table gives an empty result.
    """
    recipes = stored(chunk_recipes(documents, id_col, text_col), "chunk-recipes")
    # Two chunks can share a 64-bit identifier; the digests then take its place.
    verified = misleading_identifiers(recipes).isEmpty()
    recipe = F.col("parts.chunk_id" if verified else "parts.digest")
    listed = recipes.select("doc_id", "text_sha256", recipe.alias("recipe"))
    groups = stored(
        listed.groupBy("recipe").agg(F.max("doc_id").alias("keep_id"),
                                     F.count(F.lit(1)).alias("group_size"))
        .where("group_size > 1"), "chunk-groups")
    return listed.join(groups, "recipe", "left").select(
        "doc_id",
        F.coalesce("keep_id", "doc_id").alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.col("doc_id").eqNullSafe(F.coalesce("keep_id", "doc_id")).alias("kept"),
        "text_sha256")


def exact_document_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact duplicates among all documents."""
    return exact_duplicates(table(spark, tables_dir, "documents"))
