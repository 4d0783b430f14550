"""Mix sources to target weights by Sainte-Lague apportionment of equal blocks.

The mix is dealt out in blocks of equally many words.  Each block goes to the source
with the highest quotient ``target / (2 * blocks + 1)``, so sources get whole numbers
of blocks as near to their targets as possible.  A source's blocks are dealt in the same
way to its shards, which hold a bounded number of documents each.  A shard lays its
documents end to end in a seeded order and takes its blocks from the start, again from
the start when it runs out.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from erawise.llm.storage import stored, table

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
#: The source with the smallest target gets about so many blocks, unless these would be below a word.
LEAST_BLOCKS = 8


def word_count(text: Column) -> Column:
    """Words between ASCII white space; null texts have none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: Sequence[int], max_repeats: int) -> DataFrame:
    """Add each source's weight and target words; ``sources`` has source and source_size.

    Weights repeat over the sources by code point, null last.  The targets share the size
    of all sources by weight.  A target stops at ``max_repeats`` times its source's size,
    and the excess is shared again among the others: those below their limit all get the
    same words per unit of weight (``level``), found in one pass in the order in which
    sources reach their limits.  There is one row per source, so the windows are small.
    """
    everything = Window.partitionBy()
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    weighted = (sources.withColumn("weight", F.element_at(cycle, (place % len(weights) + 1).cast("int")))
                .withColumn("limit", F.col("source_size") * float(max_repeats)))
    filling = Window.orderBy(F.col("limit") / F.col("weight"), F.asc_nulls_last("source"))
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    onwards = filling.rowsBetween(0, Window.unboundedFollowing)
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
             / F.sum("weight").over(onwards))
    levelled = weighted.withColumn("level_here", level)
    below = F.when(F.col("limit") / F.col("weight") > F.col("level_here"), F.col("level_here"))
    return (levelled.withColumn("level", F.max(below).over(everything))
            .withColumn("target", F.least("limit", F.coalesce(F.col("level") * F.col("weight"), "limit")))
            .drop("limit", "level_here", "level"))


def apportion(parts: DataFrame, group: Sequence[str], part: str, share: str, seats: str,
              name: str) -> DataFrame:
    """Deal a group's ``seats`` to its parts by highest quotients; adds the column ``name``.

    Rounding shares with a divisor that is a little too large gives every part the seats it
    surely gets, leaving at most one open seat per part.  Only these are ranked by quotient,
    so the work doesn't grow with the number of seats.
    """
    whole = Window.partitionBy(*group)
    total, count = F.sum(share).over(whole), F.count(F.lit(1)).over(whole)
    portion = F.when(total > 0, F.col(share) / total).otherwise(0.0)
    sure = F.floor(F.greatest(portion * (F.col(seats) - count / 2), F.lit(0.0)) + 0.5 - 1e-9)
    sure = F.when(F.col(seats) > count / 2, sure).otherwise(F.lit(0)).cast("long")
    counted = (parts.withColumn("_sure", sure)
               .withColumn("_next", F.ceil(portion * count).cast("long") + 2)
               .withColumn("_open", F.col(seats) - F.sum("_sure").over(whole)))
    bids = counted.withColumn("_bid", F.explode(F.sequence(F.lit(0), F.col("_next"))))
    quotient = F.col(share) / (2 * (F.col("_sure") + F.col("_bid")) + 1)
    ranked = bids.withColumn("_rank", F.row_number().over(
        whole.orderBy(quotient.desc(), F.asc_nulls_last(part))))
    won = F.sum(F.when((F.col("_rank") <= F.col("_open")) & (F.col(share) > 0), 1).otherwise(0))
    return (ranked.groupBy(*parts.columns, "_sure").agg(won.alias("_won"))
            .withColumn(name, F.col("_sure") + F.col("_won")).drop("_sure", "_won"))


def mix_sources(documents: DataFrame, weights: Sequence[int] = (5, 2, 1), max_repeats: int = 3,
                block_words: int = 64, shard_documents: int = 2048, seed: int = 7,
                keys: Sequence[str] = ()) -> DataFrame:
    """Decide how many words of each document the mix takes, repeats counted.

    ``documents`` has doc_id, text and source; other columns are ignored, except ``keys``,
    which come first in the result.  Returns one row per input row: doc_id, source, size,
    source_size, target, taken, and copies, the number of whole copies to take when documents
    aren't to be cut.  The mix is as large as the input.  Blocks have ``block_words`` words, or
    fewer where a source's target is small.  Null and empty texts have size 0 and are never taken; a null source is a source
    of its own.  No document is taken more than ``max_repeats`` times.  The same ids, sizes
    and seed always give the same mix.
    """
    sizes = stored(documents.select(*keys, "doc_id", "source", word_count(F.col("text")).alias("size")),
                   "mix-sizes")
    sources = sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"),
        F.ceil(F.count(F.lit(1)) / shard_documents).alias("shards"))
    everything = Window.partitionBy()
    # A source should get several blocks, so the smallest target bounds their size.
    smallest = F.floor(F.min(F.when(F.col("target") > 0, F.col("target"))).over(everything) / LEAST_BLOCKS)
    mix = (source_targets(sources, weights, max_repeats)
           .withColumn("block", F.greatest(F.lit(1), F.least(smallest, F.lit(block_words))))
           .withColumn("seats", F.round(F.sum("target").over(everything) / F.col("block")).cast("long")))
    quotas = stored(apportion(mix, [], "source", "target", "seats", "source_blocks")
                    .drop("seats", "weight"), "mix-sources").alias("q")
    sharded = sizes.alias("s").join(quotas, F.expr("s.source <=> q.source")).select(
        "s.*", "source_size", "target", "source_blocks", "block",
        F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.col("shards")).alias("shard"))
    shards = stored(apportion(
        sharded.groupBy("source", "shard", "source_blocks").agg(F.sum("size").alias("shard_size")),
        ["source"], "shard", "shard_size", "source_blocks", "blocks")
        .drop("source_blocks"), "mix-shards").alias("b")

    laid = sharded.alias("a").join(
        shards, F.expr("a.source <=> b.source and a.shard = b.shard")).select(
        "a.*", "shard_size", (F.col("blocks") * F.col("block")).alias("quota"))
    order = Window.partitionBy("source", "shard").orderBy(
        F.xxhash64(F.lit(seed), "doc_id"), "doc_id", "size")
    start = F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    rounds = F.when(F.col("shard_size") > 0, F.floor(F.col("quota") / F.col("shard_size"))).otherwise(0)
    placed = (laid.withColumn("start", start).withColumn("rounds", rounds)
              .withColumn("rest", F.col("quota") - F.col("rounds") * F.col("shard_size")))
    part = F.greatest(F.lit(0), F.least(F.col("size"), F.col("rest") - F.col("start")))
    taken = F.least(F.col("rounds") * F.col("size") + part, F.col("size") * max_repeats)
    whole = F.col("rounds") + F.when(F.col("start") + F.col("size") / 2 < F.col("rest"), 1).otherwise(0)
    copies = F.when(F.col("size") > 0, F.least(whole, F.lit(max_repeats))).otherwise(0)
    return placed.select(*keys, "doc_id", "source", "size", "source_size", "target",
                         taken.cast("long").alias("taken"), copies.cast("int").alias("copies"))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mix of all documents with source weights 5, 2 and 1."""
    return mix_sources(table(spark, tables_dir, "documents"))
