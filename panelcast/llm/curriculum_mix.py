"""Mixing sources to target weights along a training curriculum.

Every source has a weight that changes linearly over the run.  The integral of its
schedule is its share of all words; the same integral, inverted, tells at which point of
the run the source has delivered a given number of words.  Documents queue in a random
but repeatable order within their source, each gets the position at which its words fall
due, and a range sort by position gives the training order.  A source short of words
starts over, at most ``MAX_EPOCHS`` times.

Everything is DataFrame expressions.  Running totals come in two steps, over hash buckets
of a source and then inside each bucket, so no task holds a whole source.  The number of
buckets grows with the square root of the number of documents, and so do both steps.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.llm.corpus import read, word_count
from panelcast.session import cut_lineage

# (first, last) weight over the run, dealt to the sources in name order and repeated.
# Their means, 3 : 1 : 2, are the mixing weights.
SCHEDULES = ((4.0, 2.0), (1.0, 1.0), (1.0, 3.0))
SHARED = 1.5
MAX_EPOCHS = 2


def source_targets(sized: DataFrame, schedules: tuple[tuple[float, float], ...] = SCHEDULES,
                   shared: float = SHARED, epochs: int = MAX_EPOCHS) -> DataFrame:
    """(key, source_size, target, first, last) per source of ``sized`` (key, source, size).

    ``shared`` times all words are dealt by weight.  A source stops at ``epochs`` times its
    words, and what it can't take goes to the others by weight.  Sources fill up in the
    order of room per weight.  For each, the level is what the rest would get per weight if
    those before it were full; counting too few or too many as full lowers it, so the
    highest level is the right one.
    """
    totals = sized.groupBy("key").agg(F.first("source").alias("source"), F.sum("size").alias("source_size"))
    everything = Window.partitionBy()   # one row per source
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    place = (F.row_number().over(by_name) - 1) % len(schedules)
    pairs = F.array(*[F.struct(F.lit(a).alias("first"), F.lit(b).alias("last")) for a, b in schedules])
    weighed = (totals.withColumn("schedule", pairs[place]).select("key", "source_size", "schedule.*")
               .withColumn("weight", (F.col("first") + F.col("last")) / 2)
               .withColumn("room", F.col("source_size") * float(epochs)))
    filling = Window.orderBy(F.col("room") / F.col("weight"), "key")
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    left = shared * F.sum("source_size").over(everything) - F.coalesce(F.sum("room").over(before), F.lit(0.0))
    waiting = F.sum("weight").over(filling.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    levels = weighed.withColumn("level", left / waiting)
    target = F.least("room", F.max("level").over(everything) * F.col("weight"))
    return levels.select("key", "source_size", target.alias("target"), "first", "last")


def _due(share: Column, first: Column, last: Column) -> Column:
    """Point of the run, from 0 to 1, at which a source has delivered ``share`` of its words.

    Solves first*t + (last - first)*t*t/2 = share*(first + last)/2 for t.
    """
    owed = share * (first + last)
    return F.least(F.lit(1.0), owed / (first + F.sqrt(first * first + (last - first) * owed)))


def training_positions(docs: DataFrame, size: Column,
                       schedules: tuple[tuple[float, float], ...] = SCHEDULES,
                       shared: float = SHARED, epochs: int = MAX_EPOCHS) -> DataFrame:
    """(doc, size, source_size, target, positions) for every row of ``docs`` (doc_id, source).

    ``doc`` is the whole row as a struct.  ``positions`` holds one entry from 0 to 1 for each
    time the mix takes the document: none up to ``epochs``.  A copy is taken when the middle
    of its words lies within the source's target, so a source misses its target by at most
    half a document.  A null source is a source of its own, last in name order.  Rows that
    repeat an id are documents of their own.
    """
    buckets = 4 * math.isqrt(docs.count()) + 1
    sized = docs.select(
        F.struct("*").alias("doc"), F.col("source"), size.alias("size"),
        F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("key"),
        F.xxhash64("doc_id").alias("turn")).withColumn("bucket", F.pmod("turn", F.lit(buckets)))
    totals = cut_lineage(sized.groupBy("key", "bucket").agg(
        F.first("source").alias("source"), F.sum("size").alias("size")))
    targets = source_targets(totals, schedules, shared, epochs)
    ahead = Window.partitionBy("key").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("key", "bucket", F.coalesce(F.sum("size").over(ahead), F.lit(0)).alias("offset")) \
        .join(targets, "key")
    within = Window.partitionBy("key", "bucket").orderBy("turn", "doc.doc_id", "size") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = (sized.withColumn("through", F.sum("size").over(within))
              .join(offsets, ["key", "bucket"])
              .withColumn("middle", F.col("offset") + F.col("through") - F.col("size") / 2))
    middles = F.filter(F.array(*[F.col("middle") + e * F.col("source_size") for e in range(epochs)]),
                       lambda m: m < F.col("target"))
    positions = F.transform(middles, lambda m: _due(m / F.col("target"), F.col("first"), F.col("last")))
    return placed.select("doc", placed["size"], "source_size", "target", positions.alias("positions"))


def mix(docs: DataFrame) -> DataFrame:
    """The training mix: ``docs`` rows in curriculum order, repeated or left out by weight."""
    placed = training_positions(docs, word_count(F.col("text")))
    return (placed.select("doc", F.explode("positions").alias("position"))
            .orderBy("position", "doc.doc_id").select("doc.*"))


def document_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of its words the mix takes from every document."""
    docs = read(spark, data_dir, "documents")
    sizes = cut_lineage(docs.select("doc_id", "source", word_count(F.col("text")).alias("words")))
    return training_positions(sizes, F.col("words")).select(
        "doc.doc_id", "size", "source_size", "target",
        (F.col("size") * F.size("positions")).alias("taken"), "positions")
