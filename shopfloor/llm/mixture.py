"""Mixing sources to target weights by capped water-filling.

The words of the mix are shared among the sources by weight, but no source is
repeated more than a number of epochs. Sources that reach this limit are held
there and their excess goes to the others by weight, until none is above. A
source's target then makes some whole repetitions of all its documents and a
part of one more. For that part documents are drawn in the order of a seeded
hash until their words add up. The place in this order where a source ends is
found from sums over ever finer ranges of the hash, so that no task ever sees
the documents of a whole source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopfloor.llm.columns import free_names
from shopfloor.session import shared_dir

#: Bits of the hash that give a document its place, and how many of them each pass over the sizes settles.
PLACE_BITS, STEP_BITS = 48, 12
#: Sources that may be broadcast, at under 100 bytes each; more are joined by a shuffle.
FEW = 500_000
RESULTS = ("size", "source_size", "target", "repeats")


def word_count(text: str) -> Column:
    """Number of words: every word is shortened to one letter, and blanks are taken out."""
    return F.expr(rf"""CAST(length(translate(regexp_replace(coalesce({text}, ''), '[^\\x20\\x09-\\x0D]++', 'x'),
                                             ' \t\n\u000B\u000C\r', '')) AS BIGINT)""")


def water_fill(sources: DataFrame, max_epochs: float) -> DataFrame:
    """``sources`` (source, source_size, weight) with target: the words each gives to a mix as large as all together."""
    limit = F.when(F.col("weight") > 0, F.col("source_size") * max_epochs).otherwise(0.0)
    total, weights = sources.agg(F.sum("source_size"), F.sum("weight")).first()
    level, held = (total or 0) / (weights or 1), 0
    while True:  # ``level`` is the share of a weight of 1; it only rises, as more and more sources are held at their limit
        above = limit < F.col("weight") * level
        capped, words, free = sources.agg(F.count_if(above), F.sum(F.when(above, limit)), F.sum(F.when(~above, F.col("weight")))).first()
        if capped == held or not free:
            return sources.withColumn("target", F.when(F.lit(bool(free)), F.least(limit, F.col("weight") * level)).otherwise(limit))
        level, held = (total - words) / free, capped


def sent(sources: DataFrame, plan: DataFrame) -> DataFrame:
    """``plan``, one row for each of ``sources``, to be sent to every task if there are few of them."""
    return F.broadcast(plan) if sources.count() <= FEW else plan


def last_places(sized: DataFrame, sources: DataFrame) -> DataFrame:
    """(source, until): documents placed before ``until`` have about ``part`` of their source's words."""
    ends = sources.select("source", (F.col("part") * F.col("source_size")).alias("wanted"), F.lit(0).cast("long").alias("until"))
    for shift in range(PLACE_BITS - STEP_BITS, -1, -STEP_BITS):
        # words of each range within the one that holds the end so far
        known = sent(sources, ends.withColumnRenamed("source", "of"))
        ranges = (sized.join(known, F.col("source").eqNullSafe(F.col("of"))
                                    & (F.shiftright("place", shift + STEP_BITS) == F.shiftright("until", shift + STEP_BITS)))
                       .groupBy("source", "wanted", F.shiftright("place", shift).alias("range")).agg(F.sum("size").alias("words")))
        order = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
        before = F.coalesce(F.sum("words").over(order), F.lit(0))
        ends = (ranges.withColumn("left", F.col("wanted") - before).where("left >= 0")
                      .groupBy("source").agg(F.max_by(F.struct("left", "range", "words"), "range").alias("end"))
                      .select("source", F.col("end.left").alias("wanted"), F.shiftleft("end.range", shift).alias("until"), "end.words")
                      .checkpoint())
    # the document at the end belongs to the mix if that comes nearer to the target
    return ends.select("source", (F.col("until") + (2 * F.col("wanted") > F.col("words")).cast("long")).alias("until"))


def mix_sources(docs: DataFrame, weights: DataFrame, max_epochs: float = 3, seed: int = 0) -> DataFrame:
    """``docs`` (doc_id, text, source, ...) with how often each document goes into the mix.

    ``weights`` (source, weight) has one row a source; sources without one, or
    with a weight that is not above zero, are left out of the mix (target 0).
    New columns: size (words of the text), source_size, target (words the
    source should give) and repeats. All documents of a source have the same
    number of repeats or one more, never above ``max_epochs`` rounded up. A
    source misses its target by half a document at most, or by half of all its
    copies where rows are equal in id and text, as these go together. A null
    source is a source of its own, null and blank texts have size 0, and an
    empty table stays empty. Columns of ``docs`` with the names of new ones
    are replaced. Equal input and seed give equal results.
    """
    shared_dir(docs.sparkSession)
    docs = docs.drop(*RESULTS)
    place = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 64 - PLACE_BITS)
    sized = docs.select("source", word_count("text").alias("size"), place.alias("place")).checkpoint()
    share = weights.where("weight > 0").select(F.col("source").alias("of"), F.col("weight").cast("double").alias("weight"))
    sources = (sized.groupBy("source").agg(F.sum("size").alias("source_size"))
                    .join(share, F.col("source").eqNullSafe(F.col("of")), "left")
                    .select("source", "source_size", F.coalesce("weight", F.lit(0.0)).alias("weight")).checkpoint())
    epochs = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    sources = (water_fill(sources, max_epochs).withColumn("whole", F.floor(epochs)).withColumn("part", epochs - F.col("whole")))
    of, whole, until, at = free_names(docs, "of", "whole", "until", "place")
    ends = last_places(sized, sources).withColumnRenamed("source", "of")
    plan = (sources.join(ends, F.col("source").eqNullSafe(F.col("of")), "left")
                   .select(F.col("source").alias(of), "source_size", "target", F.col("whole").alias(whole),
                           F.coalesce("until", F.lit(0)).alias(until)).checkpoint())
    repeats = (F.col(whole) + (F.col(at) < F.col(until)).cast("long")).cast("int")
    return (docs.withColumn(at, place).withColumn("size", word_count("text"))
                .join(sent(sources, plan), F.col("source").eqNullSafe(F.col(of)))
                .withColumn("repeats", repeats).drop(of, whole, until, at))


def numbered(frame: DataFrame, order: Column) -> DataFrame:
    """``frame`` with number: each row's place in an order, from 0; no task sorts more than its range."""
    (part,) = free_names(frame, "part")
    parts = frame.repartitionByRange(order).withColumn(part, F.spark_partition_id()).checkpoint()
    before = F.sum("rows").over(Window.orderBy("of").rowsBetween(Window.unboundedPreceding, -1))
    # one row a partition
    starts = parts.groupBy(F.col(part).alias("of")).agg(F.count("*").alias("rows")).select("of", F.coalesce(before, F.lit(0)).alias("start"))
    place = F.row_number().over(Window.partitionBy(part).orderBy(order)) - 1
    return (parts.withColumn("number", place).join(starts, F.col(part) == F.col("of"))
                 .withColumn("number", F.col("number") + F.col("start")).drop(part, "of", "start"))


def training_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix takes in which sources weigh 5, 2 and 1 in turn."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "source")
    shared_dir(spark)
    sources = numbered(docs.select("source").distinct(), F.asc_nulls_last("source"))
    weights = sources.select("source", F.element_at(F.array(*map(F.lit, (5, 2, 1))), (F.col("number") % 3 + 1).cast("int")).alias("weight"))
    return (mix_sources(docs, weights)
            .select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("repeats")).alias("taken")))
