"""Mixing document sources to target weights by hash thresholds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from laudex.llm.common import WORD_PATTERN, stored

#: Hash bits of one histogram. Two of them place the threshold to 1 part in 2**24.
BITS = 12
MOST_COPIES = 3


def _targets(sizes: DataFrame, weights: tuple[int, ...]) -> DataFrame:
    """Each source's share of all words: by weight, at most MOST_COPIES times its own size.

    Shares above the limit are cut to it and what they leave goes to the other sources by
    weight. In order of limit to weight, the cut sources are the first ones whose limit does not
    exceed their share of what the sources before them left.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    number = F.row_number().over(by_name) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (number % len(weights) + 1).cast("int"))
    limit = F.col("source_size") * MOST_COPIES
    tight = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    before, after = tight.rowsBetween(Window.unboundedPreceding, -1), tight.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    ranked = sizes.withColumn("weight", weight).select(
        "*",
        (F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0))).alias("left"),
        F.sum("weight").over(after).alias("weights_left"),
    )
    cut = limit * F.col("weights_left") <= F.col("left") * F.col("weight")
    # The first source that is not cut sets the words per weight for all that follow.
    rate = F.min_by(F.when(~cut, F.col("left") / F.col("weights_left")), F.when(~cut, limit / F.col("weight"))).over(everything)
    return ranked.select("source", "source_size", F.when(cut, limit.cast("double")).otherwise(rate * F.col("weight")).alias("target"))


def _bucket(level: int) -> Column:
    """The part of the hash that the histogram of a level counts by."""
    return F.shiftrightunsigned("hash", 64 - BITS * (level + 1)).bitwiseAND(F.lit((1 << BITS) - 1))


def _boundary(rows: DataFrame, level: int) -> DataFrame:
    """The bucket in which each source's budget ends, and what the buckets before it leave.

    ``rows`` have ``source``, ``budget``, ``hash`` and ``size``.
    """
    histogram = rows.groupBy("source", "budget", _bucket(level).alias("bucket")).agg(F.sum("size").alias("words"))
    until = F.sum("words").over(Window.partitionBy("source").orderBy("bucket"))
    passed = histogram.withColumn("until", until).where("until > budget")
    return passed.groupBy("source").agg(F.min("bucket").alias("edge"), F.min_by(F.col("budget") - F.col("until") + F.col("words"), "bucket").alias("budget"), F.min_by("words", "bucket").alias("words"))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), keys: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Say how many copies of each document the mix takes.

    Sources in order of name, null last, weigh ``weights`` in turn and share the words of all
    documents; none gives more than three times its own words. A source whose target is more than its
    size gives all its documents one or two times, and the rest of the target comes from the
    documents with the smallest hashes. The threshold is found by histogram: words are summed by
    source and hash bucket, and only the bucket in which the budget ends is counted again in finer
    buckets. No rows are sorted, and the same documents give the same mix, in any order.

    Returns one row per row of ``docs``: ``keys``, ``size`` (its words), ``source_size``,
    ``target`` (of its source), ``taken`` (words times copies) and ``copies``. Null and empty
    texts have size 0. Equal rows share one hash, so the mix takes all of them or none.
    """
    words = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast("long")
    rows = stored(docs.select(*dict.fromkeys((*keys, "source")), words.alias("size"), F.xxhash64("doc_id", "text").alias("hash")), "sizes")
    targets = stored(_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), weights), "targets")
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plan = targets.select("source", "source_size", "target", whole.cast("int").alias("whole"), (F.col("target") - whole * F.col("source_size")).alias("budget"))

    def joined(left: DataFrame, right: DataFrame) -> DataFrame:
        right = right.withColumnRenamed("source", "__source")
        return left.join(right, F.col("source").eqNullSafe(F.col("__source"))).drop("__source")

    first = stored(_boundary(joined(rows, plan.select("source", "budget")), 0), "boundary")
    inside = joined(rows, first.select("source", "edge", "budget")).where(_bucket(0) == F.col("edge"))
    second = _boundary(inside, 1)
    # The last bucket is taken too if that brings the source nearer to its target.
    near = second.select("source", (F.col("edge") + (F.col("budget") * 2 > F.col("words")).cast("int")).alias("fine"))
    fine = near.withColumnRenamed("source", "s")
    edges = first.select("source", "edge").join(fine, F.col("source").eqNullSafe(F.col("s")), "left")
    threshold = (F.col("edge") * (1 << BITS) + F.coalesce("fine", F.lit(0))).alias("threshold")
    edges = edges.select(F.col("source").alias("s"), threshold)
    # Written, so that its real size decides how it is joined to the documents.
    limits = stored(plan.join(edges, F.col("source").eqNullSafe(F.col("s")), "left").drop("s", "budget"), "thresholds")
    place = _bucket(0) * (1 << BITS) + _bucket(1)
    chosen = F.coalesce(place < F.col("threshold"), F.lit(False)).cast("int")
    copies = F.least(F.col("whole") + chosen, F.lit(MOST_COPIES)).alias("copies")
    out = joined(rows, limits).select(*keys, "size", "source_size", "target", copies)
    return out.select(*keys, "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")
