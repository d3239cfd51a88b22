"""Mixing of sources to target weights by weighted sampling without replacement (Efraimidis and Spirakis).

Each document gets an exponential key divided by its quality weight. In the order of these keys a source gives its
documents until its token budget is filled; a budget beyond the source's size first takes whole epochs of it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from moodscan.sources import store

# About so many documents are put in order within one task.
BIN_ROWS = 5_000


def word_count(text: Column) -> Column:
    """Number of runs of characters other than white space; null counts as 0."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^ \t-\r]+")), F.lit(0)).cast("long")


def source_targets(
    sources: DataFrame, weights: tuple[float, ...], total_share: float, most_epochs: float
) -> DataFrame:
    """Budget of each source (``source``, ``source_size``): ``target`` words.

    Sources in code-point order, null last, take the weights in turn and share ``total_share`` times all words. No
    target exceeds ``most_epochs`` times its source's size; what a full source leaves goes to the others by weight.
    With sources in order of size per weight, the full ones come first, so one running sum finds them all.
    """
    by_name = W.orderBy(F.col("source").isNull(), "source")
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(by_name) - 1) % len(weights) + 1)
    rows = sources.withColumn("weight", weight.cast("double"))
    rows = rows.withColumn("limit", F.col("source_size") * most_epochs).withColumn("fill", F.col("limit") / F.col("weight"))
    by_fill = W.orderBy("fill", F.col("source").isNull(), "source")
    before, everything = by_fill.rowsBetween(W.unboundedPreceding, -1), W.partitionBy()
    left = total_share * F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    share = left / F.sum("weight").over(by_fill.rowsBetween(0, W.unboundedFollowing))
    rows = rows.withColumn("share", share)
    level = F.max(F.when(F.col("share") < F.col("fill"), F.col("share"))).over(everything)
    target = F.least(F.col("limit"), F.coalesce(level, F.lit(float("inf"))) * F.col("weight"))
    return rows.select("source", "source_size", target.alias("target"))


def mix(
    docs: DataFrame,
    quality: DataFrame | None = None,
    weights: tuple[float, ...] = (5.0, 2.0, 1.0),
    total_share: float = 1.5,
    most_epochs: float = 2.0,
    seed: int = 17,
) -> DataFrame:
    """How many words of each document the mix takes.

    ``docs`` has ``doc_id``, ``source`` and ``text``; ``quality`` has the sampling weight of some documents, as
    ``doc_id`` and ``weight``. Others, and those with a null weight, count as 1. Columns of the result: ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` and ``copies``. ``taken`` counts repeats, and
    of the one document in which a source's budget ends only the words up to it, so a source's total equals its
    target to the word. ``copies`` is the number of whole documents to write, with that last one rounded. Documents
    without words take part with 0. Equal rows count each; reruns over the same rows agree.
    """
    spark = docs.sparkSession
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    if quality is None:
        sized = sized.withColumn("weight", F.lit(1.0))
    else:
        known = quality.groupBy(F.col("doc_id").alias("weighed_id")).agg(F.max("weight").alias("weight"))
        sized = sized.join(known, F.col("doc_id") == F.col("weighed_id"), "left").drop("weighed_id")
    weight = F.greatest(F.coalesce(F.col("weight").cast("double"), F.lit(1.0)), F.lit(1e-6))
    drawn = (F.xxhash64(F.lit(seed), F.col("doc_id")).bitwiseAND((1 << 52) - 1) + 0.5) / float(1 << 52)
    sized = sized.select("doc_id", "source", "size", (-F.log(drawn) / weight).alias("key"))
    sized = store.save(sized, store.new_run_dir(spark, "mix"))

    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("rows"))
    targets = source_targets(sources, weights, total_share, most_epochs)
    targets = targets.join(sources.select(F.col("source").alias("name"), "rows"), F.col("source").eqNullSafe(F.col("name")))
    targets = targets.select(F.col("source").alias("name"), "source_size", "target", "rows")
    bins = F.ceil(F.col("rows") / BIN_ROWS)
    place = F.floor((1 - F.exp(-F.col("key"))) * bins).cast("long")
    placed = sized.join(targets, F.col("source").eqNullSafe(F.col("name"))).withColumn("bin", place).drop("name", "rows")

    totals = placed.groupBy("source", "bin").agg(F.sum("size").alias("bin_size"))
    ahead = F.coalesce(F.sum("bin_size").over(W.partitionBy("source").orderBy("bin").rowsBetween(W.unboundedPreceding, -1)), F.lit(0))
    starts = totals.select(F.col("source").alias("name"), F.col("bin").alias("at"), ahead.alias("ahead"))
    same_bin = F.col("source").eqNullSafe(F.col("name")) & (F.col("bin") == F.col("at"))
    within = W.partitionBy("source", "bin").orderBy("key", "doc_id").rowsBetween(W.unboundedPreceding, -1)
    before = F.col("ahead") + F.coalesce(F.sum("size").over(within), F.lit(0))

    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    part = F.round(F.col("target") - F.col("epochs") * F.col("source_size")).cast("long")
    rest = F.greatest(F.least(part - F.col("before"), F.col("size")), F.lit(0))
    rows = placed.join(starts, same_bin).withColumn("before", before).withColumn("epochs", epochs).withColumn("rest", rest)
    return rows.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (F.col("epochs") * F.col("size") + F.col("rest")).alias("taken"),
        (F.col("epochs") + F.when(F.col("rest") * 2 > F.col("size"), 1).otherwise(0)).cast("int").alias("copies"),
    )
