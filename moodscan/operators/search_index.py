"""A stored index from words to posts that grows by batch, and search on it without reading post texts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodscan.functions.calendar import utc_day
from moodscan.operators.search import original_token_sets
from moodscan.operators.sizing import small_side

BLOCK_POSTS = 10_000
# Bits of a post id that are left out to cut all ids into ascending slices. Ids hold their creation time in the high bits,
# so a slice is about an hour; other ids give other slices, never another index.
SLICE_BITS = 44


def index_rows(posts: DataFrame, block_posts: int = BLOCK_POSTS) -> DataFrame:
    """``(token, batch, block, post_ids)`` of original posts; ``batch`` is the UTC date of a post's first delivery.

    The ascending ids of a token and batch are cut into blocks of ``block_posts``. An id's place is its place within its
    slice plus the ids in earlier slices, so a word that most posts hold is not sorted in one task.
    """
    delivered = posts.withColumn("batch", utc_day(F.col("ingested_at")))
    entries = original_token_sets(delivered, "batch").select("post_id", "batch", F.explode("post_tokens").alias("token"))
    keys = ["token", "batch"]
    slices = entries.groupBy(*keys, F.shiftright("post_id", SLICE_BITS).alias("_slice")).agg(
        F.sort_array(F.collect_list("post_id")).alias("_ids")
    )
    earlier = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    placed = slices.withColumn("_before", F.coalesce(F.sum(F.size("_ids")).over(earlier), F.lit(0)))
    block = F.floor(F.col("_before") / block_posts).cast("int")
    last = F.floor((F.col("_before") + F.size("_ids") - 1) / block_posts).cast("int")
    cut = placed.select("*", F.explode(F.sequence(block, last)).alias("block"))
    start = F.greatest(F.col("block") * block_posts - F.col("_before"), F.lit(0))
    end = F.least((F.col("block") + 1) * block_posts - F.col("_before"), F.size("_ids"))
    part = F.slice("_ids", (start + 1).cast("int"), (end - start).cast("int"))
    parts = cut.groupBy(*keys, "block").agg(F.collect_list(F.struct("_slice", part.alias("ids"))).alias("_parts"))
    return parts.select(*keys, "block", F.flatten(F.transform(F.array_sort("_parts"), lambda x: x["ids"])).alias("post_ids"))


def add_to_index(posts: DataFrame, path: str) -> None:
    """Add the batches of clean ``posts`` to the index at ``path``.

    Each batch has a folder, which is replaced as a whole: adding a batch again, or after a stop, changes nothing, and other
    batches are not touched. ``posts`` must hold all posts of its batches.
    """
    rows = index_rows(posts).hint("rebalance", F.col("batch"))
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(path)


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """All batches of a stored index."""
    schema = "token string, block int, post_ids array<bigint>, batch date"
    return spark.read.schema(schema).parquet(path).select("token", "batch", "block", "post_ids")


def indexed_token_sets(index: DataFrame, posts: DataFrame, queries: DataFrame) -> DataFrame:
    """``(post_id, created_at, post_tokens)``: which words of ``queries`` (``tokens``) each indexed post holds.

    Only the index rows of searched words are read, each once however many queries have the word, and of ``posts`` only ids
    and times.
    """
    wanted = queries.select(F.explode("tokens").alias("token")).distinct()
    held = index.join(small_side(wanted), "token").select("token", F.explode("post_ids").alias("post_id"))
    sets = held.groupBy("post_id").agg(F.collect_list("token").alias("post_tokens"))
    return sets.join(posts.select("post_id", "created_at"), "post_id").select("post_id", "created_at", "post_tokens")
