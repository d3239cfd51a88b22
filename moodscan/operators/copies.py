"""Texts that several accounts post as their own."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodscan.functions.text import token_array


def copied_texts(originals: DataFrame, polarity: DataFrame) -> DataFrame:
    """One row per text that at least two authors posted, compared by its tokens without mentions and links.

    Posts first meet by a 64-bit hash of their text, which shows where more than one author is involved. Only the posts of
    these hashes are grouped by the text itself, so most texts are never moved, and equal hashes of different texts do no
    harm. Both groupings combine within each task, so a text with very many posts doesn't gather in one.
    """
    kept = F.filter(token_array(F.col("content")), lambda token: ~F.rlike(token, F.lit("^(@|https?://)")))
    texts = originals.select("post_id", "author_id", "created_at", kept.alias("_tokens")).filter(F.size("_tokens") > 0)
    texts = texts.select("post_id", "author_id", "created_at", F.size("_tokens").cast("long").alias("n_tokens"), F.array_join("_tokens", " ").alias("text"))
    hashed = texts.withColumn("_hash", F.xxhash64("text"))
    shared = hashed.groupBy("_hash").agg(F.min("author_id").alias("_least"), F.max("author_id").alias("_most"))
    copies = hashed.join(shared.filter("_least <> _most").select("_hash"), "_hash", "left_semi")
    scored = copies.join(polarity.select("post_id", "polarity"), "post_id", "left")
    return (
        scored.groupBy("text", "n_tokens")
        .agg(
            F.count(F.lit(1)).alias("n_posts"),
            F.count_distinct("author_id").alias("n_authors"),
            F.min(F.struct("created_at", "post_id")).alias("_first"),
            F.max("created_at").alias("last_at"),
            F.coalesce(F.sum(F.abs("polarity")), F.lit(0.0)).alias("mass"),
        )
        .filter(F.col("n_authors") > 1)
        .select(
            "text",
            "n_tokens",
            "n_posts",
            "n_authors",
            F.col("_first.post_id").alias("first_post_id"),
            F.col("_first.created_at").alias("first_at"),
            "last_at",
            "mass",
        )
    )
