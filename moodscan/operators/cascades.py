"""Reposts of reposts, traced back to the post that started them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodscan.sources import store


def trace_reposts(posts: DataFrame) -> DataFrame:
    """``(post_id, author_id, created_at, root, steps)`` for every repost that leads to a root.

    A root is the first id on the way that is no repost in ``posts``. Every repost points to an earlier post and in each
    round takes over the pointer of the post it points to, so a chain of n reposts needs about log2(n) rounds. Reposts
    that reach a repost in every round are fewer after each round as long as a chain is left; once their number stays the
    same, they run in loops and have no root. Each round stores only the reposts that moved.
    """
    folder = store.new_run_dir(posts.sparkSession, "reposts")
    reposts = posts.filter(F.col("repost_of").isNotNull()).select("post_id", "author_id", "created_at", F.col("repost_of").alias("root"))
    known = reposts.select(F.col("post_id").alias("root"), F.lit(True).alias("_open"))
    state = reposts.join(known, "root", "left").select(
        *reposts.columns, F.lit(1).cast("long").alias("steps"), F.coalesce("_open", F.lit(False)).alias("open")
    )
    state = store.save(state, f"{folder}/0")
    n_open, before, rounds = state.filter("open").count(), -1, 0
    while n_open not in (0, before):
        rounds += 1
        ahead = state.select(F.col("post_id").alias("_at"), F.col("root").alias("_root"), F.col("steps").alias("_steps"), F.col("open").alias("_open"))
        moved = state.filter("open").join(ahead, F.col("root") == F.col("_at")).select(
            "post_id", "author_id", "created_at", F.col("_root").alias("root"), (F.col("steps") + F.col("_steps")).alias("steps"), F.col("_open").alias("open")
        )
        moved = store.save(moved, f"{folder}/{rounds}")
        state = state.filter("not open").unionByName(moved)
        n_open, before = moved.filter("open").count(), n_open
    return state.filter("not open").drop("open")


def repost_cascades(posts: DataFrame, polarity: DataFrame) -> DataFrame:
    """Per root: all its reposts, direct ones, the longest chain, authors, the latest repost and the root's polarity."""
    totals = trace_reposts(posts).groupBy(F.col("root").alias("post_id")).agg(
        F.count(F.lit(1)).alias("n_reposts"),
        F.count(F.when(F.col("steps") == 1, 1)).alias("n_direct"),
        F.max("steps").cast("int").alias("depth"),
        F.count_distinct("author_id").alias("n_authors"),
        F.max("created_at").alias("last_repost_at"),
    )
    present = posts.select("post_id", F.lit(True).alias("_in_feed"))
    return (
        totals.join(present, "post_id", "left")
        .join(polarity.select("post_id", "polarity"), "post_id", "left")
        .select(*totals.columns, F.coalesce("_in_feed", F.lit(False)).alias("in_feed"), "polarity")
    )
