"""Accounts ranked by who passes on their posts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodscan.sources import store


def repost_links(posts: DataFrame) -> DataFrame:
    """``(author_id, account, n)``: how many posts of an author repost one of another account's posts directly.

    Reposts are counted for each author and post first, so a post that everybody passes on joins as few rows as it has
    reposting authors.
    """
    passed = posts.filter(F.col("repost_of").isNotNull()).groupBy("author_id", "repost_of").agg(F.count(F.lit(1)).alias("n"))
    source = posts.select(F.col("post_id").alias("repost_of"), F.col("author_id").alias("account"))
    links = passed.join(source, "repost_of").filter("author_id <> account")
    return links.groupBy("author_id", "account").agg(F.sum("n").alias("n"))


def account_influence(posts: DataFrame, damping: float = 0.85, tolerance: float = 2e-4) -> DataFrame:
    """Reposts, reposting accounts and influence of every account in ``posts``.

    Every account starts with the same weight and hands ``damping`` of what it gets on to the accounts that it reposts, in
    proportion to its reposts; influence is the total that arrives, as a share of all. Weight of accounts that repost
    nobody would be spread evenly, which changes no share, so it is left out. Each round stores only what arrives in it.
    What all later rounds can add to an account is at most the largest gain of the last round times the account's total,
    so stopping at ``tolerance`` bounds the relative error of every account by twice that.
    """
    folder = store.new_run_dir(posts.sparkSession, "influence")
    links = store.save(repost_links(posts), f"{folder}/links")
    sent = links.groupBy("author_id").agg(F.sum("n").alias("sent"))
    shares = links.join(sent, "author_id").select("author_id", "account", (damping * F.col("n") / F.col("sent")).alias("share"))
    shares = store.save(shares, f"{folder}/shares")
    gains = [store.save(posts.select("author_id").distinct().withColumn("gain", F.lit(1.0)), f"{folder}/0")]
    largest = 1.0
    while largest > tolerance:
        passed_on = shares.join(gains[-1], "author_id").groupBy(F.col("account").alias("author_id"))
        gains.append(store.save(passed_on.agg(F.sum(F.col("share") * F.col("gain")).alias("gain")), f"{folder}/{len(gains)}"))
        largest = gains[-1].agg(F.max("gain")).first()[0] or 0.0
    totals = reduce(DataFrame.unionByName, gains).groupBy("author_id").agg(F.sum("gain").alias("weight"))
    totals = store.save(totals, f"{folder}/totals")
    weight = totals.agg(F.sum("weight")).first()[0] or 1.0
    received = links.groupBy(F.col("account").alias("author_id")).agg(F.sum("n").alias("n_reposts"), F.count(F.lit(1)).alias("n_reposters"))
    return totals.join(received, "author_id", "left").na.fill(0, ["n_reposts", "n_reposters"]).select(
        "author_id", "n_reposts", "n_reposters", (F.col("weight") / weight).alias("influence")
    )
