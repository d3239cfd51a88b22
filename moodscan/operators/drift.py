"""Changes from week to week: how often lexicon terms are used, and the mood of each author."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodscan.functions.calendar import utc_week
from moodscan.operators.mood import mass_columns, positive_percent, share_columns


def term_usage_drift(posts: DataFrame, term_scores: DataFrame) -> DataFrame:
    """Occurrences of every used term in every week that has posts, their share of the week, and its change.

    Weeks without the term count as 0; a week without any occurrence has no shares. The list of weeks is short and joins
    each term as an array.
    """
    weeks = posts.select("post_id", utc_week(F.col("created_at")).alias("week"))
    listed = weeks.agg(F.collect_set("week")).scalar()
    used = (
        term_scores.select("post_id", "term")
        .join(weeks, "post_id")
        .groupBy("term", "week")
        .agg(F.count(F.lit(1)).alias("occurrences"), F.count_distinct("post_id").alias("n_posts"))
    )
    grid = used.select("term").distinct().select("term", F.explode(listed).alias("week"))
    zero = F.lit(0).cast("long")
    filled = grid.join(used, ["term", "week"], "left").select(
        "term", "week", F.coalesce("occurrences", zero).alias("occurrences"), F.coalesce("n_posts", zero).alias("n_posts")
    )
    totals = used.groupBy("week").agg(F.sum("occurrences").alias("_total"))
    shared = filled.join(totals, "week", "left").withColumn("share", F.col("occurrences") / F.col("_total"))
    before = F.lag("share").over(Window.partitionBy("term").orderBy("week"))
    return shared.select("term", "week", "occurrences", "n_posts", "share", (F.col("share") - before).alias("change"))


def author_mood_drift(posts: DataFrame, polarity: DataFrame) -> DataFrame:
    """Mood of each author's scored posts by week, with the positive percentage last known before."""
    scored = posts.select("post_id", "author_id", utc_week(F.col("created_at")).alias("week")).join(
        polarity.select("post_id", "polarity"), "post_id"
    )
    weekly = (
        scored.groupBy("author_id", "week")
        .agg(F.count(F.lit(1)).alias("n_scored"), *mass_columns())
        .select("author_id", "week", "n_scored", *share_columns(), positive_percent())
    )
    earlier = Window.partitionBy("author_id").orderBy("week").rowsBetween(Window.unboundedPreceding, -1)
    return weekly.withColumn("previous_percent", F.last("positive_percent", ignorenulls=True).over(earlier))
