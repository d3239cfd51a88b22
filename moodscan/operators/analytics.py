"""Summaries of scored posts by time, author, hashtag, mention, language, place and term.

Grouped summaries use only combinable aggregates (counts, sums, minima), so hot keys -- a country holding a tenth of the posts, a hashtag in
most hashtag uses, high-volume authors -- are reduced map-side before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodscan.functions.calendar import utc_day, utc_hour
from moodscan.functions.moods import MOODS, mood, quantise
from moodscan.functions.text import token_array
from moodscan.operators.mood import count_columns, mass_columns, positive_percent
from moodscan.operators.sizing import small_side


def distinct_token_sets(posts: DataFrame, prefix: str, name: str) -> DataFrame:
    """``(post_id, name)`` for each distinct token of the post starting with ``prefix`` (no shuffle)."""
    chosen = F.array_distinct(F.filter(token_array(F.col("content")), lambda t: t.startswith(prefix)))
    return posts.select("post_id", F.explode(chosen).alias(name))


def hourly_polarity_series(posts: DataFrame, polarity: DataFrame) -> DataFrame:
    p = F.col("polarity")
    return (
        posts.select("post_id", "created_at")
        .join(polarity.select("post_id", "polarity"), "post_id", "left")
        .groupBy(utc_hour(F.col("created_at")).alias("hour"))
        .agg(
            F.count(F.lit(1)).alias("n_posts"),
            F.count(p).alias("n_scored"),
            F.avg(p).alias("mean_polarity"),
            F.coalesce(F.sum(F.when(p > 0, p)), F.lit(0.0)).alias("positive"),
            F.coalesce(F.sum(F.when(p < 0, -p)), F.lit(0.0)).alias("negative"),
        )
    )


def topic_sentiment(topics: DataFrame, polarity: DataFrame, topic: str) -> DataFrame:
    """Per topic: distinct posts, scored posts, mean polarity and positive percent of the scored ones."""
    return (
        topics.join(polarity.select("post_id", "polarity"), "post_id", "left")
        .groupBy(topic)
        .agg(
            F.count(F.lit(1)).alias("n_posts"),
            F.count("polarity").alias("n_scored"),
            F.avg("polarity").alias("mean_polarity"),
            *mass_columns(),
        )
        .select(topic, "n_posts", "n_scored", "mean_polarity", positive_percent())
    )


def mention_sentiment(mentions: DataFrame, polarity: DataFrame) -> DataFrame:
    p = F.col("polarity")
    return (
        mentions.join(polarity.select("post_id", "polarity"), "post_id", "left")
        .groupBy("mention")
        .agg(
            F.count(F.lit(1)).alias("n_posts"),
            F.count(p).alias("n_scored"),
            F.coalesce(F.sum(p), F.lit(0.0)).alias("polarity_sum"),
            F.count(F.when(mood(p) == "angry", 1)).alias("n_angry"),
        )
    )


def author_sentiment(posts: DataFrame, polarity: DataFrame) -> DataFrame:
    p = F.col("polarity")
    latest = F.max(F.struct("created_at", "post_id", "author_handle")).getField("author_handle")
    return (
        posts.select("post_id", "author_id", "author_handle", "created_at")
        .join(polarity.select("post_id", "polarity"), "post_id", "left")
        .groupBy("author_id")
        .agg(
            latest.alias("handle"),
            F.count(F.lit(1)).alias("n_posts"),
            F.count(p).alias("n_scored"),
            F.coalesce(F.sum(p), F.lit(0.0)).alias("polarity_sum"),
            *count_columns(),
        )
    )


def top_posts_daily(scored_originals: DataFrame, k: int = 10) -> DataFrame:
    """Per day, the k most positive and k most negative posts (ties by post_id)."""
    p = F.col("polarity")
    sided = scored_originals.filter(p != 0).select(
        utc_day(F.col("created_at")).alias("day"),
        F.when(p > 0, F.lit("positive")).otherwise(F.lit("negative")).alias("side"),
        F.when(p > 0, -p).otherwise(p).alias("_order"),
        "post_id",
        "polarity",
        "content",
    )
    w = Window.partitionBy("day", "side").orderBy("_order", "post_id")
    return (
        sided.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("day", "side", F.col("rank").cast("int").alias("rank"), "post_id", "polarity", "content")
    )


def term_contributions(scores: DataFrame) -> DataFrame:
    return scores.groupBy("term").agg(
        F.max("score").alias("score"),
        F.count(F.lit(1)).alias("occurrences"),
        F.count_distinct("post_id").alias("n_posts"),
    ).select("term", "score", "occurrences", "n_posts", (F.col("score") * F.col("occurrences")).alias("contribution"))


def unmatched_adjectives(adjectives: DataFrame, lexicon: DataFrame) -> DataFrame:
    return (
        adjectives.filter(F.col("term") != "")
        .join(lexicon.select("term"), "term", "left_anti")
        .groupBy("term")
        .agg(F.count(F.lit(1)).alias("occurrences"), F.count_distinct("post_id").alias("n_posts"))
    )


def suggested_scores(originals: DataFrame, adjectives: DataFrame, lexicon: DataFrame, polarity: DataFrame) -> DataFrame:
    """Scores for adjectives that the lexicon lacks: the quantised mean polarity of the original posts that use them.

    A post counts once for each of its terms. Terms without a scored post have no row; neutral ones keep score 0.
    """
    scored = originals.select("post_id").join(polarity.select("post_id", "polarity"), "post_id")
    missing = adjectives.filter(F.col("term") != "").join(lexicon.select("term"), "term", "left_anti")
    return (
        missing.select("post_id", "term")
        .distinct()
        .join(scored, "post_id")
        .groupBy("term")
        .agg(F.count(F.lit(1)).alias("n_posts"), F.avg("polarity").alias("mean_polarity"))
        .withColumn("suggested_score", quantise(F.col("mean_polarity")))
    )


def lexicon_coverage_daily(posts: DataFrame, adjectives: DataFrame, polarity: DataFrame) -> DataFrame:
    with_adj = adjectives.groupBy("post_id").agg(F.lit(True).alias("_adj"))
    flags = (
        posts.select("post_id", "created_at")
        .join(with_adj, "post_id", "left")
        .join(polarity.select("post_id", "polarity"), "post_id", "left")
    )
    return (
        flags.groupBy(utc_day(F.col("created_at")).alias("day"))
        .agg(
            F.count(F.lit(1)).alias("n_posts"),
            F.count("_adj").alias("n_with_adjective"),
            F.count("polarity").alias("n_scored"),
        )
        .withColumn(
            "coverage",
            F.try_divide(F.col("n_scored").cast("double"), F.nullif(F.col("n_with_adjective"), F.lit(0))),
        )
    )


def masses_by(scored: DataFrame, keys: list[str]) -> DataFrame:
    """Per group: scored posts and the four masses (``excited_mass`` ...)."""
    return scored.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_posts"), *[c.alias(f"{n}_mass") for c, n in zip(mass_columns(), MOODS)]
    )


def shares_of_masses() -> list:
    """Share columns ``excited..angry`` from ``{mood}_mass`` columns; NULL when the total is 0."""
    total = F.col("excited_mass") + F.col("happy_mass") + F.col("upset_mass") + F.col("angry_mass")
    return [F.try_divide(F.col(f"{n}_mass"), F.nullif(total, F.lit(0.0))).alias(n) for n in MOODS]


def daily_mood_by_place(scored_originals: DataFrame, post_places: DataFrame) -> DataFrame:
    located = scored_originals.join(post_places, "post_id", "inner").withColumn(
        "day", utc_day(F.col("created_at"))
    )
    return masses_by(located, ["day", "place"]).select(
        "day", "place", "n_posts", *[f"{n}_mass" for n in MOODS], *shares_of_masses()
    )


def country_mood_rollup(matches: DataFrame, polarity: DataFrame, places: DataFrame) -> DataFrame:
    """Masses per country over scored posts matched to the country or one of its towns (each post once)."""
    pairs = matches.select("post_id", "country_id").filter(F.col("country_id").isNotNull()).distinct()
    per = masses_by(pairs.join(polarity.select("post_id", "polarity"), "post_id", "inner"), ["country_id"])
    names = small_side(places.select(F.col("place_id").alias("country_id"), "name"))
    return per.join(names, "country_id", "left").select(
        F.col("country_id").alias("place_id"), "name", "n_posts", *[f"{n}_mass" for n in MOODS]
    )


def repost_amplification(posts: DataFrame, polarity: DataFrame) -> DataFrame:
    refs = (
        posts.filter(F.col("repost_of").isNotNull())
        .groupBy(F.col("repost_of").alias("post_id"))
        .agg(F.count_distinct("post_id").alias("n_reposts"), F.min("created_at").alias("first_repost_at"))
    )
    present = posts.select("post_id", F.lit(True).alias("_in_feed"))
    return (
        refs.join(present, "post_id", "left")
        .join(polarity.select("post_id", "polarity"), "post_id", "left")
        .select(
            "post_id",
            "n_reposts",
            "first_repost_at",
            F.coalesce("_in_feed", F.lit(False)).alias("in_feed"),
            "polarity",
        )
    )


def compare_lexicons(built: DataFrame, supplied: DataFrame) -> DataFrame:
    """Per post scored by at least one lexicon: both polarities, both moods and whether they agree."""
    both = built.select("post_id", F.col("polarity").alias("polarity_built")).join(
        supplied.select("post_id", F.col("polarity").alias("polarity_supplied")), "post_id", "full_outer"
    )
    mb, ms = mood(F.col("polarity_built")), mood(F.col("polarity_supplied"))
    return both.select(
        "post_id",
        "polarity_built",
        "polarity_supplied",
        mb.alias("mood_built"),
        ms.alias("mood_supplied"),
        F.coalesce(mb == ms, F.lit(False)).alias("same_mood"),
    )
