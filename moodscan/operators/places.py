"""Matching free-text post places to the place list, and ranking topics per place."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodscan.functions.text import WHITE_SPACE
from moodscan.operators.sizing import small_side


def place_key(text: Column) -> Column:
    """Matching key of a place string: surrounding white space removed, lower-cased."""
    return F.lower(F.regexp_replace(text, rf"^[{WHITE_SPACE}]+|[{WHITE_SPACE}]+$", ""))


def keyed_places(places: DataFrame) -> DataFrame:
    """The place list with its matching key, broadcast when its size is checked to be small."""
    return small_side(places.withColumn("place_key", place_key(F.col("name"))))


def place_lookup(posts: DataFrame, places: DataFrame) -> DataFrame:
    """One row per (post, matching place row): ``(post_id, place_id, name, country_code, ...)``."""
    return (
        posts.filter(F.col("place").isNotNull())
        .withColumn("place_key", place_key(F.col("place")))
        .join(keyed_places(places), "place_key", "inner")
        .drop("place_key")
    )


def post_place_names(posts: DataFrame, places: DataFrame) -> DataFrame:
    """``(post_id, place)`` with the place list's spelling; names shared by several rows form one place."""
    names = keyed_places(places).groupBy("place_key").agg(F.min("name").alias("place_name"))
    return (
        posts.filter(F.col("place").isNotNull())
        .select("post_id", place_key(F.col("place")).alias("place_key"))
        .join(small_side(names), "place_key", "inner")
        .select("post_id", F.col("place_name").alias("place"))
    )


def place_name_audit(posts: DataFrame, places: DataFrame) -> DataFrame:
    """Raw place strings that match no place row, or more than one."""
    rows_per_key = keyed_places(places).groupBy("place_key").agg(F.count(F.lit(1)).alias("n_rows"))
    raw = posts.filter(F.col("place").isNotNull()).groupBy("place").agg(
        F.count_distinct("post_id").alias("n_posts")
    )
    return (
        raw.withColumn("place_key", place_key(F.col("place")))
        .join(small_side(rows_per_key), "place_key", "left")
        .select("place", F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"), "n_posts")
        .withColumn(
            "status",
            F.when(F.col("n_rows") == 0, F.lit("unmatched")).when(F.col("n_rows") > 1, F.lit("ambiguous")),
        )
        .filter(F.col("status").isNotNull())
        .select("place", "status", "n_posts", "n_rows")
    )


def country_of(matches: DataFrame) -> DataFrame:
    """Roll matched place rows up to their country: towns to ``parent_id``, countries to themselves."""
    return matches.withColumn(
        "country_id", F.when(F.col("place_type") == "town", F.col("parent_id")).otherwise(F.col("place_id"))
    )


def top_topics(post_topics: DataFrame, k: int = 10, group: str | list[str] = "place") -> DataFrame:
    """Rank topics per group by distinct posts, then topic ascending, and keep ranks 1..k.

    ``post_topics`` holds ``(group..., post_id, topic)``; ``group`` is one column name or a list of them. Distinct (group, topic, post) triples are counted with a
    two-level aggregate (combined map-side), so a hot topic never sends all its rows to one task; the
    per-group top-k then uses a window group limit that Spark applies before the shuffle as well.
    """
    groups = [group] if isinstance(group, str) else list(group)
    counts = (
        post_topics.select(*groups, "topic", "post_id")
        .distinct()
        .groupBy(*groups, "topic")
        .agg(F.count(F.lit(1)).alias("n_posts"))
    )
    order = Window.partitionBy(*groups).orderBy(F.col("n_posts").desc(), F.col("topic").asc())
    return (
        counts.withColumn("rank", F.row_number().over(order))
        .filter(F.col("rank") <= k)
        .select(*groups, "topic", "n_posts", F.col("rank").cast("int").alias("rank"))
    )
