"""Mood labels and summaries over scored posts.

Moods are asymmetric and weighted by polarity: excited ``p >= 1``; happy ``0 <= p < 1``; upset ``-1 <= p < 0``;
angry ``p < -1``. Shares divide summed absolute polarity, not post counts, so a post at 0 is happy and adds
nothing. A valid summary with zero mass has NULL shares.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodscan.functions.moods import MOODS, mood, mood_count, mood_mass, positive_percent_of, shares


def post_moods(scored: DataFrame) -> DataFrame:
    """``(post_id, polarity, mood)`` for each scored post."""
    return scored.select("post_id", "polarity", mood(F.col("polarity")).alias("mood"))


def mass_columns(polarity: str = "polarity") -> list[Column]:
    """Aggregate columns ``excited..angry``: summed |polarity| per mood (0 when none)."""
    return [mood_mass(F.col(polarity), name).alias(name) for name in MOODS]


def count_columns(polarity: str = "polarity") -> list[Column]:
    """Aggregate columns ``n_excited..n_angry``: posts per mood."""
    return [mood_count(F.col(polarity), name).alias(f"n_{name}") for name in MOODS]


def share_columns(prefix: str = "") -> list[Column]:
    """Share columns computed from mass columns named ``{prefix}{mood}``."""
    masses = {name: F.col(f"{prefix}{name}") for name in MOODS}
    return [col.alias(name) for name, col in shares(masses).items()]


def positive_percent(prefix: str = "") -> Column:
    """``(excited + happy) / total * 100`` from mass columns; NULL when the total is 0."""
    return positive_percent_of({name: F.col(f"{prefix}{name}") for name in MOODS}).alias("positive_percent")


def mood_mass_summary(scored: DataFrame) -> DataFrame:
    """One row: mass per mood and the number of scored posts."""
    return scored.agg(*mass_columns(), F.count(F.lit(1)).alias("n_posts"))


def mood_shares(scored: DataFrame) -> DataFrame:
    """One row: the share of each mood's mass and the positive percentage."""
    masses = scored.agg(*mass_columns())
    return masses.select(*share_columns(), positive_percent())


def polarity_totals(scored: DataFrame) -> DataFrame:
    """One row: summed positive polarity and summed absolute negative polarity (0 when none)."""
    p = F.col("polarity")
    return scored.agg(
        F.coalesce(F.sum(F.when(p > 0, p)), F.lit(0.0)).alias("positive"),
        F.coalesce(F.sum(F.when(p < 0, -p)), F.lit(0.0)).alias("negative"),
    )


def polarity_histogram(scored: DataFrame) -> DataFrame:
    """Scored posts per distinct polarity value, with that value's mood."""
    return scored.groupBy("polarity").agg(F.count(F.lit(1)).alias("n_posts")).withColumn(
        "mood", mood(F.col("polarity"))
    )


def grouped_shares(scored: DataFrame, keys: list[str]) -> DataFrame:
    """Per group of ``keys``: ``n_scored`` and the four mood shares (NULL when the group's mass is 0)."""
    return (
        scored.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("n_scored"), *mass_columns())
        .select(*keys, "n_scored", *share_columns())
    )
