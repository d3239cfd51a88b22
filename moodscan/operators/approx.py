"""Approximate summaries with stated error bounds, for feeds too large for exact distinct counts.

* Distinct counts use theta sketches: mergeable and combined map-side, so no (group, id) pairs are shuffled. A sketch
  holds every distinct id until it is full, so groups below its size are counted exactly, and one pass serves all groups.
* Trending topics rank the same sketched counts.
* Quantiles use ``percentile_approx`` (a Greenwald-Khanna summary per group) whose results are observed values
  with rank error at most ``1 / accuracy``.
* Sampled shares use independent Bernoulli sampling of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodscan.operators.mood import mass_columns, positive_percent, share_columns

# Binary logarithm of the ids that a sketch holds: exact up to there, then a relative standard deviation of
# 1 / sqrt(2 ** n). That is 0.8% for authors (stated bound 5%) and 0.4% for topics (stated bound 2%).
AUTHOR_SKETCH = 14
TOPIC_SKETCH = 16
QUANTILE_ACCURACY = 10_000


def approx_distinct(pairs: DataFrame, group: list[str], item: str, name: str, size: int = AUTHOR_SKETCH) -> DataFrame:
    """Per group, the number of distinct ``item`` values, exact for up to ``2 ** size`` of them."""
    sketch = F.theta_sketch_agg(item, size)
    return pairs.groupBy(*group).agg(F.theta_sketch_estimate(sketch).cast("bigint").alias(name))


def approx_top_topics(
    post_topics: DataFrame, k: int = 10, group: str = "place", size: int = TOPIC_SKETCH
) -> DataFrame:
    """Top-k topics per group by the sketched number of distinct posts."""
    order = Window.partitionBy(group).orderBy(F.col("n_posts").desc(), F.col("topic"))
    return (
        approx_distinct(post_topics, [group, "topic"], "post_id", "n_posts", size)
        .withColumn("rank", F.row_number().over(order))
        .filter(F.col("rank") <= k)
        .select(group, "topic", "n_posts", F.col("rank").cast("int").alias("rank"))
    )


def approx_quantiles(scored_places: DataFrame) -> DataFrame:
    """Per place: exact number of scored posts, approximate median and 90th percentile of polarity."""
    q = F.percentile_approx("polarity", [0.5, 0.9], QUANTILE_ACCURACY)
    return scored_places.groupBy("place").agg(F.count(F.lit(1)).alias("n_scored"), q.alias("_q")).select(
        "place", "n_scored", F.get("_q", 0).alias("p50"), F.get("_q", 1).alias("p90")
    )


def sampled_mood_shares(scored: DataFrame, fraction: float = 0.1, seed: int | None = None) -> DataFrame:
    """Mood shares over an independent Bernoulli sample of scored posts."""
    sample = scored.sample(withReplacement=False, fraction=fraction, seed=seed)
    masses = sample.agg(F.count(F.lit(1)).alias("n_sampled"), *mass_columns())
    return masses.select("n_sampled", *share_columns(), positive_percent())
