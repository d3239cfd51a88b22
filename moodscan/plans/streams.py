"""Streaming jobs over a folder of arriving feed files; each runs what has arrived and returns its table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moodscan.operators.posts import FEED_COLUMNS
from moodscan.streaming.feed import (
    BatchParts,
    FeedBatchHandler,
    newest_windows,
    read_feed_stream,
    start_feed_stream,
    stream_result,
)

FILES_PER_TRIGGER = 7


def _run(spark: SparkSession, source: str, root: str, handler: FeedBatchHandler) -> BatchParts:
    feed = read_feed_stream(spark, source, FILES_PER_TRIGGER)
    query = start_feed_stream(feed, handler, f"{root}/checkpoint")
    query.awaitTermination()
    return handler.parts


def ingest_stream(spark: SparkSession, source: str, root: str) -> DataFrame:
    """The posts table built from the stream: each post's first delivery, once."""
    parts = _run(spark, source, root, FeedBatchHandler(spark, root))
    return stream_result(parts, "posts").select(*FEED_COLUMNS, "date_label")


def score_stream(spark: SparkSession, source: str, root: str, model: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Scored posts appended as posts arrive; the model and lexicon are static tables loaded once."""
    parts = _run(spark, source, root, FeedBatchHandler(spark, root, model=model, lexicon=lexicon))
    return stream_result(parts, "scored").select("post_id", "date_label", "content", "polarity")


def mood_window_stream(
    spark: SparkSession, source: str, root: str, model: DataFrame, lexicon: DataFrame, places: DataFrame
) -> DataFrame:
    """Hourly mood masses per place from on-time posts; late posts go to the ``late`` side table."""
    handler = FeedBatchHandler(spark, root, model=model, lexicon=lexicon, places=places, mood_windows=True)
    parts = _run(spark, source, root, handler)
    handler.flush()
    return newest_windows(parts, "mood_windows").select(
        "window_start", "place", "n_posts", "excited_mass", "happy_mass", "upset_mass", "angry_mass"
    )


def trending_window_stream(spark: SparkSession, source: str, root: str, places: DataFrame) -> DataFrame:
    """Top ten hashtags per place over one-hour windows sliding every 15 minutes."""
    handler = FeedBatchHandler(spark, root, places=places, trending_windows=True)
    parts = _run(spark, source, root, handler)
    handler.flush()
    return newest_windows(parts, "trend_windows").select("window_start", "place", "rank", "topic", "n_posts")
