"""Post feed cleaning: one row per post id, original-post filter, duplicate and feed-quality summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodscan.functions.calendar import date_label, utc_day
from moodscan.functions.text import is_blank

FEED_COLUMNS = [
    "post_id",
    "created_at",
    "ingested_at",
    "author_id",
    "author_handle",
    "content",
    "lang",
    "is_repost",
    "repost_of",
    "place",
]

POST_COLUMNS = [*FEED_COLUMNS, "date_label"]

_LATE_MICROS = 3_600_000_000


def first_delivery(feed: DataFrame) -> DataFrame:
    """Collapse redelivered rows to one per post id.

    The kept row has the earliest ``ingested_at``; among rows sharing it, the smallest ``content`` in byte order,
    NULL last. Remaining ties go to the smallest other columns in feed order, again NULL last, so a copy with more
    fields filled wins. The minimum of a struct whose leading fields are that order key is an associative
    aggregate, so copies are combined map-side before the shuffle on ``post_id``.
    """
    rest = ["content", *(c for c in FEED_COLUMNS if c not in ("post_id", "ingested_at", "content"))]
    nulls_last = [f for c in rest for f in (F.col(c).isNull().alias(f"_no_{c}"), F.col(c))]
    best = F.min(F.struct(F.col("ingested_at"), *nulls_last)).alias("_best")
    return feed.groupBy("post_id").agg(best).select(
        "post_id", *[F.col(f"_best.{c}").alias(c) for c in FEED_COLUMNS if c != "post_id"]
    ).select(*FEED_COLUMNS)


def ingest_posts(feed: DataFrame) -> DataFrame:
    """Clean posts table: the first delivery of every post id, all feed columns unchanged, plus ``date_label``."""
    return first_delivery(feed).withColumn("date_label", date_label(F.col("created_at")))


def write_posts(posts: DataFrame, path: str) -> None:
    """Write the posts table partitioned by UTC created date.

    Only the dates present in ``posts`` are replaced, and each write commits atomically, so rerunning a write
    after a stop leaves the same table without duplicate rows. Rows are gathered by date first (a large date stays
    split), so the number of files follows the data and not tasks times dates.
    """
    (
        posts.withColumn("created_date", utc_day(F.col("created_at")))
        .hint("rebalance", F.col("created_date"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("created_date")
        .parquet(path)
    )


def is_repost(is_repost_flag: F.Column, content: F.Column) -> F.Column:
    """A repost by flag, or, when the flag is missing, by missing text or the ``RT @`` prefix."""
    return F.coalesce(is_repost_flag, content.isNull() | content.startswith("RT @"))


def original_posts(posts: DataFrame) -> DataFrame:
    """Posts that are not reposts."""
    return posts.filter(~is_repost(F.col("is_repost"), F.col("content")))


def duplicate_posts(feed: DataFrame) -> DataFrame:
    """Post ids delivered more than once, with copy counts and the span of their deliveries."""
    whole_row = F.struct(*[F.col(c) for c in FEED_COLUMNS])
    return (
        feed.groupBy("post_id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct(whole_row).alias("_distinct_rows"),
            F.min("ingested_at").alias("first_ingested"),
            F.max("ingested_at").alias("last_ingested"),
        )
        .filter(F.col("copies") > 1)
        .select(
            "post_id",
            "copies",
            (F.col("copies") - F.col("_distinct_rows")).alias("exact_copies"),
            "first_ingested",
            "last_ingested",
        )
    )


def feed_quality(feed: DataFrame, posts: DataFrame, matched_post_ids: DataFrame) -> DataFrame:
    """Daily counts of feed problems.

    ``posts`` is the cleaned posts table and ``matched_post_ids`` the ids whose place matches a known place. Days are
    those of the delivered rows: a post redelivered with another ``created_at`` counts on both days, each time with the
    properties of its cleaned row.
    """
    delivered = feed.groupBy("post_id", utc_day(F.col("created_at")).alias("day")).agg(F.count(F.lit(1)).alias("_rows"))
    flagged = delivered.join(posts, "post_id").join(
        matched_post_ids.withColumn("_matched", F.lit(True)), "post_id", "left"
    )
    late = (F.unix_micros(F.col("ingested_at")) - F.unix_micros(F.col("created_at"))) > _LATE_MICROS
    per_day = flagged.groupBy("day").agg(
        F.sum("_rows").alias("rows"),
        F.count(F.lit(1)).alias("posts"),
        F.count(F.when(late, 1)).alias("late"),
        F.count(F.when(is_blank(F.col("content")), 1)).alias("no_text"),
        F.count(F.when(F.col("is_repost").isNull(), 1)).alias("no_flag"),
        F.count(F.when(F.col("place").isNotNull() & F.col("_matched").isNull(), 1)).alias("unmatched_place"),
    )
    return per_day.select(
        "day",
        "rows",
        "posts",
        (F.col("rows") - F.col("posts")).alias("redelivered"),
        "late",
        "no_text",
        "no_flag",
        "unmatched_place",
    )
