"""Declared schemas of the input tables and readers that never infer them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

POST_FEED = T.StructType(
    [
        T.StructField("post_id", T.LongType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("ingested_at", T.TimestampType()),
        T.StructField("author_id", T.LongType()),
        T.StructField("author_handle", T.StringType()),
        T.StructField("content", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("is_repost", T.BooleanType()),
        T.StructField("repost_of", T.LongType()),
        T.StructField("place", T.StringType()),
    ]
)

TAGGED_LINES = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("corpus", T.StringType()),
        T.StructField("tagged_text", T.StringType()),
    ]
)

SENSE_LINES = T.StructType([T.StructField("line_id", T.LongType()), T.StructField("line", T.StringType())])

LEXICON_TERMS = T.StructType([T.StructField("term", T.StringType()), T.StructField("score", T.DoubleType())])

PLACES = T.StructType(
    [
        T.StructField("place_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("country_code", T.StringType()),
        T.StructField("place_type", T.StringType()),
        T.StructField("parent_id", T.LongType()),
    ]
)

SEARCH_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("session_id", T.StringType()),
        T.StructField("query_text", T.StringType()),
        T.StructField("max_posts", T.IntegerType()),
    ]
)

GOLD_TAGS = T.StructType(
    [T.StructField("post_id", T.LongType()), T.StructField("tags", T.ArrayType(T.StringType()))]
)

POST_LABELS = T.StructType(
    [
        T.StructField("label_id", T.LongType()),
        T.StructField("post_id", T.LongType()),
        T.StructField("annotator", T.StringType()),
        T.StructField("labelled_at", T.TimestampType()),
        T.StructField("label", T.StringType()),
    ]
)

SCHEMAS = {
    "post_feed": POST_FEED,
    "tagged_lines": TAGGED_LINES,
    "sense_lines": SENSE_LINES,
    "lexicon_terms": LEXICON_TERMS,
    "places": PLACES,
    "search_requests": SEARCH_REQUESTS,
    "gold_tags": GOLD_TAGS,
    "post_labels": POST_LABELS,
}


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of parquet tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema (column pruning and filters reach the scan)."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))
