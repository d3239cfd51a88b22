"""Lexicon text files: headerless ``term,score`` lines in text parts, sorted by term in byte order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodscan.functions.numbers import PLAIN_NUMBER

_ROW_BITS = (1 << 33) - 1  # monotonically_increasing_id keeps the row index in its lower 33 bits


def write_lexicon_text(lexicon: DataFrame, path: str) -> None:
    """Write one ``term,score`` line per term, globally sorted by term, to a directory that must not exist.

    The range-partitioned sort puts consecutive term ranges in consecutive parts, so reading the parts in part
    order gives ascending byte order; the directory is never overwritten.
    """
    line = F.concat(F.col("term"), F.lit(","), F.col("score").cast("string")).alias("value")
    lexicon.orderBy("term").select(line).write.mode("errorifexists").text(path)


def with_file_line_numbers(lines: DataFrame) -> DataFrame:
    """Number text lines 1.. in file order across parts in part-name order, without one-task sorting.

    Each scan partition reads contiguous lines of one or more parts; rows are counted per (part, partition)
    segment, segment offsets are a running sum over that small table, and a row's number is its segment offset
    plus its index inside the segment.
    """
    tagged = lines.select(
        "value",
        F.input_file_name().alias("_file"),
        F.spark_partition_id().alias("_pid"),
        (F.monotonically_increasing_id().bitwiseAND(F.lit(_ROW_BITS))).alias("_row"),
    )
    segments = tagged.groupBy("_file", "_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first"))
    order = Window.orderBy("_file", "_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = segments.withColumn("_offset", F.coalesce(F.sum("_n").over(order), F.lit(0)))
    return tagged.join(F.broadcast(offsets.drop("_n")), ["_file", "_pid"]).select(
        (F.col("_offset") + F.col("_row") - F.col("_first") + 1).cast("bigint").alias("line_no"), "value"
    )


def read_lexicon_text(spark: SparkSession, path: str) -> DataFrame:
    """Read lexicon text back as ``(line_no, term, score)``; any malformed line fails the job.

    A line must hold exactly one comma and a plain or exponent decimal after it.
    """
    numbered = with_file_line_numbers(spark.read.text(path))
    parts = F.split(F.col("value"), ",", -1)
    score_text = F.get(parts, 1)
    ok = (F.size(parts) == 2) & F.regexp_like(score_text, F.lit(PLAIN_NUMBER))
    return numbered.select(
        "line_no",
        F.get(parts, 0).alias("term"),
        F.when(ok, score_text.cast("double"))
        .otherwise(F.raise_error(F.concat(F.lit("malformed lexicon line: "), F.col("value"))).cast("double"))
        .alias("score"),
    )
