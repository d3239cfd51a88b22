"""Join helpers that broadcast a side only when its size has been checked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of rows, and of bytes as text, of a dimension (lexicon, tag model level, place list, query words) that
# is broadcast.
BROADCAST_ROW_LIMIT = 2_000_000
BROADCAST_BYTE_LIMIT = 256 << 20


def fits_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT, max_bytes: int = BROADCAST_BYTE_LIMIT) -> bool:
    """True when ``df`` has at most ``max_rows`` rows of ``max_bytes`` in all; at most ``max_rows + 1`` rows are read."""
    width = F.octet_length(F.concat_ws("", *[F.col(f"`{name}`").cast("string") for name in df.columns]))
    size = df.select(width.alias("width")).limit(max_rows + 1).agg(F.count(F.lit(1)).alias("n"), F.sum("width").alias("bytes")).first()
    return size["n"] <= max_rows and (size["bytes"] or 0) <= max_bytes


def small_side(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``df`` with a broadcast hint when it is proven small, else unchanged so Spark shuffles both sides.

    Adaptive execution still converts a shuffled join to a broadcast at run time when the measured size allows.
    """
    return F.broadcast(df) if fits_broadcast(df, max_rows) else df
