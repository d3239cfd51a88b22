"""Packing of documents into training sequences whose lengths are powers of two.

Every document is cut into pieces of binary length: as many full sequences as it fills, then one piece for each binary
digit of what is left. Sequences of equal length form a bucket, so a batch needs no padding and no sequence holds text
of two documents.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodscan.llm.encoding import REMEMBERED_PIECES, text_encoder


def token_ids(text: Column, tokenizer_file: str, end_id: int, remembered_pieces: int = REMEMBERED_PIECES) -> Column:
    """Ids of a whole text and the closing ``end_id``, as little-endian unsigned 32-bit integers; null is empty."""
    closing = np.array([end_id], dtype="<u4").tobytes()

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        ids = text_encoder(tokenizer_file, remembered_pieces)
        return pa.array([ids(text.as_py() or "") + closing for text in texts], pa.binary())

    return encode(text)


def binary_pieces(n: Column, longest: int) -> Column:
    """Start and length of each piece of ``n`` tokens: full ones of ``longest``, then falling powers of two."""
    full = F.transform(
        F.when(n >= longest, F.sequence(F.lit(0).cast("long"), F.floor(n / longest) - 1)).otherwise(
            F.array().cast("array<bigint>")
        ),
        lambda k: F.struct((k * longest).alias("start"), F.lit(longest).cast("long").alias("length")),
    )
    powers = F.array(*[F.lit(1 << k).cast("long") for k in reversed(range(longest.bit_length() - 1))])
    rest = F.transform(
        F.filter(powers, lambda p: n.bitwiseAND(p) > 0),
        lambda p: F.struct((n - n % (p * 2)).alias("start"), p.alias("length")),
    )
    return F.concat(full, rest)


def pack(
    docs: DataFrame,
    tokenizer_file: str,
    sequence_tokens: int = 2048,
    end_id: int = 1,
    remembered_pieces: int = REMEMBERED_PIECES,
) -> DataFrame:
    """One row per piece of ``docs`` (``doc_id``, ``text``), each a training sequence of its own.

    ``sequence_tokens`` must be a power of two. Columns: ``doc_id``, ``start`` and ``length`` of the piece within its
    document, its ``ids`` as little-endian unsigned 32-bit integers, the document's ``doc_tokens``, the unique
    ``sequence_id`` and the piece's ``offset`` in that sequence, always 0. The length is the bucket. An empty or null
    text still has its closing id; repeated documents are packed each time. Each Python worker remembers the ids of
    ``remembered_pieces`` words (about 200 bytes each); fewer need less memory and more time.
    """
    if sequence_tokens & (sequence_tokens - 1) or sequence_tokens < 2:
        raise ValueError("sequence_tokens must be a power of two")
    tokens = docs.select("doc_id", token_ids(F.col("text"), tokenizer_file, end_id, remembered_pieces).alias("document"))
    n = F.floor(F.octet_length("document") / 4)
    pieces = F.transform(
        binary_pieces(n, sequence_tokens),
        lambda piece: F.struct(
            piece["start"].alias("start"),
            piece["length"].alias("length"),
            F.substring("document", (piece["start"] * 4 + 1).cast("int"), (piece["length"] * 4).cast("int")).alias("ids"),
        ),
    )
    rows = tokens.select("doc_id", n.alias("doc_tokens"), F.inline(pieces))
    return rows.select(
        "doc_id",
        "start",
        "length",
        "ids",
        "doc_tokens",
        F.monotonically_increasing_id().alias("sequence_id"),
        F.lit(0).cast("long").alias("offset"),
    )


def write_buckets(sequences: DataFrame, path: str) -> None:
    """Write packed sequences with one folder for each length, so that a reader takes batches of equal lengths."""
    sequences.withColumn("bucket", F.col("length")).hint("rebalance", "bucket").write.partitionBy("bucket").parquet(path)
