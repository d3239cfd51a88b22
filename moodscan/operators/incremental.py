"""Tables kept up to date batch by batch, with a ledger that makes every merge idempotent.

A ``VersionedTable`` stores full snapshots ``state/vN`` and a ledger entry ``ledger/vN`` naming the batch merged
into version N. A version exists only once its ledger row is written, so a merge that stops half way
leaves an orphan snapshot that the next attempt overwrites; merging a batch already in the ledger changes nothing.

An ``AppendOnlyTable`` stores one part per merged batch (``rows/vN``), for insert-only upserts where rewriting the
whole table per batch would not scale.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _read_or_none(spark: SparkSession, *paths: str) -> DataFrame | None:
    try:
        return spark.read.parquet(*paths)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


def _ledger_rows(spark: SparkSession, root: str) -> list:
    """Committed ledger entries ``(batch_id, version)``; one small file per merged batch."""
    ledger = _read_or_none(spark, f"{root}/ledger/*")
    return [] if ledger is None else ledger.select("batch_id", "version").collect()


def _commit(spark: SparkSession, root: str, batch_id: str, version: int) -> None:
    spark.createDataFrame([(batch_id, version)], "batch_id string, version int").coalesce(1).write.mode(
        "overwrite"
    ).parquet(f"{root}/ledger/v{version:08d}")


class VersionedTable:
    """A keyed state table replaced by a new snapshot per merged batch."""

    def __init__(self, spark: SparkSession, root: str, schema: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    def merged_batches(self) -> set[str]:
        """Ids of the batches merged so far."""
        return {r["batch_id"] for r in _ledger_rows(self.spark, self.root)}

    def version(self) -> int:
        return max((r["version"] for r in _ledger_rows(self.spark, self.root)), default=0)

    def state(self) -> DataFrame:
        v = self.version()
        if v == 0:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(f"{self.root}/state/v{v:08d}")

    def merge(self, batch_id: str, delta: DataFrame, combine: Callable[[DataFrame, DataFrame], DataFrame]) -> bool:
        """Merge ``delta`` with ``combine(state, delta)``; returns False when the batch was already merged."""
        if batch_id in self.merged_batches():
            return False
        v = self.version() + 1
        combine(self.state(), delta).write.mode("overwrite").parquet(f"{self.root}/state/v{v:08d}")
        _commit(self.spark, self.root, batch_id, v)
        return True


class AppendOnlyTable:
    """An insert-only table keyed by ``key``: each batch adds the rows whose key is not stored yet.

    Rows of version N are stored under ``rows/vN`` with a ``_version`` column; readers keep versions up to the
    last committed one, so the part of a stopped attempt (always the next version) is never read and is
    overwritten by the retry. Ledger entries are read once and then tracked as batches are committed.
    """

    def __init__(self, spark: SparkSession, root: str, key: str, schema: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.key = key
        self.schema = schema
        self._entries = {r["batch_id"]: r["version"] for r in _ledger_rows(spark, self.root)}

    def merged_batches(self) -> set[str]:
        return set(self._entries)

    def version(self) -> int:
        return max(self._entries.values(), default=0)

    def rows(self) -> DataFrame | None:
        """All committed rows."""
        if not self._entries:
            return None
        stored = self.spark.read.schema(f"{self.schema}, _version int").parquet(f"{self.root}/rows/v*")
        return stored.filter(F.col("_version") <= self.version()).drop("_version")

    def insert_new(self, batch_id: str, batch: DataFrame, key_range: tuple | None = None) -> bool:
        """Add the rows of ``batch`` whose key is not stored; a batch already merged is skipped.

        ``key_range`` (lowest, highest key of the batch) limits the stored keys read for the check to that range.
        Parts are written sorted by key, so Parquet min/max statistics skip every stored part outside the range:
        with time-ordered keys a batch reads only the recent parts, not the whole table.
        """
        if batch_id in self._entries:
            return False
        v = self.version() + 1
        stored = self.rows()
        if stored is None:
            fresh = batch
        else:
            keys = stored.select(self.key)
            if key_range is not None:
                keys = keys.filter(F.col(self.key).between(F.lit(key_range[0]), F.lit(key_range[1])))
            fresh = batch.join(keys, self.key, "left_anti")
        fresh.withColumn("_version", F.lit(v)).sortWithinPartitions(self.key).write.mode("overwrite").parquet(
            f"{self.root}/rows/v{v:08d}"
        )
        _commit(self.spark, self.root, batch_id, v)
        self._entries[batch_id] = v
        return True


def add_counts(keys: list[str], measures: list[str]) -> Callable[[DataFrame, DataFrame], DataFrame]:
    """A combine function that adds the measures of state and delta rows by key (insert or update)."""

    def combine(state: DataFrame, delta: DataFrame) -> DataFrame:
        cols = keys + measures
        return (
            state.select(*cols)
            .unionByName(delta.select(*cols))
            .groupBy(*keys)
            .agg(*[F.sum(m).alias(m) for m in measures])
        )

    return combine
