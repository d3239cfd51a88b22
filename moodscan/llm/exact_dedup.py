"""Exact deduplication of texts as a stateful stream.

Arrivals are grouped by the digest of their text. The stream's keyed state lives on disk (RocksDB), never expires, and
holds for each digest the size of its group and the row that stays, whose id also locates the full text. A digest seen
more than once is only a hit: its full bytes are compared with those of the row that stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodscan.sources import store

_ROCKSDB = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Else every partition of the state reserves several megabytes of disk ahead of use.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "200",
}


def without_spaces(text: Column) -> Column:
    """The text that decides equality: all but blank, tab, line feed, vertical tab, form feed, carriage return."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[ \t-\r]+", "")


def _kept() -> Column:
    """Of equal texts the longest original stays, then the smallest id."""
    return F.max(F.struct("n_points", F.bitwise_not("doc_id").alias("turned_id")))


def dedup_stream(spark: SparkSession, arrivals: str, decisions: str, checkpoint: str, files_per_batch: int = 16) -> None:
    """Bring the decisions up to date with all files in folder ``arrivals`` (``doc_id``, ``digest``, ``n_points``).

    Each micro-batch writes the groups that it changed to its own folder under ``decisions``, so a batch that is run
    again after a stop replaces its output. The newest row of a digest is the one with the largest group.
    """
    before = {key: spark.conf.get(key, None) for key in _ROCKSDB}
    for key, value in _ROCKSDB.items():
        spark.conf.set(key, value)
    try:
        rows = (
            spark.readStream.schema("doc_id long, digest string, n_points long")
            .option("maxFilesPerTrigger", files_per_batch)
            .parquet(arrivals)
        )
        groups = rows.groupBy("digest").agg(_kept().alias("kept"), F.count("*").alias("group_size"))
        query = (
            groups.writeStream.outputMode("update")
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .foreachBatch(lambda batch, k: batch.write.mode("overwrite").parquet(f"{decisions}/batch={k}"))
            .start()
        )
        query.awaitTermination()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def deduplicate(docs: DataFrame, digest: Column | None = None) -> DataFrame:
    """For every row of ``docs`` (``doc_id``, ``text``) the row of its equal texts that stays.

    Columns: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_digest``. Texts are equal when they are
    without white space; null is empty, and all empty texts are equal. ``digest`` (default SHA-256 of the compared
    text) only proposes groups: texts with one digest and different bytes are told apart. Rows that repeat an id
    are counted each. Without rows the result is empty.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text")
    compared = without_spaces(F.col("text"))
    hashed = F.sha2(compared, 256) if digest is None else digest
    folder = store.new_run_dir(spark, "exact-dedup")
    points = F.coalesce(F.length("text"), F.lit(0)).cast("long").alias("n_points")
    log = store.save(docs.select("doc_id", hashed.alias("digest"), points), f"{folder}/arrivals")
    dedup_stream(spark, f"{folder}/arrivals", f"{folder}/decisions", f"{folder}/state")

    newest = F.max(F.struct("group_size", "kept")).alias("newest")
    decided = spark.read.schema(
        "digest string, kept struct<n_points: bigint, turned_id: bigint>, group_size long, batch long"
    )
    if not log.isEmpty():
        decided = decided.parquet(f"{folder}/decisions").groupBy("digest").agg(newest)
    else:
        return log.select(
            "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
            F.lit(True).alias("kept"), F.col("digest").alias("text_digest"),
        )
    decided = decided.select(
        "digest", F.bitwise_not("newest.kept.turned_id").alias("keep_id"), F.col("newest.group_size").alias("group_size")
    )
    members = log.join(decided, "digest")
    hits = members.filter("group_size > 1").select(F.col("doc_id").alias("hit_id"), "digest", "keep_id")
    texts = store.save(
        docs.join(hits, F.col("doc_id") == F.col("hit_id")).select(
            "doc_id", "digest", "keep_id", points, compared.alias("compared")
        ),
        f"{folder}/hits",
    )
    # Equal texts are reduced within each task, so a text with very many copies doesn't meet itself in one.
    extremes = texts.groupBy("digest").agg(F.min("compared").alias("least"), F.max("compared").alias("most"))
    differing = extremes.filter("least <> most").select("digest")
    result = members.select(
        "doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"), F.col("digest").alias("text_digest")
    )
    if differing.isEmpty():
        return result
    collided = texts.join(differing, "digest", "left_semi")
    groups = collided.groupBy("digest", "compared").agg(_kept().alias("best"), F.count("*").alias("group_size"))
    regrouped = collided.join(groups, ["digest", "compared"]).select(
        "doc_id",
        F.bitwise_not("best.turned_id").alias("keep_id"),
        "group_size",
        (F.col("doc_id") == F.bitwise_not("best.turned_id")).alias("kept"),
        F.col("digest").alias("text_digest"),
    )
    settled = result.join(differing.withColumnRenamed("digest", "text_digest"), "text_digest", "left_anti")
    return settled.select(regrouped.columns).unionByName(regrouped)
