"""Continuous ingestion and scoring of the post feed with Structured Streaming.

The feed is read as a file stream with a declared schema. Each micro-batch is handled by ``foreachBatch``:

1. the batch's best row per post id is chosen as in batch ingestion (earliest ``ingested_at``);
2. ids already stored by earlier batches are removed with an anti-join, so a redelivery days later adds nothing;
3. the new posts are written to a part named after the batch id, replacing any output of an earlier attempt.

The stream's checkpoint records which files each batch id covers, so after a restart an unfinished batch is
re-run with the same id and the same files and rewrites exactly its own part: no post is lost or repeated.

Optional stages run on the new posts of the same batch: scoring with a fixed lexicon and tag model (loaded once
as static tables), and event-time windows that are emitted once their on-time posts should have arrived. A batch that
still brings posts for an emitted window (files can arrive out of order) emits a newer version of that window;
``newest_windows`` reads the newest version of each.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from moodscan.functions.calendar import utc_hour
from moodscan.functions.moods import MOODS, mood
from moodscan.operators import posts as po
from moodscan.operators import scoring as sc
from moodscan.operators import tagging as tg
from moodscan.operators.places import post_place_names
from moodscan.sources.tables import POST_FEED

BATCH = "_batch"
LATE_MICROS = 2 * 3_600_000_000
_QUARTER_MICROS = 15 * 60 * 1_000_000


def read_feed_stream(spark: SparkSession, source_dir: str, files_per_trigger: int = 1) -> DataFrame:
    """The post feed as a stream of parquet files with the declared schema, oldest files first."""
    return (
        spark.readStream.schema(POST_FEED)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(source_dir)
    )


class BatchParts:
    """Named tables made of one part per micro-batch, written idempotently by batch id."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str, batch_id: int, suffix: str = "") -> str:
        return f"{self.root}/{name}/b{batch_id:012d}{suffix}"

    def write(self, name: str, batch_id: int, df: DataFrame, suffix: str = "") -> DataFrame:
        path = self.path(name, batch_id, suffix)
        df.withColumn(BATCH, F.lit(batch_id).cast("bigint")).write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    def read_part(self, name: str, batch_id: int) -> DataFrame:
        return self.spark.read.parquet(self.path(name, batch_id))

    def read(self, name: str, before: int | None = None) -> DataFrame | None:
        """All parts of ``name`` (only those of earlier batches when ``before`` is given)."""
        try:
            df = self.spark.read.parquet(f"{self.root}/{name}/b*")
        except AnalysisException as err:
            if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
                return None
            raise
        return df if before is None else df.filter(F.col(BATCH) < before)


def is_late(ingested_at: F.Column, created_at: F.Column) -> F.Column:
    """A post is late when its first delivery came more than two hours after it was written."""
    return (F.unix_micros(ingested_at) - F.unix_micros(created_at)) > LATE_MICROS


class FeedBatchHandler:
    """``foreachBatch`` handler: first deliveries, then optional scoring and window stages."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        model: DataFrame | None = None,
        lexicon: DataFrame | None = None,
        places: DataFrame | None = None,
        mood_windows: bool = False,
        trending_windows: bool = False,
        k: int = 10,
    ):
        self.spark = spark
        self.parts = BatchParts(spark, root)
        self.model = model
        self.lexicon = lexicon
        self.places = places
        self.mood_windows = mood_windows
        self.trending_windows = trending_windows
        self.k = k
        self.small_levels = tg.broadcastable_levels(model) if model is not None else None

    # Stage 1: first deliveries -----------------------------------------------------------------------------

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        fresh = po.ingest_posts(batch)
        seen = self.parts.read("posts", before=batch_id)
        if seen is not None:
            # ids are time-ordered, so the batch's id range lets Parquet statistics skip all but the recent parts
            lowest, highest = batch.agg(F.min("post_id"), F.max("post_id")).first()
            if lowest is not None:
                seen = seen.filter(F.col("post_id").between(lowest, highest))
            fresh = fresh.join(seen.select("post_id"), "post_id", "left_anti")
        fresh = self.parts.write("posts", batch_id, fresh.sortWithinPartitions("post_id")).drop(BATCH)
        if self.model is not None and self.lexicon is not None:
            self._score(fresh, batch_id)
        if self.mood_windows or self.trending_windows:
            self._windows(batch, fresh, batch_id)

    # Stage 2: scoring --------------------------------------------------------------------------------------

    def _score(self, fresh: DataFrame, batch_id: int) -> None:
        polarity = sc.post_polarity(
            sc.lexicon_term_scores(sc.tokens_with_context(fresh), self.model, self.lexicon, self.small_levels)
        )
        self.parts.write("scored", batch_id, sc.score_posts(fresh, polarity))

    # Stage 3: windows --------------------------------------------------------------------------------------

    def _windows(self, batch: DataFrame, fresh: DataFrame, batch_id: int) -> None:
        late = is_late(F.col("ingested_at"), F.col("created_at"))
        self.parts.write("late", batch_id, fresh.filter(late).select(*po.FEED_COLUMNS))
        on_time = fresh.filter(~late)
        located = on_time.drop("place").join(post_place_names(on_time, self.places), "post_id")
        clock = batch.agg(F.max("ingested_at").alias("clock"))
        self.parts.write("clock", batch_id, clock)
        if self.mood_windows:
            scored = self.parts.read_part("scored", batch_id).select("post_id", "polarity")
            hourly = located.join(scored, "post_id").withColumn("window_start", utc_hour(F.col("created_at")))
            partial = hourly.groupBy("window_start", "place").agg(
                F.count(F.lit(1)).alias("n_posts"),
                *[F.sum(F.when(mood(F.col("polarity")) == m, F.abs("polarity")).otherwise(0.0)).alias(f"{m}_mass")
                  for m in MOODS],
            )
            self.parts.write("mood_partials", batch_id, partial)
        if self.trending_windows:
            tags = F.array_distinct(
                F.filter(sc.token_array(F.col("content")), lambda t: t.startswith("#"))
            )
            quarter = F.floor(F.unix_micros("created_at") / _QUARTER_MICROS) * _QUARTER_MICROS
            starts = F.transform(
                F.array(*[F.lit(i).cast("bigint") for i in range(4)]), lambda i: quarter - i * _QUARTER_MICROS
            )
            partial = (
                located.select("place", F.explode(tags).alias("topic"), F.explode(starts).alias("_start"))
                .groupBy(F.timestamp_micros("_start").alias("window_start"), "place", "topic")
                .agg(F.count(F.lit(1)).alias("n_posts"))
            )
            self.parts.write("trend_partials", batch_id, partial)
        self._emit_settled(batch_id)

    def _emit_settled(self, batch_id: int) -> None:
        """Emit the windows that this batch settles or changes.

        On-time posts arrive within two hours of being written, so a window settles once the feed's clock (the latest
        ``ingested_at`` seen) passes its end plus two hours. Clocks only grow, so a batch settles the windows starting
        in ``(previous clock - 3h, clock - 3h]``; that range reaches the Parquet scan of the partials.
        """
        clocks = self.parts.read("clock").filter(F.col(BATCH) <= batch_id)
        settled = F.col("clock") - F.expr("INTERVAL 3 HOURS")
        before, upto = clocks.agg(F.max(F.when(F.col(BATCH) < batch_id, settled)), F.max(settled)).first()
        if upto is None:
            return
        for partials_name, out_name, finish in self._window_tables():
            partials = self.parts.read(partials_name).filter(F.col(BATCH) <= batch_id)
            ready = partials.filter(F.col("window_start") <= F.lit(upto))
            if before is not None:
                ready = ready.filter(F.col("window_start") > F.lit(before))
                changed = self._changed_windows(partials, partials_name, batch_id, before)
                ready = ready if changed is None else ready.unionByName(changed)
            self.parts.write(out_name, batch_id, finish(ready.drop(BATCH)))

    def _changed_windows(self, partials: DataFrame, name: str, batch_id: int, before) -> DataFrame | None:
        """All partials of the windows emitted earlier to which this batch adds posts; None when there are none."""
        touched = self.parts.read_part(name, batch_id).filter(F.col("window_start") <= F.lit(before))
        first, last = touched.agg(F.min("window_start"), F.max("window_start")).first()
        if first is None:
            return None
        keys = touched.select("window_start", "place").distinct()
        in_range = F.col("window_start").between(F.lit(first), F.lit(last))
        return partials.filter(in_range).join(keys, ["window_start", "place"], "left_semi").select(partials.columns)

    def _window_tables(self):
        tables = []
        if self.mood_windows:
            tables.append(("mood_partials", "mood_windows", self._finish_mood))
        if self.trending_windows:
            tables.append(("trend_partials", "trend_windows", self._finish_trend))
        return tables

    @staticmethod
    def _finish_mood(partials: DataFrame) -> DataFrame:
        return partials.groupBy("window_start", "place").agg(
            F.sum("n_posts").alias("n_posts"), *[F.sum(f"{m}_mass").alias(f"{m}_mass") for m in MOODS]
        )

    def _finish_trend(self, partials: DataFrame) -> DataFrame:
        counts = partials.groupBy("window_start", "place", "topic").agg(F.sum("n_posts").alias("n_posts"))
        order = Window.partitionBy("window_start", "place").orderBy(F.col("n_posts").desc(), F.col("topic"))
        return (
            counts.withColumn("rank", F.row_number().over(order))
            .filter(F.col("rank") <= self.k)
            .select("window_start", "place", F.col("rank").cast("int").alias("rank"), "topic", "n_posts")
        )

    def flush(self) -> None:
        """After the feed has ended, emit every window that has not settled yet.

        The rows carry the last batch's id, so if the stream goes on later, its batches replace them.
        """
        clocks = self.parts.read("clock")
        if clocks is None:
            return
        last, settled = clocks.agg(F.max(BATCH), F.max("clock") - F.expr("INTERVAL 3 HOURS")).first()
        for partials_name, out_name, finish in self._window_tables():
            rest = self.parts.read(partials_name)
            if settled is not None:
                rest = rest.filter(F.col("window_start") > F.lit(settled))
            self.parts.write(out_name, last, finish(rest.drop(BATCH)), suffix="-end")


def start_feed_stream(
    feed: DataFrame, handler: FeedBatchHandler, checkpoint_dir: str, available_now: bool = True
) -> StreamingQuery:
    """Start the stream with a checkpoint; ``available_now`` processes what has arrived, then stops."""
    writer = feed.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def stream_result(parts: BatchParts, name: str) -> DataFrame | None:
    """The union of all parts of a stream output table, without the batch column."""
    df = parts.read(name)
    return None if df is None else df.drop(BATCH)


def newest_windows(parts: BatchParts, name: str) -> DataFrame | None:
    """The newest version of each emitted window and place."""
    df = parts.read(name)
    if df is None:
        return None
    newest = F.max(BATCH).over(Window.partitionBy("window_start", "place"))
    return df.withColumn("_newest", newest).filter(F.col(BATCH) == F.col("_newest")).drop(BATCH, "_newest")
