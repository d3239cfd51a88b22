"""Jobs that keep stored tables up to date as input batches arrive.

Each job takes the batches in arrival order as ``(batch_id, DataFrame)`` pairs and a state folder. Merging is
idempotent: a batch already in the state's ledger is skipped, so rerunning a job after a stop resumes from the
first unmerged batch and merging a batch twice has no effect.
"""

from __future__ import annotations

from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodscan.functions.moods import quantise
from moodscan.operators import lexicon as lex
from moodscan.operators import posts as po
from moodscan.operators import scoring as sc
from moodscan.operators import tagging as tg
from moodscan.operators.incremental import AppendOnlyTable, VersionedTable, add_counts
from moodscan.sources import store

# Feed batches that are scored at the same time.
BATCHES_AT_ONCE = 6

TAG_COUNTS = "level string, key string, tag string, n bigint"
TERM_SUMS = "term string, net_sum double, n_senses bigint"
SCORED_ROWS = "post_id bigint, created_at timestamp, first_ingested timestamp, date_label string, polarity double"


def merge_tag_counts(spark: SparkSession, batches: Iterable[tuple[str, DataFrame]], state_dir: str) -> DataFrame:
    """Add each batch's full per-tag counts to the stored counts and publish the model from the final state."""
    table = VersionedTable(spark, state_dir, TAG_COUNTS)
    combine = add_counts(["level", "key", "tag"], ["n"])
    for batch_id, lines in batches:
        delta = tg.tag_counts(tg.training_tokens(tg.distinct_lines(lines)))
        table.merge(batch_id, delta, combine)
    return tg.select_model(table.state())


def merge_sense_sums(spark: SparkSession, batches: Iterable[tuple[str, DataFrame]], state_dir: str) -> DataFrame:
    """Merge per-term net sums and counts batch by batch; return the state with means and lexicon scores.

    Pruned terms (level 0, or one character) keep their state with a NULL score.
    """
    table = VersionedTable(spark, state_dir, TERM_SUMS)
    combine = add_counts(["term"], ["net_sum", "n_senses"])
    for batch_id, lines in batches:
        delta = (
            lex.sense_terms(lex.data_senses(lines))
            .groupBy("term")
            .agg(F.sum("net").alias("net_sum"), F.count(F.lit(1)).alias("n_senses"))
        )
        table.merge(batch_id, delta, combine)
    state = table.state().withColumn("mean_net", F.col("net_sum") / F.col("n_senses"))
    level = quantise(F.col("mean_net"))
    return state.select(
        "term",
        "net_sum",
        "n_senses",
        "mean_net",
        F.when((level != 0.0) & (F.length("term") > 1), level).alias("score"),
    )


def upsert_scored_posts(
    spark: SparkSession,
    batches: Iterable[tuple[str, DataFrame]],
    state_dir: str,
    model: DataFrame,
    lexicon: DataFrame,
) -> DataFrame:
    """Insert each feed batch's new posts, scored, into a table keyed by post id; redeliveries keep their row.

    Unscored posts are stored with a NULL polarity. The tag model and lexicon are fixed inputs.
    """
    table = AppendOnlyTable(spark, state_dir, "post_id", SCORED_ROWS)
    model = model.cache()
    levels = tg.broadcastable_levels(model)
    folder = store.new_run_dir(spark, "scored-batches")

    def score(batch: tuple[str, DataFrame]) -> DataFrame:
        batch_id, feed = batch
        posts = po.ingest_posts(feed)
        polarity = sc.post_polarity(
            sc.lexicon_term_scores(sc.tokens_with_context(posts), model, lexicon, small_levels=levels)
        )
        rows = posts.join(polarity.select("post_id", "polarity"), "post_id", "left").select(
            "post_id",
            "created_at",
            F.col("ingested_at").alias("first_ingested"),
            "date_label",
            "polarity",
        )
        return store.save(rows, f"{folder}/{batch_id}")

    new = [batch for batch in batches if batch[0] not in table.merged_batches()]
    # Scores depend on no other batch, so later batches are scored while earlier ones are inserted, in their order.
    with ThreadPoolExecutor(BATCHES_AT_ONCE) as pool:
        for (batch_id, _), rows in zip(new, pool.map(score, new), strict=True):
            lowest, highest = rows.agg(F.min("post_id"), F.max("post_id")).first()
            table.insert_new(batch_id, rows, key_range=(lowest, highest) if lowest is not None else None)
    return table.rows()
