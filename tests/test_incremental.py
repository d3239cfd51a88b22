"""Stored tables and streams survive repeats and restarts: merging a batch twice changes nothing, a stopped merge
resumes without duplicates, and a restarted stream neither loses nor repeats posts.

All feed rows below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from moodscan.operators.incremental import AppendOnlyTable, VersionedTable, add_counts
from moodscan.plans import streams
from moodscan.sources.tables import POST_FEED
from moodscan.streaming.feed import FeedBatchHandler, newest_windows


def fresh_dir() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_versioned_table_merges_each_batch_once(spark):
    table = VersionedTable(spark, os.path.join(fresh_dir(), "counts"), "k string, n bigint")
    combine = add_counts(["k"], ["n"])
    b1 = spark.createDataFrame([("a", 1), ("b", 2)], "k string, n bigint")
    b2 = spark.createDataFrame([("b", 5), ("c", 1)], "k string, n bigint")
    assert table.merge("b1", b1, combine)
    assert table.merge("b2", b2, combine)
    assert not table.merge("b1", b1, combine)
    assert sorted(tuple(r) for r in table.state().collect()) == [("a", 1), ("b", 7), ("c", 1)]


def test_append_only_table_skips_stored_keys_and_repeats(spark):
    root = os.path.join(fresh_dir(), "rows")
    table = AppendOnlyTable(spark, root, "id", "id bigint, v string")
    table.insert_new("d1", spark.createDataFrame([(1, "first"), (2, "first")], "id bigint, v string"))
    table.insert_new("d2", spark.createDataFrame([(2, "again"), (3, "new")], "id bigint, v string"), key_range=(2, 3))
    assert not table.insert_new("d1", spark.createDataFrame([(9, "x")], "id bigint, v string"))
    assert sorted(tuple(r) for r in table.rows().collect()) == [(1, "first"), (2, "first"), (3, "new")]


def test_append_only_table_resumes_after_a_stop(spark):
    root = os.path.join(fresh_dir(), "rows")
    table = AppendOnlyTable(spark, root, "id", "id bigint, v string")
    table.insert_new("d1", spark.createDataFrame([(1, "first")], "id bigint, v string"))
    # a stopped attempt at the next batch: its part is written but never committed to the ledger
    spark.createDataFrame([(2, "half", 2)], "id bigint, v string, _version int").write.parquet(f"{root}/rows/v00000002")
    resumed = AppendOnlyTable(spark, root, "id", "id bigint, v string")
    assert sorted(tuple(r) for r in resumed.rows().collect()) == [(1, "first")]
    resumed.insert_new("d2", spark.createDataFrame([(2, "done"), (1, "again")], "id bigint, v string"))
    assert sorted(tuple(r) for r in resumed.rows().collect()) == [(1, "first"), (2, "done")]


def feed_row(post_id, minute, ingested_minute, content):
    base = dt.datetime(2026, 1, 5, 10, 0)
    return (post_id, base + dt.timedelta(minutes=minute), base + dt.timedelta(minutes=ingested_minute), 7, "h",
            content, "en", False, None, None)


def land(spark, folder, name, rows):
    spark.createDataFrame(rows, POST_FEED).coalesce(1).write.parquet(os.path.join(folder, name))


def test_stream_restart_keeps_first_delivery_once(spark):
    source = os.path.join(fresh_dir(), "landing")
    root = os.path.join(fresh_dir(), "ingest")
    land(spark, source, "d1", [feed_row(1, 0, 1, "one"), feed_row(2, 1, 2, "two"), feed_row(1, 0, 1, "one")])
    land(spark, source, "d2", [feed_row(3, 3, 4, "three"), feed_row(2, 1, 50, "two later")])
    first = {r.post_id: r.content for r in streams.ingest_stream(spark, f"{source}/*", root).collect()}
    assert first == {1: "one", 2: "two", 3: "three"}
    # more files arrive after a stop; the stream restarts from its checkpoint in the same folder
    land(spark, source, "d3", [feed_row(1, 0, 3000, "one redelivered"), feed_row(4, 2990, 2995, "four")])
    again = streams.ingest_stream(spark, f"{source}/*", root)
    rows = again.groupBy("post_id").agg(F.count(F.lit(1)).alias("n"), F.first("content").alias("content")).collect()
    assert {r.post_id: (r.n, r.content) for r in rows} == {
        1: (1, "one"), 2: (1, "two"), 3: (1, "three"), 4: (1, "four")
    }


PLACE_ROWS = [(1, "Norland", "NL", "country", None)]
PLACE_SCHEMA = "place_id bigint, name string, country_code string, place_type string, parent_id bigint"


def placed(post_id, minute, ingested_minute, content):
    return (*feed_row(post_id, minute, ingested_minute, content)[:-1], "Norland")


# Batch d2 moves the clock ten hours on, so the windows of d1 have settled by then.
EARLY = [placed(1, 0, 1, "good #early"), placed(2, 5, 6, "good #early"), placed(5, 10, 200, "good #late")]
LATER = [placed(3, 600, 601, "good #next"), placed(4, 0, 2, "good #early")]


def window_inputs(spark):
    places = spark.createDataFrame(PLACE_ROWS, PLACE_SCHEMA)
    model = spark.createDataFrame([("word", "good", "JJ", 3)], "level string, key string, tag string, n bigint")
    lexicon = spark.createDataFrame([("good", 1.0)], "term string, score double")
    return places, model, lexicon


def run_windows(spark, batches):
    """Both window streams over the batches, one file each, handled one by one in the given order."""
    places, model, lexicon = window_inputs(spark)
    root = os.path.join(fresh_dir(), "windows")
    handler = FeedBatchHandler(
        spark, root, model=model, lexicon=lexicon, places=places, mood_windows=True, trending_windows=True
    )
    for i, rows in enumerate(batches):
        handler(spark.createDataFrame(rows, POST_FEED), i)
    handler.flush()
    trends = {tuple(r) for r in newest_windows(handler.parts, "trend_windows").collect()}
    moods = {tuple(r) for r in newest_windows(handler.parts, "mood_windows").select(
        "window_start", "place", "n_posts", "excited_mass").collect()}
    late = {r.post_id for r in handler.parts.read("late").collect()}
    return trends, moods, late


def test_windows_do_not_depend_on_arrival_order(spark):
    trends, moods, late = run_windows(spark, [EARLY, LATER])
    assert run_windows(spark, [LATER, EARLY]) == (trends, moods, late)
    ten, twenty = dt.datetime(2026, 1, 5, 10), dt.datetime(2026, 1, 5, 20)
    assert moods == {(ten, "Norland", 3, 3.0), (twenty, "Norland", 1, 1.0)}
    assert late == {5}
    starts = [dt.timedelta(minutes=15 * i) for i in range(4)]
    assert trends == {(ten - s, "Norland", 1, "#early", 3) for s in starts} | {
        (twenty - s, "Norland", 1, "#next", 1) for s in starts
    }


def test_window_stream_goes_on_after_a_stop(spark):
    places, _, _ = window_inputs(spark)
    source, root = os.path.join(fresh_dir(), "landing"), os.path.join(fresh_dir(), "trends")
    land(spark, source, "d1", EARLY)
    first = streams.trending_window_stream(spark, f"{source}/*", root, places)
    assert {(r.topic, r.n_posts) for r in first.collect()} == {("#early", 2)}
    land(spark, source, "d2", LATER)
    again = streams.trending_window_stream(spark, f"{source}/*", root, places).collect()
    assert {(r.topic, r.n_posts) for r in again} == {("#early", 3), ("#next", 1)}
    assert len(again) == 8
