"""Physical plan checks: broadcast lexicon, no Python evaluation, no pair-producing joins, pruned scans."""

from __future__ import annotations

import contextlib
import io

import pytest

from moodscan.operators.sizing import fits_broadcast
from moodscan.plans import batch
from moodscan.plans.workload import Workload

PAIR_JOINS = ("CartesianProduct", "BroadcastNestedLoopJoin")
PYTHON_EVAL = ("BatchEvalPython", "ArrowEvalPython")


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


JOBS = [
    "score_posts", "mood_shares", "posts_search", "keyword_report_uncapped", "keyword_mood_daily",
    "trending_topics", "trending_topics_with_mood", "daily_mood_by_place", "country_mood_rollup",
    "hashtag_sentiment", "author_sentiment", "top_posts_daily", "lexicon_diff", "pos_tag_posts",
    "approx_trending_topics", "approx_polarity_quantiles", "repost_amplification", "score_posts_excluding",
]


@pytest.mark.parametrize("job", JOBS)
def test_no_python_or_pair_joins(spark, small_dir, job):
    text = plan_text(getattr(batch, job)(spark, small_dir))
    for op in PAIR_JOINS + PYTHON_EVAL:
        assert op not in text, f"{job} plan has {op}"


def test_lexicon_is_broadcast(spark, small_dir):
    text = plan_text(Workload(spark, small_dir).term_scores)
    assert "BroadcastHashJoin" in text or "BroadcastExchange" in text


def test_feed_scan_is_pruned(spark, small_dir):
    w = Workload(spark, small_dir)
    text = plan_text(w.feed.filter("lang = 'en'").select("post_id"))
    assert "PushedFilters: [IsNotNull(lang), EqualTo(lang,en)]" in text
    assert "ReadSchema: struct<post_id:bigint,lang:string>" in text


def test_polarity_sum_is_partial(spark, small_dir):
    text = plan_text(Workload(spark, small_dir).polarity)
    assert "partial_sum" in text


def test_scoring_tags_only_lexicon_tokens(spark, small_dir):
    text = plan_text(Workload(spark, small_dir).term_scores)
    assert "LeftSemi" in text and "BroadcastHashJoin" in text
    assert "SortMergeJoin" not in text


def test_broadcasts_are_bounded_by_rows_and_by_bytes(spark):
    wide = spark.range(10).selectExpr("id", "repeat('x', 1000) AS text", "array(id) AS `a.b`")
    assert fits_broadcast(wide)
    assert not fits_broadcast(wide, max_rows=9)
    assert not fits_broadcast(wide, max_bytes=9_000)
    assert fits_broadcast(wide.limit(0), max_rows=0, max_bytes=0)
