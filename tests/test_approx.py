"""Approximate summaries stay within their stated bounds of the exact answers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from moodscan.operators import analytics as an
from moodscan.operators import approx as ap
from moodscan.plans import batch
from moodscan.plans.workload import Workload


@pytest.fixture(scope="module", params=["small", "odd"])
def tables(request, small_dir, odd_dir):
    return small_dir if request.param == "small" else odd_dir


def test_trending_topics_bounds(spark, tables):
    approx = batch.approx_trending_topics(spark, tables).collect()
    w = Workload(spark, tables)
    exact_rows = w.post_places.join(w.hashtags, "post_id").select("place", "topic", "post_id").distinct() \
        .groupBy("place", "topic").agg(F.count(F.lit(1)).alias("n")).collect()
    exact = {(r.place, r.topic): r.n for r in exact_rows}
    per_place: dict[str, list[int]] = {}
    for (place, _), n in exact.items():
        per_place.setdefault(place, []).append(n)
    for r in approx:
        true = exact[(r.place, r.topic)]
        assert abs(r.n_posts - true) <= 0.02 * true
        counts = sorted(per_place[r.place], reverse=True)
        assert true >= 0.95 * counts[min(10, len(counts)) - 1]
    returned = {}
    for r in approx:
        returned.setdefault(r.place, []).append(r)
    for place, counts in per_place.items():
        assert len(returned.get(place, [])) == min(10, len(counts))
        ranks = sorted(returned[place], key=lambda r: r.rank)
        assert [r.rank for r in ranks] == list(range(1, len(ranks) + 1))
        assert [(-r.n_posts, r.topic) for r in ranks] == sorted((-r.n_posts, r.topic) for r in ranks)


def test_distinct_authors_bounds(spark, tables):
    approx = {r.hashtag: r.n_authors for r in batch.approx_distinct_authors_by_hashtag(spark, tables).collect()}
    w = Workload(spark, tables)
    pairs = an.distinct_token_sets(w.posts, "#", "hashtag").join(w.posts.select("post_id", "author_id"), "post_id")
    exact = {r.hashtag: r.n for r in pairs.groupBy("hashtag").agg(F.countDistinct("author_id").alias("n")).collect()}
    assert set(approx) == set(exact)
    for tag, n in exact.items():
        if n < 100:
            assert approx[tag] == n
        else:
            assert abs(approx[tag] - n) <= 0.05 * n


def test_distinct_count_of_large_groups(spark):
    pairs = spark.range(0, 30000).select((F.col("id") % 3).alias("g"), (F.col("id") % 9000).alias("item"))
    got = {r.g: r.n for r in ap.approx_distinct(pairs, ["g"], "item", "n", size=11).collect()}
    assert all(abs(n - 3000) <= 150 for n in got.values()) and len(got) == 3


def test_quantile_rank_error(spark, tables):
    w = Workload(spark, tables)
    rows = w.polarity.join(w.post_places, "post_id").select("place", "polarity").collect()
    values: dict[str, list[float]] = {}
    for r in rows:
        values.setdefault(r.place, []).append(r.polarity)
    for r in batch.approx_polarity_quantiles(spark, tables).collect():
        vs = values[r.place]
        assert r.n_scored == len(vs)
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            assert v in vs
            assert sum(x <= v for x in vs) >= (q - 0.01) * len(vs)
            assert sum(x >= v for x in vs) >= (1 - q - 0.01) * len(vs)


def test_sampled_shares_shape(spark, tables):
    row = batch.sampled_mood_shares(spark, tables).first()
    n_scored = Workload(spark, tables).polarity.count()
    assert 0 <= row.n_sampled <= n_scored
    if row.n_sampled and row.positive_percent is not None:
        assert row.excited + row.happy + row.upset + row.angry == pytest.approx(1.0)
