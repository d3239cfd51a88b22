"""Hand-worked cases for whole jobs over small tables, and jobs run again after their input changed.

All rows below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import itertools
import random
import re
import tempfile

import numpy as np
import pyarrow as pa
import pytest

from moodscan.operators import judgements
from moodscan.operators import posts as po
from moodscan.operators import scoring as sc
from moodscan.operators import search as se
from moodscan.operators import search_index as si
from moodscan.operators import tagging as tg
from moodscan.plans import batch, incremental
from moodscan.sources.tables import SCHEMAS, table_path
from tests.test_plans import plan_text

NOON = dt.datetime(2026, 1, 5, 12)


def write(spark, folder, name, rows):
    spark.createDataFrame(rows, SCHEMAS[name]).write.mode("overwrite").parquet(table_path(folder, name))


def post(post_id, content, created=NOON, ingested=NOON, author=1, place=None):
    return (post_id, created, ingested, author, "h", content, "en", False, None, place)


@pytest.fixture
def folder():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_same_delivery_time_keeps_smallest_content(spark, folder):
    early = NOON - dt.timedelta(minutes=5)
    write(spark, folder, "post_feed", [post(1, "zzz", created=early), post(1, None, author=0), post(1, "aaa", author=9)])
    assert [(r.content, r.author_id) for r in batch.posts_ingest(spark, folder).collect()] == [("aaa", 9)]


def test_jobs_see_a_replaced_input(spark, folder):
    for term, tag in (("good", "JJ"), ("nice", "RB")):
        write(spark, folder, "sense_lines", [(1, f"s1\t0.5\t0\t{term}#1")])
        write(spark, folder, "tagged_lines", [(1, "c", f"{term}_{tag}")])
        write(spark, folder, "lexicon_terms", [(term, 1.0)])
        write(spark, folder, "post_feed", [post(1, term)])
        assert [tuple(r) for r in batch.lexicon_build(spark, folder).collect()] == [(term, 1.0)]
        assert [tuple(r) for r in batch.lexicon_load(spark, folder).collect()] == [(term, 1.0)]
        assert ("word", term, tag, 1) in {tuple(r) for r in batch.tag_model_fit(spark, folder).collect()}
        assert [r.content for r in batch.posts_ingest(spark, folder).collect()] == [term]


def test_lexicon_build_keeps_a_term_with_a_comma(spark, folder):
    write(spark, folder, "sense_lines", [(1, "s1\t0.25\t0\twell,known#1")])
    assert [tuple(r) for r in batch.lexicon_build(spark, folder).collect()] == [("well,known", 0.5)]


def test_infinite_score_is_not_odd(spark, folder):
    write(spark, folder, "lexicon_terms", [("vast", float("inf")), ("half", 0.25), ("none", float("nan"))])
    found = {(r.term, r.reason) for r in batch.lexicon_load_quarantine(spark, folder).collect()}
    assert found == {("half", "odd_score"), ("none", "no_score")}


def test_feed_quality_counts_a_post_on_each_day_of_its_rows(spark, folder):
    next_day = NOON + dt.timedelta(days=1)
    rows = [post(1, "a"), post(1, "a"), post(1, "a", created=next_day, ingested=next_day), post(2, " ")]
    write(spark, folder, "post_feed", rows)
    write(spark, folder, "places", [(1, "Norland", "NL", "country", None)])
    got = {
        r.day.day: (r.rows, r.posts, r.redelivered, r.late, r.no_text)
        for r in batch.feed_quality_report(spark, folder).collect()
    }
    assert got == {5: (3, 2, 1, 0, 1), 6: (1, 1, 0, 0, 0)}


def test_keyword_report_for_one_text(spark, folder):
    write(spark, folder, "sense_lines", [(1, "s1\t0.75\t0\tgood#1"), (2, "s2\t0\t0.25\tslow#1")])
    write(spark, folder, "tagged_lines", [(1, "c", "good_JJ"), (2, "c", "slow_JJ")])
    write(spark, folder, "post_feed", [post(1, "good slow train"), post(2, "slow train"), post(3, "good day")])
    both = batch.keyword_report(spark, folder, "Train").first()
    assert (both.n_hits, both.n_scored, both.happy, both.upset) == (2, 2, 0.5, 0.5)
    without = batch.keyword_report(spark, folder, "train slow", excluded=["slow"]).first()
    assert (without.n_hits, without.n_scored, without.excited) == (2, 1, 1.0)


CORPUS = [
    "big_JJ run_NN", "big_JJ run_NN",  # a pair with the word before
    "run_VB", "run_VB", "run_VB",  # the word's most frequent tag
    "x_FW run_NNS fast_RB", "y_FW run_NNS fast_RB",  # a pair with the word after; "x run" occurs once only
    "odd_JJ", "odd_IN",  # a tie goes to the smaller tag
]


@pytest.mark.parametrize(
    ("text", "position", "tag"),
    [
        ("big run fast", 1, "NN"),
        ("old run fast", 1, "NNS"),
        ("x run far", 1, "VB"),
        ("far trun far", 1, "VB"),  # its last three characters
        ("far bun far", 1, "VB"),  # its last two characters
        ("far zzz far", 1, "NN"),  # nothing known
        ("far odd far", 1, "IN"),
    ],
)
def test_tag_levels(spark, text, position, tag):
    lines = spark.createDataFrame([(i, "c", t) for i, t in enumerate(CORPUS)], SCHEMAS["tagged_lines"])
    posts = spark.createDataFrame([(1, text)], "post_id bigint, content string")
    tagged = sc.tag_posts(posts, tg.fit_tag_model(lines))
    assert tagged.filter(f"idx = {position}").first().tag == tag


def repost(post_id, of, author=1, minute=0):
    return (post_id, NOON + dt.timedelta(minutes=minute), NOON, author, "h", "RT @h: x", "en", True, of, None)


def test_repost_cascades_follow_chains_and_leave_loops(spark, folder):
    write(spark, folder, "sense_lines", [(1, "s1\t0.5\t0\tgood#1")])
    write(spark, folder, "tagged_lines", [(1, "c", "good_JJ")])
    chain = [repost(k, k - 1, author=k % 3, minute=k) for k in range(2, 1002)]
    loop = [repost(2001, 2002), repost(2002, 2001), repost(2003, 2001), repost(2004, 2004)]
    absent = [repost(3001, 9999), repost(3002, 3001)]
    write(spark, folder, "post_feed", [post(1, "good"), *chain, *loop, *absent])
    got = {r.post_id: tuple(r)[1:] for r in batch.repost_cascades(spark, folder).collect()}
    assert got == {
        1: (1000, 1, 1000, 3, NOON + dt.timedelta(minutes=1001), True, 1.0),
        9999: (2, 1, 2, 1, NOON, False, None),
    }


def test_phrases_need_consecutive_tokens(spark, folder):
    lines = ["full_moon", "full_moon_tide", "moon_tide", "_moon", "full__moon", "Full_tide", "a b_c"]
    write(spark, folder, "sense_lines", [(k, f"s{k}\t0.5\t0\t{term}#1") for k, term in enumerate(lines)])
    texts = ["Full \n moon tide", "full, moon", "full_moon", None, "", "full moon full moon", "a b c full tide"]
    write(spark, folder, "post_feed", [post(k, text) for k, text in enumerate(texts)])
    got = sorted(tuple(r)[:3] for r in batch.phrase_matches(spark, folder).collect())
    assert got == [(0, 0, "full_moon"), (0, 0, "full_moon_tide"), (0, 1, "moon_tide"), (5, 0, "full_moon"), (5, 2, "full_moon")]


def test_copied_texts_ignore_mentions_links_and_case(spark, folder):
    write(spark, folder, "sense_lines", [(1, "s1\t0.25\t0\tgood#1")])
    write(spark, folder, "tagged_lines", [(1, "c", "good_JJ day_NN")])
    texts = [("Good  day", 1), ("@you good day https://a.b", 2), ("good day", 2), ("good day!", 3), ("only me", 4), ("only me", 4), ("@a", 1), ("@b", 2)]
    write(spark, folder, "post_feed", [post(k, text, author=author) for k, (text, author) in enumerate(texts)])
    assert [tuple(r) for r in batch.copied_texts(spark, folder).collect()] == [("good day", 2, 3, 2, 0, NOON, NOON, 1.5)]


def test_alerts_compare_a_day_with_the_calendar_week_before(spark, folder):
    write(spark, folder, "sense_lines", [(1, "s1\t0.5\t0\tgood#1"), (2, "s2\t0\t0.5\tbad#1")])
    write(spark, folder, "tagged_lines", [(1, "c", "good_JJ"), (2, "c", "bad_JJ")])
    write(spark, folder, "search_requests", [(1, NOON, "s", "storm", None), (2, NOON, "s", "STORM storm", None)])
    days = [(0, 10, 0), (6, 8, 2), (7, 5, 5), (8, 0, 10), (30, 0, 10)]
    moods = [(day, mood) for day, good, bad in days for mood in ["good"] * good + ["bad"] * bad]
    write(spark, folder, "post_feed", [post(k, f"storm {mood}", created=NOON + dt.timedelta(days=day)) for k, (day, mood) in enumerate(moods)])
    got = sorted((r.day.day, r.n_scored, r.n_before, r.positive_percent, r.usual_percent) for r in batch.keyword_mood_alerts(spark, folder).collect())
    # Day 0 is the 5th: the 11th meets the 5th, the 12th both, the 13th only the 11th and 12th; the last day has no week before.
    assert got == [(11, 10, 10, 80.0, 100.0), (12, 10, 20, 50.0, 90.0), (13, 10, 20, 0.0, 65.0)]


def test_keyword_report_and_scores_ignore_words_in_any_case(spark, folder):
    write(spark, folder, "sense_lines", [(1, "s1\t0.5\t0\tgood#1"), (2, "s2\t0\t0.25\tbad#1")])
    write(spark, folder, "tagged_lines", [(1, "c", "good_JJ"), (2, "c", "bad_JJ")])
    write(spark, folder, "post_feed", [post(1, "storm good bad"), post(2, "storm good"), post(3, "nothing")])
    scores = {tuple(r) for r in batch.score_posts_ignoring(spark, folder, ["GOOD", "good", "other"]).collect()}
    assert scores == {(1, -0.5, 1)}
    assert {tuple(r) for r in batch.score_posts_ignoring(spark, folder, []).collect()} == {(1, 0.5, 0), (2, 1.0, 0)}
    report = batch.keyword_report(spark, folder, "Storm", excluded=["Good"]).first()
    assert (report.n_hits, report.n_scored, report.upset) == (2, 1, 1.0)
    assert batch.keyword_report(spark, folder, None).first().query_ok is False


def test_polarity_model_judges_held_out_posts(spark, small_dir, folder):
    judged = batch.polarity_model(spark, small_dir)
    right, known = judged.filter("role = 'heldout'").selectExpr("count_if(label = predicted)", "count(label)").first()
    assert known > 50 and right / known > 0.7
    assert judged.filter("role = 'unscored' and label is not null or p_positive not between 0 and 1").count() == 0
    write(spark, folder, "sense_lines", [(1, "s1\t0.5\t0\tgood#1")])
    write(spark, folder, "tagged_lines", [(1, "c", "good_JJ")])
    write(spark, folder, "post_feed", [post(1, "nothing"), post(2, "")])
    assert [(r.post_id, r.role, r.p_positive) for r in batch.polarity_model(spark, folder).collect()] == [(1, "unscored", 0.5)]


def test_index_grows_by_batch_and_cuts_long_lists(spark, folder):
    days = [NOON + dt.timedelta(days=k // 5, hours=k) for k in range(20)]
    rows = [post(k << 43, f"storm word{k % 3}", created=day, ingested=day) for k, day in enumerate(days)]
    posts = po.ingest_posts(spark.createDataFrame([*rows, rows[0]], SCHEMAS["post_feed"]))
    blocks = {(r.token, r.batch, r.block): r.post_ids for r in si.index_rows(posts, block_posts=3).collect()}
    for batch_day in {day.date() for day in days}:
        ids = [k << 43 for k, day in enumerate(days) if day.date() == batch_day]
        assert [blocks["storm", batch_day, n // 3] for n in range(0, len(ids), 3)] == [ids[n : n + 3] for n in range(0, len(ids), 3)]
    si.add_to_index(posts, f"{folder}/whole")
    for day in [*sorted({day.date() for day in days}), days[0].date()]:
        si.add_to_index(posts.filter(po.utc_day(po.F.col("ingested_at")) == day), f"{folder}/steps")
    whole, steps = (sorted(map(tuple, si.read_index(spark, f"{folder}/{name}").collect())) for name in ("whole", "steps"))
    assert whole == steps and whole


def test_sequence_tagging_uses_the_tags_around(spark, folder):
    lines = ["the_DT light_NN", "the_DT man_NN", "a_DT light_JJ man_NN", "a_DT light_JJ cup_NN", "they_PRP light_VB it_PRP", "they_PRP see_VB it_PRP"]
    write(spark, folder, "tagged_lines", [(k, "c", line) for k, line in enumerate(lines * 5)])
    write(spark, folder, "post_feed", [post(1, "They light it"), post(2, "the light man"), post(3, "the LIGHT"), post(4, None), post(5, "")])
    write(spark, folder, "gold_tags", [(1, ["PRP", None, "PRP"]), (2, ["DT"]), (9, ["NN"])])
    got = {(r.post_id, r.idx): (r.tag, r.gold_tag) for r in batch.sequence_tagging(spark, folder).collect()}
    assert [got[1, k] for k in range(3)] == [("PRP", "PRP"), ("VB", None), ("PRP", "PRP")]
    assert [got[2, k] for k in range(3)] == [("DT", None), ("JJ", None), ("NN", None)]
    assert [got[3, k][0] for k in range(2)] == ["DT", "JJ"] and len(got) == 8
    write(spark, folder, "tagged_lines", [(1, "c", None)])
    assert {r.tag for r in batch.sequence_tagging(spark, folder).collect()} == {"NN"}


def test_influence_solves_the_equations(spark, folder):
    # Accounts 1 and 2 repost each other, 3 reposts 1 twice and 2 once, 4 reposts only itself, 5 a post that is not there.
    rows = [post(k, "a", author=k) for k in range(1, 6)]
    links = [(1, 2), (2, 1), (3, 1), (3, 1), (3, 2), (4, 4), (5, 99)]
    rows += [repost(10 + k, of, author=author) for k, (author, of) in enumerate(links)]
    write(spark, folder, "post_feed", [*rows, rows[6]])
    got = {r.author_id: r for r in batch.account_influence(spark, folder).collect()}
    assert {k: (r.n_reposts, r.n_reposters) for k, r in got.items()} == {1: (3, 2), 2: (2, 2), 3: (0, 0), 4: (0, 0), 5: (0, 0)}
    moves = np.full((5, 5), 1 / 5)
    moves[:, 0], moves[:, 1], moves[:, 2] = [0, 1, 0, 0, 0], [1, 0, 0, 0, 0], [2 / 3, 1 / 3, 0, 0, 0]
    exact = np.linalg.solve(np.eye(5) - 0.85 * moves, np.full(5, 0.15 / 5))
    assert np.allclose([got[k].influence for k in range(1, 6)], exact, rtol=1e-3)
    write(spark, folder, "post_feed", [])
    assert batch.account_influence(spark, folder).count() == 0


def label(label_id, post_id, annotator, vote, hour=0):
    """A made-up judgement of a post."""
    return (label_id, post_id, annotator, NOON + dt.timedelta(hours=hour), vote)


def test_truths_need_one_most_frequent_vote(spark, folder):
    votes = [
        label(1, 1, "a", "negative"), label(2, 1, "a", " Positive ", hour=1), label(3, 1, "b", "positive"), label(4, 1, "c", "neutral"),
        label(5, 2, "a", "positive"), label(6, 2, "b", "negative"), label(7, 3, "a", "positive"), label(8, 3, "a", None),
        label(9, 4, "a", "unsure"), label(10, 4, "b", "NEGATIVE"), label(11, 99, "a", "positive"),
    ]
    labels = spark.createDataFrame(votes, SCHEMAS["post_labels"])
    posts = spark.createDataFrame([(k,) for k in range(1, 6)], "post_id long")
    assert {tuple(r) for r in judgements.post_truths(labels, posts).collect()} == {(1, "positive"), (4, "negative")}


def test_tuned_lexicon_follows_judged_posts(spark, folder):
    write(spark, folder, "sense_lines", [(1, "s1\t0.5\t0\tsick#1"), (2, "s2\t0\t0.5\tbad#1")])
    write(spark, folder, "tagged_lines", [(k, "c", f"{word}_JJ") for k, word in enumerate(("sick", "bad", "lit"))])
    # The first three posts are of the 5th and train; the last is of the 6th.
    write(spark, folder, "post_feed", [post(1, "sick sick"), post(2, "sick"), post(3, "lit"), post(4, "bad", created=NOON + dt.timedelta(days=1))])
    write(spark, folder, "post_labels", [label(k, k, "a", vote) for k, vote in enumerate(("negative", "negative", "positive", "positive"), start=1)])
    got = {r.term: (r.built_score, r.n_posts, r.tuned_score) for r in batch.lexicon_tuning(spark, folder).collect()}
    assert got == {"sick": (1.0, 2, -1 / 3), "lit": (None, 1, 0.5), "bad": (-1.0, 0, -1.0)}


def test_suggestions_are_one_character_away(spark, folder):
    texts = ["cart", "cat cat", "cat", "at", "cab", "caté", "dog"]
    passed_on = (*post(99, "RT @x: caz")[:7], None, None, None)
    write(spark, folder, "post_feed", [*(post(k, text) for k, text in enumerate(texts)), passed_on])
    asked = ["caz", "CAZ caz", "catè", "zzzzz", "dog", "#dog", "xy"]
    write(spark, folder, "search_requests", [(k, NOON, "s", text, None) for k, text in enumerate(asked)])
    got = {r.word: tuple(r)[1:] for r in batch.search_suggestions(spark, folder).collect()}
    assert got == {
        "caz": (2, 2, "cat", 2), "catè": (1, 2, "cat", 2), "zzzzz": (1, 0, None, 0), "#dog": (1, 1, "dog", 1),
    }


def test_tagging_needs_only_the_rows_that_can_change_a_tag(spark):
    lines = [(k, "c", text) for k, text in enumerate(["a_DT red_JJ car_NN"] * 3 + ["go_VB red_NN now_RB"] * 2)]
    model = tg.fit_tag_model(spark.createDataFrame(lines, SCHEMAS["tagged_lines"]))
    telling = tg.telling_rows(model)
    pairs = {(r.level, r.key) for r in telling.collect() if r.level in tg.PAIR_LEVELS}
    assert pairs == {("word_next", "red now"), ("prev_word", "a red"), ("prev_word", "go red")}
    posts = spark.createDataFrame([post(1, "a red now"), post(2, "go red car"), post(3, "red now a car")], SCHEMAS["post_feed"])
    assert set(sc.tag_posts(posts, telling).collect()) == set(sc.tag_posts(posts, model).collect())


def test_scoring_needs_only_the_rows_that_can_make_an_adjective(spark):
    texts = ["a_DT red_JJ car_NN"] * 3 + ["go_VB red_NN now_RB"] * 2 + ["a_DT run_NN ends_VBZ"] * 3 + ["we_PRP run_VBP now_RB"] * 2
    model = tg.fit_tag_model(spark.createDataFrame([(k, "c", text) for k, text in enumerate(texts)], SCHEMAS["tagged_lines"]))
    rows = tg.adjective_rows(model)
    pairs = {(r.level, r.key) for r in rows.collect() if r.level in tg.PAIR_LEVELS}
    assert pairs == {("word_next", "red now"), ("prev_word", "a red"), ("prev_word", "go red")}
    posts = [post(1, "a red now"), post(2, "go red car"), post(3, "we run red now"), post(4, "a run now")]
    posts = spark.createDataFrame(posts, SCHEMAS["post_feed"])
    found, expected = (set(sc.adjective_terms(sc.tag_posts(posts, tagger)).collect()) for tagger in (rows, model))
    assert found == expected and len(found) == 1


def test_search_takes_only_matches_within_reach_of_a_page(spark):
    minutes = [NOON + dt.timedelta(minutes=k) for k in range(200)]
    posts = spark.createDataFrame([post(k, "red car", created=at) for k, at in enumerate(minutes)], SCHEMAS["post_feed"])
    asked = [(1, minutes[50], "s", "red car", 2), (2, minutes[199], "s", "Car RED", 3), (3, minutes[199], "s", "car", None)]
    requests = spark.createDataFrame(asked, SCHEMAS["search_requests"])
    hits = {(r.request_id, r.rank): r.post_id for r in se.search_hits(posts, requests).collect() if r.request_id < 3}
    assert hits == {(1, 1): 50, (1, 2): 49, (2, 1): 199, (2, 2): 198, (2, 3): 197}
    sets, accepted = se.original_token_sets(posts), se.accepted_requests(requests)
    reach = {r["query"]: r.reach for r in se.with_reach(sets, se.asked_queries(accepted, sets)).collect()}
    assert len(reach["car red"]) == 2 and None not in reach["car red"] and None not in reach["car"]


def test_a_match_carries_only_the_request_times_around_it(spark):
    asked = [NOON + dt.timedelta(seconds=k * k) for k in range(300)]
    written = [NOON + dt.timedelta(seconds=k) for k in (-9000, 0, 1, 2, 50, 899, 900, 901, 40_000, 299 * 299, 299 * 299 + 1)]
    posts = spark.createDataFrame([post(k, "red car", created=at) for k, at in enumerate(written)], SCHEMAS["post_feed"])
    requests = spark.createDataFrame([(k, at, "s", "red", None) for k, at in enumerate(asked)], SCHEMAS["search_requests"])
    sets = se.original_token_sets(posts)
    found = se.seen_matches(sets, se.asked_queries(se.accepted_requests(requests), sets))
    first = {k: next((time for time in asked if time >= at), None) for k, at in enumerate(written)}
    assert {r.post_id: r.seen_at for r in found.collect()} == {k: time for k, time in first.items() if time}
    lookup = re.search(r"Generate *\nInput[^\n]*_near[^\n]*", plan_text(found))
    assert lookup and "times#" not in lookup.group()


def test_uncapped_report_keeps_counts_for_each_request_and_not_matches(spark):
    minutes = [NOON + dt.timedelta(minutes=k) for k in range(100)]
    posts = spark.createDataFrame([post(k, "red car", created=at) for k, at in enumerate(minutes)], SCHEMAS["post_feed"])
    requests = spark.createDataFrame([(k, minutes[k], "s", "red", None) for k in (10, 40, 90)], SCHEMAS["search_requests"])
    polarity = posts.selectExpr("post_id", "if(post_id % 2 = 0, 1.0D, -0.5D) as polarity")
    accepted, sets = se.accepted_requests(requests), se.original_token_sets(se.with_polarity(posts, polarity), "polarity")
    totals = se.visible_totals(se.seen_matches(sets, se.asked_queries(accepted, sets)), "query")
    assert sorted(r.n_hits for r in totals.collect()) == [11, 30, 50]
    report = {r.request_id: (r.n_hits, r.n_scored) for r in se.uncapped_report(posts, requests, polarity).collect()}
    assert report == {10: (11, 11), 40: (41, 41), 90: (91, 91)}


def test_index_gives_each_searched_word_of_a_post_once(spark):
    posts = spark.createDataFrame([post(1, "red car now"), post(2, "red red")], SCHEMAS["post_feed"])
    queries = spark.createDataFrame([(["car", "red"],), (["red"],), (["red", "blue"],)], "tokens array<string>")
    sets = si.indexed_token_sets(si.index_rows(posts), posts, queries).collect()
    assert {r.post_id: sorted(r.post_tokens) for r in sets} == {1: ["car", "red"], 2: ["red"]}


def test_batches_scored_ahead_are_inserted_in_their_order(spark, folder):
    model = tg.fit_tag_model(spark.createDataFrame([(1, "c", "good_JJ bad_JJ")], SCHEMAS["tagged_lines"]))
    lexicon = spark.createDataFrame([("good", 1.0), ("bad", -1.0)], SCHEMAS["lexicon_terms"])
    feeds = [[post(1, "good")], [post(1, "bad"), post(2, "bad")], [post(2, "good"), post(3, "so")]]
    batches = [(f"day{k}", spark.createDataFrame(rows, SCHEMAS["post_feed"])) for k, rows in enumerate(feeds)]
    for _ in range(2):
        table = incremental.upsert_scored_posts(spark, batches, f"{folder}/state", model, lexicon)
        assert sorted((r.post_id, r.polarity) for r in table.collect()) == [(1, 1.0), (2, -1.0), (3, None)]


def test_pairs_that_repeat_a_usual_tag_are_one_row_for_each_word(spark):
    texts = ["a_DT red_JJ car_NN"] * 3 + ["the_DT red_JJ car_NN"] * 2 + ["go_VB red_NN now_RB"] * 2
    model = tg.fit_tag_model(spark.createDataFrame([(k, "c", text) for k, text in enumerate(texts)], SCHEMAS["tagged_lines"]))
    texts = ["a red now", "the red now", "red now", "go red now", "he red now", "go red car", "e red now"]
    posts = spark.createDataFrame([post(k, text) for k, text in enumerate(texts)], SCHEMAS["post_feed"])
    telling = tg.telling_rows(model)
    rows = tg.gather_usual_pairs(telling)
    assert {r.key for r in rows.collect() if r.level == "prev_word"} == {"go red"}
    assert {r.key: set(r.tag.split()) for r in rows.collect() if r.level == tg.USUAL_AFTER} == {"red": {"a", "the"}}
    assert set(sc.tag_posts(posts, rows).collect()) == set(sc.tag_posts(posts, model).collect())
    assert {r.key for r in tg.gather_usual_pairs(telling, max_bytes=1).collect() if r.level == "prev_word"} == {"a red", "the red", "go red"}


def test_words_are_left_out_of_a_tagger_if_their_endings_tell_the_tag(spark):
    texts = ["a_DT sunny_JJ day_NN", "funny_JJ penny_NN", "a_DT car_NN", "runny_JJ nose_NN"]
    model = tg.fit_tag_model(spark.createDataFrame([(k, "c", text) for k, text in enumerate(texts)], SCHEMAS["tagged_lines"]))
    rows = tg.without_told_words(model)
    assert {r.key for r in rows.collect() if r.level == "word"} == {"penny"}
    posts = spark.createDataFrame([post(1, "a sunny car"), post(2, "funny penny, bunny"), post(3, "")], SCHEMAS["post_feed"])
    assert set(sc.tag_posts(posts, rows).collect()) == set(sc.tag_posts(posts, model).collect())


def test_search_compares_hashes_first_but_tells_words_with_equal_hashes_apart(spark):
    # Made-up words: both have the same 32-bit hash.
    texts = ["red w254941", "red w267113", "red"]
    posts = spark.createDataFrame([post(k, text) for k, text in enumerate(texts)], SCHEMAS["post_feed"])
    sets = se.original_token_sets(posts)
    queries = spark.createDataFrame(
        [("red w254941", "red", ["w254941"]), ("red", "red", []), ("all", "red", ["w254941", "w267113"])],
        "query string, token string, others array<string>",
    )
    found = se.match_queries(sets, queries)
    assert {(r["query"], r.post_id) for r in found.collect()} == {("red w254941", 0), ("red", 0), ("red", 1), ("red", 2)}
    assert "array_contains(_hashes" in plan_text(found)
