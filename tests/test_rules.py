"""Hand-worked cases pinning the scoring rules: lexicon build, adjective scoring, moods, search and trends.

All posts, words and scores below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from moodscan.operators import lexicon as lex
from moodscan.operators import mood as md
from moodscan.operators import places as pl
from moodscan.operators import scoring as sc
from moodscan.operators import search as se
from moodscan.sources import lexicon_text

SENSES = [
    ("s1", "0.75", "0", "good#1 fine#2"),  # several aliases
    ("s2", "0.25", "0", "good#2"),  # a mean of exactly 0.5 gives 1
    ("s3", "0", "0", "fine#1 plain#10"),  # a neutral sense dilutes fine; plain is pruned
    ("s4", "0", "0.5", "bad#1"),  # a mean of exactly -0.5 gives -1
    ("s5", "0.125", "0.25", "slow#1 3-sided#1"),  # digits inside a word are deleted
    ("s6", "0.5", "0", "ok#1 up#1 x#1"),  # ok is lost (too short before cleaning), up kept, x pruned
    ("s7", "0.5", "0", "mixed#1"),  # cancels with s8
    ("s8", "0", "0.5", "mixed#2"),
    ("s9", "0.25", "0", "best#1"),  # a superlative in the lexicon
]

EXPECTED_LEXICON = ["-sided,-0.5", "bad,-1.0", "best,0.5", "fine,0.5", "good,1.0", "slow,-0.5", "up,1.0"]

JJ_WORDS = ["good", "fine", "bad", "slow", "plain"]


def sense_lines(spark, rows=SENSES, extra=()):
    lines = ["\t".join(r) for r in rows] + list(extra)
    return spark.createDataFrame(list(enumerate(lines)), "line_id long, line string")


@pytest.fixture(scope="module")
def lexicon(spark):
    return lex.build_lexicon(sense_lines(spark)).cache()


def tag_by_word(tokens):
    tag = F.when(F.col("token").isin(JJ_WORDS), "JJ").when(F.col("token") == "best", "JJS").otherwise("NN")
    return tokens.withColumn("tag", tag)


def make_posts(spark, rows):
    return spark.createDataFrame(rows, "post_id long, content string").withColumn("date_label", F.lit("Apr-5"))


def polarity_of(spark, lexicon, rows):
    posts = make_posts(spark, rows)
    tagged = tag_by_word(sc.post_tokens(posts))
    return sc.post_polarity(sc.term_scores(sc.adjective_terms(tagged), lexicon))


SCORING_POSTS = [
    (1, "Good good film!"),  # case folding, repeats count
    (2, "not good"),  # no negation; +1 is excited
    (3, "fine film"),
    (4, "good but bad"),  # a cancelled post stays at 0
    (5, "slow film"),
    (6, "bad."),  # -1 is only upset
    (7, "bad slow film"),
    (8, "best film"),  # JJS is ignored
    (9, "plain film"),  # adjective missing from the lexicon
    (10, ""),
    (11, None),
]


def test_lexicon_build(lexicon):
    got = sorted((r.term, r.score) for r in lexicon.collect())
    want = sorted((line.split(",")[0], float(line.split(",")[1])) for line in EXPECTED_LEXICON)
    assert got == want


def test_lexicon_file_is_sorted_text(spark, lexicon):
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "lexicon")
    lexicon_text.write_lexicon_text(lexicon.repartition(3), path)
    parts = sorted(p for p in os.listdir(path) if p.startswith("part-"))
    text = []
    for part in parts:
        with open(os.path.join(path, part)) as f:
            text += f.read().splitlines()
    assert text == EXPECTED_LEXICON
    back = lexicon_text.read_lexicon_text(spark, path).orderBy("line_no").collect()
    assert [(r.line_no, f"{r.term},{r.score}") for r in back] == list(enumerate(EXPECTED_LEXICON, start=1))


def test_lexicon_text_rejects_bad_lines(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "bad")
    spark.createDataFrame([("good,1.0",), ("bad;-1",)], "value string").coalesce(1).write.text(path)
    with pytest.raises(Exception, match="malformed lexicon line"):
        lexicon_text.read_lexicon_text(spark, path).collect()


def test_sense_line_kinds(spark):
    odd = ["# a comment", "   ", "s10\t0.5\t0", "s11\tn/a\t0\tnice#1", "s12\t0,5\t0\tnice#1", "s13\tNaN\t0\tnice#1"]
    parsed = lex.parse_sense_lines(sense_lines(spark, [], odd)).collect()
    kinds = {r.line: r.kind for r in parsed}
    assert kinds == {
        "# a comment": "comment",
        "   ": "blank",
        "s10\t0.5\t0": "malformed",
        "s11\tn/a\t0\tnice#1": "malformed",
        "s12\t0,5\t0\tnice#1": "malformed",
        "s13\tNaN\t0\tnice#1": "malformed",
    }
    reasons = {r.line: r.reason for r in lex.quarantine_sense_lines(sense_lines(spark, [], odd)).collect()}
    assert reasons["s10\t0.5\t0"] == "missing_field"
    assert reasons["s11\tn/a\t0\tnice#1"] == "bad_score"


def test_mean_counts_neutral_senses(spark):
    means = {r.term: (r.mean_net, r.n_senses) for r in lex.term_means(
        lex.sense_terms(lex.data_senses(sense_lines(spark)))).collect()}
    assert means["fine"] == (0.375, 2)
    assert means["mixed"] == (0.0, 2)
    assert "ok" not in means and means["up"] == (0.5, 1)
    assert "-sided" in means


def test_post_polarities(spark, lexicon):
    got = {r.post_id: r.polarity for r in polarity_of(spark, lexicon, SCORING_POSTS).collect()}
    assert got == {1: 2.0, 2: 1.0, 3: 0.5, 4: 0.0, 5: -0.5, 6: -1.0, 7: -1.5}


def test_moods_and_summaries(spark, lexicon):
    posts = make_posts(spark, SCORING_POSTS)
    scored = sc.score_posts(posts, polarity_of(spark, lexicon, SCORING_POSTS))
    moods = {r.post_id: r.mood for r in md.post_moods(scored).collect()}
    assert moods == {1: "excited", 2: "excited", 3: "happy", 4: "happy", 5: "upset", 6: "upset", 7: "angry"}
    mass = md.mood_mass_summary(scored).first()
    assert (mass.excited, mass.happy, mass.upset, mass.angry, mass.n_posts) == (3.0, 0.5, 1.5, 1.5, 7)
    shares = md.mood_shares(scored).first()
    assert shares.excited == pytest.approx(6 / 13) and shares.happy == pytest.approx(1 / 13)
    assert shares.upset == pytest.approx(3 / 13) and shares.angry == pytest.approx(3 / 13)
    assert shares.positive_percent == pytest.approx(53.846154, abs=1e-6)
    totals = md.polarity_totals(scored).first()
    assert (totals.positive, totals.negative) == (3.5, 3.0)


def test_zero_mass_gives_null_shares(spark, lexicon):
    rows = [(4, "good but bad")]
    scored = sc.score_posts(make_posts(spark, rows), polarity_of(spark, lexicon, rows))
    shares = md.mood_shares(scored).first()
    assert shares.asDict() == {"excited": None, "happy": None, "upset": None, "angry": None, "positive_percent": None}


def test_no_rows_give_zero_totals(spark):
    empty = spark.createDataFrame([], "post_id long, polarity double")
    totals = md.polarity_totals(empty).first()
    assert (totals.positive, totals.negative) == (0.0, 0.0)


def test_shared_post_id_pools_scores(spark, lexicon):
    rows = [(1, "good"), (1, "slow")]
    scored = sc.score_posts(make_posts(spark, rows), polarity_of(spark, lexicon, [(1, "good slow")]))
    assert sorted((r.content, r.polarity) for r in scored.collect()) == [("good", 0.5), ("slow", 0.5)]


def test_pretagged_line(spark, lexicon):
    lines = spark.createDataFrame([(1, "*good*_JJ best_JJS b.a.d_JJ fine_JJ up_RP"), (2, None)],
                                  "line_id long, tagged_text string")
    got = [(r.line_id, r.polarity) for r in sc.score_pretagged_lines(lines, lexicon).collect()]
    assert got == [(1, 0.5)]


def trend_posts(spark):
    rows = [
        (1, dt.datetime(2024, 4, 5), "Good film #cinema #cinema", False, "north"),
        (2, dt.datetime(2024, 4, 6), "film was good #cinema #rain", False, "north"),
        (3, dt.datetime(2024, 4, 7), "good film", True, "north"),
        (4, dt.datetime(2024, 4, 8), "good filming #rain #art", False, "south"),
        (5, dt.datetime(2024, 4, 9), "RT @a good film", None, "south"),
    ]
    return spark.createDataFrame(
        rows, "post_id long, created_at timestamp, content string, is_repost boolean, place string"
    )


def requests_of(spark, rows):
    return spark.createDataFrame(
        [(i, dt.datetime(2024, 5, 1), "s", q, m) for i, (q, m) in enumerate(rows, start=1)],
        "request_id long, requested_at timestamp, session_id string, query_text string, max_posts int",
    )


def test_search_newest_original_posts(spark):
    requests = requests_of(spark, [("good film", None), ("Good  FILM", 1), ("go", None), (None, None), ("​", 5)])
    hits = se.search_posts(trend_posts(spark), requests).collect()
    got = sorted((r.request_id, r.rank, r.post_id, r.date_label) for r in hits)
    assert got == [(1, 1, 2, "Apr-6"), (1, 2, 1, "Apr-5"), (2, 1, 2, "Apr-6")]
    guard = {r.request_id: r.query_ok for r in se.query_guard(requests).collect()}
    assert guard == {1: True, 2: True, 3: False, 4: False, 5: False}


def test_rejected_request_has_zero_summary(spark, lexicon):
    posts = trend_posts(spark)
    requests = requests_of(spark, [("go", None), ("zebra", None)])
    hits = se.search_hits(posts, requests)
    polarity = spark.createDataFrame([], "post_id long, polarity double")
    rows = {r.request_id: r for r in se.sentiment_report(requests, hits, polarity).collect()}
    assert rows[1].query_ok is False and rows[1].excited == 0.0 and rows[1].positive_percent == 0.0
    assert rows[2].query_ok is True and rows[2].n_hits == 0 and rows[2].excited is None


def test_search_cap_is_exact_with_many_hits(spark):
    base = dt.datetime(2024, 1, 1)
    rows = [(i, base + dt.timedelta(minutes=i % 700), f"word {i}", False, None) for i in range(1, 1001)]
    posts = spark.createDataFrame(rows, "post_id long, created_at timestamp, content string, is_repost boolean, "
                                        "place string")
    requests = requests_of(spark, [("word", 300), ("word", None), ("word", 0)])
    hits = se.search_hits(posts, requests).collect()
    newest = sorted(rows, key=lambda r: (r[1], r[0]), reverse=True)
    for request_id, page in ((1, 300), (2, 100), (3, 0)):
        got = [r.post_id for r in sorted((h for h in hits if h.request_id == request_id), key=lambda h: h.rank)]
        assert got == [r[0] for r in newest[:page]]


def test_excluded_words_are_not_scored(spark, lexicon):
    rows = [(1, "Good good film!"), (2, "not good"), (4, "good but bad")]
    posts = make_posts(spark, rows).withColumn("created_at", F.lit(dt.datetime(2024, 4, 1))).withColumn(
        "is_repost", F.lit(False))
    requests = requests_of(spark, [("good", None)])
    tagged = tag_by_word(sc.post_tokens(posts))
    scores = sc.term_scores(sc.adjective_terms(tagged), lexicon)
    got = se.score_hits_excluding(se.search_hits(posts, requests), requests, scores).collect()
    assert [(r.post_id, r.polarity) for r in got] == [(4, -1.0)]


def test_hashtag_trends(spark):
    posts = trend_posts(spark)
    tags = sc.post_tokens(posts).filter(F.col("token").startswith("#")).select("post_id", F.col("token").alias("topic"))
    top = pl.top_topics(posts.select("post_id", "place").join(tags, "post_id"), k=10).collect()
    got = sorted((r.place, r.rank, r.topic, r.n_posts) for r in top)
    assert got == [("north", 1, "#cinema", 2), ("north", 2, "#rain", 1), ("south", 1, "#art", 1),
                   ("south", 2, "#rain", 1)]


def test_repartitioning_changes_nothing(spark, lexicon):
    once = sorted(polarity_of(spark, lexicon, SCORING_POSTS).collect())
    posts = make_posts(spark, SCORING_POSTS).repartition(7)
    tagged = tag_by_word(sc.post_tokens(posts))
    again = sorted(sc.post_polarity(sc.term_scores(sc.adjective_terms(tagged), lexicon.repartition(5))).collect())
    assert once == again
