"""Batch jobs over a folder of input tables: one function ``(spark, tables_dir) -> DataFrame`` per result.

Each job reads the tables it needs with declared schemas and composes operators from ``moodscan.operators``;
nothing is collected to the driver except checked sizes of small dimension tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodscan.functions.calendar import date_label, utc_day
from moodscan.operators import analytics as an
from moodscan.operators import approx as ap
from moodscan.operators import cascades, copies, drift, influence, judgements, phrases, suggestions
from moodscan.operators import lexicon as lex
from moodscan.operators import mood as md
from moodscan.operators import places as pl
from moodscan.operators import polarity_model as pm
from moodscan.operators import posts as po
from moodscan.operators import scoring as sc
from moodscan.operators import search as se
from moodscan.operators import search_index as si
from moodscan.operators import sequence_tagging as sq
from moodscan.operators import tagging as tg
from moodscan.plans.workload import Workload
from moodscan.sources import lexicon_text, store

# Posts -----------------------------------------------------------------------------------------------------


def posts_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean posts table, written partitioned by created date and read back."""
    return Workload(spark, tables_dir).posts


def original_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Workload(spark, tables_dir).originals.select("post_id", "created_at", "content")


def date_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Workload(spark, tables_dir).posts.select("post_id", "date_label")


def duplicate_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return po.duplicate_posts(Workload(spark, tables_dir).feed)


def feed_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    w = Workload(spark, tables_dir)
    matched = pl.place_lookup(w.posts, w.places).select("post_id").distinct()
    return po.feed_quality(w.feed, w.posts, matched)


def post_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sc.post_tokens(Workload(spark, tables_dir).posts)


# Tagging ---------------------------------------------------------------------------------------------------


def tagged_text_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tg.tagged_text_tokens(Workload(spark, tables_dir).lines).drop("piece")


def tagged_lines_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tg.quarantine_tagged_lines(Workload(spark, tables_dir).lines)


def tag_model_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The counted tag model, stored as a table for later tagging jobs."""
    return Workload(spark, tables_dir).model


def pos_tag_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Workload(spark, tables_dir).tagged


def sequence_tagging(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tags of every post chosen as a whole, next to those given by hand; the learned model is stored for later posts."""
    w = Workload(spark, tables_dir)
    tokens = tg.training_tokens(w.lines)
    counts = w.derived("sequence_words", "tagged_lines", lambda path: store.save(sq.count_words(tokens), path))
    follows = w.derived("sequence_transitions", "tagged_lines", lambda path: store.save(sq.count_transitions(tokens), path))
    return sq.with_gold_tags(sq.tag_sequences(w.posts, counts, follows), w.posts, w.table("gold_tags"))


def tag_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    w = Workload(spark, tables_dir)
    return tg.tag_distribution(tg.training_tokens(w.lines), w.tagged)


def tagger_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train on even line ids, test on odd ones."""
    w = Workload(spark, tables_dir)
    return tg.tagger_accuracy(w.lines, F.col("line_id") % 2 == 0)


# Lexicon ---------------------------------------------------------------------------------------------------


def sense_lines_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lex.parse_sense_lines(Workload(spark, tables_dir).sense_lines).drop("line")


def sense_lines_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lex.quarantine_sense_lines(Workload(spark, tables_dir).sense_lines)


def sense_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Workload(spark, tables_dir).sense_terms


def term_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lex.term_means(Workload(spark, tables_dir).sense_terms)


def term_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lex.term_levels(lex.term_means(Workload(spark, tables_dir).sense_terms))


def ambiguous_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lex.ambiguous_terms(Workload(spark, tables_dir).sense_terms)


def sense_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lex.sense_duplicates(lex.data_senses(Workload(spark, tables_dir).sense_lines))


def lexicon_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the lexicon, quarantine malformed lines and publish the lexicon as sorted text parts."""
    w = Workload(spark, tables_dir)
    store.save(lex.quarantine_sense_lines(w.sense_lines), f"{w.run_dir}/sense_quarantine")
    lexicon_text.write_lexicon_text(w.lexicon, f"{w.run_dir}/lexicon_text")
    return w.lexicon.select("term", "score")


def lexicon_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    w = Workload(spark, tables_dir)
    path = f"{w.run_dir}/lexicon_export"
    lexicon_text.write_lexicon_text(w.lexicon, path)
    return lexicon_text.read_lexicon_text(spark, path)


def lexicon_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lex.lexicon_profile(Workload(spark, tables_dir).lexicon)


def lexicon_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The usable supplied lexicon (stored for scoring); unusable rows are stored as a quarantine table."""
    w = Workload(spark, tables_dir)
    unusable = lex.quarantine_supplied(w.table("lexicon_terms")).filter(F.col("reason").isin(*lex.UNUSABLE_REASONS))
    store.save(unusable, f"{w.run_dir}/supplied_quarantine")
    return w.supplied_lexicon


def lexicon_load_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lex.quarantine_supplied(Workload(spark, tables_dir).table("lexicon_terms"))


def lexicon_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    w = Workload(spark, tables_dir)
    return lex.lexicon_diff(w.lexicon, w.supplied_lexicon)


# Scoring ---------------------------------------------------------------------------------------------------


def adjective_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Workload(spark, tables_dir).adjectives


def term_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Workload(spark, tables_dir).term_scores


def post_polarity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Workload(spark, tables_dir).polarity


def score_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Workload(spark, tables_dir).scored


def score_pretagged_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    w = Workload(spark, tables_dir)
    return sc.score_pretagged_lines(w.lines, w.lexicon)


def post_moods(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Workload(spark, tables_dir).moods


def mood_mass(spark: SparkSession, tables_dir: str) -> DataFrame:
    return md.mood_mass_summary(Workload(spark, tables_dir).scored)


def mood_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    return md.mood_shares(Workload(spark, tables_dir).scored)


def polarity_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return md.polarity_totals(Workload(spark, tables_dir).scored)


def polarity_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return md.polarity_histogram(Workload(spark, tables_dir).scored)


def lexicon_comparison_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    w = Workload(spark, tables_dir)
    return an.compare_lexicons(w.polarity, w.polarity_with(w.supplied_lexicon))


# Places and trends -----------------------------------------------------------------------------------------


def place_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    w = Workload(spark, tables_dir)
    return pl.place_lookup(w.posts, w.places).select("post_id", "place_id", "name", "country_code")


def place_name_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    w = Workload(spark, tables_dir)
    return pl.place_name_audit(w.posts, w.places)


def trending_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    w = Workload(spark, tables_dir)
    return pl.top_topics(w.post_places.join(w.hashtags, "post_id"), k=10)


def trending_topics_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top ten hashtags per place and UTC day of posting, by distinct posts, to follow trends over time."""
    w = Workload(spark, tables_dir)
    days = w.posts.select("post_id", utc_day(F.col("created_at")).alias("day"))
    post_topics = w.post_places.join(days, "post_id").join(w.hashtags, "post_id")
    return pl.top_topics(post_topics, k=10, group=["day", "place"])


def trending_adjectives(spark: SparkSession, tables_dir: str) -> DataFrame:
    w = Workload(spark, tables_dir)
    adjectives = w.adjectives.filter(F.col("term") != "").select("post_id", F.col("term").alias("topic"))
    return pl.top_topics(w.post_places.join(adjectives, "post_id"), k=10)


def trending_topics_with_mood(spark: SparkSession, tables_dir: str) -> DataFrame:
    w = Workload(spark, tables_dir)
    post_topics = w.post_places.join(w.hashtags, "post_id")
    top = pl.top_topics(post_topics, k=10)
    hits = (
        # at most ten rows per place of the place list, so the broadcast side is bounded by the dimension
        post_topics.join(F.broadcast(top.select("place", "topic")), ["place", "topic"])
        .select("place", "topic", "post_id")
        .distinct()
        .join(w.polarity.select("post_id", "polarity"), "post_id")
        .groupBy("place", "topic")
        .agg(F.count(F.lit(1)).alias("n_scored"), *md.mass_columns())
        .select("place", "topic", "n_scored", md.positive_percent())
    )
    return top.join(hits, ["place", "topic"], "left").select(
        "place",
        "rank",
        "topic",
        "n_posts",
        F.coalesce("n_scored", F.lit(0)).cast("bigint").alias("n_scored"),
        "positive_percent",
    )


def country_mood_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    w = Workload(spark, tables_dir)
    matches = pl.country_of(pl.place_lookup(w.posts, w.places))
    return an.country_mood_rollup(matches, w.polarity, w.places)


def daily_mood_by_place(spark: SparkSession, tables_dir: str) -> DataFrame:
    w = Workload(spark, tables_dir)
    scored_originals = w.originals.select("post_id", "created_at").join(w.polarity, "post_id")
    return an.daily_mood_by_place(scored_originals, w.post_places)


# Other summaries -------------------------------------------------------------------------------------------


def hourly_polarity_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    w = Workload(spark, tables_dir)
    return an.hourly_polarity_series(w.posts, w.polarity)


def hashtag_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    w = Workload(spark, tables_dir)
    tags = an.distinct_token_sets(w.posts, "#", "hashtag")
    return an.topic_sentiment(tags, w.polarity, "hashtag")


def mention_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    w = Workload(spark, tables_dir)
    return an.mention_sentiment(an.distinct_token_sets(w.posts, "@", "mention"), w.polarity)


def author_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    w = Workload(spark, tables_dir)
    return an.author_sentiment(w.posts, w.polarity).select(
        "author_id", "handle", "n_posts", "n_scored", "polarity_sum", "n_excited", "n_happy", "n_upset", "n_angry"
    )


def top_posts_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    w = Workload(spark, tables_dir)
    scored_originals = w.originals.select("post_id", "created_at", "content").join(
        w.polarity.select("post_id", "polarity"), "post_id"
    )
    return an.top_posts_daily(scored_originals, k=10)


def term_contributions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.term_contributions(Workload(spark, tables_dir).term_scores)


def unmatched_adjectives(spark: SparkSession, tables_dir: str) -> DataFrame:
    w = Workload(spark, tables_dir)
    return an.unmatched_adjectives(w.adjectives, w.lexicon)


def lexicon_coverage_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    w = Workload(spark, tables_dir)
    return an.lexicon_coverage_daily(w.posts, w.adjectives, w.polarity)


def mood_by_lang(spark: SparkSession, tables_dir: str) -> DataFrame:
    w = Workload(spark, tables_dir)
    with_lang = w.posts.select("post_id", "lang").join(w.polarity, "post_id")
    return md.grouped_shares(with_lang, ["lang"])


def repost_amplification(spark: SparkSession, tables_dir: str) -> DataFrame:
    w = Workload(spark, tables_dir)
    return an.repost_amplification(w.posts, w.polarity)


def repost_cascades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each post spread through reposts and reposts of reposts."""
    w = Workload(spark, tables_dir)
    return cascades.repost_cascades(w.posts, w.polarity)


def account_influence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far others pass on each account's posts; reposts by influential accounts count for more."""
    return influence.account_influence(Workload(spark, tables_dir).posts)


def scoring_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well both lexicons agree with what people read in the posts; only judged posts are scored."""
    w = Workload(spark, tables_dir)
    truths = store.save(judgements.post_truths(w.table("post_labels"), w.posts), f"{w.run_dir}/truths")
    judged = posts_of(truths, w.posts)
    polarities = [sc.post_polarity(w.term_scores_of(judged, lexicon)) for lexicon in (w.lexicon, w.supplied_lexicon)]
    return judgements.scoring_accuracy(truths, an.compare_lexicons(*polarities))


def lexicon_tuning(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lexicon corrected from judged posts of odd days (UTC), stored for scoring; the other days are left for tests."""
    w = Workload(spark, tables_dir)
    odd_days = w.posts.filter(F.dayofmonth(utc_day(F.col("created_at"))) % 2 == 1)
    truths = store.save(judgements.post_truths(w.table("post_labels"), odd_days), f"{w.run_dir}/training-truths")
    tagged = tg.apply_tag_model(sc.tokens_with_context(posts_of(truths, w.posts)), w.tagger, small_levels=w.small_model_levels)
    tuned = judgements.tune_lexicon(w.lexicon, sc.adjective_terms(tagged), truths)
    return store.save(tuned, f"{w.run_dir}/tuned-lexicon")


def phrase_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Multi-word lexicon terms in posts."""
    w = Workload(spark, tables_dir)
    return phrases.phrase_matches(w.posts, w.lexicon)


def copied_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Texts that several accounts posted as their own, with their weight in mood reports."""
    w = Workload(spark, tables_dir)
    return copies.copied_texts(w.originals, w.polarity)


def lexicon_term_usage_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly use of each lexicon term and its change."""
    w = Workload(spark, tables_dir)
    scores = store.save(w.term_scores, f"{w.run_dir}/term_scores")
    return drift.term_usage_drift(w.posts, scores)


def author_mood_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly mood of each author next to the one before."""
    w = Workload(spark, tables_dir)
    return drift.author_mood_drift(w.posts, w.polarity)


def lexicon_expansion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Suggested scores for adjectives that the lexicon lacks."""
    w = Workload(spark, tables_dir)
    return an.suggested_scores(w.originals, w.adjectives, w.lexicon, w.polarity)


def polarity_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge original posts by a model of their words, which is stored next to the result for later posts.

    Posts that the lexicon scores above or below 0 are labelled by it. Those of odd days of the month train the model; the
    others are held out to measure it. Posts that the lexicon cannot score get a prediction only. With no post to learn
    from, every post is judged even.
    """
    w = Workload(spark, tables_dir)
    polarity = F.col("polarity")
    role = F.when(polarity.isNull(), "unscored").when(F.day(utc_day(F.col("created_at"))) % 2 == 1, "training").otherwise("heldout")
    posts = pm.post_words(w.originals).join(w.polarity.select("post_id", "polarity"), "post_id", "left")
    posts = posts.filter(polarity.isNull() | (polarity != 0)).select("post_id", "words", role.alias("role"), (polarity > 0).alias("positive"))
    posts = store.save(posts, f"{w.run_dir}/polarity_words")
    training = posts.filter("role = 'training'").select("words", F.col("positive").cast("double").alias("label"))
    judged = posts.filter("role <> 'training'")
    if training.isEmpty():
        judged = judged.withColumn("p_positive", F.lit(0.5))
    else:
        path = f"{w.run_dir}/polarity_model"
        pm.fit_polarity_model(training).write().save(path)
        judged = pm.positive_probability(judged, PipelineModel.load(path))
    side = {True: "positive", False: "negative"}
    return judged.select(
        "post_id",
        "role",
        F.when(F.col("positive"), side[True]).when(~F.col("positive"), side[False]).alias("label"),
        F.when(F.col("p_positive") >= 0.5, side[True]).otherwise(side[False]).alias("predicted"),
        "p_positive",
    )


def score_posts_ignoring(spark: SparkSession, tables_dir: str, words: Sequence[str]) -> DataFrame:
    """Score all posts without the adjectives among ``words``; ``n_ignored`` counts the matches left out of a post."""
    return sc.polarity_ignoring(Workload(spark, tables_dir).term_scores, words)


# Search and reports ----------------------------------------------------------------------------------------


def query_guard(spark: SparkSession, tables_dir: str) -> DataFrame:
    return se.query_guard(Workload(spark, tables_dir).requests)


def posts_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    w = Workload(spark, tables_dir)
    return se.search_posts(w.posts, w.requests)


def posts_of(hits: DataFrame, posts: DataFrame) -> DataFrame:
    """The posts that some search found: only these are tokenised and scored for a report."""
    return posts.join(hits.select("post_id").distinct(), "post_id", "left_semi")


def write_report(w: Workload) -> tuple[str, str]:
    """Run every search request, score its hits and write the detail and summary tables side by side.

    The hits and the per-post polarities are stored once and read by both writes, so neither the search nor the
    tagging and scoring pipeline runs twice.
    """
    root = f"{w.run_dir}/report"
    hits = store.save(se.search_hits(w.posts, w.requests), f"{root}/hits")
    found = posts_of(hits, w.posts)
    polarity = store.save(sc.post_polarity(w.term_scores_of(found, w.lexicon)), f"{root}/polarity")
    detail = se.report_rows(hits, sc.score_posts(found, polarity))
    detail.write.mode("errorifexists").parquet(f"{root}/detail")
    se.sentiment_report(w.requests, hits, polarity).write.mode("errorifexists").parquet(f"{root}/summary")
    return f"{root}/detail", f"{root}/summary"


def sentiment_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-request mood summary, written with its detail rows and read back from the summary table."""
    _, summary = write_report(Workload(spark, tables_dir))
    return spark.read.parquet(summary)


def report_detail_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detail rows of the search reports, written next to the summary and read back."""
    detail, _ = write_report(Workload(spark, tables_dir))
    return spark.read.parquet(detail)


def keyword_report_uncapped(spark: SparkSession, tables_dir: str) -> DataFrame:
    w = Workload(spark, tables_dir)
    return se.uncapped_report(w.posts, w.requests, w.polarity)


def keyword_mood_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    w = Workload(spark, tables_dir)
    return se.keyword_mood_daily(w.posts, w.requests, w.polarity)


def search_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The index from words to original posts, stored by delivery date and read back."""
    w = Workload(spark, tables_dir)
    return si.read_index(spark, w.search_index_dir)


def posts_search_indexed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rows of ``posts_search``, found through the stored index instead of the post texts."""
    w = Workload(spark, tables_dir)
    accepted = se.accepted_requests(w.requests)
    token_sets = si.indexed_token_sets(si.read_index(spark, w.search_index_dir), w.posts, accepted)
    return se.newest_matches(token_sets, accepted).withColumn("date_label", date_label(F.col("created_at")))


def place_keyword_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The uncapped report of every request, split by the place of its hits."""
    w = Workload(spark, tables_dir)
    return se.place_report(w.posts, w.requests, w.places, w.polarity)


def keyword_mood_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days on which the mood about a query departs from that of the week before."""
    w = Workload(spark, tables_dir)
    return se.keyword_mood_alerts(w.posts, w.requests, w.polarity)


def search_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each searched word that no original post holds, the most used word one character away."""
    w = Workload(spark, tables_dir)
    return suggestions.suggest_words(w.originals, w.requests)


def search_request_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return se.request_stats(Workload(spark, tables_dir).requests)


def score_posts_excluding(spark: SparkSession, tables_dir: str) -> DataFrame:
    w = Workload(spark, tables_dir)
    hits = store.save(se.search_hits(w.posts, w.requests), f"{w.run_dir}/hits")
    return se.score_hits_excluding(hits, w.requests, w.term_scores_of(posts_of(hits, w.posts), w.lexicon))


def keyword_report(
    spark: SparkSession, tables_dir: str, text: str | None, excluded: Sequence[str] = (), max_posts: int | None = None
) -> DataFrame:
    """The mood summary of one search for ``text`` over all posts, in one row.

    Adjectives among the ``excluded`` terms, in any case, do not count towards a post's polarity. The detail rows behind the
    summary are written beside it.
    """
    w = Workload(spark, tables_dir)
    request = spark.range(1).select(
        F.col("id").alias("request_id"),
        w.posts.agg(F.max("created_at")).scalar().alias("requested_at"),
        F.lit(text).cast("string").alias("query_text"),
        F.lit(max_posts).cast("int").alias("max_posts"),
    )
    hits = store.save(se.search_hits(w.posts, request), f"{w.run_dir}/keyword/hits")
    found = posts_of(hits, w.posts)
    polarity = sc.polarity_ignoring(w.term_scores_of(found, w.lexicon), excluded)
    polarity = store.save(polarity, f"{w.run_dir}/keyword/polarity")
    store.save(se.report_rows(hits, sc.score_posts(found, polarity)), f"{w.run_dir}/keyword/detail")
    return se.sentiment_report(request, hits, polarity)


# Approximate summaries -------------------------------------------------------------------------------------


def approx_trending_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    w = Workload(spark, tables_dir)
    return ap.approx_top_topics(w.post_places.join(w.hashtags, "post_id"), k=10)


def approx_distinct_authors_by_hashtag(spark: SparkSession, tables_dir: str) -> DataFrame:
    w = Workload(spark, tables_dir)
    pairs = an.distinct_token_sets(w.posts, "#", "hashtag").join(w.posts.select("post_id", "author_id"), "post_id")
    return ap.approx_distinct(pairs, ["hashtag"], "author_id", "n_authors")


def approx_polarity_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    w = Workload(spark, tables_dir)
    return ap.approx_quantiles(w.polarity.join(w.post_places, "post_id"))


def sampled_mood_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ap.sampled_mood_shares(Workload(spark, tables_dir).polarity, fraction=0.1)
