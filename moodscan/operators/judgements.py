"""What people read in posts: the truth that their labels agree on, how well lexicons match it, and scores learned from it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodscan.functions.text import WHITE_SPACE

TRUTHS = ("positive", "neutral", "negative")

# Posts that a term's own lexicon score weighs as much as, when it is corrected from judgements.
PRIOR_POSTS = 1.0


def post_truths(labels: DataFrame, posts: DataFrame) -> DataFrame:
    """``(post_id, truth)`` for every post in ``posts`` with one most frequent vote.

    An annotator's latest label of a post is their vote; white space around it and case do not matter, and anything but
    ``TRUTHS`` is no vote. Posts without a vote or with a tie for first place have no truth.
    """
    latest = labels.groupBy("post_id", "annotator").agg(F.max_by("label", F.struct("labelled_at", "label_id")).alias("label"))
    vote = F.lower(F.regexp_replace("label", rf"^[{WHITE_SPACE}]+|[{WHITE_SPACE}]+\z", ""))
    counts = latest.groupBy("post_id").agg(*[F.count(F.when(vote == truth, 1)).alias(truth) for truth in TRUTHS])
    most = F.greatest(*TRUTHS)
    first = F.filter(F.array(*[F.when(F.col(truth) == most, F.lit(truth)) for truth in TRUTHS]), lambda truth: truth.isNotNull())
    clear = counts.filter(most > 0).select("post_id", first.alias("first")).filter(F.size("first") == 1)
    return clear.select("post_id", F.col("first")[0].alias("truth")).join(posts.select("post_id"), "post_id", "left_semi")


def reading(polarity: Column) -> Column:
    """What a polarity says about a post; zero and no polarity are neutral."""
    return F.when(polarity > 0, "positive").when(polarity < 0, "negative").otherwise("neutral")


def scoring_accuracy(truths: DataFrame, compared: DataFrame) -> DataFrame:
    """Recall and precision of the built and the supplied lexicon for each truth, always six rows."""
    lexicons = ("built", "supplied")
    readings = [F.struct(F.lit(name).alias("lexicon"), reading(F.col(f"polarity_{name}")).alias("read")) for name in lexicons]
    judged = truths.join(compared, "post_id", "left").select("truth", F.inline(F.array(*readings)))
    counts = judged.groupBy("lexicon", "truth").agg(
        F.count(F.lit(1)).alias("n_posts"), *[F.count(F.when(F.col("read") == truth, 1)).alias(f"n_{truth}") for truth in TRUTHS]
    )
    every = truths.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, lexicons))).alias("lexicon"))
    every = every.select("lexicon", F.explode(F.array(*map(F.lit, TRUTHS))).alias("truth"))
    table = every.join(counts, ["lexicon", "truth"], "left").na.fill(0)

    def own(column) -> Column:
        return F.coalesce(*[F.when(F.col("truth") == truth, column(truth)) for truth in TRUTHS])

    right = own(lambda truth: F.col(f"n_{truth}"))
    read_so = own(lambda truth: F.sum(f"n_{truth}").over(Window.partitionBy("lexicon")))
    return table.select(
        "lexicon", "truth", "n_posts", "n_positive", "n_neutral", "n_negative",
        F.try_divide(right, F.col("n_posts")).alias("recall"), F.try_divide(right, read_so).alias("precision"),
    )


def tune_lexicon(lexicon: DataFrame, adjectives: DataFrame, truths: DataFrame) -> DataFrame:
    """The lexicon with scores corrected from judged posts, and new terms that only those posts use.

    A term's tuned score is the mean reading of the judged posts that use it (1, 0 or -1), with its built score counted
    as ``PRIOR_POSTS`` more posts; a term without judged posts keeps its score. Columns: ``term``, ``built_score``,
    ``n_posts`` and ``tuned_score``.
    """
    sign = F.when(F.col("truth") == "positive", 1.0).when(F.col("truth") == "negative", -1.0).otherwise(0.0)
    used = adjectives.filter("term <> ''").select("post_id", "term").distinct().join(truths, "post_id")
    used = used.groupBy("term").agg(F.count(F.lit(1)).alias("n_posts"), F.sum(sign).alias("balance"))
    both = lexicon.select("term", F.col("score").alias("built_score")).join(used, "term", "full_outer")
    n_posts, built = F.coalesce("n_posts", F.lit(0)), F.coalesce("built_score", F.lit(0.0))
    learned = (built * PRIOR_POSTS + F.col("balance")) / (n_posts + PRIOR_POSTS)
    return both.select("term", "built_score", n_posts.alias("n_posts"), F.coalesce(learned, built).alias("tuned_score"))
