"""Post tokens, adjective extraction and lexicon scoring.

Scoring rules kept from the original analyser: only tokens tagged exactly ``JJ`` count (never ``JJR``/``JJS``);
the token loses apostrophes, periods, colons, exclamation marks, backticks, semicolons and asterisks; every
occurrence counts, with no negation or stemming; posts without a matched adjective get no row, and a post whose
scores cancel keeps polarity 0.

Every step after tokenisation is narrow or a broadcast join, so the final per-post sum reuses the ``post_id``
partitioning of the cleaned posts table and needs no further shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodscan.functions.text import split_white_space, strip_punctuation, token_array
from moodscan.operators import tagging


def tokens_with_context(posts: DataFrame) -> DataFrame:
    """``(post_id, idx, token, prev, next)`` for every token of every post; ``<s>``/``</s>`` at the edges."""
    tokens, size = F.col("_toks"), F.size("_toks")
    previous = F.slice(F.concat(F.array(F.lit(tagging.START)), tokens), F.lit(1), size)
    following = F.slice(F.concat(tokens, F.array(F.lit(tagging.END))), F.lit(2), size)
    around = F.arrays_zip(tokens.alias("token"), previous.alias("prev"), following.alias("next"))
    return (
        posts.select("post_id", token_array(F.col("content")).alias("_toks"))
        .select("post_id", F.posexplode(around).alias("idx", "_t"))
        .select("post_id", F.col("idx").cast("bigint").alias("idx"), "_t.token", "_t.prev", "_t.next")
    )


def post_tokens(posts: DataFrame) -> DataFrame:
    """Lower-case word, hashtag, mention, link and punctuation tokens of each post with their positions."""
    return tokens_with_context(posts).select("post_id", "idx", "token")


def tag_posts(posts: DataFrame, model: DataFrame) -> DataFrame:
    """Tag every token of every post with the counted model's back-off order."""
    return tagging.apply_tag_model(tokens_with_context(posts), model).select("post_id", "idx", "token", "tag")


def adjective_terms(tagged: DataFrame) -> DataFrame:
    """One row per ``JJ`` occurrence: ``(post_id, idx, term)``; terms that become empty are kept."""
    return tagged.filter(F.col("tag") == "JJ").select(
        "post_id", "idx", strip_punctuation(F.col("token")).alias("term")
    )


def scorable_tokens(tokens: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Tokens whose cleaned form is a lexicon term: the only tokens that can add to a polarity.

    A token's tag depends only on its own row (token and neighbours), so tagging just these rows gives the same
    scores as tagging every token, while the tag-model joins see a small fraction of the token table. The
    lexicon side is a semi-join key set and is broadcast when ``lexicon`` carries its size-checked hint.
    """
    terms = lexicon.select(F.col("term").alias("_term"))
    return tokens.join(terms, strip_punctuation(F.col("token")) == F.col("_term"), "left_semi")


def lexicon_term_scores(tokens: DataFrame, model: DataFrame, lexicon: DataFrame, small_levels=None) -> DataFrame:
    """``term_scores`` computed by tagging only the scorable tokens (same rows as tagging all tokens)."""
    tagged = tagging.apply_tag_model(scorable_tokens(tokens, lexicon), model, small_levels=small_levels)
    return term_scores(adjective_terms(tagged), lexicon)


def term_scores(adjectives: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Occurrences whose term is in the lexicon, with the score (one row per lexicon row that matches).

    ``lexicon`` is expected to carry a broadcast hint from its loader when its size is checked; broadcasting
    also keeps hot words (Zipf head) from piling onto one shuffle partition.
    """
    return adjectives.join(lexicon.select("term", "score"), "term", "inner").select(
        "post_id", "idx", "term", "score"
    )


def post_polarity(scores: DataFrame) -> DataFrame:
    """Polarity per post: the sum of matched scores and the number of matched occurrences."""
    return scores.groupBy("post_id").agg(
        F.sum("score").alias("polarity"), F.count(F.lit(1)).alias("n_terms")
    )


def polarity_ignoring(scores: DataFrame, words: Sequence[str]) -> DataFrame:
    """Polarity per post without the terms among ``words`` (in any case), and how many matches were left out.

    Posts without another match have no row.
    """
    ignored = F.col("term").isin([word.lower() for word in words]) if words else F.lit(False)
    return scores.groupBy("post_id").agg(
        F.sum(F.when(~ignored, F.col("score"))).alias("polarity"), F.count(F.when(ignored, 1)).alias("n_ignored")
    ).filter(F.col("polarity").isNotNull())


def score_posts(posts: DataFrame, polarity: DataFrame) -> DataFrame:
    """Scored posts ``(post_id, date_label, content, polarity)``: inner join of posts and polarities."""
    return posts.select("post_id", "date_label", "content").join(
        polarity.select("post_id", "polarity"), "post_id", "inner"
    )


def score_pretagged_lines(lines: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Polarity per line of an already tagged corpus, from its ``_jj`` tokens (case-insensitive tag)."""
    pieces = split_white_space(F.lower(F.col("tagged_text")))
    return (
        lines.select("line_id", F.explode(pieces).alias("piece"))
        .filter(F.col("piece").endswith("_jj"))
        .select("line_id", strip_punctuation(F.expr("left(piece, length(piece) - 3)")).alias("term"))
        .join(lexicon.select("term", "score"), "term", "inner")
        .groupBy("line_id")
        .agg(F.sum("score").alias("polarity"))
    )
