"""Multi-word lexicon terms, whose words are joined by underscores, found in the tokens of posts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodscan.functions.text import token_array
from moodscan.operators.sizing import small_side


def lexicon_phrases(lexicon: DataFrame) -> DataFrame:
    """``(words, term, score)`` of every term with an underscore and no empty part."""
    words = F.split("term", "_")
    return lexicon.select(words.alias("words"), "term", "score").filter((F.size("words") > 1) & ~F.array_contains("words", ""))


def phrase_matches(posts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """``(post_id, idx, term, score)`` wherever consecutive tokens of a post equal the words of a phrase.

    An index of first words says which phrase lengths may start at a token. Only such runs of tokens are formed, and each
    meets the phrases on all of its words, so a common first word doesn't pair with every phrase that begins with it.
    """
    phrases = lexicon_phrases(lexicon)
    longest = phrases.agg(F.max(F.size("words"))).first()[0] or 2
    lengths = phrases.groupBy(F.get("words", F.lit(0)).alias("first")).agg(F.collect_set(F.size("words")).alias("lengths"))
    tokens = posts.select("post_id", token_array(F.col("content")).alias("_toks"))
    # Each token with those that a phrase may still need, not with its whole post.
    starts = tokens.select(
        "post_id", F.posexplode(F.transform("_toks", lambda _, k: F.slice("_toks", k + 1, F.lit(longest)))).alias("idx", "ahead")
    )
    runs = (
        starts.join(small_side(lengths), F.get("ahead", F.lit(0)) == F.col("first"))
        .select("post_id", F.col("idx").cast("long").alias("idx"), "ahead", F.explode("lengths").alias("length"))
        .filter(F.size("ahead") >= F.col("length"))
        .select("post_id", "idx", F.slice("ahead", F.lit(1), F.col("length")).alias("words"))
    )
    return runs.join(small_side(phrases), "words").select("post_id", "idx", "term", "score")
