"""Words that a user probably meant when a searched word occurs in no post."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodscan.functions.text import token_array
from moodscan.operators.search import query_guard
from moodscan.operators.sizing import small_side
from moodscan.sources import store


def _without(word: Column, first: Column, length: int) -> tuple[Column, Column]:
    """What stands before and after ``length`` characters of ``word`` from position ``first`` (from 0)."""
    return F.left(word, first), F.substr(word, first + 1 + length)


def suggest_words(originals: DataFrame, requests: DataFrame) -> DataFrame:
    """One row per word of an accepted request that no original post holds, with the best word one character away.

    Words one character apart are equal but for a gap: each word of the posts is keyed by what surrounds each of its
    characters, and a missing word by what surrounds a character replaced or inserted at each place. So only words that
    are close meet, instead of every missing word with every word. Words much longer than any missing one are not keyed.
    """
    folder = store.new_run_dir(originals.sparkSession, "suggestions")
    tokens = originals.select(F.explode(F.array_distinct(token_array(F.col("content")))).alias("token"))
    known = store.save(tokens.groupBy("token").agg(F.count(F.lit(1)).alias("n_posts")), f"{folder}/known")
    asked = query_guard(requests).filter("query_ok").select(F.explode(F.array_distinct("tokens")).alias("word"))
    asked = asked.groupBy("word").agg(F.count(F.lit(1)).alias("n_requests"))
    missing = store.save(asked.join(known, F.col("word") == F.col("token"), "left_anti"), f"{folder}/missing")
    longest = missing.agg(F.max(F.length("word"))).first()[0] or 0

    word, size = F.col("word"), F.length("word")
    replaced = F.transform(F.sequence(F.lit(0), size - 1), lambda k: F.xxhash64(*_without(word, k, 1)))
    inserted = F.transform(F.sequence(F.lit(0), size), lambda k: F.xxhash64(*_without(word, k, 0)))
    gaps = small_side(missing.select("word", F.explode(F.concat(replaced, inserted)).alias("gap")))
    token = F.col("token")
    around = F.transform(F.sequence(F.lit(0), F.length(token) - 1), lambda k: F.xxhash64(*_without(token, k, 1)))
    keyed = known.filter(F.length(token) <= longest + 1).select("token", "n_posts", F.explode(around).alias("gap"))
    close = keyed.join(gaps, "gap").filter(F.levenshtein("word", "token") == 1).select("word", "token", "n_posts")

    shorter = F.transform(F.sequence(F.lit(0), size - 1), lambda k: F.concat(*_without(word, k, 1)))
    shorter = small_side(missing.select("word", F.explode(F.array_distinct(shorter)).alias("token")))
    close = close.unionByName(known.join(shorter, "token").select("word", "token", "n_posts")).distinct()
    best = close.groupBy("word").agg(
        F.count(F.lit(1)).alias("n_candidates"), F.min(F.struct((-F.col("n_posts")).alias("rank"), "token")).alias("best")
    )
    return missing.join(best, "word", "left").select(
        "word",
        "n_requests",
        F.coalesce("n_candidates", F.lit(0)).alias("n_candidates"),
        F.col("best.token").alias("suggestion"),
        F.coalesce(-F.col("best.rank"), F.lit(0)).alias("n_posts"),
    )
