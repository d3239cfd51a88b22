"""Part-of-speech tagging with a counted back-off model.

The model is a table ``(level string, key string, tag string, n bigint)`` holding, for each context key, the most
frequent tag in a tagged corpus (ties to the smaller tag in byte order). A token is tagged by the first level
with a row, in this order:

1. ``prev_word``: previous token, a space, token (``<s>`` before the first token);
2. ``word_next``: token, a space, next token (``</s>`` after the last);
3. ``word``: the token;
4. ``suffix3`` and 5. ``suffix2``: its last three or two characters;

otherwise ``NN``. The two pair levels keep only keys seen at least twice.

Neighbours are read from the token array of each post or line, so tagging needs no window and no shuffle: every
look-up is a left join against one model level, broadcast when that level is proven small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodscan.functions.text import split_white_space, suffix
from moodscan.operators.sizing import BROADCAST_BYTE_LIMIT, BROADCAST_ROW_LIMIT, small_side

LEVEL_ORDER = ("prev_word", "word_next", "word", "suffix3", "suffix2")
PAIR_LEVELS = ("prev_word", "word_next")
# An extra level of stored taggers: for a word, the previous words after which it has its usual tag, between spaces.
USUAL_AFTER = "usual_after"
DEFAULT_TAG = "NN"
START, END = "<s>", "</s>"

_WORD_TAG = r"^(.+)_([^_]+)$"
_ANY_SPLIT = r"^(.*)_([^_]*)$"


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per line id (rows sharing a line id are copies)."""
    return lines.dropDuplicates(["line_id"])


def tagged_text_tokens(lines: DataFrame) -> DataFrame:
    """Split pre-tagged lines into ``(line_id, idx, word, tag)``; a piece without ``_`` has a NULL tag."""
    pieces = split_white_space(F.col("tagged_text"))
    return (
        lines.select("line_id", F.posexplode(pieces).alias("idx", "piece"))
        .select(
            "line_id",
            F.col("idx").cast("bigint").alias("idx"),
            F.when(F.col("piece").contains("_"), F.regexp_extract("piece", _ANY_SPLIT, 1))
            .otherwise(F.col("piece"))
            .alias("word"),
            F.when(F.col("piece").contains("_"), F.regexp_extract("piece", _ANY_SPLIT, 2)).alias("tag"),
            "piece",
        )
    )


def quarantine_tagged_lines(lines: DataFrame) -> DataFrame:
    """Tokens that cannot train the model (no_tag, empty_word, lower_tag) and empty lines (empty_line)."""
    tokens = tagged_text_tokens(lines)
    reason = (
        F.when(F.col("tag").isNull() | (F.col("tag") == ""), F.lit("no_tag"))
        .when(F.col("word") == "", F.lit("empty_word"))
        .when(F.regexp_like("tag", F.lit(r"\p{Ll}")), F.lit("lower_tag"))
    )
    bad_tokens = tokens.select("line_id", "idx", F.col("piece").alias("token"), reason.alias("reason")).filter(
        F.col("reason").isNotNull()
    )
    blank = F.col("tagged_text").isNull() | (F.size(split_white_space(F.col("tagged_text"))) == 0)
    empty = lines.filter(blank).select(
        "line_id",
        F.lit(None).cast("bigint").alias("idx"),
        F.lit(None).cast("string").alias("token"),
        F.lit("empty_line").alias("reason"),
    )
    return bad_tokens.unionByName(empty)


def training_tokens(lines: DataFrame) -> DataFrame:
    """Usable training tokens ``(line_id, idx, word, tag, prev, next)``.

    Pieces without an underscore, with an empty word or an empty tag are dropped first; the word is lower-cased
    and the tag kept as written; ``idx``, ``prev`` and ``next`` refer to the remaining tokens of the line.
    """
    kept = F.transform(
        F.filter(split_white_space(F.col("tagged_text")), lambda p: F.regexp_like(p, F.lit(_WORD_TAG))),
        lambda p: F.struct(
            F.lower(F.regexp_extract(p, _WORD_TAG, 1)).alias("word"), F.regexp_extract(p, _WORD_TAG, 2).alias("tag")
        ),
    )
    return (
        lines.select("line_id", kept.alias("_toks"))
        .select("line_id", "_toks", F.posexplode("_toks").alias("idx", "_t"))
        .select(
            "line_id",
            F.col("idx").cast("bigint").alias("idx"),
            F.col("_t.word").alias("word"),
            F.col("_t.tag").alias("tag"),
            F.coalesce(F.get("_toks", F.col("idx") - 1).getField("word"), F.lit(START)).alias("prev"),
            F.coalesce(F.get("_toks", F.col("idx") + 1).getField("word"), F.lit(END)).alias("next"),
        )
    )


def context_keys(token: F.Column, prev: F.Column, nxt: F.Column) -> list[tuple[str, F.Column]]:
    """The look-up key of each model level for a token and its neighbours, in back-off order."""
    return [
        ("prev_word", F.concat_ws(" ", prev, token)),
        ("word_next", F.concat_ws(" ", token, nxt)),
        ("word", token),
        ("suffix3", suffix(token, 3)),
        ("suffix2", suffix(token, 2)),
    ]


def tag_counts(tokens: DataFrame) -> DataFrame:
    """Counts per ``(level, key, tag)`` over training tokens; combined map-side before the shuffle."""
    keys = F.explode(
        F.array(*[F.struct(F.lit(level).alias("level"), key.alias("key")) for level, key in
                  context_keys(F.col("word"), F.col("prev"), F.col("next"))])
    )
    return (
        tokens.select(keys.alias("_k"), "tag")
        .groupBy(F.col("_k.level").alias("level"), F.col("_k.key").alias("key"), "tag")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def select_model(counts: DataFrame) -> DataFrame:
    """The most frequent tag per ``(level, key)``, ties to the smaller tag; pair keys need ``n >= 2``.

    The winner is the minimum of ``(-n, tag)``: an aggregate, not a window, so it is also combined map-side. Counts of pairs
    that are too low are dropped before it, since most pairs occur once.
    """
    best = F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("tag").alias("tag"))).alias("_b")
    return (
        counts.filter(~F.col("level").isin(*PAIR_LEVELS) | (F.col("n") >= 2))
        .groupBy("level", "key")
        .agg(best)
        .select("level", "key", F.col("_b.tag").alias("tag"), (-F.col("_b.neg_n")).alias("n"))
    )


def telling_rows(model: DataFrame) -> DataFrame:
    """The rows of a counted model that can change a tag; tagging with them alone gives the same tags.

    Most pairs of words only repeat the tag that the word has anyway. A row for a word and the next one is left out if it
    does, and one for a word and the previous one if no row for the next one is left for that word either.
    """
    usual = model.filter("level = 'word'").select(F.col("key").alias("_word"), F.col("tag").alias("_usual"))
    word = F.when(F.col("level") == "prev_word", F.substring_index("key", " ", -1)).otherwise(F.substring_index("key", " ", 1))
    pairs = model.filter(F.col("level").isin(*PAIR_LEVELS)).withColumn("_word", word).join(usual, "_word", "left")
    differs = ~F.col("tag").eqNullSafe(F.col("_usual"))
    by_next = pairs.filter((F.col("level") == "word_next") & differs)
    varied = by_next.select("_word").distinct().withColumn("_varied", F.lit(True))
    by_previous = pairs.filter("level = 'prev_word'").join(varied, "_word", "left").filter(differs | F.col("_varied"))
    rest = model.filter(~F.col("level").isin(*PAIR_LEVELS))
    return rest.unionByName(by_next.select(model.columns)).unionByName(by_previous.select(model.columns))


def adjective_rows(model: DataFrame) -> DataFrame:
    """The rows of a counted model that can change whether a token is tagged ``JJ``; every other tag is given as ``NN``.

    Scoring asks no more of a tag, and needs far fewer pairs of words for it.
    """
    return telling_rows(model.withColumn("tag", F.when(F.col("tag") == "JJ", "JJ").otherwise(DEFAULT_TAG)))


def gather_usual_pairs(rows: DataFrame, max_bytes: int = BROADCAST_BYTE_LIMIT) -> DataFrame:
    """``rows`` with one ``usual_after`` row for each word instead of its ``prev_word`` rows that repeat its usual tag.

    Such pairs only keep the next word from changing the tag. They grow with the corpus and are by far the most rows; as
    lists they stay small enough to broadcast for long. If the lists exceed ``max_bytes``, the rows stay as they are.
    """
    usual = rows.filter("level = 'word'").select(F.col("key").alias("_word"), F.col("tag").alias("_usual"))
    pairs = rows.filter("level = 'prev_word'").withColumn("_word", F.substring_index("key", " ", -1)).join(usual, "_word", "left")
    repeats = F.col("tag").eqNullSafe(F.col("_usual"))
    previous = F.substring_index("key", " ", 1)
    size = pairs.filter(repeats).agg(F.sum(F.octet_length(previous) + 1)).first()[0]
    if (size or 0) > max_bytes:
        return rows
    listed = F.concat(F.lit(" "), F.array_join(F.collect_list(previous), " "), F.lit(" "))
    lists = pairs.filter(repeats).groupBy(F.col("_word").alias("key")).agg(listed.alias("tag"), F.sum("n").alias("n"))
    others = rows.filter("level <> 'prev_word'").unionByName(pairs.filter(~repeats).select(rows.columns))
    return others.unionByName(lists.select(F.lit(USUAL_AFTER).alias("level"), "key", "tag", "n"))


def without_told_words(rows: DataFrame) -> DataFrame:
    """``rows`` without the words whose tag their last characters tell anyway; tagging with the rest gives the same tags."""
    endings = {"suffix3": 3, "suffix2": 2}
    words = rows.filter("level = 'word'")
    for level, length in endings.items():
        side = rows.filter(F.col("level") == level).select(F.col("key").alias(f"_key_{level}"), F.col("tag").alias(f"_tag_{level}"))
        words = words.join(side, suffix(F.col("key"), length) == F.col(f"_key_{level}"), "left")
    told = F.coalesce(*[f"_tag_{level}" for level in endings], F.lit(DEFAULT_TAG))
    return rows.filter("level <> 'word'").unionByName(words.filter(F.col("tag") != told).select(rows.columns))


def fit_tag_model(lines: DataFrame) -> DataFrame:
    """Count the tag model from a tagged corpus."""
    return select_model(tag_counts(training_tokens(distinct_lines(lines))))


def broadcastable_levels(model: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> set[str]:
    """Model levels small enough to broadcast, from one job that counts rows and bytes per level (ten numbers)."""
    width = F.octet_length("key") + F.octet_length("tag")
    sizes = model.groupBy("level").agg(F.count(F.lit(1)).alias("n"), F.sum(width).alias("bytes")).collect()
    large = {row["level"] for row in sizes if row["n"] > max_rows or row["bytes"] > BROADCAST_BYTE_LIMIT}
    return {*LEVEL_ORDER, USUAL_AFTER} - large


def apply_tag_model(
    tokens: DataFrame, model: DataFrame, token_col: str = "token", small_levels: set[str] | None = None
) -> DataFrame:
    """Add a ``tag`` column to tokens that carry ``prev`` and ``next`` neighbour columns.

    Each level is a separate left join on a key that is unique within the level, so no row is multiplied; the
    first level with a match wins. A tag from the next word does not count after a word in the ``usual_after`` list. Levels in ``small_levels`` (by default those whose row count is checked to be
    small) are broadcast; large pair levels fall back to a shuffled join, where adaptive execution splits
    skewed keys.
    """
    if small_levels is None:
        small_levels = broadcastable_levels(model)
    out = tokens
    keys = context_keys(F.col(token_col), F.col("prev"), F.col("next"))
    for level, key in [*keys, (USUAL_AFTER, F.col(token_col))]:
        side = model.filter(F.col("level") == level).select(
            F.col("key").alias(f"_key_{level}"), F.col("tag").alias(f"_tag_{level}")
        )
        if level in small_levels:
            side = F.broadcast(side)
        out = out.join(side, key == F.col(f"_key_{level}"), "left").drop(f"_key_{level}")
    tags = {level: F.col(f"_tag_{level}") for level in LEVEL_ORDER}
    by_next, usual_after = tags["word_next"], F.col(f"_tag_{USUAL_AFTER}")
    usual = by_next.isNotNull() & F.coalesce(usual_after.contains(F.concat(F.lit(" "), F.col("prev"), F.lit(" "))), F.lit(False))
    tags["word_next"] = F.when(~usual, by_next)
    return out.withColumn("tag", F.coalesce(*tags.values(), F.lit(DEFAULT_TAG))).drop(
        *[f"_tag_{level}" for level in (*LEVEL_ORDER, USUAL_AFTER)]
    )


def tag_distribution(corpus_tokens: DataFrame, post_tags: DataFrame) -> DataFrame:
    """Tag counts and shares in the training corpus and in the tagged posts."""
    both = corpus_tokens.select(F.lit("corpus").alias("source"), "tag").unionByName(
        post_tags.select(F.lit("posts").alias("source"), "tag")
    )
    counts = both.groupBy("source", "tag").agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy("source"))
    return counts.select("source", "tag", "n", (F.col("n") / total).alias("share"))


def tagger_accuracy(lines: DataFrame, is_training: F.Column) -> DataFrame:
    """Fit on training lines, tag the other lines' tokens with their own context, and score the tags.

    Returns one row per subset (all, known, unknown), where unknown tokens are words never seen in training.
    """
    distinct = distinct_lines(lines)
    train = distinct.filter(is_training)
    test = distinct.filter(~is_training)
    model = select_model(tag_counts(training_tokens(train)))
    seen = training_tokens(train).select("word").distinct().withColumn("_seen", F.lit(True))
    predicted = apply_tag_model(
        training_tokens(test).withColumnRenamed("tag", "gold"), model, token_col="word"
    ).join(small_side(seen), "word", "left")
    per_subset = predicted.select(
        F.explode(
            F.array(
                F.lit("all"), F.when(F.col("_seen").isNotNull(), F.lit("known")).otherwise(F.lit("unknown"))
            )
        ).alias("subset"),
        (F.col("tag") == F.col("gold")).alias("correct"),
    )
    spark = lines.sparkSession
    subsets = spark.createDataFrame([("all",), ("known",), ("unknown",)], "subset string")
    stats = per_subset.groupBy("subset").agg(
        F.count(F.lit(1)).alias("n_tokens"), F.count(F.when(F.col("correct"), 1)).alias("n_correct")
    )
    return subsets.join(stats, "subset", "left").select(
        "subset",
        F.coalesce("n_tokens", F.lit(0)).cast("bigint").alias("n_tokens"),
        F.coalesce("n_correct", F.lit(0)).cast("bigint").alias("n_correct"),
        F.try_divide(F.col("n_correct").cast("double"), F.nullif(F.col("n_tokens"), F.lit(0))).alias("accuracy"),
    )
