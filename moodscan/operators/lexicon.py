"""Sentiment lexicon: raw sense lines to per-term means, five-level quantisation and the pruned lexicon.

Rules kept from the original lexicon builder:

* term aliases are split on ``#`` (not on spaces), and a fragment is kept only when it is longer than two
  characters *before* cleaning, so ``ok#1 up#1 x#1`` yields ``up`` only;
* cleaning deletes every ASCII digit and then removes surrounding spaces; case is unchanged;
* the mean per term counts neutral senses;
* the mean is quantised to 1, 0.5, -0.5 or -1 and zero levels and one-character terms are pruned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodscan.functions.moods import quantise
from moodscan.functions.numbers import parse_finite

LEVELS = (-1.0, -0.5, 0.5, 1.0)


def parse_sense_lines(lines: DataFrame) -> DataFrame:
    """Classify each raw line as blank, comment, data or malformed and type the fields of data lines.

    A data line has, split on tab, finite numbers in fields 1 and 2 and a field 3; extra fields are ignored.
    """
    fields = F.split(F.col("line"), "\t")
    pos = parse_finite(F.get(fields, 1))
    neg = parse_finite(F.get(fields, 2))
    kind = (
        F.when(F.regexp_like(F.col("line"), F.lit(r"^[ \t\r]*\z")), F.lit("blank"))
        .when(F.col("line").startswith("#"), F.lit("comment"))
        .when(pos.isNotNull() & neg.isNotNull() & (F.size(fields) >= 4), F.lit("data"))
        .otherwise(F.lit("malformed"))
    )
    return (
        lines.select("line_id", "line", kind.alias("kind"), fields.alias("_f"), pos.alias("_p"), neg.alias("_n"))
        .select(
            "line_id",
            "kind",
            F.when(F.col("kind") == "data", F.get("_f", 0)).alias("synset_id"),
            F.when(F.col("kind") == "data", F.col("_p")).alias("pos_score"),
            F.when(F.col("kind") == "data", F.col("_n")).alias("neg_score"),
            F.when(F.col("kind") == "data", F.get("_f", 3)).alias("terms"),
            "line",
        )
    )


def data_senses(lines: DataFrame) -> DataFrame:
    """Only the usable data lines, with typed fields."""
    return parse_sense_lines(lines).filter(F.col("kind") == "data").drop("kind", "line")


def quarantine_sense_lines(lines: DataFrame) -> DataFrame:
    """Malformed lines with the reason the build cannot use them, so the file can be fixed."""
    fields = F.split(F.col("line"), "\t")
    return (
        parse_sense_lines(lines)
        .filter(F.col("kind") == "malformed")
        .select(
            "line_id",
            F.when(F.size(fields) < 4, F.lit("missing_field")).otherwise(F.lit("bad_score")).alias("reason"),
            "line",
        )
    )


def sense_terms(senses: DataFrame) -> DataFrame:
    """One row per kept alias fragment of each data sense: ``(line_id, term, net)``; repeated lines repeat."""
    fragment = F.explode(F.split(F.col("terms"), "#")).alias("fragment")
    return (
        senses.select("line_id", (F.col("pos_score") - F.col("neg_score")).alias("net"), fragment)
        .filter(F.length("fragment") > 2)
        .select("line_id", F.trim(F.regexp_replace("fragment", "[0-9]", "")).alias("term"), "net")
    )


def term_means(terms: DataFrame) -> DataFrame:
    """Mean net score per byte-equal term over all its aliases, neutral ones included."""
    return terms.groupBy("term").agg(F.avg("net").alias("mean_net"), F.count(F.lit(1)).alias("n_senses"))


def term_levels(means: DataFrame) -> DataFrame:
    """Five-level quantisation of each mean, before pruning; ``kept`` marks terms that enter the lexicon."""
    level = quantise(F.col("mean_net"))
    return means.select(
        "term",
        "mean_net",
        level.alias("level"),
        ((level != 0.0) & (F.length("term") > 1)).alias("kept"),
    )


def build_lexicon(lines: DataFrame) -> DataFrame:
    """Raw sense lines to the lexicon ``(term string, score double)``: one row per kept term."""
    levels = term_levels(term_means(sense_terms(data_senses(lines))))
    return levels.filter("kept").select("term", F.col("level").alias("score"))


def ambiguous_terms(terms: DataFrame) -> DataFrame:
    """Terms whose senses disagree in sign, with the number of senses leaning each way."""
    return (
        terms.groupBy("term")
        .agg(
            F.count(F.when(F.col("net") > 0, 1)).alias("n_pos"),
            F.count(F.when(F.col("net") < 0, 1)).alias("n_neg"),
            F.count(F.when(F.col("net") == 0, 1)).alias("n_neutral"),
            F.avg("net").alias("mean_net"),
        )
        .filter((F.col("n_pos") >= 1) & (F.col("n_neg") >= 1))
    )


def sense_duplicates(senses: DataFrame) -> DataFrame:
    """Synset ids with more than one data line: repeated (one variant) or conflicting (several)."""
    variant = F.struct("pos_score", "neg_score", "terms")
    return (
        senses.groupBy("synset_id")
        .agg(F.count(F.lit(1)).alias("n_lines"), F.count_distinct(variant).alias("n_variants"))
        .filter(F.col("n_lines") > 1)
        .withColumn(
            "status", F.when(F.col("n_variants") == 1, F.lit("repeated")).otherwise(F.lit("conflicting"))
        )
    )


def lexicon_profile(lexicon: DataFrame) -> DataFrame:
    """Term counts and length range per score level and phrase flag."""
    return lexicon.groupBy("score", F.col("term").contains("_").alias("is_phrase")).agg(
        F.count(F.lit(1)).alias("n_terms"),
        F.min(F.length("term")).alias("min_len"),
        F.max(F.length("term")).alias("max_len"),
    )


def usable_supplied(terms: DataFrame) -> DataFrame:
    """A user-supplied lexicon's usable rows, unchanged: non-empty term and a score that is not NULL or NaN.

    Repeated terms stay repeated, because scoring counts every lexicon row.
    """
    ok = F.col("term").isNotNull() & (F.col("term") != "") & F.col("score").isNotNull() & ~F.isnan("score")
    return terms.filter(ok).select("term", "score")


UNUSABLE_REASONS = ("empty_term", "no_score")


def quarantine_supplied(terms: DataFrame) -> DataFrame:
    """Rows of a supplied lexicon that scoring cannot use or that look suspicious, one row per reason."""
    repeats = terms.groupBy("term").agg(F.count(F.lit(1)).alias("_rows"))
    score = F.col("score")
    checks = [
        ("empty_term", F.col("term") == ""),
        ("no_score", score.isNull() | F.isnan(score)),
        ("odd_score", (F.abs(score) < float("inf")) & ~score.isin(*LEVELS)),
        ("padded", F.col("term") != F.trim(F.col("term"), F.lit(" \t\n\r\f\u000b"))),
        ("upper_case", F.col("term") != F.lower(F.col("term"))),
        ("repeated", F.col("_rows") > 1),
    ]
    reasons = F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]), lambda r: r.isNotNull()
    )
    return (
        terms.join(repeats, "term", "left")
        .select("term", "score", F.explode(reasons).alias("reason"))
    )


def lexicon_diff(built: DataFrame, supplied: DataFrame) -> DataFrame:
    """Terms only in one lexicon, or in both with different scores; supplied repeats are summed."""
    sup = supplied.groupBy("term").agg(
        F.sum("score").alias("supplied_score"), F.count(F.lit(1)).alias("supplied_rows")
    )
    both = built.select("term", F.col("score").alias("built_score")).join(sup, "term", "full_outer")
    status = (
        F.when(F.col("supplied_rows").isNull(), F.lit("only_built"))
        .when(F.col("built_score").isNull(), F.lit("only_supplied"))
        .when(~F.col("built_score").eqNullSafe(F.col("supplied_score")), F.lit("changed"))
    )
    return both.select(
        "term",
        status.alias("status"),
        "built_score",
        "supplied_score",
        F.coalesce("supplied_rows", F.lit(0)).cast("bigint").alias("supplied_rows"),
    ).filter(F.col("status").isNotNull())
