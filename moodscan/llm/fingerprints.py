"""Short fingerprints of whole texts that tell how much of their wording two texts share.

Every shingle of five words is hashed once. The leading bits of the hash choose one of ``BINS`` bins, and a bin keeps its
smallest hash. An empty bin takes the value of a filled one: that which comes first in a random order of the bins that
belongs to the empty bin, so that texts with the same filled bins agree. Of each value only the lowest ``BITS`` bits are
stored, and the likeness of two fingerprints allows for bits that agree by chance. Built-in functions do all of the work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from moodscan.sources import store

WORDS = 5
BIN_BITS = 7
BINS = 1 << BIN_BITS
BITS = 8

_VALUE_BITS = 64 - BIN_BITS
# Larger than every hash of its bin, so that it comes last in the bin and stays its only value where the bin is empty.
_EMPTY = (1 << _VALUE_BITS) - 1
_KEPT = (1 << BITS) - 1


def _bin(value: Column) -> Column:
    return F.shiftright(value, _VALUE_BITS)


def _is_filled(value: Column) -> Column:
    return value.bitwiseAND(F.lit(_EMPTY)) != _EMPTY


def with_fingerprint(docs: DataFrame, text: str, name: str) -> DataFrame:
    """``docs`` with the fingerprint of column ``text`` as column ``name``: two hexadecimal digits for each bin.

    A text of fewer than five words has its whole word sequence as its only shingle. Null, empty and blank texts have an
    empty fingerprint. Upper and lower case and the kind of white space make no difference.
    """
    columns = [c for c in docs.columns if c != name]
    empties = F.array(*[F.lit((k << _VALUE_BITS) | _EMPTY) for k in range(-BINS // 2, BINS // 2)])
    none = F.array().cast("array<bigint>")

    def opens_bin(x: Column, k: Column) -> Column:
        return (k == 0) | (_bin(x) != _bin(F.get("_hashes", k - 1)))

    def borrowed(empty: Column) -> Column:
        order = F.transform("_filled", lambda x: F.xxhash64(_bin(x), _bin(empty)).bitwiseAND(~_KEPT).bitwiseOR(x.bitwiseAND(_KEPT)))
        return F.array_min(order)

    def digits(x: Column) -> Column:
        return F.lpad(F.hex(F.when(_is_filled(x), x).otherwise(borrowed(x)).bitwiseAND(_KEPT)), BITS // 4, "0")

    def shingle(word: Column, k: Column) -> Column:
        return F.xxhash64(word, *[F.get("_words", k + step) for step in range(1, WORDS)])

    # Steps are columns of their own: an expression written into a lambda would run again for every element.
    trimmed = F.btrim(F.lower(F.coalesce(F.col(text), F.lit(""))), F.lit(" \t\n\x0b\f\r"))
    split = F.when(trimmed != "", F.split(trimmed, r"[\x20\x09-\x0D]+")).otherwise(F.array().cast("array<string>"))
    words = docs.select(*columns, F.transform(split, lambda word: F.xxhash64(word)).alias("_words"))
    whole = F.slice("_words", 1, F.greatest(F.size("_words") - WORDS + 1, F.lit(1)))
    shingles = F.concat(F.transform(whole, shingle), empties)
    hashes = words.select(*columns, F.sort_array(F.when(F.size("_words") > 0, shingles).otherwise(none)).alias("_hashes"))
    bins = hashes.select(*columns, F.filter("_hashes", opens_bin).alias("_bins"))
    filled = bins.select(*columns, "_bins", F.filter("_bins", _is_filled).alias("_filled"))
    packed = F.when(F.size("_filled") > 0, F.array_join(F.transform("_bins", digits), "")).otherwise("")
    return filled.select(*columns, packed.alias(name))


def likeness(one: Column, other: Column) -> Column:
    """Estimated Jaccard similarity of the shingles of two texts from their fingerprints, 0 to 1.

    Bins that differ still agree by chance once in ``2 ** BITS`` times, which is taken off. Texts without words are like
    each other and unlike all others. The standard error is at most 0.045.
    """
    width = BITS // 4
    same = F.filter(
        F.sequence(F.lit(0), F.lit(BINS - 1)),
        lambda k: F.substring(one, k * width + 1, F.lit(width)) == F.substring(other, k * width + 1, F.lit(width)),
    )
    chance = 1 / (1 << BITS)
    estimate = F.greatest((F.size(same) / BINS - chance) / (1 - chance), F.lit(0.0))
    return F.when(one == other, 1.0).when((one == "") | (other == ""), 0.0).otherwise(estimate)


def following(keys: DataFrame, key: str) -> DataFrame:
    """``keys`` (distinct values) with ``next``: the next smaller value, for the smallest one the largest.

    Values are dealt out by range, so each task orders its own range and only its first value goes to the one before.
    """
    ranged = keys.repartitionByRange(F.col(key).desc()).withColumn("_range", F.spark_partition_id())
    stored = store.save(ranged, store.new_run_dir(keys.sparkSession, "order"))
    firsts = stored.groupBy("_range").agg(F.max(key).alias("_first"))
    # One row for each range: the next range's first value, after the last range that of the first.
    onward = W.orderBy("_range")
    around = F.first("_first").over(onward.rowsBetween(W.unboundedPreceding, W.unboundedFollowing))
    edges = firsts.select("_range", F.coalesce(F.lead("_first").over(onward), around).alias("_edge"))
    inside = F.lead(key).over(W.partitionBy("_range").orderBy(F.col(key).desc()))
    return stored.withColumn("_inside", inside).join(F.broadcast(edges), "_range").select(
        *keys.columns, F.coalesce("_inside", "_edge").alias("next")
    )


def compare_edited(docs: DataFrame) -> DataFrame:
    """Fingerprint every document of ``docs`` (``doc_id``, ``text``) and the same text with a new last third.

    The last third is replaced by as many first characters of the next document in descending order of ``doc_id``; the
    first document follows the last. Columns: ``doc_id``, ``n_chars``, ``edited`` (text), ``fingerprint``,
    ``edited_fingerprint`` and the likeness of the document to its edited text (``near_edited``) and to the next document
    (``near_next``). Null text is empty. Null ids come last in the order. Of rows that repeat an id, each has its own
    result, and the one before them is followed by the smallest text.
    """
    # Null ids become the smallest number, which also keeps them in the joins. Both joins read the same columns of the
    # fingerprinted texts, so that Spark makes and shuffles these once.
    no_id = F.lit(-(1 << 63))
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), no_id).alias("_key"), F.coalesce("text", F.lit("")).alias("text"))
    third = F.floor(F.length("text") / 3).cast("int")
    order = following(texts.groupBy("_key").agg(F.max(third).alias("_share")), "_key")
    marked = with_fingerprint(texts, "text", "fingerprint")
    heads = (
        marked.join(order.select(F.col("_key").alias("_before"), "_share", F.col("next").alias("_key")), "_key")
        .groupBy(F.col("_before").alias("_key"))
        .agg(F.min(F.struct(F.left("text", F.col("_share")).alias("head"), "fingerprint")).alias("_next"))
    )
    edited = F.concat(F.left("text", F.length("text") - third), F.left(F.col("_next.head"), third))
    joined = marked.join(heads, "_key").select(
        F.nullif("_key", no_id).alias("doc_id"),
        F.length("text").cast("long").alias("n_chars"),
        edited.alias("edited"),
        "fingerprint",
        F.col("_next.fingerprint").alias("_next"),
    )
    both = with_fingerprint(joined, "edited", "edited_fingerprint")
    return both.select(
        "doc_id",
        "n_chars",
        "edited",
        "fingerprint",
        "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("_next")).alias("near_next"),
    )
