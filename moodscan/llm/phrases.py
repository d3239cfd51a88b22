"""Phrases whose words stand together more often than chance, counted exactly in mergeable quotient filters.

Every block of text is stored as numbers of its own word list. The word lists of all blocks give the frequent words,
which are numbered from 1; each block gets the numbers of its own words back, so no task holds all words. A phrase is
then one number made of its words' numbers. An invertible mix spreads these numbers evenly; their leading bits, the
quotient, choose a filter, which holds the remaining bits in full, in ascending order, each with its count. Filters of the
same quotient from all tasks are merged, and the mix is undone for the phrases that are frequent in all of them together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from moodscan.llm.texts import mixed, text_blocks, word_bounds
from moodscan.sources import store

_U64 = np.uint64
LONGEST = 3
BLOCK_BYTES = 4 << 20
# Phrases that a task counts before it hands on its filters, and phrases that one merge is planned for.
TASK_PHRASES = 2_000_000
MERGED_PHRASES = 3_000_000

# Blank and tab stand between words; the others also end a piece, which no phrase goes beyond.
_PIECE_ENDS = np.zeros(256, dtype=bool)
_PIECE_ENDS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_BREAKS = _PIECE_ENDS.copy()
_BREAKS[[0x20, 0x09]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def _encode_block(data: np.ndarray, bounds: np.ndarray) -> dict | None:
    """Word list of a block with counts, and its text as places in that list from 1, with 0 at the end of each piece."""
    starts, ends = word_bounds(data, bounds, _BREAKS)
    if not len(starts):
        return None
    # The words' bytes without the gaps, as an array of strings.
    letters = _LOWER[data[~_BREAKS[data]]]
    edges = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int32)
    found = pa.Array.from_buffers(pa.string(), len(starts), [None, pa.py_buffer(edges), pa.py_buffer(letters)]).dictionary_encode()
    places = found.indices.to_numpy().astype(np.int64) + 1
    # A word opens a piece if a separator or a new text lies before it.
    passed = np.cumsum(_PIECE_ENDS[data])[starts] + np.searchsorted(bounds, starts, side="right")
    opens = np.flatnonzero(np.diff(passed)) + 1
    kind = "<u2" if len(found.dictionary) < 1 << 16 else "<u4"
    return {
        "words": found.dictionary,
        "counts": np.bincount(places, minlength=len(found.dictionary) + 1)[1:],
        "stream": np.insert(places, opens, 0).astype(kind).tobytes(),
    }


def encode_blocks(docs: DataFrame) -> DataFrame:
    """The texts of ``docs`` (``text``, ``lang``) in blocks of one language: ``lang``, ``words``, ``counts``, ``stream``."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch["lang"].dictionary_encode()
            for k, lang in enumerate(langs.dictionary.to_pylist()):
                for data, bounds in text_blocks(batch["text"].filter(pa.compute.equal(langs.indices, k)), BLOCK_BYTES):
                    block = _encode_block(data, bounds)
                    if block:
                        words = pa.ListArray.from_arrays([0, len(block["words"])], block["words"])
                        counts = pa.ListArray.from_arrays([0, len(block["words"])], pa.array(block["counts"], pa.int64()))
                        columns = [pa.array([lang]), words, counts, pa.array([block["stream"]], pa.binary())]
                        yield pa.RecordBatch.from_arrays(columns, ["lang", "words", "counts", "stream"])

    texts = docs.select("text", F.coalesce("lang", F.lit("und")).alias("lang")).filter("text <> ''")
    return texts.mapInArrow(encode, "lang string, words array<string>, counts array<bigint>, stream binary")


def numbered(rows: DataFrame, name: str) -> DataFrame:
    """Stored ``rows`` with consecutive numbers from 1 as column ``name``."""
    placed = rows.select("*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1).alias("_at"))
    stored = store.save(placed, store.new_run_dir(rows.sparkSession, "numbered"))
    sizes = stored.groupBy("_part").agg(F.count("*").alias("_size"))
    # One row for each partition.
    before = F.sum("_size").over(W.orderBy("_part").rowsBetween(W.unboundedPreceding, -1))
    ahead = sizes.select("_part", F.coalesce(before, F.lit(0)).alias("_before"))
    return stored.join(F.broadcast(ahead), "_part").select(*rows.columns, (F.col("_before") + F.col("_at") + 1).alias(name))


class Packing:
    """Phrases of up to three words as numbers of ``3 * bits`` bits, mixed and cut into quotient and remainder.

    The first word's number is the high part, the other two the low part, so numbers of up to 32 bits need no more than
    64 in either. A phrase of two words has 0 for the first.
    """

    def __init__(self, bits: int, quotient_bits: int) -> None:
        if bits > 32:
            raise ValueError("more than four billion frequent words")
        self.bits = _U64(bits)
        self.rest = _U64(bits - quotient_bits)
        self.high_mask, self.low_mask = _U64((1 << bits) - 1), _U64((1 << 2 * bits) - 1)
        self.high_bytes, self.low_bytes = -(-(bits - quotient_bits) // 8), -(-2 * bits // 8)
        self.in_one = 3 * bits <= 64

    def _mix(self, high: np.ndarray, low: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        high = high ^ (mixed(low + _U64(1)) & self.high_mask)
        return high, low ^ (mixed(high ^ _U64(0x5DEECE66D)) & self.low_mask)

    def pack(self, first: np.ndarray, second: np.ndarray, third: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return self._mix(first, (second << self.bits) | third)

    def unpack(self, high: np.ndarray, low: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        low = low ^ (mixed(high ^ _U64(0x5DEECE66D)) & self.low_mask)
        high = high ^ (mixed(low + _U64(1)) & self.high_mask)
        return high, low >> self.bits, low & (self.high_mask)

    def summed(self, high: np.ndarray, low: np.ndarray, counts: np.ndarray | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Distinct phrases in ascending order with their counts; runs that are in order already are merged fast."""
        order = np.argsort((high << (self.bits + self.bits)) | low, kind="stable") if self.in_one else np.lexsort((low, high))
        high, low = high[order], low[order]
        new = np.ones(len(high), dtype=bool)
        new[1:] = (high[1:] != high[:-1]) | (low[1:] != low[:-1])
        at = np.flatnonzero(new)
        sums = np.diff(at, append=len(high)) if counts is None else np.add.reduceat(counts[order], at) if len(at) else counts
        return high[at], low[at], sums

    def filters(self, high: np.ndarray, low: np.ndarray) -> Iterator[dict]:
        """Count phrases into one filter for each quotient."""
        high, low, counts = self.summed(high, low, None)
        quotients, at = np.unique(high >> self.rest, return_index=True)
        rest = high & ((_U64(1) << self.rest) - _U64(1))
        for quotient, a, b in zip(quotients.tolist(), at.tolist(), [*at[1:].tolist(), len(high)], strict=True):
            yield {
                "quotient": quotient,
                "high": _narrow(rest[a:b], self.high_bytes),
                "low": _narrow(low[a:b], self.low_bytes),
                "counts": counts[a:b].astype(np.min_scalar_type(int(counts[a:b].max()))).tobytes(),
            }

    def merged(self, quotient: int, filters: Iterator[tuple[bytes, bytes, bytes]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Phrases and counts of filters that share a quotient."""
        high, low, counts = [], [], []
        for more_high, more_low, more_counts in filters:
            low.append(_widen(more_low, self.low_bytes))
            high.append(_widen(more_high, self.high_bytes) if self.high_bytes else np.zeros(len(low[-1]), dtype=_U64))
            counts.append(np.frombuffer(more_counts, dtype=f"<u{len(more_counts) // len(low[-1])}").astype(np.int64))
        top = _U64(quotient) << self.rest
        return self.summed(np.concatenate(high) | top, np.concatenate(low), np.concatenate(counts))


def _narrow(values: np.ndarray, width: int) -> bytes:
    return values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].tobytes()


def _widen(data: bytes, width: int) -> np.ndarray:
    wide = np.zeros((len(data) // width, 8), dtype=np.uint8)
    wide[:, :width] = np.frombuffer(data, dtype=np.uint8).reshape(-1, width)
    return wide.view("<u8").ravel()


def _phrases(ids: np.ndarray, packing: Packing) -> tuple[np.ndarray, np.ndarray]:
    """All phrases of two and of three words in a row of word numbers, where 0 breaks a phrase."""
    first, second, third = ids[:-2], ids[1:-1], ids[2:]
    threes = (first > 0) & (second > 0) & (third > 0)
    twos = (ids[:-1] > 0) & (ids[1:] > 0)
    start = np.concatenate([np.zeros(int(twos.sum()), dtype=_U64), first[threes]])
    middle = np.concatenate([ids[:-1][twos], second[threes]])
    return packing.pack(start, middle, np.concatenate([ids[1:][twos], third[threes]]))


def count_phrases(blocks: DataFrame, packing: Packing, min_count: int) -> DataFrame:
    """Phrases of frequent words that occur ``min_count`` times or more: ``ids`` (word numbers) and ``n``.

    ``blocks`` holds ``stream`` and ``places`` with ``numbers``, which say which of a block's words are frequent.
    """

    def shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        high, low, held = [], [], 0
        for batch in batches:
            for stream, places, numbers, size in zip(*(batch[c] for c in ("stream", "places", "numbers", "size")), strict=True):
                lookup = np.zeros(size.as_py() + 1, dtype=_U64)
                lookup[places.values.to_numpy()] = numbers.values.to_numpy()
                kind = "<u2" if size.as_py() < 1 << 16 else "<u4"
                block = _phrases(lookup[np.frombuffer(stream.as_buffer(), dtype=kind)], packing)
                high.append(block[0])
                low.append(block[1])
                held += len(block[0])
                if held >= TASK_PHRASES:
                    yield pa.RecordBatch.from_pylist(list(packing.filters(np.concatenate(high), np.concatenate(low))), schema)
                    high, low, held = [], [], 0
        if held:
            yield pa.RecordBatch.from_pylist(list(packing.filters(np.concatenate(high), np.concatenate(low))), schema)

    def merge(key: tuple, filters: pa.Table) -> pa.Table:
        columns = (filters[c].to_pylist() for c in ("high", "low", "counts"))
        high, low, counts = packing.merged(key[0].as_py(), zip(*columns, strict=True))
        often = counts >= min_count
        words = np.stack(packing.unpack(high[often], low[often]), axis=1).astype(np.int64)
        return pa.table({"first": words[:, 0], "second": words[:, 1], "third": words[:, 2], "n": counts[often]})

    schema = pa.schema([("quotient", pa.int64()), ("high", pa.binary()), ("low", pa.binary()), ("counts", pa.binary())])
    filters = blocks.mapInArrow(shard, "quotient bigint, high binary, low binary, counts binary")
    merged = filters.groupBy("quotient").applyInArrow(merge, "first bigint, second bigint, third bigint, n bigint")
    return merged.select(F.filter(F.array("first", "second", "third"), lambda word: word > 0).alias("ids"), "n")


def score_cuts(counts: DataFrame) -> DataFrame:
    """The weakest cut of every phrase in ``counts`` (``ids``, ``n``, single words included).

    Adds ``l`` and ``r``, the counts of both parts, and ``score``, the floor of ``1000000 * n * n / (l * r)``.
    """
    exact = "decimal(15,0)"
    cuts = counts.filter(F.size("ids") > 1).select(
        "ids", "n", F.explode(F.sequence(F.lit(1), F.size("ids") - 1)).alias("k")
    )
    parts = cuts.select(
        "*", F.slice("ids", 1, F.col("k")).alias("left"), F.slice("ids", F.col("k") + 1, F.size("ids")).alias("right")
    )
    left = counts.select(F.col("ids").alias("left"), F.col("n").cast(exact).alias("l"))
    right = counts.select(F.col("ids").alias("right"), F.col("n").cast(exact).alias("r"))
    n = F.col("n").cast(exact)
    rated = parts.join(left, "left").join(right, "right").withColumns({"_top": n * n * 1000000, "_under": F.col("l") * F.col("r")})
    scored = rated.select("ids", "n", F.struct(F.expr("_top div _under").alias("score"), "k", "l", "r").alias("cut"))
    weakest = scored.groupBy("ids", "n").agg(F.min("cut").alias("cut"))
    return weakest.select("ids", "n", F.col("cut.l").cast("long").alias("l"), F.col("cut.r").cast("long").alias("r"), "cut.score")


def within_longer(counts: DataFrame, percent: int) -> DataFrame:
    """``ids`` of phrases of which ``percent`` or more of all occurrences lie in one longer phrase."""
    longer = counts.filter(F.size("ids") > 2)
    inner = F.flatten(
        F.transform(
            F.sequence(F.lit(2), F.size("ids") - 1),
            lambda size: F.transform(F.sequence(F.lit(1), F.size("ids") - size + 1), lambda at: F.slice("ids", at, size)),
        )
    )
    most = longer.select(F.explode(inner).alias("ids"), F.col("n").alias("_n")).groupBy("ids").agg(F.max("_n").alias("_most"))
    return counts.join(most, "ids").filter(F.col("_most") * 100 >= F.col("n") * percent).select("ids")


def collocations(docs: DataFrame, min_count: int = 10, within_percent: int = 50, keep: int = 2000) -> DataFrame:
    """The ``keep`` best phrases of two and three words of every language in ``docs`` (``text``, ``lang``).

    Words are runs without blank or tab, A-Z lower-cased; phrases stay between punctuation marks and line breaks. A
    phrase counts from ``min_count`` occurrences on, unless ``within_percent`` of them lie in one longer phrase. Columns:
    ``lang``, ``rank``, ``phrase``, its count ``a``, those of its parts at the weakest cut (``l``, ``r``), all words of the
    language (``n``) and ``score``. Null and empty texts add nothing, repeated rows count each time, and a null language
    is ``und``. Equal scores are ranked by count, then by phrase.
    """
    run = store.new_run_dir(docs.sparkSession, "phrases")
    blocks = store.save(encode_blocks(docs).withColumn("block", F.monotonically_increasing_id()), f"{run}/blocks")
    words = blocks.select("block", "lang", F.posexplode(F.arrays_zip("words", "counts")).alias("place", "word")).select(
        "block", "lang", (F.col("place") + 1).alias("place"), F.col("word.words").alias("word"), F.col("word.counts").alias("count")
    )
    frequent = words.groupBy("lang", "word").agg(F.sum("count").alias("n")).filter(F.col("n") >= min_count)
    vocabulary = store.save(numbered(frequent, "id"), f"{run}/vocabulary")
    totals = blocks.select("lang", F.aggregate("counts", F.lit(0).cast("long"), lambda a, b: a + b).alias("n"))
    totals = store.save(totals.groupBy("lang").agg(F.sum("n").alias("n")), f"{run}/totals")

    largest, all_words = vocabulary.agg(F.max("id")).first()[0] or 1, totals.agg(F.sum("n")).first()[0] or 0
    bits = max(8, largest.bit_length())
    packing = Packing(bits, min(bits, max(6, (2 * all_words // MERGED_PHRASES).bit_length())))
    own = words.select("block", "lang", "place", "word").join(vocabulary, ["lang", "word"]).groupBy("block").agg(
        F.collect_list(F.struct("place", "id")).alias("own")
    )
    ready = blocks.select("block", "stream", F.size("words").alias("size")).join(own, "block").select(
        "stream", "size", F.col("own.place").alias("places"), F.col("own.id").alias("numbers")
    )
    phrases = count_phrases(ready, packing, min_count)
    singles = vocabulary.select(F.array("id").alias("ids"), "n")
    counts = store.save(phrases.unionByName(singles), f"{run}/counts")

    rated = score_cuts(counts).join(within_longer(counts, within_percent), "ids", "left_anti")
    langs = vocabulary.select(F.col("id").alias("_first"), "lang")
    best = W.partitionBy("lang").orderBy(F.desc("score"), F.desc("n"))
    # Ties at the end are kept until their words are known.
    leading = rated.join(langs, F.get("ids", F.lit(0)) == F.col("_first")).withColumn("_rank", F.rank().over(best)).filter(F.col("_rank") <= keep)
    spelled = leading.select("*", F.posexplode("ids").alias("_at", "id")).join(vocabulary.select("id", "word"), "id")
    named = spelled.groupBy("lang", "ids", F.col("n").alias("a"), "l", "r", "score").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("_at", "word"))), lambda x: x["word"]), " ").alias("phrase")
    )
    final = W.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = named.withColumn("rank", F.row_number().over(final).cast("long")).filter(F.col("rank") <= keep)
    return ranked.join(F.broadcast(totals), "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
