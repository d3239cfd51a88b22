"""Toxicity scores from a logistic regression over hashed word n-grams and skip-grams.

The model is fitted by FTRL-proximal: each coordinate has its own learning rate and an L1 penalty keeps all but the
telling n-grams at exactly zero, so the weights that every task receives stay small however large the corpus is.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodscan.llm.texts import PUNCTUATION, mixed, text_blocks, word_hashes

_U64 = np.uint64
_SIEVE_BITS = 20


@dataclass(frozen=True)
class Weights:
    """The n-grams with a weight other than zero, in ascending order of their hashes."""

    grams: np.ndarray
    values: np.ndarray
    bias: float


def _features(words: np.ndarray) -> list[np.ndarray]:
    """Single words, pairs of neighbours, and pairs with one word between them; entry i starts at word i."""
    turned = words * _U64(0x9E3779B97F4A7C15)
    return [words, mixed(turned[:-1] + words[1:]), mixed((turned[:-2] ^ _U64(0x5851F42D4C957F2D)) + words[2:])]


def gram_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """For each text its distinct features."""
    for data, bounds in text_blocks(texts):
        words, firsts = word_hashes(data, bounds, PUNCTUATION)
        for a, b in pairwise(firsts.tolist()):
            yield np.unique(np.concatenate(_features(words[a:b])))


def fit_weights(
    sets: list[np.ndarray],
    toxic: np.ndarray,
    epochs: int = 12,
    alpha: float = 1.0,
    beta: float = 1.0,
    l1: float = 10.0,
    l2: float = 0.1,
    min_texts: int = 3,
) -> Weights:
    """FTRL-proximal over the given texts' feature sets, in the given order.

    Features of fewer than ``min_texts`` texts are left out. An error on the rarer class costs more, by the square
    root of how rare it is.
    """
    ordered = np.sort(np.concatenate([np.empty(0, dtype=_U64), *sets]))
    grams = np.unique(ordered[min_texts - 1 :][ordered[min_texts - 1 :] == ordered[: max(0, len(ordered) - min_texts + 1)]])
    share = np.clip(np.mean(toxic), 1 / (len(toxic) + 1), 1 - 1 / (len(toxic) + 1)) if len(toxic) else 0.5
    costs = np.sqrt(0.5 / np.where(toxic == 1, share, 1 - share))
    bias = len(grams)
    places = [np.append(np.flatnonzero(np.isin(grams, one, assume_unique=True)), bias) for one in sets]
    penalty = np.append(np.full(bias, l1), 0.0)
    z, n = np.zeros(bias + 1), np.zeros(bias + 1)

    def current(at: np.ndarray) -> np.ndarray:
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - penalty[at], 0)
        return -shrunk / ((beta + np.sqrt(n[at])) / alpha + l2)

    for _ in range(epochs):
        for at, label, cost in zip(places, toxic, costs, strict=True):
            weights = current(at)
            gradient = cost * (1 / (1 + np.exp(-np.clip(weights.sum(), -35, 35))) - label)
            rate = (np.sqrt(n[at] + gradient**2) - np.sqrt(n[at])) / alpha
            z[at] += gradient - rate * weights
            n[at] += gradient**2
    weights = current(np.arange(bias + 1))
    kept = np.flatnonzero(weights[:-1])
    return Weights(grams[kept], weights[kept], float(weights[-1]))


def score_texts(texts: pa.Array, weights: Weights) -> np.ndarray:
    """Probability of toxicity of each whole text."""
    sieve = np.zeros(1 << _SIEVE_BITS, dtype=bool)
    sieve[weights.grams >> _U64(64 - _SIEVE_BITS)] = True
    totals = []
    for data, bounds in text_blocks(texts):
        words, firsts = word_hashes(data, bounds, PUNCTUATION)
        total = np.full(len(bounds) - 1, weights.bias)
        hits = []
        for reach, grams in enumerate(_features(words)):
            at = np.flatnonzero(sieve[grams >> _U64(64 - _SIEVE_BITS)])
            place = np.minimum(np.searchsorted(weights.grams, grams[at]), max(0, len(weights.grams) - 1))
            same = weights.grams[place] == grams[at] if len(weights.grams) else np.zeros(0, dtype=bool)
            at, place = at[same], place[same]
            text = np.searchsorted(firsts, at, side="right") - 1
            within = at + reach < firsts[text + 1]
            hits.append(np.stack([text[within], place[within]]))
        text, place = np.unique(np.concatenate(hits, axis=1), axis=1)
        np.add.at(total, text, weights.values[place])
        totals.append(total)
    return 1 / (1 + np.exp(-np.clip(np.concatenate([np.empty(0), *totals]), -35, 35)))


def fit(docs: DataFrame, labels: DataFrame, sample_rows: int = 6_000) -> Weights:
    """Weights learned from the texts of ``docs`` (``doc_id``, ``text``) that ``labels`` (``doc_id``, ``toxic``) judge.

    At most ``sample_rows`` texts are used, up to a quarter of them toxic: those with the smallest hash of their id, so
    reruns agree. They are chosen by id before any text is read, and the fit is one task over that bounded sample. Rows
    without a label are ignored, of rows that repeat an id the least text counts; without any labelled row every text
    scores 0.5.
    """
    rank = F.xxhash64(F.col("doc_id"))
    labelled = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic"), rank.alias("rank")).distinct()
    labelled = labelled.join(docs.select("doc_id"), "doc_id", "left_semi")
    toxic = labelled.filter("toxic = 1").orderBy("rank", "doc_id").limit(sample_rows // 4)
    clean = labelled.filter("toxic = 0").orderBy("rank", "doc_id").limit(sample_rows - sample_rows // 4)

    def featurise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [grams.tobytes() for grams in gram_sets(batch["text"])]
            columns = [batch["rank"], batch["toxic"], pa.array(sets, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["rank", "toxic", "grams"])

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches, schema=fields).sort_by([("rank", "ascending"), ("toxic", "ascending")])
        weights = fit_weights([np.frombuffer(x, dtype=_U64) for x in rows["grams"].to_pylist()], rows["toxic"].to_numpy())
        parts = [pa.array([x], pa.binary()) for x in (weights.grams.tobytes(), weights.values.tobytes())]
        yield pa.RecordBatch.from_arrays([*parts, pa.array([weights.bias])], ["grams", "values", "bias"])

    fields = pa.schema([("rank", pa.int64()), ("toxic", pa.int32()), ("grams", pa.binary())])
    chosen = docs.select("doc_id", "text").join(F.broadcast(toxic.unionByName(clean)), "doc_id")
    sample = chosen.groupBy("doc_id", "rank", "toxic").agg(F.min("text").alias("text")).select("rank", "toxic", "text")
    sets = sample.mapInArrow(featurise, "rank long, toxic int, grams binary")
    found = sets.repartition(1).mapInArrow(learn, "grams binary, values binary, bias double").head()
    if found is None:
        return Weights(np.empty(0, dtype=_U64), np.empty(0), 0.0)
    return Weights(np.frombuffer(found.grams, dtype=_U64), np.frombuffer(found.values, dtype=float), found.bias)


def toxicity(text: Column, weights: Weights) -> Column:
    """Probability that a whole text is toxic; null counts as empty, and an empty text gets the model's base rate."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(score_texts(texts, weights))

    return score(text)
