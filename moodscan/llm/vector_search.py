"""Exact search for the vectors with the largest inner product, by one KD-tree per shard.

Trees split at the median of the widest side and keep tight bounding boxes. A query visits boxes best first and stops
when the best bound left is below its kth score. Each query first searches one shard; the kth score found there is the
bar that every other shard starts from.
"""

from __future__ import annotations

import heapq
import math
import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from moodscan.sources import store

SHARD_ROWS = 4_096
BLOCK_QUERIES = 512
# Blocks of queries that one key brings together with a tree.
GROUP_BLOCKS = 16
_LEAF_ROWS = 128
_LONG = 1 << 63
# Enough for the inner product of any two vectors of doubles.
_WIDE_BYTES = 264


@dataclass(frozen=True)
class Tree:
    """Nodes in arrays: box corners, children (-1 in a leaf) and the rows from first to last."""

    ids: np.ndarray
    vectors: np.ndarray
    low: np.ndarray
    high: np.ndarray
    children: np.ndarray
    spans: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, vectors: np.ndarray) -> Tree:
        order = np.arange(len(ids))
        low, high, children, spans = [], [], [], []

        def add(first: int, last: int) -> int:
            rows = vectors[order[first:last]]
            node = len(spans)
            low.append(rows.min(axis=0))
            high.append(rows.max(axis=0))
            spans.append((first, last))
            children.append((-1, -1))
            widest = int(np.argmax(high[node] - low[node])) if rows.shape[1] else 0
            if last - first > _LEAF_ROWS and high[node][widest] > low[node][widest]:
                middle = (last - first) // 2
                order[first:last] = order[first:last][np.argpartition(rows[:, widest], middle)]
                children[node] = (add(first, first + middle), add(first + middle, last))
            return node

        add(0, len(ids))
        return cls(ids[order], vectors[order], np.array(low), np.array(high), np.array(children), np.array(spans))

    def search(self, query_id: int, query: np.ndarray, k: int, bar: int | None) -> list[tuple[int, int]]:
        """The k best (score, vec_id) other than the query's own that reach ``bar``, ties to the smaller id."""
        largest = max(abs(int(x)) for x in (self.low[0].min(), self.high[0].max()))
        if len(query) * largest * int(abs(query).max()) >= _LONG:
            query = query.astype(object)
        bounds = np.maximum(self.low * query, self.high * query).sum(axis=1)
        best: list[tuple[int, int]] = []
        open_nodes = [(-int(bounds[0]), 0)]
        while open_nodes:
            bound, node = heapq.heappop(open_nodes)
            if bar is not None and -bound < bar:
                break
            left, right = self.children[node]
            if left >= 0:
                heapq.heappush(open_nodes, (-int(bounds[left]), int(left)))
                heapq.heappush(open_nodes, (-int(bounds[right]), int(right)))
                continue
            first, last = self.spans[node]
            scores = self.vectors[first:last] @ query
            near = np.flatnonzero((scores >= (bar if bar is not None else scores.min())) & (self.ids[first:last] != query_id))
            if len(near) > k and scores.dtype != object:
                near = near[np.lexsort((self.ids[first:last][near], -scores[near]))[:k]]
            best += [(int(scores[i]), int(self.ids[first + i])) for i in near]
            best = heapq.nsmallest(k, best, key=lambda x: (-x[0], x[1]))
            if len(best) == k:
                bar = best[-1][0] if bar is None else max(bar, best[-1][0])
        return best


def _whole_numbers(rows: pd.Series) -> np.ndarray:
    """The components floor(256 * x), as Python's integers if some are too large for differences of longs."""
    values = np.stack(rows.to_list()).astype(float)
    if np.abs(values).max() < 1 << 53:
        return np.floor(values * 256).astype(np.int64)
    return np.vectorize(lambda x: math.floor(x * 256) if abs(x) < 1 << 53 else int(x) * 256, otypes=[object])(values)


def _score_columns(score: int) -> tuple[int, bytes | None]:
    """A long, and for scores beyond its range also bytes in the order of the scores."""
    if -_LONG < score < _LONG:
        return score, None
    wide = (score + (1 << (8 * _WIDE_BYTES - 1))).to_bytes(_WIDE_BYTES, "big")
    return (_LONG - 1 if score > 0 else -_LONG), wide


def search_vectors(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """For each of ``queries`` its ``k`` best among ``vectors``, both with ``vec_id`` and ``embedding``.

    The score is the inner product of the components floor(256 * x). Columns: ``query_id``, ``rank`` from 1, ``vec_id``
    and ``score``; ties go to the smaller id and a query never finds its own id. Scores are
    exact at any size; one that does not fit a long counts for the rank, but is given as null. Vectors that are null, empty or hold a
    null or non-finite component take no part, and vectors of different lengths never meet.
    """
    spark = vectors.sparkSession
    folder = store.new_run_dir(spark, "vector-search")
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")) & ~F.isnan(x))
    usable = (F.size("embedding") > 0) & finite
    hashed = F.xxhash64("vec_id")

    def grouped(rows: DataFrame, parts: int) -> DataFrame:
        rows = rows.filter(usable).select("vec_id", "embedding", F.size("embedding").alias("length"))
        return rows.withColumn("part", F.pmod(hashed, F.lit(parts)).cast("int"))

    n_shards = max(1, -(-vectors.filter(usable).count() // SHARD_ROWS))
    n_blocks = max(1, -(-queries.filter(usable).count() // BLOCK_QUERIES))
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def numbers(last: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(last)))

    def meet(blocks: DataFrame, trees: DataFrame) -> DataFrame:
        """Every block of queries with every tree for its length, a group of blocks and one tree at a time."""
        keys = ["length", "shard", "blocks"]
        blocks = blocks.select("length", "queries", F.expr(f"block div {GROUP_BLOCKS}").cast("int").alias("blocks"), numbers(n_shards - 1).alias("shard"))
        trees = trees.select("length", "shard", "tree", numbers((n_blocks - 1) // GROUP_BLOCKS).alias("blocks"))
        return blocks.repartition(tasks, *keys).join(trees.repartition(tasks, *keys), keys).select("tree", "queries")

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        tree = Tree.build(rows["vec_id"].to_numpy(), _whole_numbers(rows["embedding"]))
        return pd.DataFrame({"length": rows["length"][:1], "shard": rows["part"][:1], "tree": [pickle.dumps(tree)]})

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        block = (rows["vec_id"].to_numpy(), _whole_numbers(rows["embedding"]), None)
        return pd.DataFrame({"length": rows["length"][:1], "block": rows["part"][:1], "queries": [pickle.dumps(block)]})

    trees = grouped(vectors, n_shards).groupBy("length", "part").applyInPandas(build, "length int, shard int, tree binary")
    trees = store.save(trees, f"{folder}/trees")
    blocks = grouped(queries, n_blocks).groupBy("length", "part")
    blocks = store.save(blocks.applyInPandas(pack, "length int, block int, queries binary"), f"{folder}/queries")

    def search(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for row in part.itertuples():
                tree: Tree = pickle.loads(row.tree)
                ids, points, bars = pickle.loads(row.queries)
                found = [
                    (int(i), v, *_score_columns(s))
                    for n, (i, q) in enumerate(zip(ids, points, strict=True))
                    for s, v in tree.search(int(i), q, k, None if bars is None else bars.get(int(i)))
                ]
                yield pd.DataFrame(found, columns=["query_id", "vec_id", "score", "wide"])

    found_columns = "query_id long, vec_id long, score long, wide binary"
    home = trees.groupBy("length").agg(F.min("shard").alias("shard"))
    first = meet(blocks, trees.join(home, ["length", "shard"]))
    first_found = store.save(first.mapInPandas(search, found_columns), f"{folder}/first")

    def raise_bars(_: tuple, block: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        row = block.iloc[0].copy()
        ids, points, _none = pickle.loads(row["queries"])
        full = found.groupby("query_id")["score"].agg(["size", "min"])
        known = (full["size"] == k) & (full["min"] > -_LONG)
        row["queries"] = pickle.dumps((ids, points, full.loc[known, "min"].to_dict()))
        return row.to_frame().T

    part_of = grouped(queries, n_blocks).select(F.col("vec_id").alias("query_id"), "length", F.col("part").alias("block"))
    bars = first_found.join(part_of, "query_id")
    barred = blocks.groupBy("length", "block").cogroup(bars.groupBy("length", "block"))
    barred = store.save(barred.applyInPandas(raise_bars, "length int, block int, queries binary"), f"{folder}/barred")
    others = meet(barred, trees.join(home, ["length", "shard"], "left_anti"))
    found = others.mapInPandas(search, found_columns).unionByName(first_found)
    rank = F.row_number().over(W.partitionBy("query_id").orderBy(F.desc("score"), F.desc("wide"), "vec_id"))
    score = F.when(F.col("wide").isNull(), F.col("score")).alias("score")
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", score)
