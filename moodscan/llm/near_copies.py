"""Exact join of texts whose sets of word shingles have a high Jaccard similarity.

The global order of all shingles is cut into fragments, and each fragment is worked on by itself: it tells which of its
shingles several texts share. The partial counts of a text's fragments add up to what it can have in common with any
other, which rules out nearly all texts. The rest meet through their rarest shingles, and each pair's overlap is again
counted fragment by fragment and summed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from moodscan.llm.components import connected_components
from moodscan.llm.texts import shingle_sets
from moodscan.sources import store

# Texts of one block; pairs are counted block against block.
BLOCK_ROWS = 512
# Columns of the overlap count that are held at once.
FRAGMENT_SHINGLES = 4096

_PACKED = "fragment int, ids binary, wholes binary, sizes binary, grams binary"
_ENTRY = np.dtype([("doc", "<i8"), ("size", "<i4"), ("count", "<i4"), ("gram", "<u8")])
_COUNT = np.dtype([("doc", "<i8"), ("shared", "<i8")])


def _least_common(sizes: np.ndarray, percent: int) -> np.ndarray:
    """Shingles that a text of a size has in common with any text it links to, at least."""
    return -(-sizes * percent // 100)


def _spare(sizes: np.ndarray, percent: int) -> np.ndarray:
    return np.maximum(1, sizes * (100 - percent) // 100)


def _pack(ids: np.ndarray, wholes: np.ndarray, sets: list[np.ndarray], fragments: int, reach: float) -> Iterator[dict]:
    """The sets cut at equal steps of the order from 0 to ``reach``, one packed row for each fragment."""
    grams = np.concatenate([np.empty(0, dtype=np.uint64), *sets])
    owner = np.repeat(np.arange(len(sets), dtype=np.int32), [len(x) for x in sets])
    fragment = np.minimum(grams.astype(float) * (fragments / reach / 2.0**64), fragments - 1).astype(np.int32)
    order = np.argsort(fragment, kind="stable")
    bounds = np.searchsorted(fragment[order], np.arange(fragments + 1))
    for k in np.flatnonzero(np.diff(bounds)):
        part = order[bounds[k] : bounds[k + 1]]
        texts, sizes = np.unique(owner[part], return_counts=True)
        yield {
            "fragment": int(k),
            "ids": ids[texts].tobytes(),
            "wholes": wholes[texts].astype(np.int32).tobytes(),
            "sizes": sizes.astype(np.int32).tobytes(),
            "grams": grams[part].tobytes(),
        }


def _unpack(rows: pa.Table) -> np.ndarray:
    """The entries of one fragment whose shingle several texts have."""
    ids, wholes, sizes, grams = (
        np.frombuffer(b"".join(rows[name].to_pylist()), dtype=kind)
        for name, kind in (("ids", np.int64), ("wholes", np.int32), ("sizes", np.int32), ("grams", np.uint64))
    )
    _, place, counts = np.unique(grams, return_inverse=True, return_counts=True)
    shared = np.flatnonzero(counts[place] > 1)
    owner = np.repeat(np.arange(len(ids)), sizes)[shared]
    entries = np.empty(len(shared), dtype=_ENTRY)
    entries["doc"], entries["size"] = ids[owner], wholes[owner]
    entries["count"], entries["gram"] = counts[place[shared]], grams[shared]
    return entries


def _grouped(entries: np.ndarray, groups: int) -> pa.Table:
    """Entries packed by where those of the same texts meet."""
    group = entries["doc"] % groups
    order = np.argsort(group, kind="stable")
    found, firsts = np.unique(group[order], return_index=True)
    parts = [x.tobytes() for x in np.split(entries[order], firsts[1:])] if len(found) else []
    return pa.table({"group": found, "entries": pa.array(parts, pa.binary())})


def _count_shared(rows: pa.Table, groups: int) -> pa.Table:
    """How many of each text's shingles in one fragment are in other texts too."""
    texts, shared = np.unique(_unpack(rows)["doc"], return_counts=True)
    counts = np.empty(len(texts), dtype=_COUNT)
    counts["doc"], counts["shared"] = texts, shared
    return _grouped(counts, groups)


def _add_up(rows: pa.Table) -> pa.Table:
    """The counts of all fragments, summed for each text."""
    counts = np.frombuffer(b"".join(rows["entries"].to_pylist()), dtype=_COUNT)
    texts, place = np.unique(counts["doc"], return_inverse=True)
    return pa.table({"first_id": texts, "shared": np.bincount(place, counts["shared"]).astype(np.int64)})


def _rarest(rows: pa.Table, percent: int) -> pa.Table:
    """For each text the rarest of its shared shingles, one of which any text that it links to must have.

    With all shingles in order of how many texts have them, two linked texts meet among the first few of both; those
    that only one text has come first and can be left out.
    """
    entries = np.frombuffer(b"".join(rows["entries"].to_pylist()), dtype=_ENTRY)
    entries = entries[np.lexsort((entries["gram"], entries["count"], entries["doc"]))]
    _, first, shared = np.unique(entries["doc"], return_index=True, return_counts=True)
    rank = np.arange(len(entries)) - np.repeat(first, shared)
    whole = entries["size"].astype(np.int64)
    kept = entries[rank <= np.repeat(shared, shared) - _least_common(whole, percent)]
    return pa.table({"doc_id": kept["doc"], "size": kept["size"].astype(np.int64), "gram": kept["gram"].view(np.int64)})


def _labels(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Smallest id that each text reaches by links among the given texts."""
    grams = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    _, place, counts = np.unique(grams, return_inverse=True, return_counts=True)
    column = np.cumsum(counts > 1) - 1
    owner, column = owner[counts[place] > 1], column[place[counts[place] > 1]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    overlap = np.zeros((len(sets), len(sets)), dtype=np.float64)
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, FRAGMENT_SHINGLES):
        a, b = np.searchsorted(column, (first, first + FRAGMENT_SHINGLES))
        present = np.zeros((len(sets), min(FRAGMENT_SHINGLES, int(column[-1]) + 1 - first)), dtype=np.float32)
        present[owner[a:b], column[a:b] - first] = 1
        overlap += present @ present.T
    sizes = np.array([len(x) for x in sets], dtype=np.float64)
    linked = 100 * overlap >= percent * (sizes[:, None] + sizes[None, :] - overlap)
    np.fill_diagonal(linked, True)
    labels = ids.copy()
    while True:
        reached = np.where(linked, labels[None, :], np.iinfo(np.int64).max).min(axis=1)
        if (reached == labels).all():
            return labels
        labels = reached


def link_near_copies(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Class of near copies of every row of ``docs`` (``doc_id``, ``text``).

    Two texts link when the sets of their ``words``-word shingles, A-Z taken as a-z, have a Jaccard similarity of
    ``percent`` / 100 or more; a class is what links connect. A text of fewer words has its whole word sequence as one
    shingle; one without words has an empty set and links with nothing. Columns: ``doc_id``, ``n_shingles`` and
    ``component_id``, the smallest id of the class. All rows with an equal set count as one until the end, so groups of
    exact copies cost nothing; near copies are compared in blocks, never as rows of pairs.
    """
    spark = docs.sparkSession
    folder = store.new_run_dir(spark, "near-copies")
    texts = docs.select("doc_id", "text")
    fragments = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [(len(x), hashlib.blake2b(x.tobytes(), digest_size=16).digest()) for x in shingle_sets(batch["text"], words)]
            sizes, digests = zip(*sets, strict=True) if sets else ((), ())
            columns = [batch["doc_id"].cast(pa.int64()), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "digest"])

    described = texts.mapInArrow(describe, "doc_id long, n_shingles long, digest binary")
    described = store.save(described, f"{folder}/texts")
    firsts = described.filter("n_shingles > 0").groupBy("digest").agg(
        F.min("doc_id").alias("first_id"), F.first("n_shingles").alias("size")
    )

    def cut(least_hashes_only: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows: dict[bytes, tuple[int, int, np.ndarray]] = {}
                for doc_id, grams in zip(batch["doc_id"].to_pylist(), shingle_sets(batch["text"], words), strict=True):
                    if doc_id is None or not len(grams):
                        continue
                    key = hashlib.blake2b(grams.tobytes(), digest_size=16).digest()
                    size = np.int64(len(grams))
                    if least_hashes_only:
                        grams = grams[: size - _least_common(size, percent) + _spare(size, percent)].copy()
                    if key not in rows or doc_id < rows[key][0]:
                        rows[key] = (doc_id, size, grams)
                ids, wholes = (np.array([x[k] for x in rows.values()], dtype=np.int64) for k in (0, 1))
                reach = min(1.0, 2.2 * (100 - percent) / 100) if least_hashes_only else 1.0
                packed = list(_pack(ids, wholes, [x for *_, x in rows.values()], fragments, reach))
                if packed:
                    yield pa.RecordBatch.from_pylist(packed, schema=packed_schema)

        return run

    packed_schema = pa.schema([("fragment", pa.int32()), *((x, pa.binary()) for x in ("ids", "wholes", "sizes", "grams"))])
    grouped = "group long, entries binary"
    shared = texts.mapInArrow(cut(True), _PACKED).groupBy("fragment").applyInArrow(lambda x: _count_shared(x, fragments), grouped)
    shared = shared.groupBy("group").applyInArrow(_add_up, "first_id long, shared long")
    smallest_partner = F.ceil(F.col("size") * percent / 100)
    needed = F.greatest(F.lit(1), F.floor(smallest_partner * (100 - percent) / 100))
    possible = store.save(firsts.join(shared, "first_id").filter(F.col("shared") >= needed).select("first_id", "size"), f"{folder}/possible")

    left = texts.join(possible, F.col("doc_id") == F.col("first_id")).select("doc_id", "text")
    left = store.save(left, f"{folder}/possible-texts")

    rare = left.mapInArrow(cut(False), _PACKED).groupBy("fragment")
    shared = rare.applyInArrow(lambda x: _grouped(_unpack(x), fragments), grouped)
    met = shared.groupBy("group").applyInArrow(lambda rows: _rarest(rows, percent), "doc_id long, size long, gram long")
    by_size = W.partitionBy("gram").orderBy("size", "doc_id")
    apart = F.coalesce(F.lag("size").over(by_size) * 100 < F.col("size") * percent, F.lit(True)).cast("int")
    runs = met.withColumn("apart", apart).withColumn("run", F.sum("apart").over(by_size))
    leader = F.min("doc_id").over(W.partitionBy("gram", "run"))
    near = connected_components(runs.select("doc_id", leader.alias("leader")))

    groups = near.groupBy("component").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    blocks = near.join(groups, "component").select("id", "component", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    blocks = blocks.select("id", "component", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        sets = list(shingle_sets(pa.array(rows["text"], pa.string()), words))
        ids = rows["id"].to_numpy()
        return pd.DataFrame({"id": ids, "least": _labels(ids, sets, percent)})

    compared = left.join(blocks, F.col("doc_id") == F.col("id")).select("id", "text", "component", "low", "high")
    links = compared.groupBy("component", "low", "high").applyInPandas(compare, "id long, least long")
    classes = connected_components(links)

    placed = firsts.join(classes, F.col("first_id") == F.col("id"), "left")
    placed = placed.select(F.col("digest").alias("own_digest"), F.coalesce("component", "first_id").alias("component_id"))
    return described.join(placed, F.col("digest") == F.col("own_digest"), "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )
