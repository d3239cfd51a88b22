"""Removal of long passages that an earlier document has too, found by hashes of sampled places.

Only stretches around anchors are indexed: of every window of ``LENGTH`` bytes the place with the least hash among its
``SEED``-byte strings. Equal windows have equal anchors, so no match is missed. The anchors are dealt out to fragments,
and each fragment has a family of arrays, sorted by hash, while it is worked on: a new batch of documents gets its own,
arrays of equal size are merged, and every merge finds the stretches that both sides have and keeps only the earlier
ones. What is left with a common anchor but different surroundings is compared window by window. Windows are dealt out
by their own hashes, and each map task sends one of equal ones, so a passage that very many documents share never
gathers in one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodscan.llm.texts import mixed, run_hashes, text_blocks
from moodscan.sources import store

LENGTH = 50
SEED = 24

_U64 = np.uint64
_PLACE_BITS = 28
# A stretch's number: so many low bits tell its surroundings, the others its anchor.
_AROUND = _U64((1 << 36) - 1)

# Windows that a map task reduces at once.
_PART_WINDOWS = 1 << 21
# Joined windows end at multiples of this, so that their number fits an entry.
_MOST_JOINED = 128

_ENTRY = np.dtype([("doc", "<i8"), ("start", "<u4"), ("count", "<u1"), ("key", "<u8")])


def stretches(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with one anchor: text, first window, number of windows, anchor hash, hash of all their bytes."""
    last = len(data) - LENGTH
    if last < 0:
        return (np.empty(0, dtype=np.int64),) * 3 + (np.empty(0, dtype=_U64),) * 2
    sums = run_hashes(data)
    seeds = sums(np.arange(len(data) - SEED + 1), SEED)
    low = _U64((1 << _PLACE_BITS) - 1)
    least = (seeds & ~low) | np.arange(len(seeds), dtype=_U64)
    reach, width = LENGTH - SEED + 1, 1
    while 2 * width <= reach:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if reach > width:
        least = np.minimum(least[: width - reach], least[reach - width :])
    anchor = (least & low).astype(np.int64)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))[: last + 1]
    whole = np.arange(last + 1) + LENGTH <= bounds[text + 1]
    new = np.ones(last + 2, dtype=bool)
    new[1:-1] = (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1]) | ~whole[:-1] | ~whole[1:]
    first = np.flatnonzero(new[:-1] & whole)
    count = np.flatnonzero(new[1:] & whole) + 1 - first
    around = sums(first, count + LENGTH - 1)
    return text[first], first - bounds[text[first]], count, seeds[anchor[first]], around


def _earlier_first(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Entries in order of their keys without the stretches that an earlier document has; and those."""
    entries = entries[np.argsort(entries["key"], kind="stable")]
    if not len(entries):
        return entries, entries
    new = np.append(True, entries["key"][1:] != entries["key"][:-1])
    first = np.minimum.reduceat(entries["doc"], np.flatnonzero(new))[np.cumsum(new) - 1]
    repeated = entries["doc"] > first
    return entries[~repeated], entries[repeated]


def _index(batches: Iterator[np.ndarray]) -> tuple[np.ndarray, list[np.ndarray]]:
    """One sorted array of all batches, merged geometrically, and the repeated stretches found on the way."""
    levels: list[np.ndarray] = []
    found = []
    for batch in batches:
        levels.append(batch)
        while len(levels) > 1 and len(levels[-2]) <= 2 * len(levels[-1]):
            level, repeated = _earlier_first(np.concatenate([levels.pop(), levels.pop()]))
            levels.append(level)
            found.append(repeated)
    index, repeated = _earlier_first(np.concatenate([np.empty(0, dtype=_ENTRY), *levels]))
    return index, [*found, repeated]


def _unclear(index: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which stretches have an anchor that is ``known`` or that several documents have, with different surroundings."""
    if not len(index):
        return np.zeros(0, dtype=bool)
    anchors = index["key"] & ~_AROUND
    new = np.append(True, anchors[1:] != anchors[:-1])
    starts, group = np.flatnonzero(new), np.cumsum(new) - 1
    several = np.minimum.reduceat(index["doc"], starts) < np.maximum.reduceat(index["doc"], starts)
    return (several | np.isin(anchors[starts], known))[group]


def _entries(parts: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(parts), dtype=_ENTRY)


def _packed(entries: np.ndarray) -> bytes:
    """Entries in about half their size, for the shuffle: in order of their place, with like bytes next to each other."""
    entries = entries[np.lexsort((entries["start"], entries["doc"]))]
    entries["doc"] = np.diff(entries["doc"], prepend=np.int64(0))
    columns = np.ascontiguousarray(entries.view(np.uint8).reshape(len(entries), _ENTRY.itemsize).T)
    return len(entries).to_bytes(8, "little") + pa.compress(columns, codec="zstd", asbytes=True)


def _unpacked(part: bytes) -> np.ndarray:
    size = int.from_bytes(part[:8], "little")
    columns = pa.decompress(part[8:], size * _ENTRY.itemsize, codec="zstd", asbytes=True)
    entries = np.frombuffer(columns, dtype=np.uint8).reshape(_ENTRY.itemsize, size).T.copy().reshape(-1).view(_ENTRY)
    entries["doc"] = np.cumsum(entries["doc"])
    return entries


def _all_unpacked(parts: list[bytes]) -> np.ndarray:
    return np.concatenate([np.empty(0, dtype=_ENTRY), *map(_unpacked, parts)])


def _by_document(entries: np.ndarray, clear: bool) -> pa.Table:
    entries = entries[np.argsort(entries["doc"], kind="stable")]
    entries["key"] = 0
    docs, firsts = np.unique(entries["doc"], return_index=True)
    parts = [x.tobytes() for x in np.split(entries, firsts[1:])] if len(docs) else []
    return pa.table({"doc_id": docs, "clear": pa.array([clear] * len(docs), pa.bool_()), "entries": pa.array(parts, pa.binary())})


_FOUND = "doc_id long, clear boolean, entries binary"
_SAMPLED = pa.schema([("fragment", pa.int32()), ("clear", pa.bool_()), ("entries", pa.binary()), ("anchors", pa.binary())])


def _search_fragment(key: tuple, rows: pa.Table) -> pa.Table:
    if key[0].as_py() < 0:
        parts = {True: [], False: []}
        for clear, part in zip(rows["clear"].to_pylist(), rows["entries"].to_pylist(), strict=True):
            parts[clear].append(part)
        return pa.concat_tables([_by_document(_all_unpacked(part), clear) for clear, part in parts.items()])
    index, found = _index(_unpacked(x.as_py()) for x in rows["entries"])
    known = np.unique(np.frombuffer(b"".join(rows["anchors"].to_pylist()), dtype=_U64))
    unclear = index[_unclear(index, known)]
    return pa.concat_tables([_by_document(np.concatenate(found), True), _by_document(unclear, False)])


def _joined(windows: np.ndarray) -> np.ndarray:
    """Adjacent windows of a document as one entry."""
    windows = windows[np.lexsort((windows["start"], windows["doc"]))]
    if not len(windows):
        return windows
    doc, start, count = windows["doc"], windows["start"], windows["count"]
    new = np.ones(len(windows), dtype=bool)
    new[1:] = (doc[1:] != doc[:-1]) | (start[1:] != start[:-1] + count[:-1]) | (start[1:] % _MOST_JOINED == 0)
    firsts = np.flatnonzero(new)
    joined = windows[firsts]
    joined["count"], joined["key"] = np.add.reduceat(count.astype(np.int64), firsts), 0
    return joined


def _dealt(entries: np.ndarray, place: np.ndarray, parts: int) -> tuple[np.ndarray, list[bytes]]:
    """Entries packed by their place, one of ``parts``; places without entries are left out."""
    place = (place % _U64(parts)).astype(np.int32)
    order = np.argsort(place, kind="stable")
    places, firsts = np.unique(place[order], return_index=True)
    return places, [_packed(x) for x in np.split(entries[order], firsts[1:])] if len(places) else []


def _windows(data: np.ndarray, bounds: np.ndarray, found: list[list[bytes]]) -> np.ndarray:
    """Every window of the stretches found in each text."""
    entries = _entries([x for row in found for x in row])
    text = np.repeat(np.arange(len(found)), [sum(map(len, row)) // _ENTRY.itemsize for row in found])
    sizes = entries["count"].astype(np.int64)
    owner = np.repeat(np.arange(len(entries)), sizes)
    start = entries["start"][owner] + np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    windows = np.empty(len(owner), dtype=_ENTRY)
    windows["doc"], windows["start"], windows["count"] = entries["doc"][owner], start, 1
    windows["key"] = run_hashes(data)(bounds[text[owner]] + start, LENGTH)
    return windows


def _deal_windows(windows: np.ndarray, fragments: int) -> pa.RecordBatch:
    """The first of equal windows for the fragment of their hash; the others, which are repeated, below 0."""
    first, repeated = _earlier_first(windows)
    places, parts = _dealt(first, first["key"] >> _U64(32), fragments)
    repeated = _joined(repeated)
    if len(repeated):
        places, parts = np.append(places, -1 - int(repeated["doc"][0] % fragments)), [*parts, _packed(repeated)]
    return pa.RecordBatch.from_arrays([pa.array(places, pa.int32()), pa.array(parts, pa.binary())], ["fragment", "entries"])


def _compare_windows(key: tuple, rows: pa.Table, fragments: int) -> pa.Table:
    """The windows of one fragment that an earlier document has, packed by where those of a document meet."""
    repeated = _all_unpacked(rows["entries"].to_pylist())
    if key[0].as_py() >= 0:
        _, repeated = _earlier_first(repeated)
    places, parts = _dealt(repeated, mixed(repeated["doc"].astype(_U64)), fragments)
    return pa.table({"group": pa.array(places, pa.int32()), "entries": pa.array(parts, pa.binary())})


def _cut(text: str | None, found: list[bytes] | None) -> dict:
    """What is left of a text without the bytes of all found windows."""
    data = (text or "").encode()
    entries = _entries(found or [])
    steps = np.zeros(len(data) + 1, dtype=np.int64)
    np.add.at(steps, entries["start"].astype(np.int64), 1)
    np.add.at(steps, entries["start"].astype(np.int64) + entries["count"] + LENGTH - 1, -1)
    removed = np.cumsum(steps)[:-1] > 0
    left = np.frombuffer(data, dtype=np.uint8)[~removed].tobytes() if len(entries) else data
    spans = int(removed[:1].sum() + (removed[1:] & ~removed[:-1]).sum())
    return {"n_bytes": len(data), "n_removed": int(removed.sum()), "n_spans": spans, "kept": left}


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Each row of ``docs`` (``doc_id``, ``text``) without the passages that a document with a smaller id has.

    A byte goes when a string of ``LENGTH`` bytes that covers it also starts in such a document; documents are compared
    as given, not as already cut. Columns: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs) and
    ``kept``, the other bytes joined, which may split a character. Null counts as empty; shorter texts stay whole.
    """
    spark = docs.sparkSession
    folder = store.new_run_dir(spark, "repeated-passages")
    fragments = int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select("doc_id", "text")

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Stretches of each batch, cut into fragments; what repeats within the batch is found at once.

        If several documents of the batch have an anchor with different surroundings, its fragment learns only that.
        """
        for batch in batches:
            parts, first = [], 0
            ids = batch["doc_id"].fill_null(np.iinfo(np.int64).max).to_numpy()
            for data, bounds in text_blocks(batch["text"]):
                text, start, count, anchor, around = stretches(data, bounds)
                part = np.empty(len(text), dtype=_ENTRY)
                part["doc"], part["start"], part["count"] = ids[first + text], start, count
                part["key"] = (anchor & ~_AROUND) | (around & _AROUND)
                parts.append((part, (mixed(anchor) >> _U64(32)) % _U64(fragments)))
                first += len(bounds) - 1
            if not parts:
                continue
            entries, place = (np.concatenate(x) for x in zip(*parts, strict=True))
            order = np.argsort(place, kind="stable")
            cuts = np.searchsorted(place[order], np.arange(1, fragments, dtype=_U64))
            rows, again, unclear = [], [], []
            for k, part in enumerate(np.split(entries[order], cuts)):
                kept, repeated = _earlier_first(part)
                several = _unclear(kept, np.empty(0, dtype=_U64))
                again.append(repeated)
                unclear.append(kept[several])
                if len(kept):
                    anchors = np.unique(unclear[-1]["key"] & ~_AROUND)
                    rows.append({"fragment": k, "entries": _packed(kept[~several]), "anchors": anchors.tobytes()})
            for clear, local in ((True, np.concatenate(again)), (False, np.concatenate(unclear))):
                if len(local):
                    rows.append({"fragment": -1 - int(local["doc"][0] % fragments), "clear": clear, "entries": _packed(local)})
            yield pa.RecordBatch.from_pylist(rows, schema=_SAMPLED)

    sampled = texts.mapInArrow(sample, "fragment int, clear boolean, entries binary, anchors binary")
    found = store.save(sampled.groupBy("fragment").applyInArrow(_search_fragment, _FOUND), f"{folder}/found")

    def gathered(rows: DataFrame) -> DataFrame:
        return rows.groupBy(F.col("doc_id").alias("found_id")).agg(F.collect_list("entries").alias("found"))

    def cut_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            stretches_of, first, parts = batch["found"].to_pylist(), 0, []
            for data, bounds in text_blocks(batch["text"]):
                parts.append(_windows(data, bounds, stretches_of[first : first + len(bounds) - 1]))
                first += len(bounds) - 1
                if first == len(batch) or sum(map(len, parts)) >= _PART_WINDOWS:
                    yield _deal_windows(np.concatenate(parts), fragments)
                    parts = []

    same = F.col("doc_id") == F.col("found_id")
    texts = texts.filter("doc_id is not null")
    unclear = texts.join(gathered(found.filter("not clear")), same).select("text", "found")
    windows = unclear.mapInArrow(cut_windows, "fragment int, entries binary").groupBy("fragment")
    compared = windows.applyInArrow(lambda key, rows: _compare_windows(key, rows, fragments), "group int, entries binary")
    compared = compared.groupBy("group").applyInArrow(
        lambda rows: _by_document(_joined(_all_unpacked(rows["entries"].to_pylist())), True), _FOUND
    )
    everything = gathered(found.filter("clear").unionByName(compared))

    @F.arrow_udf("n_bytes long, n_removed long, n_spans long, kept binary")
    def cut(text: pa.Array, found: pa.Array) -> pa.Array:
        kind = pa.struct([("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())])
        return pa.array([_cut(a.as_py(), b.as_py()) for a, b in zip(text, found, strict=True)], kind)

    # Both joins deal out the same rows, so Spark shuffles the texts once.
    whole = docs.filter("doc_id is null").select("doc_id", "text", F.lit(None).cast("array<binary>").alias("found"))
    matched = texts.join(everything, same, "left").select("doc_id", "text", "found").unionByName(whole)
    return matched.select("doc_id", cut("text", "found").alias("cut")).select("doc_id", "cut.*")
