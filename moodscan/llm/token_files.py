"""Files of token ids with keyed access in constant time.

A set of files holds the documents in ascending order of their keys. Each file has the ids of its documents, one after
the other in the narrowest unsigned type, and an index: a minimal perfect hash of the keys gives each document's slot,
and the fingerprint stored there tells a key of the file from any other.
"""

from __future__ import annotations

import io
import json
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from moodscan.llm.encoding import text_encoder
from moodscan.llm.texts import mixed
from moodscan.sources import store

_U64 = np.uint64

# Runs of letters whose ids a task remembers: about 300 MB. Files are written by few tasks at a time, and looking up rare
# words again takes most of their time.
REMEMBERED_RUNS = 1_500_000


class KeyIndex:
    """Minimal perfect hash of distinct 64-bit keys.

    Each level is a bit field about twice as long as its keys are many. Keys that are alone at their bit stay there,
    the others go on to the next level. A key's slot is the number of bits set before its own.
    """

    def __init__(self, levels: list[np.ndarray]) -> None:
        self.levels = levels
        counts = [np.cumsum(np.bitwise_count(bits), dtype=np.int64) for bits in levels]
        self.sizes = [int(c[-1]) for c in counts]
        self.before = [c - np.bitwise_count(bits) for c, bits in zip(counts, levels, strict=True)]

    @staticmethod
    def _bits(keys: np.ndarray, level: int, words: int) -> np.ndarray:
        return mixed(keys + _U64((0x9E3779B97F4A7C15 * (level + 1)) % (1 << 64))) % _U64(64 * words)

    @classmethod
    def build(cls, keys: np.ndarray) -> KeyIndex:
        levels: list[np.ndarray] = []
        while len(keys):
            words = len(keys) // 32 + 1
            at = cls._bits(keys, len(levels), words)
            alone = np.bincount(at.astype(np.int64), minlength=64 * words) == 1
            levels.append(np.packbits(alone, bitorder="little").view("<u8"))
            keys = keys[~alone[at]]
        return cls(levels)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Slot of each key; a key that was not indexed gets any slot or -1."""
        found = np.full(len(keys), -1, dtype=np.int64)
        first = 0
        for level, (bits, before) in enumerate(zip(self.levels, self.before, strict=True)):
            at = self._bits(keys, level, len(bits))
            word, bit = (at >> _U64(6)).astype(np.int64), at & _U64(63)
            hit = ((bits[word] >> bit) & _U64(1)).astype(bool) & (found < 0)
            lower = bits[word] & ((_U64(1) << bit) - _U64(1))
            found[hit] = first + before[word[hit]] + np.bitwise_count(lower[hit])
            first += self.sizes[level]
        return found


def _fingerprints(keys: np.ndarray) -> np.ndarray:
    return (mixed(keys ^ _U64(0xA5A5A5A5A5A5A5A5)) >> _U64(32)).astype(np.uint32)


def _open(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a location as Spark writes it, which may leave out the empty host of ``file:///``."""
    return fs.FileSystem.from_uri(uri.replace("file:/", "file:///", 1) if not uri.startswith("file://") else uri)


def qualified(spark: SparkSession, folder: str) -> str:
    """``folder`` with the scheme of the file system in which Spark itself would write it."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(path).toString()


def write_index(uri: str, keys: np.ndarray, bounds: np.ndarray, kind: str) -> None:
    """Index of documents with ascending ``keys``, of which document i has the ids from bounds[i] to bounds[i + 1].

    Rows that repeat a key are neighbours, and the key finds them all.
    """
    distinct, first, rows = np.unique(keys, return_index=True, return_counts=True)
    hashed = distinct.astype(np.int64).view(_U64)
    index = KeyIndex.build(hashed)
    order = np.argsort(index.slots(hashed))
    buffer = io.BytesIO()
    np.savez(
        buffer,
        about=np.frombuffer(json.dumps({"ids": kind, "levels": len(index.levels)}).encode(), dtype=np.uint8),
        keys=keys,
        bounds=bounds,
        first=first[order],
        rows=rows[order],
        fingerprints=_fingerprints(hashed[order]),
        **{f"level{k}": bits for k, bits in enumerate(index.levels)},
    )
    system, path = _open(uri)
    with system.open_output_stream(path) as out:
        out.write(buffer.getvalue())


class TokenFile:
    """Reader of one file of ids and its index."""

    def __init__(self, uri: str) -> None:
        system, path = _open(uri)
        with system.open_input_stream(f"{path}.index") as source:
            parts = np.load(io.BytesIO(source.read()))
        about = json.loads(parts["about"].tobytes())
        self.kind = np.dtype(about["ids"])
        self.keys, self.bounds = parts["keys"], parts["bounds"]
        self.first, self.rows, self.fingerprints = parts["first"], parts["rows"], parts["fingerprints"]
        self.index = KeyIndex([parts[f"level{k}"] for k in range(about["levels"])])
        self.ids = system.open_input_file(f"{path}.ids")

    def find(self, keys: np.ndarray) -> list[range]:
        """Row numbers of each key, none for a key that the file lacks."""
        hashed = np.asarray(keys, dtype=np.int64).view(_U64)
        slots = self.index.slots(hashed)
        known = slots >= 0
        known[known] = self.fingerprints[slots[known]] == _fingerprints(hashed[known])
        return [
            range(int(self.first[s]), int(self.first[s] + self.rows[s])) if ok else range(0)
            for s, ok in zip(slots, known, strict=True)
        ]

    def read(self, row: int) -> np.ndarray:
        """Ids of one document."""
        start, end = (int(x) * self.kind.itemsize for x in self.bounds[row : row + 2])
        return np.frombuffer(self.ids.read_at(end - start, start), dtype=self.kind)


def write_token_files(docs: DataFrame, tokenizer_file: str, end_id: int = 0, folder: str | None = None) -> DataFrame:
    """Encode ``docs`` (``doc_id``, ``text``) into token files; returns the list of files.

    Columns: ``file`` (without its ending), ``first_key``, ``rows`` and ``tokens``. Each document ends with
    ``end_id``; null text is empty. Rows with a null key are left out, since no key finds them. ``folder`` is a new
    folder that all executors reach, by default one in the shared checkpoint folder. A task that runs again writes
    new files, and the list names only those of the run that succeeded.
    """
    spark = docs.sparkSession
    folder = folder or store.new_run_dir(spark, "token-files")
    target = qualified(spark, folder)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = text_encoder(tokenizer_file, REMEMBERED_RUNS)
        name = f"{target}/ids-{uuid.uuid4().hex}"
        kind, out, keys, sizes = "<u2", None, [], []
        closing = np.array([end_id], dtype="<u4").tobytes()
        for batch in batches:
            for key, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                if out is None:
                    system, path = _open(name)
                    system.create_dir(path.rpartition("/")[0], recursive=True)
                    kind = id_type(tokenizer_file, end_id)
                    out = system.open_output_stream(f"{path}.ids")
                ids = np.frombuffer(encode(text.as_py() or "") + closing, dtype="<u4")
                out.write(ids.astype(kind).tobytes())
                keys.append(key)
                sizes.append(len(ids))
        if out is not None:
            out.close()
            bounds = np.cumsum([0, *sizes], dtype=np.int64)
            write_index(f"{name}.index", np.array(keys, dtype=np.int64), bounds, kind)
            yield pa.RecordBatch.from_pydict(
                {"file": [name], "first_key": [keys[0]], "rows": [len(keys)], "tokens": [int(bounds[-1])]}
            )

    ordered = docs.select("doc_id", "text").filter("doc_id is not null").repartitionByRange("doc_id")
    files = ordered.sortWithinPartitions("doc_id").mapInArrow(write, "file string, first_key long, rows long, tokens long")
    return store.save(files, f"{folder}/list")


def id_type(tokenizer_file: str, end_id: int) -> str:
    """Narrowest type that holds every id of the tokenizer."""
    from tokenizers import Tokenizer

    largest = max(end_id, Tokenizer.from_file(tokenizer_file).get_vocab_size() - 1)
    return "<u2" if largest < 1 << 16 else "<u4"


def read_token_files(files: DataFrame) -> DataFrame:
    """Every document of the files, fetched by its key: ``doc_id``, ``start``, ``n_tokens`` and its ``ids``.

    ``start`` counts the ids of all documents before it; ``ids`` are little-endian unsigned 32-bit integers.
    """
    ahead = W.orderBy("first_key", "file").rowsBetween(W.unboundedPreceding, -1)
    placed = files.withColumn("start", F.coalesce(F.sum("tokens").over(ahead), F.lit(0)))
    spread = placed.repartitionByRange(max(1, files.count()), "start")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, start in zip(batch["file"].to_pylist(), batch["start"].to_pylist(), strict=True):
                opened = TokenFile(name)
                for a in range(0, len(opened.keys), 500):
                    rows = [row for found in opened.find(np.unique(opened.keys[a : a + 500])) for row in found]
                    if a and opened.keys[a] == opened.keys[a - 1]:
                        rows = [row for row in rows if opened.keys[row] != opened.keys[a]]
                    ids = [opened.read(row) for row in rows]
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(opened.keys[rows], pa.int64()),
                            pa.array(opened.bounds[rows] + start, pa.int64()),
                            pa.array([len(x) for x in ids], pa.int64()),
                            pa.array([x.astype("<u4").tobytes() for x in ids], pa.binary()),
                        ],
                        ["doc_id", "start", "n_tokens", "ids"],
                    )

    return spread.select("file", "start").mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")
