"""Hashes of the words of whole texts, vectorised over blocks of documents.

Words are found on the UTF-8 bytes: every break is an ASCII byte, so no multi-byte character is ever split.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 2 << 20

_U64 = np.uint64
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)

# White space between words: blank, tab, line feed, vertical tab, form feed, carriage return.
SPACES = np.zeros(256, dtype=bool)
SPACES[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

# Everything in ASCII but letters and digits: words for matching without their punctuation.
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


# One random number per byte value; for words, A-Z have those of a-z.
_EXACT_CODES = np.random.default_rng(20240229).integers(1, 1 << 63, size=256, dtype=_U64)
_CODES = _EXACT_CODES.copy()
_CODES[ord("A") : ord("Z") + 1] = _CODES[ord("a") : ord("z") + 1]
_powers = [np.ones(1, dtype=_U64), np.ones(1, dtype=_U64)]


def _powers_to(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, kept for the longest block so far."""
    if len(_powers[0]) < size:
        for k, base in enumerate((_BASE, _INVERSE)):
            steps = np.full(size, base, dtype=_U64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps, dtype=_U64)
    return _powers[0][:size], _powers[1]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit number."""
    values = (values ^ (values >> _U64(32))) * _U64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> _U64(32))) * _U64(0xD6E8FEB86659FD93)
    return values ^ (values >> _U64(32))


def text_blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The UTF-8 bytes of consecutive texts and the bounds of each, about ``block_bytes`` at a time; null is empty."""
    texts = texts.fill_null("")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int32)[texts.offset : texts.offset + len(texts) + 1]
    offsets = offsets.astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + block_bytes, side="right")) - 1)
        yield data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def word_bounds(data: np.ndarray, bounds: np.ndarray, breaks: np.ndarray = SPACES) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every word; no word goes over the edge of a text."""
    inside = ~breaks[data]
    if not inside.any():
        return np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
    edges = bounds[(bounds > 0) & (bounds < len(data))]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    opens[edges] = inside[edges]
    closes = inside.copy()
    closes[:-1] &= ~inside[1:]
    closes[edges - 1] = inside[edges - 1]
    return np.flatnonzero(opens), np.flatnonzero(closes) + 1


def word_hashes(data: np.ndarray, bounds: np.ndarray, breaks: np.ndarray = SPACES) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, A-Z taken as a-z, and for each text the position of its first word, plus the end."""
    starts, ends = word_bounds(data, bounds, breaks)
    if not len(starts):
        return np.empty(0, dtype=_U64), np.zeros(len(bounds), dtype=np.int64)
    powers, inverses = _powers_to(len(data))
    sums = np.zeros(len(data) + 1, dtype=_U64)
    np.cumsum(_CODES[data] * powers, out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * inverses[starts]), np.searchsorted(starts, bounds)


def run_hashes(data: np.ndarray) -> Callable[[np.ndarray, np.ndarray | int], np.ndarray]:
    """Function from starts and lengths to the hashes of these runs of exact bytes."""
    powers, inverses = _powers_to(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=_U64)
    np.cumsum(_EXACT_CODES[data] * powers[: len(data)], out=sums[1:])
    return lambda starts, lengths: mixed((sums[starts + lengths] - sums[starts]) * inverses[starts])


def windows(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` consecutive words."""
    n = max(0, len(words) - size + 1)
    total = np.full(n, size, dtype=_U64)
    for k in range(size):
        total = total * _U64(_BASE) + words[k : k + n]
    return mixed(total)


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """For each text its distinct word shingles as sorted hashes.

    A text of fewer than ``size`` words has its whole word sequence as its only shingle; one without words has none.
    """
    for data, bounds in text_blocks(texts):
        words, firsts = word_hashes(data, bounds)
        grams = windows(words, size)
        for a, b in pairwise(firsts.tolist()):
            yield np.unique(grams[a : b - size + 1] if b - a >= size else windows(words[a:b], max(1, b - a)))
