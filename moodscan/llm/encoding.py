"""Token ids of whole texts from a public tokenizer file, remembering the ids of repeated words.

A blank that has no other white space after it always opens a new word for the tokenizers used here, so the pieces
between blanks have the same ids alone as in their text, and so have the runs of letters and of other characters within
a piece. Texts with other runs of white space are encoded whole.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Callable
from functools import lru_cache
from itertools import chain

# Runs kept by each Python worker unless a caller sets fewer: about 100 MB.
REMEMBERED_PIECES = 500_000

_WIDE_GAP = re.compile(r" \s")
# Latin letters that the tokenizers take one by one: all up to U+024F but the dotted capital I, whose lower case is two.
_LETTERS = "A-Za-zÀ-ÖØ-öø-įı-ɏ"
_WORD = re.compile(f" ?[{_LETTERS}]+")
_PIECES = re.compile(" ?[^ ]+| ")
_RUNS = re.compile(f" ?[{_LETTERS}]+| ?[^{_LETTERS} ]+| ")
# Texts and pieces whose runs can be encoded one by one: no apostrophe, which the tokenizers join with letters after it, no
# "<", which may open a special token, and no double line break.
_SEPARABLE = re.compile(f"(?:[{_LETTERS} !-&(-;=-~]+|\n(?!\n))*+")


class _Remembered(dict):
    """Ids by run. When it is full, the runs used since the last time stay and older ones are forgotten."""

    def __init__(self, encode: Callable[[str], bytes], runs: int) -> None:
        super().__init__()
        self.encode, self.limit, self.older = encode, max(1, runs // 2), {}

    def __missing__(self, run: str) -> bytes:
        ids = self.older.get(run)
        if ids is None:
            ids = self.encode(run)
        if len(self) >= self.limit:
            self.older = dict(self)
            self.clear()
        self[run] = ids
        return ids


@lru_cache(maxsize=4)
def text_encoder(tokenizer_file: str, remembered_pieces: int = REMEMBERED_PIECES) -> Callable[[str], bytes]:
    """Function from a text to its ids as little-endian unsigned 32-bit integers, without added special tokens."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenize = tokenizer.model.tokenize

    def encode_whole(text: str) -> bytes:
        return array("I", tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    # How the tokenizer writes the blank before a word, and each letter that it changes.
    opening = tokenizer.pre_tokenizer.pre_tokenize_str(" a")[0][0].removesuffix("a")
    normal = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
    letters = {
        code: tokenizer.pre_tokenizer.pre_tokenize_str(normal(chr(code)))[0][0]
        for code in range(0x250)
        if _WORD.match(chr(code))
    }
    lowers = letters[ord("A")] == "a"

    def encode_run(run: str) -> bytes:
        if not _WORD.fullmatch(run):
            return encode_whole(run)
        word = run.lstrip(" ")
        written = (word.lower() if lowers else word) if word.isascii() else word.translate(letters)
        return array("I", [token.id for token in tokenize(written if word is run else opening + written)]).tobytes()

    remembered = _Remembered(encode_run, remembered_pieces)

    def encode(text: str) -> bytes:
        if _WIDE_GAP.search(text):
            return encode_whole(text)
        if _SEPARABLE.fullmatch(text):
            return b"".join(map(remembered.__getitem__, _RUNS.findall(text)))
        pieces = _PIECES.findall(text)
        runs = (_RUNS.findall(piece) if _SEPARABLE.fullmatch(piece) else (piece,) for piece in pieces)
        return b"".join(map(remembered.__getitem__, chain.from_iterable(runs)))

    return encode
