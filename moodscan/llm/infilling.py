"""Rearranging of documents so that a model learns to fill in a missing middle.

A document is cut at two line ends into prefix, middle and suffix, and the middle is moved to the end. The pattern of a
line is matched once, repeated over the whole text; the match keeps the end of every repetition, so the number of lines
and both cuts are read from it without going through the lines.
"""

from __future__ import annotations

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Markers before the prefix, the suffix and the middle.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"

# Every line with its line feed, the last one also without; possessive, so that long texts need no way back.
LINES = regex.compile(r"([^\n]*+\n|[^\n]++)*+")

_ARRANGED = "struct<n: bigint, form: string, prefix_chars: bigint, middle_chars: bigint, output: string>"
_ARRANGED_TYPE = pa.struct(
    [("n", pa.int64()), ("form", pa.string()), ("prefix_chars", pa.int64()), ("middle_chars", pa.int64()), ("output", pa.string())]
)


def rearrange(text: str, draws: tuple[int, int, int, int], percent: int = 100, suffix_first_percent: int = 50) -> dict:
    """``text`` in its new order, with its number of lines ``n``, its ``form`` and the lengths of prefix and middle.

    The first two ``draws`` choose the cuts, the third whether the text is rearranged, the fourth the form: ``psm`` has
    the prefix first, ``spm`` the suffix. Empty texts and those that hold a marker stay ``plain``.
    """
    ends = LINES.fullmatch(text).ends(1)
    n = len(ends)
    if not text or draws[2] % 100 >= percent or any(marker in text for marker in (PREFIX, SUFFIX, MIDDLE)):
        return {"n": n, "form": "plain", "prefix_chars": None, "middle_chars": None, "output": text}
    first, last = sorted((draws[0] % (n + 1), draws[1] % (n + 1)))
    a, b = (ends[cut - 1] if cut else 0 for cut in (first, last))
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if draws[3] % 100 < suffix_first_percent:
        form, output = "spm", f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"
    else:
        form, output = "psm", f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"
    return {"n": n, "form": form, "prefix_chars": a, "middle_chars": b - a, "output": output}


def fill_in_middle(docs: DataFrame, seed: int = 7, percent: int = 100, suffix_first_percent: int = 50) -> DataFrame:
    """Rearrange every whole text of ``docs`` (``doc_id``, ``text``).

    Columns: ``doc_id``, ``n`` (lines), ``form``, ``prefix_chars`` and ``middle_chars`` (null in plain texts) and
    ``output``. The draws come from the SHA-256 of seed and ``doc_id``, so a rerun gives the same output and rows that
    repeat an id are cut by the same draws. Null text is empty; a null id draws as an empty one.
    """

    @F.arrow_udf(_ARRANGED)
    def arrange(texts: pa.Array, digests: pa.Array) -> pa.Array:
        rows = (
            rearrange(
                text.as_py() or "",
                tuple(int.from_bytes(digest.as_py()[k : k + 4]) for k in (0, 4, 8, 12)),
                percent,
                suffix_first_percent,
            )
            for text, digest in zip(texts, digests, strict=True)
        )
        return pa.array(rows, _ARRANGED_TYPE)

    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    arranged = docs.select("doc_id", arrange(F.col("text"), F.unhex(F.sha2(key, 256))).alias("arranged"))
    return arranged.select("doc_id", "arranged.*")


def restored_text(output: Column, form: Column) -> Column:
    """The original text of a rearranged one."""
    parts = F.split(output, "|".join((PREFIX, SUFFIX, MIDDLE)))

    def joined(part: Column) -> Column:
        first, second, middle = part[1], part[2], part[3]
        return F.when(form == "psm", F.concat(first, middle, second)).otherwise(F.concat(second, middle, first))

    # An array of one element, so that the text is split once for all its parts.
    return F.when(form == "plain", output).otherwise(F.transform(F.array(parts), joined)[0])
