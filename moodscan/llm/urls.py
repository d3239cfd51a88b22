"""Verdicts on page urls from host and path rules and from a list of blocked urls.

The list may be long: a blocked Bloom filter, in which all bits of a url lie in one 64-bit word, lets pass nearly only
listed urls, and an exact join on the canonical url removes those that pass by chance.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Words of the Bloom filter that tasks receive: 4 MB of bits, good for about two million listed urls. A longer list
# lets more urls through to the exact join, which settles them.
FILTER_WORDS = 1 << 19
_BITS_PER_URL = 5
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host with A-Z lower-cased and path of a url; both empty without ``://`` or for null."""
    form = r"(?s)^.*?://([^/?#]*+)([^?#]*+)"
    host, path = (F.coalesce(F.regexp_extract(url, form, k), F.lit("")) for k in (1, 2))
    return F.translate(host, _UPPER, _LOWER), path


def canonical(host: Column, path: Column) -> Column:
    """One form for the captures of a page: no scheme, query or fragment, no mobile or www host, no closing slash or .html."""
    return F.concat(F.regexp_replace(host, r"^(www|m)\.", ""), F.regexp_replace(path, r"(/|\.html?)$", ""))


def rule_for(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """Longest of the rules (host, path, verdict) that fits, as a struct of ``rule`` and ``verdict``, or null.

    A rule fits its host and all subdomains when the url's path starts with the rule's path.
    """
    longest_first = sorted(rules, key=lambda r: -len(r[0] + r[1]))
    fitting = [
        F.when(
            ((host == name) | host.endswith(f".{name}")) & path.startswith(start),
            F.struct(F.lit(name + start).alias("rule"), F.lit(verdict).alias("verdict")),
        )
        for name, start, verdict in longest_first
    ]
    return F.coalesce(*fitting, F.lit(None).cast("struct<rule: string, verdict: string>"))


def _word_and_bits(key: Column) -> tuple[Column, Column]:
    """Word of the filter in which a url lies, and its bits there."""
    hashed = F.xxhash64(key)
    places = [F.shiftright(hashed, 6 * k).bitwiseAND(63).cast("int") for k in range(_BITS_PER_URL)]
    bits = [F.call_function("shiftleft", F.lit(1).cast("long"), place) for place in places]
    return F.shiftrightunsigned(hashed, 40).bitwiseAND(FILTER_WORDS - 1), reduce(lambda a, b: a.bitwiseOR(b), bits)


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, str]], listed: DataFrame) -> DataFrame:
    """Verdict on every row of ``pages`` (``page_id``, ``url``).

    ``listed`` has the ``url`` of blocked pages. The longest fitting rule decides; without one, a url is blocked if its
    canonical form is listed, else allowed. Columns: ``page_id``, ``host``, ``path``, ``rule`` and ``verdict``. A null
    or malformed url has an empty host and path and is allowed; the list's own null and malformed urls are ignored.
    """
    host, path = host_and_path(F.col("url"))
    rows = pages.select("page_id", host.alias("host"), path.alias("path"))
    rows = rows.select("*", canonical(F.col("host"), F.col("path")).alias("canonical"))
    blocked = listed.select(host.alias("host"), path.alias("path")).filter("host <> ''")
    blocked = blocked.select(canonical(F.col("host"), F.col("path")).alias("listed_url")).distinct()

    word, bits = _word_and_bits(F.col("listed_url"))
    words = blocked.select(word.alias("word"), bits.alias("bits")).groupBy("word").agg(F.bit_or("bits").alias("set_bits"))
    word, bits = _word_and_bits(F.col("canonical"))
    sieved = rows.withColumns({"own_word": word, "own_bits": bits}).join(
        F.broadcast(words), F.col("own_word") == F.col("word"), "left"
    )
    possible = F.coalesce(F.col("set_bits").bitwiseAND(F.col("own_bits")) == F.col("own_bits"), F.lit(False))
    sieved = sieved.select("page_id", "host", "path", "canonical", possible.alias("possible"))

    key = F.when(F.col("possible"), F.col("canonical"))
    passed = sieved.filter("possible").join(blocked, key == F.col("listed_url"), "left")
    columns = ["page_id", "host", "path", F.col("listed_url").isNotNull().alias("is_listed")]
    judged = passed.select(columns).unionByName(
        sieved.filter("not possible").select("page_id", "host", "path", F.lit(False).alias("is_listed"))
    )
    found = rule_for(F.col("host"), F.col("path"), rules)
    verdict = F.coalesce("found.verdict", F.when(F.col("is_listed"), "block").otherwise("allow"))
    return judged.withColumn("found", found).select(
        "page_id", "host", "path", F.col("found.rule").alias("rule"), verdict.alias("verdict")
    )
