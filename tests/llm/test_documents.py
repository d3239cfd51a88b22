"""Fingerprints, collocations and infilling against plain versions on small rows. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from moodscan.llm import fingerprints, infilling, phrases


def words(n: int, seed: int, kinds: int = 4000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(kinds)}" for _ in range(n))


TEXTS = [
    None, "", " \n ", "one", "One", "two words", words(300, 1), words(300, 1), words(200, 1) + " " + words(100, 2), "x" * 200_000,
    words(60_000, 3), "line\n\nline\nlast", "\n", "has <P> marker", "é漢\U0001f600\n" * 5, "a <\nb < S>\n", words(40, 4) + "\n" + words(40, 5),
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, text, "en", "clash", 1) for k, text in enumerate(TEXTS)]
    # An id that repeats, and a row without one.
    rows += [(5, "two words", "en", "x", 2), (None, "no id", None, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, fingerprint string, n long").repartition(3)


def shingles(text: str) -> set[tuple[str, ...]]:
    found = [w for w in re.split("[ \t-\r]+", text.lower()) if w]
    return {tuple(found[k : k + 5]) for k in range(max(1, len(found) - 4))} if found else set()


def similarity(one: str, other: str) -> float:
    a, b = shingles(one), shingles(other)
    return len(a & b) / len(a | b) if a | b else 1.0


def test_fingerprints_follow_the_documents_and_their_likeness(docs):
    rows = fingerprints.compare_edited(docs).collect()
    order = [*(TEXTS[k] or "" for k in reversed(range(len(TEXTS)))), "no id"]
    following = dict(zip([*reversed(range(len(TEXTS))), None], [*order[1:], order[0]], strict=True))
    assert Counter(r.doc_id for r in rows) == Counter([*range(len(TEXTS)), 5, None])
    for r in rows:
        text, after = "no id" if r.doc_id is None else TEXTS[r.doc_id] or "", following[r.doc_id]
        third = len(text) // 3
        assert (r.n_chars, r.edited) == (len(text), text[: len(text) - third] + after[:third])
        assert r.near_edited == pytest.approx(similarity(text, r.edited), abs=0.18)
        assert r.near_next == pytest.approx(similarity(text, after), abs=0.18)
    prints = {r.doc_id: r.fingerprint for r in rows}
    assert prints[6] == prints[7] and prints[3] == prints[4] and prints[0] == prints[1] == prints[2] == ""


def test_fingerprint_estimates_are_not_biased(spark):
    pairs = [(f"{words(common, k)} {words(120 - common, 1000 + k)}", f"{words(common, k)} {words(120 - common, 2000 + k)}") for k in range(60) for common in (30, 60, 100)]
    rows = spark.createDataFrame(pairs, "one string, other string")
    both = fingerprints.with_fingerprint(fingerprints.with_fingerprint(rows, "one", "a"), "other", "b")
    got = both.select("one", "other", fingerprints.likeness(F.col("a"), F.col("b")).alias("near")).collect()
    errors = [r.near - similarity(r.one, r.other) for r in got]
    assert abs(np.mean(errors)) < 0.015 and np.std(errors) < 0.07


def test_fingerprints_of_one_document_and_of_none(docs):
    only = fingerprints.compare_edited(docs.filter("doc_id = 6")).first()
    assert only.near_next == 1.0
    assert fingerprints.compare_edited(docs.filter("doc_id < 0")).count() == 0


def plain_collocations(rows, least, percent, keep):
    counts, totals, found = defaultdict(Counter), Counter(), []
    for lang, text in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lowered):
            piece = [w for w in re.split("[ \t]+", piece) if w]
            totals[lang or "und"] += len(piece)
            for n in (1, 2, 3):
                counts[lang or "und"].update(tuple(piece[k : k + n]) for k in range(len(piece) - n + 1))
    for lang, seen in counts.items():
        ranked = []
        for phrase, a in seen.items():
            longer = [n for other, n in seen.items() if len(phrase) == 2 and len(other) == 3 and phrase in (other[:2], other[1:]) and n >= least]
            if len(phrase) > 1 and a >= least and not any(100 * n >= percent * a for n in longer):
                score, k = min((1_000_000 * a * a // (seen[phrase[:k]] * seen[phrase[k:]]), k) for k in range(1, len(phrase)))
                ranked.append((-score, -a, " ".join(phrase).encode(), seen[phrase[:k]], seen[phrase[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:keep], start=1):
            found.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return found


def test_collocations_match_plain_counts(spark, monkeypatch):
    monkeypatch.setattr(phrases, "BLOCK_BYTES", 2000)
    rng = random.Random(7)
    rows = [(rng.choice(["en", "en", "en", None, "und"]), rng.choice(["", ". ", "\t"]).join(words(rng.randrange(60), k, 12).split(" "))) for k in range(150)]
    rows += [("en", "New York City!")] * 20 + [("en", "new york, new\nyork ÉTÉ été\xa0x")] * 3 + [("fr", None), ("fr", ""), ("en", "a" * 50_000)]
    rows += [(lang, text.replace(" ", "  ") if text else text) for lang, text in rows]
    docs = spark.createDataFrame(rows, "lang string, text string").repartition(5)
    got = phrases.collocations(docs, min_count=5, within_percent=50, keep=30).collect()
    want = plain_collocations(rows, 5, 50, 30)
    assert want and sorted(map(tuple, got)) == sorted(want)
    assert phrases.collocations(docs.filter("lang = 'fr'")).count() == 0


@pytest.mark.parametrize("bits", [8, 21, 22, 32])
def test_packed_phrases_are_restored(bits):
    rng = np.random.default_rng(bits)
    packing = phrases.Packing(bits, 6)
    parts = [rng.integers(0, 1 << bits, 3000, dtype=np.uint64) for _ in range(3)]
    parts = [np.concatenate([part, part[:500]]) for part in parts]
    found = Counter()
    for one in packing.filters(*packing.pack(*parts)):
        twice = [(one["high"], one["low"], one["counts"])] * 2
        high, low, counts = packing.merged(one["quotient"], iter(twice))
        found.update(dict(zip(zip(*(x.tolist() for x in packing.unpack(high, low)), strict=True), counts.tolist(), strict=True)))
    once = Counter(zip(*(part.tolist() for part in parts), strict=True))
    assert found == Counter({phrase: 2 * n for phrase, n in once.items()})


def test_infilling_cuts_at_lines_and_restores_the_text(docs):
    arranged = infilling.fill_in_middle(docs)
    rows = arranged.withColumn("restored", infilling.restored_text(F.col("output"), F.col("form"))).collect()
    assert len(rows) == len(TEXTS) + 2
    forms = set()
    for r in rows:
        text = "no id" if r.doc_id is None else TEXTS[r.doc_id] or ""
        lines = re.findall(r"[^\n]*\n|[^\n]+", text)
        assert (r.n, r.restored) == (len(lines), text)
        forms.add(r.form)
        if not text or "<P>" in text:
            assert (r.form, r.prefix_chars, r.middle_chars, r.output) == ("plain", None, None, text)
            continue
        digest = hashlib.sha256(f"7:{'' if r.doc_id is None else r.doc_id}".encode()).hexdigest()
        draws = [int(digest[k : k + 8], 16) for k in (0, 8, 16, 24)]
        first, last = sorted(draw % (len(lines) + 1) for draw in draws[:2])
        prefix, middle, suffix = "".join(lines[:first]), "".join(lines[first:last]), "".join(lines[last:])
        assert (r.prefix_chars, r.middle_chars) == (len(prefix), len(middle))
        assert r.output == (f"<S>{suffix}<P>{prefix}<M>{middle}" if draws[3] % 100 < 50 else f"<P>{prefix}<S>{suffix}<M>{middle}")
    assert forms == {"plain", "psm", "spm"}
    assert infilling.fill_in_middle(docs.filter("doc_id < 0")).count() == 0
