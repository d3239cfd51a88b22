"""Each operator against a plain version of itself on small rows that hold nulls, empty texts, ties and repeats."""

from __future__ import annotations

import contextlib
import hashlib
import io
import os
import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

import corpus_pipeline
from moodscan.llm import components, exact_dedup, mixing, packing, personal_data, repeated_passages, token_files, toxicity, urls, vector_search
from moodscan.llm.near_copies import link_near_copies
from moodscan.llm.repeated_passages import LENGTH, remove_repeated_passages

SPACE = re.compile("[ \t-\r]+")


def words(n: int, seed: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgé", k=rng.randint(2, 7))) for _ in range(n))


def changed(text: str, every: int) -> str:
    return " ".join("x" if k % every == every - 1 else w for k, w in enumerate(text.split(" ")))


TEXTS = [
    None, "", "  \n", "one", "One", "one two", words(300, 1), changed(words(300, 1), 90), changed(words(300, 1), 40),
    words(300, 1) + "\n", words(90, 2), words(20, 3) + " " + words(40, 1), "a" * 120, "a" * 70, words(8000, 4), "ab " * 60,
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, t, "s" if k % 3 else None, "clash", 1.0) for k, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, component string, start double").repartition(3)


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.filter("doc_id < 0")


def by_id(df) -> dict:
    return {row["doc_id"]: row for row in df.collect()}


def test_near_copies_match_all_pairs(docs, nothing):
    sets = {}
    for k, text in enumerate(TEXTS):
        found = [w for w in SPACE.split((text or "").lower()) if w]
        sets[k] = {tuple(found[i : i + 5]) for i in range(max(1, len(found) - 4))} if found else set()
    least = {k: k for k in sets}
    for _ in sets:
        for a, b in combinations(sets, 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                least[a] = least[b] = min(least[a], least[b])
    got = by_id(link_near_copies(docs))
    assert {k: (row.n_shingles, row.component_id) for k, row in got.items()} == {k: (len(sets[k]), least[k]) for k in sets}
    assert link_near_copies(nothing).count() == 0


def test_repeated_passages_match_every_window(docs, nothing):
    first: dict[bytes, int] = {}
    got = by_id(remove_repeated_passages(docs))
    for k, text in enumerate(TEXTS):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for p in range(len(data) - LENGTH + 1):
            if first.setdefault(data[p : p + LENGTH], k) < k:
                gone[p : p + LENGTH] = b"\1" * LENGTH
        assert got[k].kept == bytes(x for x, g in zip(data, gone, strict=True) if not g)
        assert got[k].n_spans == len([x for x in bytes(gone).split(b"\0") if x])
    assert remove_repeated_passages(nothing).count() == 0


def test_passages_shuffle_texts_once_and_places_at_half_size(spark, tmp_path):
    entries = np.zeros(20_000, dtype=repeated_passages._ENTRY)
    entries["doc"] = 10**12 + np.arange(20_000) // 4
    entries["start"], entries["count"] = np.arange(20_000) % 4 * 500, 14
    entries["key"] = np.random.default_rng(1).integers(0, 1 << 63, size=20_000, dtype=np.uint64)
    packed = repeated_passages._packed(entries[::-1])
    assert len(packed) < entries.nbytes / 2
    assert (repeated_passages._unpacked(packed) == entries).all()

    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows = [(1, words(40, 1)), (2, words(20, 3) + " " + words(20, 1) + " x"), (None, words(40, 1))]
        spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/docs")
        left = remove_repeated_passages(spark.read.parquet(f"{tmp_path}/docs"))
        assert [(r.doc_id, r.n_removed > 0) for r in sorted(left.collect(), key=lambda r: r.doc_id or 0)] == [(None, False), (1, False), (2, True)]
        out = io.StringIO()
        with contextlib.redirect_stdout(out):
            left.explain()
        assert "ReusedExchange" in out.getvalue()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_a_passage_in_every_document_is_spread_over_tasks(spark, monkeypatch):
    from pyspark.sql import functions as F
    from pyspark.sql.pandas.group_ops import PandasGroupedOpsMixin

    passage = words(25, 0)
    texts = [f"{words(12, 2 * k + 1)} {passage} {words(12, 2 * k + 2)}" for k in range(4000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(40)
    shares = []
    apply = PandasGroupedOpsMixin.applyInArrow

    def measured(grouped, *args):
        rows = grouped._df
        size = sum((F.coalesce(F.length(name), F.lit(0)) for name, kind in rows.dtypes if kind == "binary"), F.lit(0))
        sizes = [r["size"] for r in rows.groupBy(rows.columns[0]).agg(F.sum(size).alias("size")).collect()]
        shares.append(max(sizes) / sum(sizes))
        return apply(grouped, *args)

    monkeypatch.setattr(PandasGroupedOpsMixin, "applyInArrow", measured)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "32")
    try:
        left = by_id(remove_repeated_passages(docs))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert max(shares) < 0.15
    assert left[0].n_removed == 0
    assert all(left[k].n_removed >= len(passage.encode()) for k in range(1, 4000))


@pytest.mark.parametrize("weak", [False, True])
def test_exact_dedup_keeps_the_longest_original(docs, nothing, weak):
    from pyspark.sql import functions as F

    groups = defaultdict(list)
    for k, text in enumerate(TEXTS):
        groups[SPACE.sub("", text or "")].append((-len(text or ""), k))
    want = {k: (min(group)[1], len(group)) for group in groups.values() for _, k in group}
    digest = F.substring("text", 1, 1) if weak else None
    if weak:
        digest = F.coalesce(F.substring(exact_dedup.without_spaces(F.col("text")), 1, 1), F.lit(""))
    got = by_id(exact_dedup.deduplicate(docs, digest))
    assert {k: (row.keep_id, row.group_size) for k, row in got.items()} == want
    assert exact_dedup.deduplicate(nothing).count() == 0


def test_mix_fills_each_target(docs, nothing):
    quality = docs.selectExpr("doc_id", "if(doc_id % 2 = 0, 3.0, null) as weight")
    rows = mixing.mix(docs, quality).join(docs.select("doc_id", "source"), "doc_id").collect()
    taken, targets = Counter(), {}
    for row in rows:
        assert 0 <= row.taken <= 2 * row.size
        taken[row.source] += row.taken
        targets[row.source] = row.target
    assert all(abs(taken[name] - target) <= 1 for name, target in targets.items())
    assert sum(taken.values()) == pytest.approx(1.5 * sum(len([w for w in SPACE.split(t or "") if w]) for t in TEXTS), abs=2)
    assert mixing.mix(nothing).count() == 0


def test_packing_and_token_files_round_trip(docs, nothing):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    want = {k: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 7] for k, t in enumerate(TEXTS)}
    pieces = defaultdict(list)
    for row in packing.pack(docs, path, sequence_tokens=256, end_id=7).orderBy("doc_id", "start").collect():
        assert row.length == len(row.ids) // 4 <= 256
        assert row.length.bit_count() == 1
        pieces[row.doc_id] += np.frombuffer(row.ids, dtype="<u4").tolist()
    assert pieces == want
    files = token_files.write_token_files(docs, path, end_id=7)
    assert {k: np.frombuffer(row.ids, dtype="<u4").tolist() for k, row in by_id(token_files.read_token_files(files)).items()} == want
    one = token_files.TokenFile(files.head().file)
    assert [len(x) for x in one.find(np.array([one.keys[0], 10**12]))] == [1, 0]
    assert packing.pack(nothing, path).count() == 0
    assert token_files.read_token_files(token_files.write_token_files(nothing, path)).count() == 0


def test_personal_data_is_confirmed_by_checksum_and_context(spark):
    # Numbers and addresses are made up for this test.
    text = "é a.b@c.org, 1.2.3.256 10.0.0.1 4539 1488 0343 6467 4539148803436468 +49 (30) 1234-567 IBAN GB82 WEST 1234 5698 7654 32"
    rows = spark.createDataFrame([(1, text), (2, None), (3, "tel 030 1234567"), (4, "seen 030 1234567")], "doc_id long, text string")
    found = by_id(personal_data.find_personal_data(rows))
    spans = {kind: [text[s.start : s.end] for s in found[1][kind]] for kind in found[1].asDict() if kind != "doc_id"}
    assert spans["email"] == ["a.b@c.org"]
    assert spans["ip"] == ["10.0.0.1"]
    assert spans["phone"] == ["+49 (30) 1234-567"]
    assert spans["iban"] == ["GB82 WEST 1234 5698 7654 32"]
    assert (len(found[3].national_phone), len(found[4].national_phone), len(found[2].email)) == (1, 0, 0)


def test_longest_rule_wins_then_the_list(spark):
    pages = ["http://a.Org/x", "https://m.bad.net/1/", "http://bad.net/2", "nothing", None, "http://b.a.org/x/y?z"]
    rows = spark.createDataFrame(list(enumerate(pages)), "page_id long, url string")
    listed = spark.createDataFrame([("http://www.bad.net/1.html#top",), (None,)], "url string")
    got = {r.page_id: (r.host, r.rule, r.verdict) for r in urls.judge_urls(rows, [("org", "/", "allow"), ("a.org", "/x/", "block")], listed).collect()}
    assert got == {
        0: ("a.org", "org/", "allow"), 1: ("m.bad.net", None, "block"), 2: ("bad.net", None, "allow"),
        3: ("", None, "allow"), 4: ("", None, "allow"), 5: ("b.a.org", "a.org/x/", "block"),
    }


def test_vector_search_matches_all_products(spark):
    rng = np.random.default_rng(3)
    rows = [(k, rng.normal(size=6).round(1).tolist()) for k in range(700)] + [(900, None), (901, [1.0, None]), (902, [float("inf")] * 6)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    scaled = np.floor(np.array([x for _, x in rows[:700]], dtype=np.float32).astype(float) * 256).astype(int)
    want = set()
    for q in range(0, 700, 50):
        scores = scaled @ scaled[q]
        best = [k for k in np.lexsort((np.arange(700), -scores)) if k != q][:5]
        want |= {(q, r + 1, int(k), int(scores[k])) for r, k in enumerate(best)}
    assert {tuple(r) for r in vector_search.search_vectors(vectors, vectors.filter("vec_id % 50 = 0")).collect()} == want


def test_vector_search_is_exact_for_large_components(spark):
    rows = [[300000.0, 1.0], [400000.0, 2.0], [500000.0, -3.0], [-2e9, 5.0], [3e9, 7.5], [1e30, -1.0], [-1e300, 2.0], [1.7e308, 0.5], [0.25, 0.5]]
    vectors = spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<double>")
    scaled = [[int(x) * 256 if abs(x) > 1e9 else int(x * 256) for x in row] for row in rows]
    for searched in (range(3), range(len(rows))):
        want = set()
        for q in searched:
            scores = {k: sum(a * b for a, b in zip(scaled[q], scaled[k], strict=True)) for k in searched if k != q}
            best = sorted(scores, key=lambda k: (-scores[k], k))[:5]
            want |= {(q, r + 1, k, scores[k] if abs(scores[k]) < 1 << 63 else None) for r, k in enumerate(best)}
        chosen = vectors.filter(f"vec_id < {len(searched)}")
        assert {tuple(r) for r in vector_search.search_vectors(chosen, chosen).collect()} == want


def test_components_are_searched_until_nothing_changes(spark, monkeypatch):
    save = components.store.save

    def slowly(edges, path):
        step = int(path.rsplit("/", 1)[1])
        return save(edges, path) if step > 105 else spark.range(1, 4 + step, 1, 1).selectExpr("id + 1 as u", "id as v")

    monkeypatch.setattr(components.store, "save", slowly)
    found = components.connected_components(spark.createDataFrame([(2, 1)], "a long, b long")).collect()
    assert {tuple(r) for r in found} == {(k, 1) for k in range(1, 110)}


def test_repeated_rows_are_kept_once_and_mixed_as_often_as_taken(spark, monkeypatch):
    rows = [(1, "one two three", "a")] * 3 + [(2, "one  two three", "a"), (3, "four five", "a"), (4, "six", "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = corpus_pipeline.drop_exact_copies(spark, docs, "")
    assert sorted(r.doc_id for r in kept.collect()) == [2, 3, 4]
    kept = corpus_pipeline.drop_exact_copies(spark, docs.filter("doc_id <> 2"), "")
    assert sorted(tuple(r) for r in kept.collect()) == [rows[0], rows[4], rows[5]]

    taken = spark.createDataFrame([(1, 2), (1, 2), (1, 1), (3, 0), (4, 2)], "doc_id long, copies int")
    monkeypatch.setattr(corpus_pipeline, "_labels", lambda *_: None)
    monkeypatch.setattr(corpus_pipeline.jobs, "quality_weights", lambda _: None)
    monkeypatch.setattr(corpus_pipeline, "mix", lambda *_: taken)
    mixed = corpus_pipeline.mix_sources(spark, docs.filter("doc_id <> 2"), "").collect()
    assert Counter(r.doc_id for r in mixed) == {1: 5, 4: 2}


def test_toxicity_tells_held_out_texts_apart(spark):
    from pyspark.sql import functions as F

    # The rude words are made up for this test.
    rows = [(k, words(60, k) + (" grubnik, zlorp" if k % 3 == 0 else ""), int(k % 3 == 0)) for k in range(600)]
    texts = spark.createDataFrame([*rows, (600, None, None), (601, "", 0)], "doc_id long, text string, toxic int")
    weights = toxicity.fit(texts, texts.filter("doc_id < 400"))
    scored = texts.filter("doc_id >= 400").withColumn("score", toxicity.toxicity(F.col("text"), weights)).collect()
    assert np.mean([(r.score >= 0.7) == bool(r.toxic) for r in scored]) > 0.95
    assert toxicity.fit(texts, texts.filter("toxic is null")).bias == 0.0
