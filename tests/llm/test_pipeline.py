"""All stages over a small made-up corpus whose extra columns have the names of columns used inside the operators."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from moodscan.llm import exact_dedup
from moodscan.sources.tables import table_path

CLASHING = ("hit_id", "digest", "keep_id", "rows", "copies", "place", "kept", "component_id", "score")


def text(k: int) -> str:
    return " ".join(f"word{(k * 31 + j * j) % 997}" for j in range(60))


@pytest.fixture(scope="module")
def corpus(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    toxic = {k for k in range(0, 200, 5)}
    rows = [(k, f"{text(k)} awfulword nastyword {text(k + 500)}" if k in toxic else text(k), "s" if k % 3 else None) for k in range(200)]
    rows += [(300, text(1) + "\n", "s"), (301, text(2) + " more", "t"), (302, None, "t"), (303, "", None), (302, None, "t"), (1, text(1), "s")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    docs.withColumns({name: F.lit(1) for name in CLASHING}).write.parquet(table_path(folder, "documents"))
    labels = spark.range(200).select(F.col("id").alias("doc_id"), F.lit(1).alias("quality"), (F.col("id") % 5 == 0).cast("int").alias("toxic"))
    labels.write.parquet(table_path(folder, "labels"))
    return folder, toxic


def test_stages_keep_clean_documents_once(spark, corpus):
    folder, toxic = corpus
    docs = spark.read.parquet(table_path(folder, "documents"))
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:3]:
        kept = stage(spark, kept, folder)
        assert kept.columns == docs.columns, name
    ids = [row.doc_id for row in kept.select("doc_id").collect()]
    clean = set(range(200)) - toxic
    # Of documents 1 and 300 the longer stays, of 2 and 301 the first, and one of the empty ones.
    assert sorted(ids) == sorted(clean - {1} | {300, 302})
    mixed = corpus_pipeline.mix_sources(spark, kept, folder)
    assert mixed.columns == docs.columns and mixed.count() > 0


def test_run_packs_every_document_it_keeps(spark, corpus):
    rows = corpus_pipeline.run(spark, corpus[0]).select("doc_id", "length", "doc_tokens", "sequence_id").collect()
    assert rows and len({row.sequence_id for row in rows}) == len(rows)
    assert not {row.doc_id for row in rows} & corpus[1]


def test_exact_dedup_ignores_clashing_columns(spark, corpus):
    docs = spark.read.parquet(table_path(corpus[0], "documents"))
    assert exact_dedup.deduplicate(docs).count() == docs.count()
