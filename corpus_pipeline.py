"""From raw documents to training sequences: each stage works on what the one before it kept.

``STAGES`` lists the stages by name; each takes the session, its documents and the folder of tables. All but the last
return rows with the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from moodscan.llm import jobs
from moodscan.llm.exact_dedup import deduplicate, without_spaces
from moodscan.llm.mixing import mix
from moodscan.llm.near_copies import link_near_copies
from moodscan.llm.packing import pack
from moodscan.llm.toxicity import toxicity
from moodscan.sources import store
from moodscan.sources.tables import table_path

# Words that packing remembers in each Python worker: few, since executors still hold memory of the stages before.
PACKING_REMEMBERS = 300_000


def _labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "labels"))


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity model does not reject; null and empty texts have a score too, and repeated rows share it."""
    weights = jobs.toxicity_weights(docs, _labels(spark, tables_dir))
    return docs.filter(toxicity(F.col("text"), weights) < jobs.TOXIC_FROM)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of all with an equal text, also of rows that repeat an id."""
    decided = store.save(deduplicate(docs).select("doc_id", "kept"), store.new_run_dir(spark, "exact-copies"))
    left = docs.join(decided.filter("not kept"), "doc_id", "left_anti").select(docs.columns)
    repeated = decided.filter("kept").groupBy("doc_id").count().filter("count > 1")
    if repeated.isEmpty():
        return left
    longest = F.max_by(F.struct(*docs.columns), F.coalesce(F.length("text"), F.lit(0))).alias("row")
    once = left.join(repeated, "doc_id", "left_semi").groupBy("doc_id", without_spaces(F.col("text"))).agg(longest)
    return left.join(repeated, "doc_id", "left_anti").select(docs.columns).unionAll(once.select("row.*"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The first document of each class of near copies; rows without words or text belong to no class and stay."""
    copies = link_near_copies(docs).filter("component_id <> doc_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the mix takes them whole; rows that repeat an id share what it takes of them."""
    taken = mix(docs, jobs.quality_weights(_labels(spark, tables_dir))).groupBy(F.col("doc_id").alias("_taken_id"))
    taken = taken.agg(F.sum("copies").alias("_copies"), F.count("*").alias("_rows")).filter("_copies > 0")
    place = F.row_number().over(W.partitionBy("doc_id").orderBy("doc_id"))
    times = F.expr("cast(_copies div _rows + if(_place <= _copies % _rows, 1, 0) as int)")
    placed = docs.withColumn("_place", place).join(taken, F.col("doc_id") == F.col("_taken_id"))
    return placed.select(*docs.columns, F.explode(F.array_repeat(F.lit(1), times)).alias("_time")).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Training sequences of token ids; an empty or null text still has its closing id, and repeated rows are packed each."""
    return pack(docs, jobs.tokenizer_file("word_bpe_49k.json"), remembered_pieces=PACKING_REMEMBERS)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``documents``; each stage's rows are written to the shared folder and read by the next."""
    folder = store.new_run_dir(spark, "corpus")
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for name, stage in STAGES[:-1]:
        docs = store.save(stage(spark, docs, tables_dir), f"{folder}/{name.replace(' ', '-')}")
    return STAGES[-1][1](spark, docs, tables_dir)
