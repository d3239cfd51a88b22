"""Jobs over a folder of tables: each takes the session and the folder and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodscan.llm import exact_dedup, infilling, mixing, packing, personal_data, token_files, toxicity, urls, vector_search
from moodscan.llm.fingerprints import compare_edited
from moodscan.llm.near_copies import link_near_copies
from moodscan.llm.phrases import collocations
from moodscan.llm.repeated_passages import remove_repeated_passages
from moodscan.sources.tables import table_path

# Host, path and verdict of the standing rules for crawled pages.
URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]

# Parts of host names that mark advertising, gambling and pharmacy spam.
SPAM_HOST = r"(^|[.-])(ads|bet|bets|casino|pills|poker|porn|viagra|xxx)([.-]|$)"

TOXIC_FROM = 0.7


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out(doc_id: Column) -> Column:
    """Documents whose labels no model learns from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def toxicity_weights(docs: DataFrame, labels: DataFrame) -> toxicity.Weights:
    """Model learned from the labelled documents that are not held out."""
    known = labels.filter(~held_out(F.col("doc_id"))).select("doc_id", "toxic")
    return toxicity.fit(docs.select("doc_id", "text"), known)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document."""
    docs = _table(spark, tables_dir, "documents")
    weights = toxicity_weights(docs, _table(spark, tables_dir, "labels"))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity.toxicity(F.col("text"), weights).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every crawled page by its url; pages seen on spam hosts make up the list of blocked urls."""
    pages = _table(spark, tables_dir, "pages").select("page_id", "url")
    spam = pages.filter(F.rlike(urls.host_and_path(F.col("url"))[0], F.lit(SPAM_HOST))).select("url")
    return urls.judge_urls(pages, URL_RULES, spam)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack every document into training sequences; the ids of each piece are given by their checksum."""
    packed = packing.pack(_table(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
    return packed.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of all sources takes from every document, good documents first."""
    return mixing.mix(_table(spark, tables_dir, "documents"), quality_weights(_table(spark, tables_dir, "labels")))


def quality_weights(labels: DataFrame) -> DataFrame:
    """Sampling weight of labelled documents: 2 if good, 0.5 if poor."""
    return labels.select("doc_id", F.when(F.col("quality") == 1, 2.0).when(F.col("quality") == 0, 0.5).alias("weight"))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts, all spans, and a digest of those proven by their form."""
    found = personal_data.find_personal_data(_table(spark, tables_dir, "documents"))
    kinds = tuple(c for c in found.columns if c != "doc_id")
    return found.select(
        "doc_id",
        *[F.size(kind).cast("long").alias(f"n_{kind}") for kind in kinds],
        F.sha2(personal_data.joined(personal_data.BASE_KINDS), 256).alias("base_sha256"),
        personal_data.joined(kinds).alias("spans"),
    )


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    vectors = _table(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    return vector_search.search_vectors(vectors, vectors.filter("vec_id % 50 = 0"))


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document the one that stays of all with an equal text."""
    return exact_dedup.deduplicate(_table(spark, tables_dir, "documents")).withColumnRenamed("text_digest", "text_sha256")


def token_file_contents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every document to token files and read each back by its key."""
    files = token_files.write_token_files(_table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return token_files.read_token_files(files).withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class of near copies of every document, by four-word shingles with a similarity of 0.85 or more."""
    return link_near_copies(_table(spark, tables_dir, "documents"), words=4, percent=85)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the passages of 50 bytes or more that an earlier one has."""
    left = remove_repeated_passages(_table(spark, tables_dir, "documents"))
    return left.withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")


def fingerprint_likeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of every document, and how like it is to its text with a changed end and to the next document."""
    compared = compare_edited(_table(spark, tables_dir, "documents"))
    return compared.withColumn("edited_sha256", F.sha2("edited", 256)).drop("edited")


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return collocations(_table(spark, tables_dir, "documents"))


def infilling_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document rearranged for learning to fill in its middle, as digests of the new text and of the restored one."""
    arranged = infilling.fill_in_middle(_table(spark, tables_dir, "documents"))
    restored = infilling.restored_text(F.col("output"), F.col("form"))
    digests = {"output_sha256": F.sha2("output", 256), "restored_sha256": F.sha2(restored, 256)}
    return arranged.withColumns(digests).drop("output")
