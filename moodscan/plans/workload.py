"""Shared inputs and derived tables of one run over a folder of input tables.

Derived tables are built lazily. The clean posts table, the lexicon and the tag model, which most jobs read, are
written once per Spark application and version of their input table to the shared store and read back by every later
job, as a scoring service reads a lexicon published by its build job; storing them cuts their lineage and gives Spark
exact sizes, and their broadcast is decided from checked row counts.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from moodscan.operators import lexicon as lex
from moodscan.operators import places as pl
from moodscan.operators import posts as po
from moodscan.operators import scoring as sc
from moodscan.operators import tagging as tg
from moodscan.operators.mood import post_moods
from moodscan.operators.search_index import add_to_index
from moodscan.operators.sizing import small_side
from moodscan.sources import store
from moodscan.sources.tables import read_table, table_path


# Stored derived tables of this process: (application id, table name, input version) -> stored path.
_DERIVED: dict[tuple[str, str, str], str] = {}


def store_tagger(rows: DataFrame, path: str) -> None:
    """Store rows of a tag model in their smallest form, which every tagging job broadcasts."""
    store.save(tg.without_told_words(tg.gather_usual_pairs(store.save(rows, f"{path}_pairs"))), path)


class Workload:
    """Inputs read from ``tables_dir`` and the derived tables of the sentiment workload."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name)

    @cached_property
    def run_dir(self) -> str:
        return store.new_run_dir(self.spark, "run")

    def derived(self, name: str, source: str, write, schema: StructType | None = None) -> DataFrame:
        """A table derived from the input table ``source``: ``write(path)`` stores it once for each version of the input.

        A partitioned table without rows has no files to tell its columns, so it needs a ``schema``.
        """
        path = self.derived_path(name, source, write)
        return (self.spark.read.schema(schema) if schema else self.spark.read).parquet(path)

    def derived_path(self, name: str, source: str, write) -> str:
        """Where a derived table is stored; it is written first if need be."""
        version = store.files_version(self.spark, table_path(self.tables_dir, source))
        key = (self.spark.sparkContext.applicationId, name, version)
        if key not in _DERIVED:
            path = f"{self.run_dir}/{name}"
            write(path)
            _DERIVED[key] = path
        return _DERIVED[key]

    # Inputs ------------------------------------------------------------------------------------------------

    @cached_property
    def feed(self) -> DataFrame:
        return self.table("post_feed")

    @cached_property
    def posts(self) -> DataFrame:
        """The clean posts table, stored partitioned by created date."""
        posts = po.ingest_posts(self.feed)
        stored = self.derived("posts", "post_feed", lambda path: po.write_posts(posts, path), posts.schema)
        return stored.select(*po.POST_COLUMNS)

    @cached_property
    def search_index_dir(self) -> str:
        """The stored index from words to posts."""
        return self.derived_path("search_index", "post_feed", lambda path: add_to_index(self.posts, path))

    @cached_property
    def originals(self) -> DataFrame:
        return po.original_posts(self.posts)

    @cached_property
    def lines(self) -> DataFrame:
        return tg.distinct_lines(self.table("tagged_lines"))

    @cached_property
    def sense_lines(self) -> DataFrame:
        return self.table("sense_lines")

    @cached_property
    def places(self) -> DataFrame:
        return self.table("places")

    @cached_property
    def requests(self) -> DataFrame:
        return self.table("search_requests")

    # Lexicons and the tag model ----------------------------------------------------------------------------

    @cached_property
    def sense_terms(self) -> DataFrame:
        return lex.sense_terms(lex.data_senses(self.sense_lines))

    @cached_property
    def lexicon(self) -> DataFrame:
        """The built lexicon, stored once and broadcast when its checked size allows."""
        return small_side(
            self.derived("lexicon", "sense_lines", lambda path: store.save(lex.build_lexicon(self.sense_lines), path))
        )

    @cached_property
    def supplied_lexicon(self) -> DataFrame:
        """The usable rows of the user-supplied lexicon, stored for scoring."""
        return small_side(
            self.derived(
                "supplied_lexicon",
                "lexicon_terms",
                lambda path: store.save(lex.usable_supplied(self.table("lexicon_terms")), path),
            )
        )

    @cached_property
    def model(self) -> DataFrame:
        """The counted tag model, stored as a table."""
        return self.derived(
            "tag_model", "tagged_lines", lambda path: store.save(tg.fit_tag_model(self.lines), path)
        )

    @cached_property
    def tagger(self) -> DataFrame:
        """The rows of the tag model that tagging needs, stored for its joins."""
        return self.derived("tagger", "tagged_lines", lambda path: store_tagger(tg.telling_rows(self.model), path))

    @cached_property
    def adjective_tagger(self) -> DataFrame:
        """The rows of the tag model that scoring needs, stored for its joins."""
        return self.derived("adjective_tagger", "tagged_lines", lambda path: store_tagger(tg.adjective_rows(self.model), path))

    @cached_property
    def small_model_levels(self) -> set[str]:
        return tg.broadcastable_levels(self.tagger)

    # Tokens, tags and scores --------------------------------------------------------------------------------

    @cached_property
    def tokens(self) -> DataFrame:
        return sc.tokens_with_context(self.posts)

    @cached_property
    def tagged(self) -> DataFrame:
        return tg.apply_tag_model(self.tokens, self.tagger, small_levels=self.small_model_levels).select(
            "post_id", "idx", "token", "tag"
        )

    @cached_property
    def adjectives(self) -> DataFrame:
        return sc.adjective_terms(self.tagged)

    @cached_property
    def term_scores(self) -> DataFrame:
        """Matched adjective occurrences of all posts."""
        return self.term_scores_of(self.posts, self.lexicon)

    def term_scores_of(self, posts: DataFrame, lexicon: DataFrame) -> DataFrame:
        """Matched adjective occurrences; only tokens that are lexicon terms go through the tagger."""
        return sc.lexicon_term_scores(sc.tokens_with_context(posts), self.adjective_tagger, lexicon)

    @cached_property
    def polarity(self) -> DataFrame:
        return sc.post_polarity(self.term_scores)

    @cached_property
    def scored(self) -> DataFrame:
        return sc.score_posts(self.posts, self.polarity)

    @cached_property
    def moods(self) -> DataFrame:
        return post_moods(self.scored)

    def polarity_with(self, lexicon: DataFrame) -> DataFrame:
        """Per-post polarity against another lexicon (every lexicon row counts)."""
        return sc.post_polarity(self.term_scores_of(self.posts, lexicon))

    # Places --------------------------------------------------------------------------------------------------

    @cached_property
    def post_places(self) -> DataFrame:
        """``(post_id, place)`` with the place list's spelling; unmatched and NULL places dropped."""
        return pl.post_place_names(self.posts, self.places)

    @cached_property
    def hashtags(self) -> DataFrame:
        """``(post_id, topic)`` for every hashtag token (lower case)."""
        return sc.post_tokens(self.posts).filter(F.col("token").startswith("#")).select(
            "post_id", F.col("token").alias("topic")
        )
