"""The operators applied to source tables: each function takes (spark, source folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import bpe, exact_dedup, filter_audit, fingerprints, main_text, mixing, neighbours, toxicity
from starmart.sources.tables import read_source


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the one that stays for its text."""
    return exact_dedup.duplicate_groups(read_source(spark, root, "documents"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document a mix to the default source weights takes."""
    return mixing.document_shares(read_source(spark, root, "documents"))


def token_round_trips(spark: SparkSession, root: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of every document."""
    encoded = bpe.encode_documents(read_source(spark, root, "documents"))
    return encoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def page_main_texts(spark: SparkSession, root: str) -> DataFrame:
    """The article text of every page."""
    return main_text.main_texts(read_source(spark, root, "pages"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """A toxicity score for every document, learned from part of the labels."""
    return toxicity.toxicity_scores(read_source(spark, root, "documents"), read_source(spark, root, "labels"))


def vector_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth vector."""
    return neighbours.nearest_neighbours(read_source(spark, root, "embeddings"), F.col("vec_id") % 50 == 0)


def text_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy of it, and how alike they are."""
    return fingerprints.edit_resistance(read_source(spark, root, "documents"))


def filter_interactions(spark: SparkSession, root: str) -> DataFrame:
    """What each of five corpus filters removes, for every source and order of the filters."""
    return filter_audit.filter_interactions(read_source(spark, root, "documents"), read_source(spark, root, "labels"))
