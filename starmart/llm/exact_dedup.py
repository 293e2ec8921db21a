"""Exact duplicates of texts, found through a persistent index of text digests.

The index is a Parquet table bucketed and sorted by digest. A load of new documents is
reduced to one row per digest, anti-joined with the index bucket by bucket, and what is left
is appended; a repeated load therefore adds nothing, so a failed one can simply run again.
"""

from __future__ import annotations

import string
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.storage import new_folder, stored


def normalised(text: Column) -> Column:
    """The text as it is compared: A-Z in lower case, null as empty."""
    return F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


class DigestIndex:
    """Digests of all texts registered so far, each with the id of the document that stays.

    ``folder`` outlives the session: opening it again continues the same index. ``buckets``
    is fixed when the index is first made; size it so that a bucket fits a task's memory.
    """

    def __init__(self, spark: SparkSession, folder: str, buckets: int = 64):
        self.spark, self.folder = spark, folder
        self.table = f"digest_index_{uuid.uuid4().hex}"
        spark.sql(
            f"CREATE TABLE {self.table} (digest BINARY, keep_id BIGINT) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{folder}'"
        )

    def register(self, digests: DataFrame) -> None:
        """Add a load of (doc_id, digest) rows.

        Of equal new texts the largest doc_id stays; a text that the index knows keeps the
        document registered first.
        """
        new = digests.groupBy("digest").agg(F.max("doc_id").alias("keep_id"))
        known = self.spark.table(self.table).select("digest")
        new.join(known.hint("merge"), "digest", "left_anti").write.insertInto(self.table)
        self.spark.catalog.refreshTable(self.table)

    def rows(self) -> DataFrame:
        """(digest, keep_id) of every text, read without bucketing.

        A join can then split a digest that a large share of the documents has.
        """
        return self.spark.read.schema("digest BINARY, keep_id BIGINT").parquet(self.folder)


def text_digests(docs: DataFrame) -> DataFrame:
    """doc_id and the SHA-256 digest of the normalised text of every row."""
    return docs.select("doc_id", F.unhex(F.sha2(normalised(F.col("text")), 256)).alias("digest"))


def duplicate_groups(docs: DataFrame, index_folder: str | None = None) -> DataFrame:
    """For every row of ``docs``, the document that stays for its text.

    Returns doc_id, keep_id (the largest doc_id with an equal text), group_size (rows with an
    equal text), kept and text_sha256. Documents are registered in two loads, larger ids
    first, since the index keeps what it saw first. Null texts equal empty ones. Rows that
    repeat a doc_id each count; an empty table gives an empty result; other columns are not
    read.
    """
    spark = docs.sparkSession
    digests = stored(text_digests(docs), "digests")
    index = DigestIndex(spark, index_folder or new_folder(spark, "digest-index"))
    middle = digests.agg(F.expr("min(doc_id) div 2 + max(doc_id) div 2")).first()[0]
    upper = F.col("doc_id") > F.lit(middle).cast("long")
    index.register(digests.where(upper))
    index.register(digests.where(~F.coalesce(upper, F.lit(False))))

    sizes = digests.groupBy("digest").agg(F.count(F.lit(1)).alias("group_size"))
    groups = stored(index.rows().join(sizes, "digest"), "digest-groups")
    return digests.join(groups, "digest").select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def without_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row for each distinct text, all columns as they were.

    The row with the largest doc_id stays. Where that row itself is repeated, one copy stays.
    """
    groups = duplicate_groups(docs).where("kept")
    kept = stored(groups.groupBy("doc_id").agg(F.count(F.lit(1)).alias("copies")), "kept-ids")
    same = lambda ids: docs["doc_id"].eqNullSafe(ids["doc_id"])
    once, more = kept.where("copies = 1"), kept.where("copies > 1")
    return docs.join(once, same(once), "left_semi").unionByName(
        docs.join(more, same(more), "left_semi").dropDuplicates(["doc_id"])
    )
