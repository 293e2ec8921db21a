"""Mixing sources to target weights by a low-discrepancy schedule.

The words of every source form one stream, its documents in shuffled order, cut into blocks
of equally many words. The mix is a row of slots. Slot n takes the fractional part of
n times the golden ratio, which falls into the sources' cumulative weights; the k-th slot of
a source plays the k-th block of its stream. Any stretch of the mix then holds the sources
close to their weights, without random clumps.

Only DataFrame operations are used. Running sums and ranks are taken in two steps, inside
chunks and over chunk totals, so that a source with a large share of all rows is not sorted
by one task.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.storage import stored

WORD = r"[^\x20\x09-\x0D]+"
CHUNK_BITS = 12  # a source's documents are ordered in 2^12 chunks
SLOTS_PER_CHUNK = 1 << 18
CELLS = 4096  # equal parts of [0, 1) in which the source of a slot is looked up
GOLDEN = (math.sqrt(5) - 1) / 2
# The fractional part of 2^20 times the golden ratio, from integers: keeps far slots exact.
GOLDEN_FAR = ((math.isqrt(5 << 160) - (1 << 80)) << 19) % (1 << 80) / (1 << 80)


@dataclass(frozen=True)
class MixPlan:
    """sources: source, source_no, source_size, target. documents: row, doc_id, source_no, size.
    pieces: slot, source_no, row, doc_id, copy (0 for the first pass over the source), words."""

    sources: DataFrame
    documents: DataFrame
    pieces: DataFrame


def source_targets(sizes: DataFrame, weights=(5, 2, 1), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """Target words per source from (source, source_size).

    Sources in code point order, null last, get ``weights`` in turn and share ``share`` times
    all words. A target stops at ``most`` times its source; the excess goes to the others by
    weight. That level is found in one pass: with sources ordered by limit over weight, it is
    the largest of (words left after the earlier limits) / (weights left).
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    table = (
        sizes.withColumn("source_no", F.row_number().over(by_name) - 1)
        .withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), F.col("source_no") % len(weights) + 1))
        .withColumn("limit", F.col("source_size") * most)
    )
    whole = Window.partitionBy()
    earlier = Window.orderBy(F.col("limit") / F.col("weight"), "source_no").rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(whole) * share - F.coalesce(F.sum("limit").over(earlier), F.lit(0.0))
    weight_left = F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))
    return (
        table.withColumn("level", left / weight_left)
        .withColumn("target", F.least("limit", F.col("weight") * F.max("level").over(whole)))
        .select("source", "source_no", "source_size", "target")
    )


def _streams(documents: DataFrame, seed: int) -> DataFrame:
    """The place of each document in its source's stream: start and end in words."""
    key = F.xxhash64(F.lit(seed), "doc_id")
    placed = documents.where("size > 0").withColumn("key", key).withColumn(
        "chunk", F.shiftrightunsigned("key", 64 - CHUNK_BITS)
    )
    before = Window.partitionBy("source_no").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = placed.groupBy("source_no", "chunk").agg(F.sum("size").alias("words"))
    chunks = chunks.select("source_no", "chunk", F.coalesce(F.sum("words").over(before), F.lit(0)).alias("offset"))
    within = Window.partitionBy("source_no", "chunk").orderBy("key", "doc_id", "size", "row").rowsBetween(
        Window.unboundedPreceding, 0
    )
    return (
        placed.withColumn("end", F.sum("size").over(within))
        .join(chunks, ["source_no", "chunk"])
        .select("source_no", "row", "doc_id", (F.col("offset") + F.col("end") - F.col("size")).alias("start"), "size")
    )


def _needed(sources: DataFrame, words: float, block_words: int) -> DataFrame:
    """``sources`` with slots: how long the schedule runs until a source has a slot for each of its blocks.

    The largest gap between n points of the golden ratio is below 1.9 / n, so a source with
    that share of the mix gets a slot in any n in a row. Over many slots its count is off by
    no more than a few and the logarithm of their number.
    """
    blocks = F.ceil(F.col("target") / block_words) + 1
    off = 4 + 0.7 * math.log(2 + 2 * words)
    return sources.withColumn("slots", F.ceil(F.least(blocks * 1.9, blocks + off) * words / F.col("target")))


def _slots(sources: DataFrame, slots: int) -> DataFrame:
    """slot, source_no and block: the rank of the slot among those of its source."""
    spark = sources.sparkSession
    share = F.col("target") / F.sum("target").over(Window.partitionBy())
    high = F.sum("share").over(Window.orderBy("source_no").rowsBetween(Window.unboundedPreceding, 0))
    spans = (
        sources.where("target > 0").withColumn("share", share).withColumn("high", high)
        .withColumn("low", F.coalesce(F.lag("high").over(Window.orderBy("source_no")), F.lit(0.0)))
        .withColumn("high", F.when(F.lead("high").over(Window.orderBy("source_no")).isNull(), F.lit(1.0)).otherwise(F.col("high")))
        .select("source_no", "low", "high", "slots", F.explode(F.sequence(
            F.floor(F.col("low") * CELLS), F.least(F.floor(F.col("high") * CELLS), F.lit(CELLS - 1)))).alias("cell"))
    )
    far = F.col("slot") / (1 << 20)
    point = (F.floor(far) * GOLDEN_FAR + F.col("slot") % (1 << 20) * GOLDEN) % 1.0
    placed = (
        spark.range(slots).withColumnRenamed("id", "slot").withColumn("point", point)
        .withColumn("cell", F.floor(F.col("point") * CELLS))
        .join(spans, "cell").where("point >= low and point < high and slot < slots")
        .select("slot", "source_no", F.floor(F.col("slot") / SLOTS_PER_CHUNK).alias("chunk"))
    )
    before = Window.partitionBy("source_no").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = placed.groupBy("source_no", "chunk").agg(F.count(F.lit(1)).alias("n"))
    chunks = chunks.select("source_no", "chunk", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    rank = F.row_number().over(Window.partitionBy("source_no", "chunk").orderBy("slot")) - 1
    return (
        placed.withColumn("rank", rank).join(chunks, ["source_no", "chunk"])
        .select("slot", "source_no", (F.col("offset") + F.col("rank")).alias("block"))
    )


def mix(
    docs: DataFrame, weights=(5, 2, 1), share: float = 1.5, most: float = 2.0, block_words: int = 32, seed: int = 17, row: Column | None = None
) -> MixPlan:
    """Plan a mix of ``docs`` (doc_id, text, source).

    A document's size is its number of words; null texts have none and are never taken. Each
    source is played in whole passes over its stream, so a document is taken at most
    ``ceil(most)`` times. Rows that repeat a doc_id are separate documents of the stream, told
    apart by ``row``, a number for each row (given here if there is none). An empty table gives an empty plan; other columns are not read. Equal input gives an equal
    plan.
    """
    size = F.regexp_count(F.coalesce(F.col("text"), F.lit("")), F.lit(WORD)).cast("long")
    row = F.monotonically_increasing_id() if row is None else row
    sized = stored(docs.select(row.alias("row"), "doc_id", "source", size.alias("size")), "mix-sizes")
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = stored(source_targets(totals, weights, share, most), "mix-sources")
    named = sources.select(F.col("source").alias("name"), "source_no")
    documents = sized.join(named, F.col("source").eqNullSafe(F.col("name"))).select("row", "doc_id", "source_no", "size")

    words = sources.agg(F.sum("target")).first()[0] or 0.0
    needed = _needed(sources.where("target > 0"), words, block_words)
    slots = _slots(needed, needed.agg(F.max("slots")).first()[0] or 0)
    copies = (
        _streams(documents, seed).join(sources.select("source_no", "source_size", "target"), "source_no")
        .withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(math.ceil(most) - 1))))
        .withColumn("start", F.col("start") + F.col("copy") * F.col("source_size"))
        .withColumn("end", F.least(F.col("start") + F.col("size"), F.round("target").cast("long")))
        .where("start < end")
    )
    last = F.floor((F.col("end") - 1) / block_words)
    pieces = copies.withColumn("block", F.explode(F.sequence(F.floor(F.col("start") / block_words), last))).select(
        "source_no", "block", "row", "doc_id", "copy",
        (F.least("end", (F.col("block") + 1) * block_words) - F.greatest("start", F.col("block") * block_words)).alias("words"),
    )
    return MixPlan(sources, documents, slots.join(pieces, ["source_no", "block"]).drop("block"))


def document_shares(docs: DataFrame, **options) -> DataFrame:
    """doc_id, size, source_size, target and taken (words in the mix) of every document."""
    plan = mix(docs, **options)
    taken = plan.pieces.groupBy("row").agg(F.sum("words").alias("taken"))
    sources = plan.sources.select("source_no", "source_size", "target")
    return (
        plan.documents.join(sources, "source_no").join(taken, "row", "left")
        .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))
    )


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The documents of the mix, with the columns of ``docs``.

    A document comes once for each pass that takes it. Where the target ends inside a
    document, that copy holds only the words taken, from its start.
    """
    # Rows are numbered in a stored table, so that both readings of it agree on the numbers.
    numbered = stored(docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*(docs[c] for c in docs.columns)).alias("doc")), "mix-rows")
    plan = mix(numbered.select("doc.doc_id", "doc.text", "doc.source", "row"), row=F.col("row"), **options)
    copies = plan.pieces.groupBy("row", "copy").agg(F.sum("words").alias("words")).join(plan.documents.select("row", "size"), "row")
    # Every part but a leading blank one starts with a word and holds the blanks after it.
    whole, words = F.col("doc.text"), F.col("words")
    parts = F.split(whole, r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])")
    lead = F.when(whole.rlike(r"^[\x20\x09-\x0D]"), 1).otherwise(0)
    cut = F.array_join(F.slice(parts, F.lit(1), (words + lead).cast("int")), "")
    text = F.when(words < F.col("size"), cut).otherwise(whole).alias("text")
    return numbered.join(copies, "row").select(*(text if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns))
