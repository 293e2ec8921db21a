"""What each filter of a corpus removes, for every order in which the filters can be applied.

Five filters look at each document. A document becomes one 32-bit word, its truth table: bit S
is set if the document survives the filters in the set S. The number of survivors of every set
is then a count of the set bits at each position, taken over many words at once with carry-save
adders: three words of one weight become one of the same and one of double the weight. All
figures for all orders follow from these 32 counts for each part and label.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.storage import stored

FILTERS = "ABCDE"
SETS = 1 << len(FILTERS)
COPY = 1 << FILTERS.index("E")
UPPER = bytes(range(ord("A"), ord("Z") + 1))
SYMBOLS = b"#$%&*|"
GROUPS = ("all", "good", "toxic")
NO_ID = -(1 << 63)  # stands for a null doc_id, so that it comes first


def failures(text: bytes, n_chars: int) -> int:
    """The filters that a text fails by itself, as bits in the order of ``FILTERS``.

    A: under 200 words; B: fewer than half of the words distinct; C: more than 2% capital
    letters A-Z; D: any of ``SYMBOLS``.
    """
    words = text.split()
    return (
        (len(words) < 200)
        | (100 * len(set(words)) < 50 * len(words)) << 1
        | (100 * (len(text) - len(text.translate(None, UPPER))) > 2 * n_chars) << 2
        | (len(text.translate(None, SYMBOLS)) < len(text)) << 3
    )


# For each combination of failed filters, the truth table: survivors of a set fail none of it.
TRUTH = np.array([sum(1 << s for s in range(SETS) if not s & failed) for failed in range(SETS)], np.uint32)


def positional_counts(words: np.ndarray) -> np.ndarray:
    """How many of the 32-bit ``words`` have each bit set."""
    counts = np.zeros(SETS, np.int64)
    weight = 1
    while len(words):
        carries = [words[:0]]
        while len(words) > 2:
            third = len(words) // 3
            a, b, c, rest = words[:third], words[third : 2 * third], words[2 * third : 3 * third], words[3 * third :]
            either = a ^ b
            carries.append((a & b) | (c & either))
            words = np.concatenate([either ^ c, rest])
        counts += weight * (words[:, None] >> np.arange(SETS, dtype=np.uint32) & np.uint32(1)).sum(axis=0, dtype=np.int64)
        words, weight = np.concatenate(carries), 2 * weight
    return counts


def _judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, sources, texts = batch.columns
        rows = []
        for text in texts:
            text = text.as_py() or ""
            raw = text.encode("utf-8", "replace")
            rows.append((failures(raw, len(text)), hashlib.sha256(raw).digest()))
        failed, digests = zip(*rows) if rows else ((), ())
        yield pa.RecordBatch.from_arrays(
            [ids, sources, pa.array(failed, pa.int32()), pa.array(digests, pa.binary())], ["doc_id", "part", "failed", "digest"]
        )


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        parts = batch.column("part").dictionary_encode()
        codes = parts.indices.to_numpy(zero_copy_only=False)
        words = TRUTH[batch.column("failed").to_numpy()]
        groups = [np.ones(len(words), bool), *(batch.column(g).to_numpy(zero_copy_only=False) for g in GROUPS[1:])]
        order = np.argsort(codes, kind="stable")
        ends = np.cumsum(np.bincount(codes, minlength=len(parts.dictionary)))
        rows = np.split(order, ends[:-1]) if len(ends) else []
        counts = [[positional_counts(words[own[group[own]]]) for own in rows] for group in groups]
        yield pa.RecordBatch.from_arrays(
            [parts.dictionary, *(pa.array(c, pa.list_(pa.int64())) for c in counts)], ["part", *GROUPS]
        )


def survivors(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """part, and for all its documents, the good and the toxic ones an array of 32 counts: how
    many survive each set of filters."""
    doc_id = F.coalesce("doc_id", F.lit(NO_ID)).alias("doc_id")
    judged = stored(docs.select(doc_id, F.coalesce("source", F.lit("")).alias("part"), "text").mapInArrow(
        _judged, "doc_id long, part string, failed int, digest binary"
    ), "judged")
    # The first document of each text passes the filter for copies. Rows are joined by id, so a
    # text that many documents share makes no large group.
    firsts = judged.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    label = lambda c: F.max(F.coalesce(F.col(c) == 1, F.lit(False)))
    marked = labels.groupBy("doc_id").agg(label("quality").alias("good"), label("toxic").alias("toxic"))
    failed = F.col("failed") + F.when(F.col("first"), 0).otherwise(COPY)
    rows = judged.join(firsts, ["doc_id", "digest"], "left").join(marked, "doc_id", "left").select(
        "part", failed.cast("int").alias("failed"), *(F.coalesce(g, F.lit(False)).alias(g) for g in GROUPS[1:])
    )
    counts = rows.mapInArrow(_counted, "part string, " + ", ".join(f"`{g}` array<long>" for g in GROUPS))
    total = lambda g: F.array(*(F.sum(F.col(g)[s]) for s in range(SETS))).alias(g)
    return counts.groupBy("part").agg(*map(total, GROUPS))


def filter_interactions(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row for each source (``part``), order of the filters and step in it.

    ``docs`` has doc_id, source and text, ``labels`` doc_id, quality and toxic; other columns
    are not read. Filters A to D are those of ``failures``; E fails a document whose text a
    smaller doc_id has too, removed or not. Counts are of documents in the part: kept after the
    step; removed by it; redundant, which fail its filter but went earlier; unique_fails, which
    fail its filter only; good_lost and toxic_lost, of those removed here the ones labelled so;
    shapley, those removed by its filter over all orders.

    Null texts are empty, a null source is the part '', a null doc_id comes before all others.
    Rows that repeat a doc_id count as documents of their own, and all have its labels; a
    document has a label if any row of ``labels`` gives it. An empty table has no parts.
    """
    orders = F.explode(F.array(*(F.lit("".join(o)) for o in permutations(FILTERS))))
    steps = survivors(docs, labels).select("*", orders.alias("filter_order")).select("*", F.explode(F.sequence(F.lit(1), F.lit(5))).alias("step"))
    earlier = reduce(lambda a, b: a + b, (F.when(F.instr("filter_order", f) < F.col("step"), 1 << i).otherwise(0) for i, f in enumerate(FILTERS)))
    own = reduce(lambda a, b: a + b, (F.when(F.instr("filter_order", f) == F.col("step"), 1 << i).otherwise(0) for i, f in enumerate(FILTERS)))
    lost = lambda g: F.col(g)[F.col("earlier")] - F.col(g)[F.col("earlier") + F.col("own")]
    alone = F.col("all")[0] - F.col("all")[F.col("own")]
    others = F.lit(SETS - 1) - F.col("own")
    figures = steps.withColumns({"earlier": earlier, "own": own}).select(
        "part", "filter_order", "step", "own",
        F.col("all")[F.col("earlier") + F.col("own")].alias("kept"),
        lost("all").alias("removed"),
        (alone - lost("all")).alias("redundant"),
        (F.col("all")[others] - F.col("all")[SETS - 1]).alias("unique_fails"),
        lost("good").alias("good_lost"),
        lost("toxic").alias("toxic_lost"),
    )
    return figures.withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", "own"))).drop("own")
