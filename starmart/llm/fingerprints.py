"""Document fingerprints that survive edits: hashes of terms that say what a text is about.

Terms that most documents have tell nothing, and very rare ones are often slips. So a lexicon
keeps the terms whose inverse document frequency lies in a band. A text's distinct lexicon terms
are sorted and hashed, not once but for each of ``SUBSETS`` random subsets of the lexicon, and
two texts are as alike as the share of these hashes that agree. A subset's size follows the
text: on average it takes one or two of its terms, so one edit changes few of the hashes. Each
text is hashed for two sizes, so that a longer and a shorter text have one in common.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SUBSETS = 128
MIN_DOCS, MIN_SHARE, MAX_SHARE = 2, 1 / 20_000, 1 / 10  # documents that a term of the lexicon is in
LEXICON_BITS = 1 << 25  # places of the table that marks the lexicon's terms: 4 MB
HELD = 200_000  # terms counted in a task before their counts are passed on
CHUNKS = 4  # chunks of neighbouring documents for each shuffle partition
TERM = re.compile(r"\w+")
NO_ID = -(1 << 63)  # stands for a null doc_id, so that it comes first
_SEEDS = np.random.default_rng(40_009).integers(0, 1 << 32, SUBSETS, np.uint32)


class _TermPlaces(dict):
    """The place of each term in the lexicon's table, whatever its case, remembered while a task runs."""

    def __missing__(self, term: str) -> int:
        if len(self) > HELD:
            self.clear()
        value = self[term] = xxhash.xxh3_64_intdigest(term.lower().encode("utf-8", "replace")) % LEXICON_BITS
        return value

    def of(self, text: str) -> set[int]:
        return set(map(self.__getitem__, set(TERM.findall(text))))


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many documents each place of the table is used."""
    places = _TermPlaces()
    total: Counter[int] = Counter()
    rows = lambda: pa.RecordBatch.from_arrays([pa.array(total.keys(), pa.int64()), pa.array(total.values(), pa.int64())], ["place", "n"])
    for batch in batches:
        for text in batch.column(0):
            total.update(places.of(text.as_py() or ""))
            if len(total) > HELD:
                yield rows()
                total.clear()
    yield rows()


def lexicon(docs: DataFrame) -> bytes:
    """A table of ``LEXICON_BITS`` bits that marks the terms within the band.

    At most the mean number of distinct terms in a document, divided by ``MIN_SHARE``, can be
    in so many documents. So the lexicon does not grow with the corpus, and the table never.
    Terms that share a place are counted as one.
    """
    counts = docs.select("text").mapInArrow(_term_counts, "place long, n long").groupBy("place").agg(F.sum("n").alias("n"))
    n_docs = docs.count()
    least, most = max(MIN_DOCS, math.ceil(n_docs * MIN_SHARE)), max(MIN_DOCS, n_docs * MAX_SHARE)
    # Places are packed into bytes by Spark: one short row for each word of the table in use.
    word, bit = F.shiftright("place", 6), F.expr("shiftleft(1L, cast(place & 63 AS int))")
    words = counts.where(F.col("n").between(least, most)).groupBy(word.alias("word")).agg(F.bit_or(bit).alias("bits"))
    table = np.zeros(LEXICON_BITS // 64, np.int64)
    rows = words.toArrow()
    table[rows["word"].to_numpy()] = rows["bits"].to_numpy()
    return table.tobytes()


class Fingerprinter:
    def __init__(self, table: bytes):
        self.table = np.frombuffer(table, np.uint8)
        self.places = _TermPlaces()

    def fingerprint(self, text: str, places: set[int] | None = None) -> str:
        """The size of the subsets, and a hash of two digits for each subset of two sizes.

        A subset without any term of the text has zeros. A text without lexicon terms is
        known by all its terms, one without any term by a hash of the text. ``places`` are those
        of the text's terms, where they are known.
        """
        found = self.places.of(text) if places is None else places
        every = np.sort(np.fromiter(found, np.uint32, len(found)))
        known = every[self.table[every >> np.uint32(3)] >> (every & np.uint32(7)).astype(np.uint8) & 1 == 1]
        terms = known if len(known) else every
        if not len(terms):
            return "-" + xxhash.xxh3_64_hexdigest(text.encode("utf-8", "replace"))
        size = max(1, int(math.log2(len(terms))))
        total = np.zeros((2, SUBSETS), np.uint64)
        for start in range(0, len(terms), 1024):
            part = terms[start : start + 1024] + np.uint32(1)
            order = (part * np.uint32(0x9E3779B1))[:, None] ^ _SEEDS
            order ^= order >> np.uint32(15)
            order *= np.uint32(0x85EBCA77)
            # A subset holds the terms that come early in its own random order. Few do, and half
            # of them belong to the next size too.
            at, subset = np.nonzero(order < np.uint32(1 << 32 - size))
            half = order[at, subset] < np.uint32(1 << 31 - size)
            value = part[at].astype(np.uint64) * np.uint64(0x94D049BB133111EB) ^ _SEEDS[subset]
            value ^= value >> np.uint64(29)
            value *= np.uint64(0x9E3779B97F4A7C15)
            np.add.at(total[0], subset, value)
            np.add.at(total[1], subset[half], value[half])
        hashes = (total >> np.uint64(56)).astype(np.uint8)
        hashes[(total != 0) & (hashes == 0)] = 1
        return f"{size:02d}" + hashes.tobytes().hex()


def likeness(a: str, b: str) -> float:
    """An estimate of the share of terms that two texts have in common, from their fingerprints.

    A random subset holds no term of either text with a chance that falls exponentially with the
    number of their terms, and none that only one of them has likewise with the number of those.
    So the logarithms of the shares of empty and of equal hashes give the terms that differ.
    """
    if a == b:
        return 1.0
    if a[0] == "-" or b[0] == "-" or abs(apart := int(b[:2]) - int(a[:2])) > 1:
        return 0.0
    one, other = (np.frombuffer(bytes.fromhex(x[2:]), np.uint8).reshape(2, SUBSETS) for x in (a, b))
    if apart:
        one, other = one[int(apart > 0)], other[int(apart < 0)]
    equal, empty = np.count_nonzero(one == other), np.count_nonzero((one == 0) & (other == 0))
    if equal == empty:
        return 0.0
    return 1 - math.log(equal / one.size) / math.log(max(empty, 0.5) / one.size)


def with_next(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text) in chunks of neighbouring ids, each with the document after it.

    Adds chunk and closing: the first document of each chunk is repeated, closing, at the end
    of the chunk before; that of the first chunk at the end of the last.
    """
    n = CHUNKS * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = [i / n for i in range(n)]
    row = docs.agg(F.min("doc_id").alias("first"), F.percentile_approx("doc_id", shares, 10 * n).alias("starts")).collect()[0]
    starts = sorted({row["first"], *(row["starts"] or [])} - {None})
    bounds = np.array(starts, np.int64)

    @F.pandas_udf("int")
    def chunk(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, ids.to_numpy(np.int64), "right") - 1, dtype="int32")

    @F.pandas_udf("boolean")
    def opens(ids: pd.Series) -> pd.Series:
        return pd.Series(np.isin(ids.to_numpy(np.int64), bounds))

    rows = docs.withColumn("chunk", chunk("doc_id")).withColumn("opens", opens("doc_id"))
    own = F.struct("chunk", F.lit(False).alias("closing"))
    before = F.struct(F.pmod(F.col("chunk") - 1, F.lit(max(1, len(starts)))).alias("chunk"), F.lit(True).alias("closing"))
    return rows.select("doc_id", "text", F.inline(F.when(F.col("opens"), F.array(own, before)).otherwise(F.array(own))))


def fingerprints(docs: DataFrame) -> DataFrame:
    """doc_id and fingerprint of every row of ``docs`` (doc_id, text); compare two by ``likeness``.

    Null texts count as empty. Equal texts have equal fingerprints within one call; another
    corpus has another lexicon.
    """
    table = docs.sparkSession.sparkContext.broadcast(lexicon(docs))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of = Fingerprinter(table.value).fingerprint
        for batch in batches:
            found = [of(text.as_py() or "") for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.string())], ["doc_id", "fingerprint"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, fingerprint string")


RESULT = pa.schema([
    ("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()), ("fingerprint", pa.string()),
    ("edited_fingerprint", pa.string()), ("near_edited", pa.float64()), ("near_next", pa.float64()),
])


def edit_resistance(docs: DataFrame) -> DataFrame:
    """How well fingerprints of ``docs`` (doc_id, text) stand an edit, and tell documents apart.

    A text is edited by replacing the last quarter of its characters by as many from the start
    of the next document, by ascending doc_id, or by all of it; after the last comes the first.
    Returns doc_id, n_chars, the digest of the edited text, both fingerprints, and how alike
    the document's fingerprint is to that of the edited text and to the next document's.

    Null texts are empty, a null doc_id comes first, rows that repeat a doc_id are ordered by
    their text. A single document is its own next one; an empty table gives no rows.
    """
    table = docs.sparkSession.sparkContext.broadcast(lexicon(docs))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prints = Fingerprinter(table.value)
        last, rows = None, []
        for batch in batches:
            for doc_id, text, chunk, closing in zip(*batch.columns):
                text, chunk = text.as_py() or "", chunk.as_py()
                if closing.as_py() and last is None:
                    continue
                # The words before the cut are in the edited text too, so they are read once.
                cut = len(text) - len(text) // 4
                while cut and (text[cut - 1].isalnum() or text[cut - 1] == "_"):
                    cut -= 1
                uncut = prints.places.of(text[:cut])
                own = prints.fingerprint(text, uncut | prints.places.of(text[cut:]))
                if last is not None:
                    before_id, before, before_own, before_cut, before_uncut = last
                    end = len(before) - len(before) // 4
                    edited = before[:end] + text[: len(before) - end]
                    edited_own = prints.fingerprint(edited, before_uncut | prints.places.of(edited[before_cut:]))
                    rows.append((
                        None if before_id == NO_ID else before_id, len(before), hashlib.sha256(edited.encode("utf-8", "replace")).hexdigest(),
                        before_own, edited_own, likeness(before_own, edited_own), likeness(before_own, own),
                    ))
                last = None if closing.as_py() else (doc_id.as_py(), text, own, cut, uncut)
                if len(rows) == 500:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), RESULT)], schema=RESULT)
                    rows = []
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), RESULT)], schema=RESULT)

    rows = with_next(docs.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("doc_id"), "text"))
    ordered = rows.repartition("chunk").sortWithinPartitions("chunk", "closing", "doc_id", "text")
    return ordered.mapInArrow(
        run, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    )
