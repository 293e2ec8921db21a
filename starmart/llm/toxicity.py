"""Toxicity of whole texts, by a support vector machine over a subsequence string kernel.

Two words are alike if they share sequences of characters, also with gaps, so an insult is
still known with characters inserted or left out. The kernel is approximated by its values
against some landmark words (Nyström), on which a linear machine is trained. As every kernel
value is a sum over shared sequences, the trained machine folds into one table of weights by
sequence, and scoring a word is a few lookups. A text is as toxic as its most toxic word.

Labels cover whole documents. The words that earned them are found first: those that occur in
many unlike toxic documents and in hardly any clean one.

Training takes bounded samples; scoring covers every word of every text.
"""

from __future__ import annotations

import math
import re
import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_DOCS = 12_000  # labelled documents to learn from, half of them toxic at most
MAX_CLEAN_WORDS = 100_000
MAX_INSULTS = 1_500
LANDMARKS = 192

WIDTH = 24  # longer words are scored in overlapping stretches
GAP = 0.6  # weight of each character skipped
# Places of the characters of a sequence after its first one.
SEQUENCES = [(1, 2), (1, 3), (2, 3), (2, 4), (1, 2, 3), (1, 2, 4), (1, 3, 4), (2, 3, 4), (1, 2, 3, 4), (1, 2, 3, 5), (1, 3, 4, 5)]
TABLE_BITS = 16
CACHED_WORDS = 300_000

_DROPPED = (string.punctuation + "\0").encode()
_SPELLED = re.compile(rb"(?<!\S)(?:[a-z0-9]\s){3,}[a-z0-9](?!\S)")


def words_of(text: str) -> set[bytes]:
    """The distinct words of a text in lower case without punctuation.

    Letters spelled out with blanks between them also count as one word.
    """
    plain = text.lower().encode("utf-8", "replace").translate(None, _DROPPED)
    words = set(plain.split())
    words.update(b"".join(m.split()) for m in _SPELLED.findall(plain))
    return words


def _sequences(words: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each kind of sequence, its table places and weights at every start in every word.

    Words are framed by marks, so that a sequence can tell where a word begins or ends.
    """
    chars = np.zeros((len(words), WIDTH + 3), np.uint32)
    chars[:, 0] = 1
    chars[:, 1:-2] = np.array(words, f"S{WIDTH}").view(np.uint8).reshape(len(words), WIDTH)
    chars[np.arange(len(words)), (chars != 0).sum(1)] = 2
    for places in SEQUENCES:
        n = chars.shape[1] - places[-1]
        code = chars[:, :n] * np.uint32(0x9E3779B1)
        for p in places:
            code = (code ^ chars[:, p : p + n]) * np.uint32(0x85EBCA6B)
            code ^= code >> np.uint32(15)
        weight = (chars[:, places[-1] : places[-1] + n] != 0) * np.float32(GAP ** (places[-1] - len(places)))
        yield code >> np.uint32(32 - TABLE_BITS), weight


def kernel_sums(words: list[bytes], table: np.ndarray) -> np.ndarray:
    """For every word the sum of ``table`` rows over its sequences, scaled to the word's norm."""
    if len(words) > 4_000:
        return np.concatenate([kernel_sums(words[i : i + 4_000], table) for i in range(0, len(words), 4_000)])
    total = np.zeros((len(words), *table.shape[1:]), np.float32)
    norm = np.zeros(len(words), np.float32)
    for code, weight in _sequences(words):
        if table.ndim == 1:
            total += (table[code] * weight).sum(1)
        else:
            for i in range(code.shape[1]):
                total += table[code[:, i]] * weight[:, i, None]
        norm += (weight * weight).sum(1)
    return total / np.sqrt(np.maximum(norm, 1e-6)).reshape(-1, *[1] * (table.ndim - 1))


def _landmark_table(landmarks: list[bytes]) -> np.ndarray:
    table = np.zeros((1 << TABLE_BITS, len(landmarks)), np.float32)
    norm = np.zeros(len(landmarks), np.float32)
    column = np.arange(len(landmarks))[:, None]
    for code, weight in _sequences(landmarks):
        np.add.at(table, (code, np.broadcast_to(column, code.shape)), weight)
        norm += (weight * weight).sum(1)
    table /= np.sqrt(np.maximum(norm, 1e-6))
    return table


def _separate(x: np.ndarray, y: np.ndarray, weight: np.ndarray, ridge: float = 1e-4) -> np.ndarray:
    """A linear support vector machine (squared hinge loss), by Newton steps."""
    w = np.zeros(x.shape[1], np.float32)
    for _ in range(25):
        inside = np.flatnonzero(y * (x @ w) < 1)
        square, towards = ridge * weight.sum() * np.eye(len(w)), np.zeros(len(w))
        for i in range(0, len(inside), 4_000):  # parts, to keep copies of the examples small
            part = inside[i : i + 4_000]
            a, b = x[part].astype(float), weight[part]
            square += (a.T * b) @ a
            towards += a.T @ (b * y[part])
        new = np.linalg.solve(square, towards).astype(np.float32)
        if np.abs(new - w).max() < 1e-5:
            break
        w = new
    return w


@dataclass
class ToxicityModel:
    """Weights by sequence, the machine's offset, and the scale from its value to a score."""

    table: np.ndarray
    offset: float
    slope: float = 1.0
    centre: float = 0.0

    def word_values(self, words: list[bytes]) -> np.ndarray:
        return kernel_sums(words, self.table) + self.offset

    def score(self, value: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * (value - self.centre), -30, 30)))


def _misspelled(word: bytes, rng: np.random.Generator) -> bytes:
    """The word with one character inserted."""
    at = int(rng.integers(1, max(2, len(word))))
    return word[:at] + bytes([97 + int(rng.integers(26))]) + word[at:]


def train_words(insults: list[bytes], clean: list[bytes], seen: np.ndarray, seed: int = 7) -> ToxicityModel:
    """A machine that tells insults from clean words, each seen in so many documents.

    It is trained three times, each time with the clean words that the last one took for
    insults added to the examples. Common words weigh more.
    """
    rng = np.random.default_rng(seed)
    some = lambda words, n: [words[i] for i in rng.permutation(len(words))[:n]]
    bad = insults + [_misspelled(w, rng) for w in insults for _ in range(2) if len(w) > 4]
    good = [clean[i] for i in np.argsort(-seen)[:5_000]] + some(clean, 20_000)
    importance = dict(zip(clean, np.minimum(seen, 100.0)))
    hard: list[bytes] = []
    for _ in range(3):
        landmarks = list(dict.fromkeys(some(insults, LANDMARKS // 2) + hard[: LANDMARKS // 4] + some(clean, LANDMARKS)))[:LANDMARKS]
        table = _landmark_table(landmarks)
        values, vectors = np.linalg.eigh(kernel_sums(landmarks, table).astype(float))
        root = vectors / np.sqrt(np.maximum(values, 1e-3))
        examples = bad + good + hard
        x = np.hstack([kernel_sums(examples, table) @ root.astype(np.float32), np.ones((len(examples), 1), np.float32)])
        y = np.where(np.arange(len(examples)) < len(bad), 1.0, -1.0)
        weight = np.array([1.0] * len(bad) + [importance[e] for e in examples[len(bad) :]])
        for side in (y > 0, y < 0):
            weight[side] /= 2 * weight[side].sum()
        w = _separate(x, y, weight)
        model = ToxicityModel((table @ (root @ w[:-1])).astype(np.float32), float(w[-1]))
        of_clean = model.word_values(clean)
        hard = list(dict.fromkeys([clean[i] for i in np.argsort(-of_clean)[:4_000]] + hard))
    return model


def _stretches(word: bytes) -> list[bytes]:
    return [word[i : i + WIDTH] for i in range(0, max(1, len(word) - WIDTH // 2), WIDTH // 2)]


class TextScorer:
    """Machine values of texts. It remembers the words that it has scored."""

    def __init__(self, model: ToxicityModel):
        self.model, self.known = model, {}

    def values(self, texts: Iterable[str]) -> np.ndarray:
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        words = [words_of(t) for t in texts]
        new = list({w for ws in words for w in ws if w not in self.known})
        self.known.update(zip(new, self.model.word_values([w[:WIDTH] for w in new]).tolist()))
        for w in new:
            if len(w) > WIDTH:
                self.known[w] = float(self.model.word_values(_stretches(w)).max())
        value = self.known.__getitem__
        return np.array([max(map(value, ws), default=self.model.offset - 1) for ws in words])


def text_values(docs: DataFrame, model: ToxicityModel, *keep: str) -> DataFrame:
    """``value``, the machine's value of the whole text, beside the columns ``keep``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    chosen = docs.select(*keep, "text")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = TextScorer(shared.value)
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                values = scorer.values(t or "" for t in part.column(len(keep)).to_pylist())
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(values, pa.float64())], [*keep, "value"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in chosen.schema.fields[:-1])
    return chosen.mapInArrow(score, f"{fields}, value double")


def _document_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for doc, toxic, text in zip(*(c.to_pylist() for c in batch.columns)):
            words = [w[:WIDTH] for w in words_of(text or "")]
            yield pa.RecordBatch.from_pydict(
                {"doc_id": pa.array([doc] * len(words), pa.int64()), "toxic": pa.array([toxic] * len(words), pa.int32()), "word": pa.array(words, pa.binary())}
            )


def _telling_words(pairs: Iterable[tuple[int, bytes, bytes]], toxic_share: float) -> list[bytes]:
    """The words that earned the documents their labels, from (doc_id, print, word).

    The print is a document's longest word, which near copies share and others do not. Words in many unlike documents are
    taken: so many that chance would hardly find all of them toxic. Then come as few others
    as it takes to have one in every document.
    """
    enough, least = math.log(1e-4) / math.log(toxic_share), math.log(1e-3) / math.log(toxic_share)
    docs: dict[bytes, set[int]] = {}
    unlike: dict[bytes, set[bytes]] = {}
    for doc, like, word in pairs:
        docs.setdefault(bytes(word), set()).add(doc)
        unlike.setdefault(bytes(word), set()).add(bytes(like))
    chosen, covered = [], set()
    for word in sorted(docs, key=lambda w: (-len(unlike[w]), -len(docs[w]), w)):
        if len(unlike[word]) >= enough or len(unlike[word]) >= least and docs[word] - covered:
            chosen.append(word)
            covered |= docs[word]
    return chosen


def train(docs: DataFrame, labels: DataFrame, max_docs: int = MAX_DOCS) -> ToxicityModel:
    """A model from the texts of ``docs`` that ``labels`` (doc_id, toxic 0 or 1) covers.

    It learns from at most ``max_docs`` labels, chosen by a hash of doc_id. Without toxic
    documents, every text scores 0.
    """
    each = [
        labels.where(F.col("toxic") == toxic).select("doc_id", F.col("toxic").cast("int").alias("toxic"))
        .orderBy(F.xxhash64("doc_id")).limit(max_docs // 2)
        for toxic in (0, 1)
    ]
    chosen = docs.select("doc_id", "text").join(each[0].unionByName(each[1]), "doc_id").select("doc_id", "toxic", "text")
    chosen = chosen.repartition(24, "doc_id").persist()
    words = chosen.mapInArrow(_document_words, "doc_id long, toxic int, word binary").persist()
    counts = words.groupBy("word").agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good"))
    prints = words.where("toxic = 1").groupBy("doc_id").agg(F.max(F.struct(F.length("word"), "word"))["word"].alias("print"))
    suspects = words.where("toxic = 1").join(counts.where("bad >= 2 and good * 20 < bad"), "word").join(prints, "doc_id")
    telling = suspects.groupBy("word").agg(F.count_distinct("print").alias("unlike"), F.count(F.lit(1)).alias("docs"))
    telling = telling.orderBy(F.desc("unlike"), F.desc("docs"), "word").limit(MAX_INSULTS).select("word")
    pairs = suspects.join(telling, "word").select("doc_id", "print", "word").toPandas()
    common = counts.where("good > 0").orderBy(F.desc(F.least("good", F.lit(20))), F.xxhash64("word")).limit(MAX_CLEAN_WORDS)
    clean = common.select("word", "good").toPandas()
    shares = {r[0]: r[1] for r in chosen.groupBy("toxic").count().collect()}
    share = shares.get(1, 0) / max(1, sum(shares.values()))
    insults = _telling_words(pairs.itertuples(index=False), min(max(share, 0.001), 0.9))
    words.unpersist()
    if not insults or not len(clean):
        return ToxicityModel(np.zeros(1 << TABLE_BITS, np.float32), -1.0, 1.0, 30.0)
    model = train_words(insults, [bytes(w) for w in clean["word"]], clean["good"].to_numpy(float))

    values = text_values(chosen, model, "toxic").toPandas()
    chosen.unpersist()
    bad, good = (np.sort(values["value"][values["toxic"] == t]) for t in (1, 0))
    # The limit that errs least on these documents, a false alarm counting twice.
    steps = np.unique(values["value"])
    limits = (steps[1:] + steps[:-1]) / 2 if len(steps) > 1 else steps
    errors = np.searchsorted(bad, limits) + 2 * (len(good) - np.searchsorted(good, limits))
    least = limits[errors == errors.min()]
    model.slope = 6.0
    model.centre = float(0.7 * least.min() + 0.3 * least.max()) - float(np.log(0.7 / 0.3)) / model.slope
    return model


def held_out(doc_id: Column) -> Column:
    """Rows whose labels are never learned from: a third, by a checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, held_out, score (0 to 1) and predicted (1 from a score of 0.7) of every text.

    ``labels`` has doc_id and toxic for some documents. Null texts are scored as empty ones,
    which are not toxic; repeated rows each give a row; other columns are not read.
    """
    known = labels.where(~held_out(F.col("doc_id"))).select("doc_id", "toxic").dropDuplicates(["doc_id"])
    model = train(docs, known)
    return with_scores(docs, model, "doc_id").select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )


def with_scores(docs: DataFrame, model: ToxicityModel, *keep: str) -> DataFrame:
    value = F.least(F.greatest(model.slope * (F.col("value") - F.lit(model.centre)), F.lit(-30.0)), F.lit(30.0))
    return text_values(docs, model, *keep).withColumn("score", 1 / (1 + F.exp(-value)))


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the rows whose text is predicted to be toxic, all columns as they were."""
    scores = toxicity_scores(docs, labels).where("predicted = 1").select("doc_id").distinct()
    return docs.join(scores, docs["doc_id"].eqNullSafe(scores["doc_id"]), "left_anti")
