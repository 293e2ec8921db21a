"""Byte-pair encoding of whole texts, and decoding.

A space always separates tokens, so words between spaces are encoded on their own, each
distinct word once per worker. A long stretch without any space cannot be split that way. It
is cut into halves, and those again, down to short leaves that are encoded in parallel. Two
neighbours are then concatenated: a window around their join is encoded anew, and grows until
it has a token in common with either side. In byte-pair encoding a sequence of tokens is the
encoding of its text exactly if that holds for every two neighbouring tokens, so cutting all
three sequences at the common tokens gives the encoding of the whole.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

LEAF_CHARS = 4096  # stretches without a space are halved down to this length
WINDOW_CHARS = 32  # half the first window around a join
BATCH_CHARS = 4_000_000  # texts are worked on in runs of about this length, which bounds memory
CACHED_WORDS = 400_000  # with more, a worker forgets those that its last run of texts did not have

Tokens = list[tuple[int, int, int]]  # id, start and end in characters of the text


def _single(tokens: Tokens) -> dict[tuple[int, int, int], int]:
    """Positions of the tokens that share no character with a neighbour."""
    return {
        t: i
        for i, t in enumerate(tokens)
        if t[1] < t[2] and (i == 0 or tokens[i - 1][2] <= t[1]) and (i + 1 == len(tokens) or t[2] <= tokens[i + 1][1])
    }


class LongTextEncoder:
    """Encodes text by tree concatenation."""

    def __init__(self, tokenizer: Tokenizer, leaf_chars: int = LEAF_CHARS, window_chars: int = WINDOW_CHARS):
        self.tokenizer, self.leaf_chars = tokenizer, leaf_chars
        # A window must hold a special token that a join cuts through.
        special = tokenizer.get_added_tokens_decoder().values()
        self.window_chars = max([window_chars, *(len(t.content) for t in special)])

    def _tokens(self, text: str, spans: list[tuple[int, int]]) -> list[Tokens]:
        encoded = self.tokenizer.encode_batch([text[a:b] for a, b in spans], add_special_tokens=False)
        return [[(i, a + s, a + e) for i, (s, e) in zip(x.ids, x.offsets)] for (a, _), x in zip(spans, encoded)]

    def encode(self, text: str) -> list[int]:
        pieces = -(-len(text) // self.leaf_chars) or 1
        bounds = [len(text) * i // pieces for i in range(pieces + 1)]
        spans = list(zip(bounds, bounds[1:]))
        level = [(a, b, tokens) for (a, b), tokens in zip(spans, self._tokens(text, spans))]
        while len(level) > 1:
            pairs = zip(level[::2], level[1::2])
            level = [self._join(text, x, y) for x, y in pairs] + level[len(level) & ~1 :]
        return [t[0] for t in level[0][2]]

    def _join(self, text: str, left: tuple[int, int, Tokens], right: tuple[int, int, Tokens]) -> tuple[int, int, Tokens]:
        (start, join, before), (_, end, after) = left, right
        half = self.window_chars
        while True:
            a, b = max(start, join - half), min(end, join + half)
            window = self._tokens(text, [(a, b)])[0]
            own = _single(window)
            near_left = _single([t for t in before[-2 * half - 8 :] if t[1] >= a]) if a > start else {}
            near_right = _single([t for t in after[: 2 * half + 8] if t[2] <= b]) if b < end else {}
            first = next((t for t in own if t in near_left), None)
            last = next((t for t in reversed(own) if t in near_right), None)
            if (a == start or first) and (b == end or last):
                head = before[: before.index(first, max(0, len(before) - 2 * half - 8))] if first else []
                tail = after[after.index(last) + 1 :] if last else []
                return start, end, head + window[own[first] if first else 0 : own[last] + 1 if last else None] + tail
            half *= 2


class TextEncoder:
    """Token ids of whole texts, as the tokenizer gives them without adding special tokens.

    It relies on a white-space character never being part of a token, which holds for
    tokenizers that drop white space.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.long = LongTextEncoder(self.tokenizer)
        self.words: dict[str, bytes] = {}  # ids as 32-bit numbers: small, and quick to join
        self.recent: set[str] = set()

    def encode(self, texts: Iterable[str]) -> list[np.ndarray]:
        if len(self.words) > CACHED_WORDS:
            self.words = {w: self.words[w] for w in self.recent}
        split = [[w for w in text.replace("\n", " ").split(" ") if w] for text in texts]
        self.recent = set(chain.from_iterable(split))
        new = [w for w in self.recent if w not in self.words]
        short = [w for w in new if len(w) <= LEAF_CHARS]
        encoded = self.tokenizer.encode_batch_fast(short, add_special_tokens=False)
        self.words.update(zip(short, (array("i", x.ids).tobytes() for x in encoded)))
        self.words.update((w, array("i", self.long.encode(w)).tobytes()) for w in new if len(w) > LEAF_CHARS)
        return [np.frombuffer(b"".join(map(self.words.__getitem__, words)), np.int32) for words in split]

    def decode(self, ids: list[np.ndarray]) -> list[str]:
        return self.tokenizer.decode_batch([x.tolist() for x in ids], skip_special_tokens=False)


@lru_cache(maxsize=1)
def _encoder(definition: str) -> TextEncoder:
    """One encoder for each worker, so that its words outlast a task."""
    return TextEncoder(definition)


def _runs(texts: pa.Array, most: int) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``most`` characters each."""
    start = size = 0
    for i, text in enumerate(texts):
        size += len(text.as_buffer() or b"") if text.is_valid else 0
        if size >= most:
            yield start, i + 1
            start, size = i + 1, 0
    if start < len(texts):
        yield start, len(texts)


def encode_documents(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """doc_id, token_ids and decoded (the text that the ids give back) of every row.

    The tokenizer's definition (JSON) is read once, here, and sent to the executors. It
    defaults to ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names. Null texts are
    empty and have no tokens; repeated rows and null ids stay as they are; other columns are
    not read.
    """
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(definition.value)
        for batch in batches:
            for start, end in _runs(batch.column(1), BATCH_CHARS):
                part = batch.slice(start, end - start)
                ids = encoder.encode(text or "" for text in part.column(1).to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(ids, pa.list_(pa.int32())), pa.array(encoder.decode(ids), pa.string())],
                    ["doc_id", "token_ids", "decoded"],
                )

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, token_ids array<int>, decoded string")
