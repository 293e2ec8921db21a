"""Training text from event logs of conversations.

A chat service logs what happens, not what remains: a message starts, its text arrives in
deltas, it may be regenerated or edited. ``final_messages`` folds such a log into the messages
that remain, ``format_conversations`` renders them with a template, and ``read_back`` takes
the rendered text apart again.

A message's events are folded in one group. Conversations are only sorted, and rendered turn
by turn, so even a conversation with a large share of all rows is never held in memory.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PART_CHARS = 1_000_000  # a conversation's text is stored in parts of about this length

# The marks around each role's text. Any other role is named in the text itself.
MARKS = {"system": ("<<SYS>>", "<</SYS>>"), "user": ("[INST]", "[/INST]"), "assistant": ("<s>", "</s>")}
OTHER = ("<<ROLE>>", "<</ROLE>>", "<<END>>")
_CONTROL = "|".join(re.escape(x) for x in [*(m for pair in MARKS.values() for m in pair), *OTHER])
_ESCAPED = re.compile(rf"\\|(?:{_CONTROL})")
_ESCAPES = {"\\": "\\\\", "<": "\\l", "[": "\\b"}
_PLAIN = {v: k for k, v in _ESCAPES.items()}
_MARK = re.compile(_CONTROL)


def escape(text: str) -> str:
    """``text`` with every control string broken up, so that it cannot end or start a turn."""
    return _ESCAPED.sub(lambda m: _ESCAPES[m[0][0]] + m[0][1:], text)


def unescape(text: str) -> str:
    return re.sub(r"\\[\\lb]", lambda m: _PLAIN[m[0]], text)


def render_turn(role: str, text: str) -> tuple[str, int, int]:
    """The rendered turn, and where in it the text begins and ends."""
    if role in MARKS:
        start, end = MARKS[role]
    else:
        start, end = f"{OTHER[0]}{escape(role)}{OTHER[1]}", OTHER[2]
    body = escape(text)
    return start + body + end, len(start), len(start) + len(body)


def parse_turns(formatted: str) -> Iterator[tuple[str, str, int, int]]:
    """Role, text and the text's place in ``formatted`` of every turn."""
    marks = _MARK.finditer(formatted)
    roles = {start: role for role, (start, _) in MARKS.items()}
    for start in marks:
        role, at = roles.get(start[0]), start.end()
        if role is None:
            named = next(marks)
            role, at = unescape(formatted[at : named.start()]), named.end()
        end = next(marks).start()
        yield role, unescape(formatted[at:end]), at, end


def final_messages(events: DataFrame) -> DataFrame:
    """conv_id, message, role and text of every message that an event log leaves.

    ``events`` has conv_id, message (its place in the conversation), seq (order of events),
    event, role and text. ``start`` names the role; ``delta`` adds text; ``regenerate`` drops
    the text so far; ``edit`` puts its own text in place of it. An event delivered twice
    counts once. Null text adds nothing, a null role is empty, and a message without text is
    kept as an empty one.
    """
    resets = F.col("event").isin("edit", "regenerate")
    event = F.struct("seq", "event", F.coalesce("text", F.lit("")).alias("text"))
    folded = events.groupBy("conv_id", "message").agg(
        F.max("role").alias("role"),
        F.max(F.when(resets, F.col("seq"))).alias("reset"),
        F.sort_array(F.collect_set(event)).alias("log"),
    )
    remains = F.filter("log", lambda e: e["event"].isin("delta", "edit") & (F.col("reset").isNull() | (e["seq"] >= F.col("reset"))))
    return folded.select(
        "conv_id", "message", F.coalesce("role", F.lit("")).alias("role"),
        F.array_join(F.transform(remains, lambda e: e["text"]), "").alias("text"),
    )


def _batch(rows: list[dict[str, Any]], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(rows, schema)


_PARTS = pa.schema([
    ("conv_id", pa.int64()), ("part", pa.int64()), ("formatted", pa.string()),
    ("loss", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
])


def _render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    row: dict[str, Any] | None = None
    texts: list[str] = []
    size = 0

    def done() -> pa.RecordBatch:
        return _batch([row | {"formatted": "".join(texts)}], _PARTS)

    for batch in batches:
        for turn in batch.to_pylist():
            if row is None or row["conv_id"] != turn["conv_id"] or size >= PART_CHARS:
                part = row["part"] + 1 if row is not None and row["conv_id"] == turn["conv_id"] else 0
                if row is not None:
                    yield done()
                row, texts, size = {"conv_id": turn["conv_id"], "part": part, "loss": []}, [], 0
            text, start, end = render_turn(turn["role"], turn["text"])
            if turn["role"] == "assistant":
                row["loss"].append({"start": size + start, "end": size + end})
            texts.append(text)
            size += len(text)
    if row is not None:
        yield done()


def format_conversations(messages: DataFrame) -> DataFrame:
    """The training text of every conversation.

    ``messages`` has conv_id, message, role and text. Returns conv_id, part, formatted and
    loss: the stretches of ``formatted``, in characters, that a model is trained to write,
    which are the assistant's texts. A conversation has one row (part 0) unless it is longer
    than PART_CHARS; its parts then continue each other, cut between turns.
    """
    ordered = messages.select("conv_id", "message", "role", "text").repartition("conv_id").sortWithinPartitions("conv_id", "message")
    return ordered.mapInArrow(_render, "conv_id long, part long, formatted string, loss array<struct<start: long, end: long>>")


_DIGESTS = pa.schema([
    ("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
    ("loss_sha256", pa.string()), ("formatted_chars", pa.int64()),
])


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    row: dict[str, Any] | None = None
    turns = loss = hashlib.sha256()

    def done() -> pa.RecordBatch:
        return _batch([row | {"turns_sha256": turns.hexdigest(), "loss_sha256": loss.hexdigest()}], _DIGESTS)

    for batch in batches:
        for part in batch.to_pylist():
            if row is None or row["conv_id"] != part["conv_id"]:
                if row is not None:
                    yield done()
                row = {"conv_id": part["conv_id"], "n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
                turns, loss = hashlib.sha256(), hashlib.sha256()
            row["formatted_chars"] += len(part["formatted"])
            for role, text, _, _ in parse_turns(part["formatted"]):
                row["n_turns"] += 1
                turns.update(f"{role}\n{text}\n".encode())
            for span in part["loss"]:
                text = unescape(part["formatted"][span["start"] : span["end"]])
                row["loss_chars"] += len(text)
                loss.update(text.encode())
    if row is not None:
        yield done()


def read_back(formatted: DataFrame) -> DataFrame:
    """What the rendered text of each conversation says, as counts and digests.

    turns_sha256 covers role, line feed, text, line feed of each turn; loss_chars and
    loss_sha256 cover the text under the loss mask, unescaped and without anything between.
    """
    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return ordered.mapInArrow(_read, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
