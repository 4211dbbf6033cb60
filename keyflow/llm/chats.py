"""Rebuild chats from their event logs and write them out for training.

A log records how each message came about: text arrives in deltas, a message is edited, an
answer is generated anew. Logs are dealt out by conversation, sorted by message and sequence,
and folded as they stream by, so memory holds one message and not a conversation.

The template marks every turn with control strings. The same strings inside a text are
escaped, which is undone when the output is read back.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.llm.runtime import map_batches

DELTA, EDIT, REGENERATE = "delta", "edit", "regenerate"
#: Roles whose text the model learns to write.
LEARNED_ROLES = ("assistant",)
#: Characters after which the next turn begins a new row of output.
PART_CHARS = 1_000_000

# Control strings of the template. Asked turns lie in [INST]...[/INST], answers in <s>...</s>.
_CONTROL = re.compile(r"([<\[])(?=/?s>|/?INST\])")
_TURN = re.compile(r"(\[INST\]|<s>)(.*?)\n(.*?)(?:\[/INST\]|</s>)", re.DOTALL)


def escape(text: str) -> str:
    """``text`` without control strings: a backslash breaks each, and backslashes are doubled."""
    return _CONTROL.sub(r"\1\\", text.replace("\\", "\\\\"))


def unescape(text: str) -> str:
    """The text that was escaped."""
    return re.sub(r"\\(.|$)", lambda m: {"n": "\n", "\\": "\\"}.get(m[1], m[1]), text, flags=re.DOTALL)


def render(role: str, text: str) -> tuple[str, int, int]:
    """A turn in the template, and where its text starts and ends in it."""
    opening, closing = ("<s>", "</s>") if role in LEARNED_ROLES else ("[INST]", "[/INST]")
    head = opening + escape(role).replace("\n", "\\n") + "\n"
    body = escape(text)
    return head + body + closing, len(head), len(head) + len(body)


def read_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """(role, text) of each turn of formatted text."""
    for match in _TURN.finditer(formatted):
        yield unescape(match[2]), unescape(match[3])


def fold(events: Iterator[tuple[str, str]]) -> str:
    """The final text of a message from its events (kind, text) in sequence."""
    parts: list[str] = []
    for kind, text in events:
        if kind != DELTA:
            parts.clear()  # an edit brings the whole new text, a regeneration starts from nothing
        if kind != REGENERATE:
            parts.append(text)
    return "".join(parts)


def _format(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["conversation", "part", "text", "turns", "learned"]
    kinds = [pa.int64(), pa.int32(), pa.string(), pa.int32(), pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))]
    rows: list[tuple] = []

    def batch() -> pa.RecordBatch:
        columns = [pa.array(x, kind) for x, kind in zip(zip(*rows), kinds)]
        rows.clear()
        return pa.RecordBatch.from_arrays(columns, names)

    events = (event for b in batches for event in zip(*(c.to_pylist() for c in b.columns)))
    size = 0
    for conversation, log in groupby(events, key=lambda e: e[0]):
        part, text, at, turns, learned = 0, [], 0, 0, []
        for _, message in groupby(log, key=lambda e: e[1]):
            role = None

            def steps():
                nonlocal role
                for event in message:
                    role = event[2] if event[2] is not None else role
                    yield event[3], event[4] or ""

            final = fold(steps())
            turn, start, end = render(role or "", final)
            if at > PART_CHARS:
                rows.append((conversation, part, "".join(text), turns, learned))
                part, text, at, turns, learned = part + 1, [], 0, 0, []
                yield batch()
                size = 0
            if role in LEARNED_ROLES:
                learned.append({"start": at + start, "end": at + end})
            text.append(turn)
            at, turns = at + len(turn), turns + 1
        rows.append((conversation, part, "".join(text), turns, learned))
        size += at
        if size > PART_CHARS:
            yield batch()
            size = 0
    if rows:
        yield batch()


def format_conversations(events: DataFrame) -> DataFrame:
    """(conversation, part, text, turns, learned) from a log of message events.

    ``events`` has conversation (long), message (its order in the conversation), sequence,
    role, kind and text. ``delta`` appends to the message, ``edit`` replaces it, ``regenerate``
    starts it anew. ``learned`` has the ranges of ``text`` under the loss mask. Very long
    conversations have several parts; all parts of one come in order, one after another, in
    one partition. Null texts are empty and a null role keeps the message's earlier one.
    Events of equal sequence follow by kind and text. Further columns are not read.
    """
    order = ["conversation", "message", "sequence", "kind", "text"]
    logs = (
        events.select("conversation", "message", "role", "kind", "text", "sequence")
        .repartition("conversation").sortWithinPartitions(*order).drop("sequence")
    )
    return map_batches(
        logs, _format, "conversation long, part int, text string, turns int, learned array<struct<start:int,end:int>>"
    )


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parts = (row for b in batches for row in zip(*(c.to_pylist() for c in b.columns)))
    out: list[tuple] = []
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    for conversation, rows in groupby(parts, key=lambda r: r[0]):
        turns, loss, n_turns, loss_chars, chars = hashlib.sha256(), hashlib.sha256(), 0, 0, 0
        for _, text, learned in rows:
            chars += len(text)
            for role, said in read_turns(text):
                turns.update(f"{role}\n{said}\n".encode())
                n_turns += 1
            for span in learned:
                said = unescape(text[span["start"]:span["end"]])
                loss.update(said.encode())
                loss_chars += len(said)
        out.append((conversation, n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), chars))
        if len(out) == 10_000:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*out)], names)
            out = []
    if out:
        columns = [pa.array(x, pa.string() if n.endswith("sha256") else pa.int64()) for n, x in zip(names, zip(*out))]
        yield pa.RecordBatch.from_arrays(columns, names)


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What formatted conversations say when read back: turns and learned text, as digests.

    Takes the result of ``format_conversations`` as it comes, without another shuffle.
    """
    return map_batches(
        formatted.select("conversation", "text", "learned"), _digest,
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long",
    )
