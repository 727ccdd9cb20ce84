"""Turn conversation logs into training text with a loss mask.

A log is a sequence of events. Besides whole messages it may hold streamed
deltas, edits and regenerations; the final messages are what remains after
applying them in order. Folding works on pieces of a conversation and the
pieces combine, so a very long log is folded by many tasks at once.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, MIDDLE, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
_CONTROL = re.compile(r"<(\\*)(\|im_(?:start|sep|end)\|>)")
_TURN = re.compile(re.escape(START) + "(.*?)" + re.escape(MIDDLE) + "(.*?)" + re.escape(END), re.DOTALL)
TRAINED_ROLE = "assistant"


def escape(text: str) -> str:
    """Break up control strings by a backslash after their first character."""
    return _CONTROL.sub(r"<\1\\\2", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*\|im_(?:start|sep|end)\|>)", r"<\1", text)


class Folded:
    """The messages of a piece of a log, and the events at its front that act
    on messages before it."""

    def __init__(self):
        self.before: list[tuple[str, str, str]] = []
        self.messages: list[list[str]] = []  # role, text

    def apply(self, event: str, role: str, text: str) -> None:
        """``message`` opens a message; ``delta`` adds to the last one;
        ``edit`` replaces the last text of its role and drops all after it;
        ``regenerate`` drops the last message if the assistant wrote it."""
        if event == "message":
            self.messages.append([role, text])
        elif event == "edit":
            while self.messages and self.messages[-1][0] != role:
                self.messages.pop()
            if self.messages:
                self.messages[-1][1] = text
            else:
                self.before.append((event, role, text))
        elif not self.messages:
            self.before.append((event, role, text))
        elif event == "delta":
            self.messages[-1][1] += text
        elif event == "regenerate":
            if self.messages[-1][0] == TRAINED_ROLE:
                self.messages.pop()
        else:
            raise ValueError(f"unknown event {event!r}")

    def then(self, before: list[tuple[str, str, str]], messages: list[list[str]]) -> None:
        """Append the next piece of the same log."""
        for event in before:
            self.apply(*event)
        self.messages += messages


_EVENT = pa.struct([("event", pa.string()), ("role", pa.string()), ("text", pa.string())])
_PIECES = pa.schema([("conv_id", pa.int64()), ("piece", pa.int64()), ("before", pa.list_(_EVENT)),
                     ("messages", pa.list_(pa.list_(pa.string())))])


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(c.to_pylist() for c in batch.columns))


def _fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    part = TaskContext.get().partitionId()
    for conv_id, events in groupby(_rows(batches), key=lambda r: r[0]):
        done = Folded()
        for _, event, role, text in events:
            done.apply(event, role, text)
        yield pa.record_batch([[conv_id], [part], [[dict(zip(("event", "role", "text"), e)) for e in done.before]],
                               [done.messages]], schema=_PIECES)


def render(messages: list[list[str]]) -> tuple[str, list[dict]]:
    """The formatted conversation and the places of the assistant's texts."""
    out, at, loss = [], 0, []
    for role, text in messages:
        head, text = START + escape(role) + MIDDLE, escape(text)
        if role == TRAINED_ROLE:
            loss.append({"start": at + len(head), "end": at + len(head) + len(text)})
        out += [head, text, END]
        at += len(head) + len(text) + len(END)
    return "".join(out), loss


_FORMATTED = pa.schema([("conv_id", pa.int64()), ("formatted", pa.string()), ("loss", pa.list_(
    pa.struct([("start", pa.int64()), ("end", pa.int64())])))])


def _render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for conv_id, pieces in groupby(_rows(batches), key=lambda r: r[0]):
        whole = Folded()
        for _, _, before, messages in pieces:
            whole.then([(e["event"], e["role"], e["text"]) for e in before], messages)
        text, loss = render(whole.messages)
        yield pa.record_batch([[conv_id], [text], [loss]], schema=_FORMATTED)


def format_conversations(log: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted`` and ``loss``, the
    code-point spans of the assistant's texts.

    ``log`` has conv_id, turn, role, text and may have event (default
    ``message``). Rows go by turn, then role and text; repeated rows are said
    twice. A null role or text is empty, a null turn comes first, and rows
    without a conversation form one. Events with nothing to act on are void.
    """
    event = F.coalesce("event", F.lit("message")) if "event" in log.columns else F.lit("message")
    events = log.select(F.col("conv_id").cast("long"), "turn", event.alias("event"),
                        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    pieces = (events.repartitionByRange("conv_id", "turn").sortWithinPartitions("conv_id", "turn", "role", "text")
              .select("conv_id", "event", "role", "text")
              .mapInArrow(_fold, "conv_id long, piece long, before array<struct<event:string,role:string,text:string>>, "
                                 "messages array<array<string>>"))
    return (pieces.repartition("conv_id").sortWithinPartitions("conv_id", "piece")
            .mapInArrow(_render, "conv_id long, formatted string, loss array<struct<start:long,end:long>>"))


def parse(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a formatted conversation."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


_DIGESTS = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                      ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])


def conversation_digests(log: DataFrame) -> DataFrame:
    """Format, read the turns and the masked text back from the result, and
    give their sizes and digests, to compare runs without moving texts."""
    def run(batches):
        for conv_id, formatted, loss in _rows(batches):
            turns = parse(formatted)
            masked = "".join(unescape(formatted[s["start"]:s["end"]]) for s in loss)
            yield pa.record_batch([[x] for x in (
                conv_id, len(turns), hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest(),
                len(masked), hashlib.sha256(masked.encode()).hexdigest(), len(formatted))], schema=_DIGESTS)

    return format_conversations(log).mapInArrow(
        run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
