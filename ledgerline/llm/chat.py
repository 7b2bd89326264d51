"""Format conversations for training, with a loss flag for each piece of text.

A template declares the control strings around a turn, which roles are trained on, and which role may
follow which. A finite-state machine over the roles checks the order of turns. Every turn becomes
segments of text, each with a flag that says whether the loss counts it.

Control strings inside a text are escaped by a backslash after their first character, and further
backslashes there get one more, so that ``parse`` gives back exactly what was formatted.

A null text or role counts as empty. Conversations in a wrong order are formatted all the same and
carry the error from the first wrong turn on. Turns of one number, and repeated rows, are kept and
ordered by role and text. Null turn numbers come first.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Template:
    """A turn is ``begin``, its role, ``middle``, its text, ``end``. No control string holds a backslash."""

    begin: str = "<|turn|>"
    middle: str = "<|text|>"
    end: str = "<|end|>"
    #: Further strings that the model's tokenizer reads as controls, so texts must not hold them.
    reserved: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]")
    trained: tuple[str, ...] = ("assistant",)
    #: The roles that may follow a role; the empty name stands for the start.
    follows: dict[str, tuple[str, ...]] = field(
        default_factory=lambda: {"": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)}
    )

    @cached_property
    def _controls(self) -> tuple[re.Pattern, re.Pattern]:
        found = (self.begin, self.middle, self.end, *self.reserved)
        either = "|".join(f"(?<={re.escape(x[0])})\\\\{{}}(?={re.escape(x[1:])})" for x in sorted(set(found)))
        return re.compile(either.replace("{}", "*")), re.compile(either.replace("{}", "+"))

    def escape(self, text: str) -> str:
        return self._controls[0].sub(lambda m: m[0] + "\\", text)

    def unescape(self, text: str) -> str:
        return self._controls[1].sub(lambda m: m[0][1:], text)

    def segments(self, role: str, text: str) -> list[tuple[str, bool]]:
        return [(self.begin + self.escape(role) + self.middle, False), (self.escape(text), role in self.trained), (self.end, False)]

    def parse(self, formatted: str) -> list[tuple[str, str]]:
        """The (role, text) of each turn of a formatted conversation."""
        turns = [x.removeprefix(self.begin).split(self.middle) for x in formatted.split(self.end)[:-1]]
        return [(self.unescape(role), self.unescape(text)) for role, text in turns]


class TurnOrder:
    """The state machine over a conversation's roles; once wrong, it stays wrong."""

    def __init__(self, template: Template) -> None:
        self.template, self.state, self.error = template, "", None

    def step(self, role: str) -> str | None:
        if self.error is None and role not in self.template.follows.get(self.state, ()):
            self.error = f"{role or 'no role'} after {self.state or 'the start'}"
        self.state = role
        return self.error


TURNS = "conv_id long, segments array<struct<text: string, loss: boolean>>, error string"


def format_turns(conversations: DataFrame, template: Template = Template()) -> DataFrame:
    """(conv_id, segments, error) for each turn. Conversations lie in one partition each, turns in order.

    Turns stream through a task, so a conversation of any length takes little memory.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, order = object(), TurnOrder(template)
        for batch in batches:
            segments, errors = [], []
            for conv, role, text in zip(*(batch[c].to_pylist() for c in ("conv_id", "role", "text"))):
                if conv != last:
                    last, order = conv, TurnOrder(template)
                segments.append([{"text": t, "loss": x} for t, x in template.segments(role, text)])
                errors.append(order.step(role))
            lists = pa.array(segments, pa.list_(pa.struct([("text", pa.string()), ("loss", pa.bool_())])))
            yield pa.RecordBatch.from_arrays([batch["conv_id"], lists, pa.array(errors, pa.string())], ["conv_id", "segments", "error"])

    rows = conversations.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").mapInArrow(run, TURNS)


class Digest:
    """What a formatted conversation says when read back, turn by turn."""

    def __init__(self, template: Template, conv_id: int | None) -> None:
        self.template, self.conv_id = template, conv_id
        self.turns, self.loss, self.n_turns, self.loss_chars, self.chars, self.error = hashlib.sha256(), hashlib.sha256(), 0, 0, 0, None

    def add(self, segments: list[dict], error: str | None) -> None:
        formatted = "".join(x["text"] for x in segments)
        trained = self.template.unescape("".join(x["text"] for x in segments if x["loss"]))
        for role, text in self.template.parse(formatted):
            self.turns.update(f"{role}\n{text}\n".encode())
            self.n_turns += 1
        self.loss.update(trained.encode())
        self.loss_chars, self.chars, self.error = self.loss_chars + len(trained), self.chars + len(formatted), error

    def row(self) -> dict:
        return {"conv_id": self.conv_id, "n_turns": self.n_turns, "turns_sha256": self.turns.hexdigest(), "loss_chars": self.loss_chars, "loss_sha256": self.loss.hexdigest(), "formatted_chars": self.chars, "error": self.error}


DIGESTS = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64()), ("error", pa.string())])


def read_back(formatted: DataFrame, template: Template = Template()) -> DataFrame:
    """One row per conversation of ``format_turns``: digests of its turns and of the text under the loss, parsed from the output."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now = None
        for batch in batches:
            done = []
            for conv, segments, error in zip(*(x.to_pylist() for x in batch.columns)):
                if now is None or conv != now.conv_id:
                    done += [now.row()] if now else []
                    now = Digest(template, conv)
                now.add(segments, error)
            yield pa.RecordBatch.from_pylist(done, DIGESTS)
        if now:
            yield pa.RecordBatch.from_pylist([now.row()], DIGESTS)

    return formatted.mapInArrow(run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, error string")
