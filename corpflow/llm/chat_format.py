"""Conversations as training text, with turns marked so that they can be read back exactly.

A template puts control strings around each turn. If a text holds such a
string itself, a reader, or a model, could take it for the end of the turn. So
every turn that was written is read again by a parser of the template's
grammar; where the result isn't the turn as it came, the text is written with
its control strings escaped. The mask of what a model should learn is given as
places in the written text.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpflow.llm.words import small_batches

_WRITTEN = "conv_id long, turn long, role string, formatted string, loss_start int, loss_stop int"


@dataclass(frozen=True)
class Turn:
    """A turn as read from written text; its text lies there between ``start`` and ``stop``, perhaps escaped."""

    role: str
    text: str
    start: int
    stop: int


@dataclass(frozen=True)
class Template:
    """The control strings around each role's turns; a turn of any other role has its name written before the text.

    The grammar is ``turn*``, where a turn is an opening string, text, and the
    closing string that belongs to it; a text holds no control string. The
    first character of a control string may occur in none after its first
    place, so that none can begin in a text and end outside.
    """

    marks: tuple[tuple[str, str, str], ...] = (
        ("system", "<system>", "</system>"), ("user", "[INST]", "[/INST]"), ("assistant", "<s>", "</s>"))
    named: tuple[str, str, str] = ("<turn>", "</role>", "</turn>")
    learned: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        strings = self._strings
        heads = {mark[:1] for mark in strings}
        if "" in heads or "\\" in "".join(strings) or any(head in mark[1:] for head in heads for mark in strings):
            raise ValueError("a control string is empty, has a backslash, or has the first character of one further on")

    @cached_property
    def _strings(self) -> list[str]:
        return sorted({*self.named, *(mark for _, *pair in self.marks for mark in pair)}, key=len, reverse=True)

    @cached_property
    def _mark(self) -> re.Pattern:
        return re.compile("|".join(map(re.escape, self._strings)))

    @cached_property
    def _slashed(self) -> re.Pattern:
        """A control string with any number of backslashes after its first character."""
        return re.compile("|".join(rf"(?<={re.escape(mark[0])})\\*(?={re.escape(mark[1:])})" for mark in self._strings))

    def escape(self, text: str) -> str:
        """Puts a backslash into every control string, and one more into those that have some."""
        return self._slashed.sub(lambda found: "\\" + found[0], text)

    def unescape(self, text: str) -> str:
        return self._slashed.sub(lambda found: found[0][1:], text)

    def read(self, written: str) -> list[Turn]:
        """The turns of written text; raises ``ValueError`` where it breaks the grammar."""
        openers = {opener: (role, closer) for role, opener, closer in self.marks}
        turns, at = [], 0

        def upto(closer: str) -> tuple[int, int]:
            found = self._mark.search(written, at)
            if not found or found[0] != closer:
                raise ValueError(f"{closer} expected after character {at}, not {found and found[0]}")
            return found.span()

        while at < len(written):
            found = self._mark.match(written, at)
            if not found or found[0] not in openers and found[0] != self.named[0]:
                raise ValueError(f"no turn begins at character {at}")
            at = found.end()
            role, closer = openers.get(found[0], (None, self.named[2]))
            if role is None:
                stop, after = upto(self.named[1])
                role, at = self.unescape(written[at:stop]), after
            stop, after = upto(closer)
            turns.append(Turn(role, self.unescape(written[at:stop]), at, stop))
            at = after
        return turns

    def write(self, role: str, text: str) -> tuple[str, Turn]:
        """A turn as text that reads back as the same turn, and that turn."""
        opener, closer = next((pair for name, *pair in self.marks if name == role), (None, self.named[2]))
        for change in (str, self.escape):
            start = opener or f"{self.named[0]}{change(role)}{self.named[1]}"
            written = f"{start}{change(text)}{closer}"
            try:
                turns = self.read(written)
            except ValueError:
                continue
            if [(turn.role, turn.text) for turn in turns] == [(role, text)]:
                return written, turns[0]
        raise ValueError(f"a turn of {role!r} can't be written so that it reads back")


def format_turns(conversations: DataFrame, template: Template = Template()) -> DataFrame:
    """Each turn as training text; a conversation's text is that of its turns, one after the other.

    Reads ``conv_id``, ``turn``, ``role`` and ``text``; a null role or text
    counts as empty, and other columns are left out. Returns ``conv_id``,
    ``turn``, ``role``, ``formatted``, and for turns to be learned where their
    text lies in it: ``loss_start`` and ``loss_stop``, else null. Turns are
    written where they are, so a conversation of any size is spread over many
    tasks. No rows give no rows.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            written = [template.write(role, text) for role, text in zip(*(batch.column(c).to_pylist() for c in ("role", "text")), strict=True)]
            spans = [(turn.start, turn.stop) if turn.role in template.learned else (None, None) for _, turn in written]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(name) for name in ("conv_id", "turn", "role")), pa.array([text for text, _ in written], pa.string()),
                 *(pa.array(places, pa.int32()) for places in zip(*spans, strict=True))],
                ["conv_id", "turn", "role", "formatted", "loss_start", "loss_stop"])

    slim = conversations.select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        *(F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name) for name in ("role", "text")))
    return slim.mapInArrow(write, _WRITTEN)


def read_back(formatted: DataFrame, template: Template = Template()) -> DataFrame:
    """What a reader of ``format_turns`` finds in each conversation, as counts and digests.

    ``n_turns`` and ``turns_sha256`` (role, line feed, text, line feed of each)
    come from parsing the text, ``loss_chars`` and ``loss_sha256`` from what
    lies under the mask, unescaped; ``formatted_chars`` is the text's length.
    Turns come by number, those without one first, then by role and text. They
    pass through one task a conversation, batch by batch, as a digest needs.
    """
    counts, digests = ("n_turns", "loss_chars", "formatted_chars"), ("turns_sha256", "loss_sha256")
    columns = pa.schema([*((name, pa.int64()) for name in ("conv_id", *counts)), *((name, pa.string()) for name in digests)])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[dict] = []

        def finished(rows: list[dict]) -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([row | {name: row[name].hexdigest() for name in digests} for row in rows], columns)

        for batch in small_batches(batches, "formatted"):
            for conv_id, written, start, stop in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if not found or found[-1]["conv_id"] != conv_id:
                    found.append({"conv_id": conv_id, **dict.fromkeys(counts, 0), **{name: hashlib.sha256() for name in digests}})
                own = found[-1]
                for turn in template.read(written):
                    own["n_turns"] += 1
                    own["turns_sha256"].update(f"{turn.role}\n{turn.text}\n".encode())
                if start is not None:
                    learned = template.unescape(written[start:stop])
                    own["loss_chars"] += len(learned)
                    own["loss_sha256"].update(learned.encode())
                own["formatted_chars"] += len(written)
            yield finished(found[:-1])
            found = found[-1:]
        yield finished(found)

    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "formatted")
    return ordered.select("conv_id", "formatted", "loss_start", "loss_stop").mapInArrow(
        read, ", ".join([*(f"{name} long" for name in ("conv_id", *counts)), *(f"{name} string" for name in digests)]))
