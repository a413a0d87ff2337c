"""Chat conversations as training text with a loss mask.

A template names the strings around each turn and the roles that are learned.
A state machine over the roles checks the order of turns while the text is
written. Control strings inside texts are escaped, so that no text can end its
turn or begin another one, and the original can be read back.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Template:
    """What stands around a turn, who may follow whom, and whose text counts for the loss."""

    begin: str = "<|im_start|>"
    after_role: str = "\n"
    end: str = "<|im_end|>\n"
    learned: frozenset[str] = frozenset({"assistant"})
    # Roles that may follow each role; the empty role stands for the start, and
    # a conversation may stop after the roles in ``final``.
    follows: dict[str, frozenset[str]] = field(default_factory=lambda: {
        "": frozenset({"system", "user"}), "system": frozenset({"user"}),
        "user": frozenset({"assistant"}), "assistant": frozenset({"user"})})
    final: frozenset[str] = frozenset({"assistant"})


CHAT = Template()
_CONTROL = re.compile(r"<(\\*)\|")
_ESCAPED = re.compile(r"<(\\*)\\\|")
_SEGMENTS = "conv_id {}, text string, loss boolean, role string, in_order boolean"


def escaped(text: str) -> str:
    """Put one more backslash into every ``<|``, so that none is left."""
    return _CONTROL.sub(r"<\1\\|", text)


def unescaped(text: str) -> str:
    return _ESCAPED.sub(r"<\1|", text)


def _role_name(role: str) -> str:
    return escaped(role.replace("\\", "\\\\").replace("\n", "\\n"))


def _role_of(name: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescaped(name))


def segments(conversations: DataFrame, template: Template = CHAT) -> DataFrame:
    """Text segments of every conversation, in order, each with its loss flag.

    Reads ``conv_id``, ``turn``, ``role`` and ``text`` and ignores other
    columns. Turns are ordered by ``turn``, then role and text; repeated rows are
    repeated turns, and a null role or text is empty. Returns ``conv_id``,
    ``text``, ``loss``, and on the first segment of a turn its ``role`` and ``in_order``, whether
    the role may follow the one before it.

    Rows of one conversation follow one another in one partition. They pass as
    a stream, so a conversation of any length needs no memory of its own.
    """
    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state: tuple = ()
        for batch in batches:
            rows = []
            for row, (conv, role, text) in enumerate(zip(*(batch[c].to_pylist() for c in ("conv_id", "role", "text")))):
                before = state[1] if state and state[0] == conv else ""
                in_order = role in template.follows.get(before, ())
                state = (conv, role)
                rows.append((row, template.begin + _role_name(role) + template.after_role, False, role, in_order))
                rows.append((row, escaped(text), role in template.learned, None, None))
                rows.append((row, template.end, False, None, None))
            at, *columns = zip(*rows) if rows else [()] * 5
            kinds = [pa.string(), pa.bool_(), pa.string(), pa.bool_()]
            yield pa.RecordBatch.from_arrays(
                [batch["conv_id"].take(pa.array(at, pa.int64())), *(pa.array(c, k) for c, k in zip(columns, kinds))],
                ["conv_id", "text", "loss", "role", "in_order"])

    text = [F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")]
    ordered = conversations.select("conv_id", "turn", *text).repartition("conv_id").sortWithinPartitions(
        "conv_id", "turn", "role", "text")
    return ordered.mapInArrow(written, _SEGMENTS.format(conversations.schema["conv_id"].dataType.simpleString()))


class _Reader:
    """Reads one conversation back from its segments and sums it up."""

    def __init__(self, template: Template) -> None:
        self.template, self.rest = template, ""
        self.turns = self.loss_chars = self.chars = 0
        self.all, self.learned = hashlib.sha256(), hashlib.sha256()
        self.in_order, self.last = True, ""

    def add(self, text: str, loss: bool, in_order: bool | None) -> None:
        self.chars += len(text)
        self.in_order &= in_order is not False
        if loss:
            plain = unescaped(text)
            self.loss_chars += len(plain)
            self.learned.update(plain.encode())
        self.rest += text
        while (end := self.rest.find(self.template.end)) >= 0:
            turn, self.rest = self.rest[len(self.template.begin):end], self.rest[end + len(self.template.end):]
            role, _, said = turn.partition(self.template.after_role)
            self.last = _role_of(role)
            self.all.update(f"{self.last}\n{unescaped(said)}\n".encode())
            self.turns += 1

    def row(self) -> tuple:
        valid = self.in_order and self.last in self.template.final
        return (self.turns, self.all.hexdigest(), self.loss_chars, self.learned.hexdigest(), self.chars, valid)


def digests(formatted: DataFrame, template: Template = CHAT) -> DataFrame:
    """Each conversation as read back from the segments that ``segments`` returned.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` over the role and text
    of every turn, ``loss_chars`` and ``loss_sha256`` of all text under the
    loss mask, ``formatted_chars`` and ``valid``, whether the roles came in an
    allowed order and ended in an allowed role.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.bool_()]
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars", "valid"]
        current, reader = None, None

        def rows(done: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
            columns = list(zip(*done)) if done else [()] * 7
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, [kind, *kinds])], names)

        kind = pa.int64()
        for batch in batches:
            done, kind = [], batch.schema.field("conv_id").type
            for conv, *segment in zip(*(batch[c].to_pylist() for c in ("conv_id", "text", "loss", "in_order"))):
                if reader is None or conv != current:
                    if reader is not None:
                        done.append((current, *reader.row()))
                    current, reader = conv, _Reader(template)
                reader.add(*segment)
            yield rows(done, kind)
        if reader is not None:
            yield rows([(current, *reader.row())], kind)

    return formatted.mapInArrow(read, (
        f"conv_id {formatted.schema['conv_id'].dataType.simpleString()}, n_turns long, turns_sha256 string, "
        "loss_chars long, loss_sha256 string, formatted_chars long, valid boolean"))
