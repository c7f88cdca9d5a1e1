"""Conversations to training text with a loss mask, and back."""

from __future__ import annotations

import hashlib
import re
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class Template:
    """How turns are marked, which roles are learned, and which role may follow which ("" is the start)."""

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>\n"
    learned: frozenset[str] = frozenset({"assistant"})
    follows: dict[str, frozenset[str]] = field(default_factory=lambda: {
        "": frozenset({"system", "user"}), "system": frozenset({"user"}),
        "user": frozenset({"assistant"}), "assistant": frozenset({"user"})})

    def segments(self, role: str, text: str) -> list[tuple[str, bool]]:
        """A turn's pieces of text, and whether each counts in the loss."""
        name = escape(role).replace("%", "%25").replace("\n", "%0A")
        return [(f"{self.opening}{name}\n", False), (escape(text), role in self.learned), (self.closing, False)]


def escape(text: str) -> str:
    """Keep control strings, which all start with "<|", out of a text: "<|" becomes "<\\|", "<\\|" becomes "<\\\\|"."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def format_turns(turns: DataFrame, template: Template = Template()) -> DataFrame:
    """Segments of training text from `turns` (conv_id, turn, role, text), in order within each partition.

    Rows: conv_id, `segment` (its number in the conversation), `text`, `loss`,
    and `valid`: whether the roles so far follow each other as the template's
    state machine allows. After a role out of turn the machine stays in its
    error state; the text is still formatted. Joined, a conversation's segments are
    its training text. Null roles and texts are empty. Turns with one number
    come in the order of their role and text; repeated rows stay. Other columns
    are ignored. Conversations stream through a task turn by turn, whatever
    their length.
    """
    schema = StructType([turns.schema["conv_id"], *StructType.fromDDL("segment long, text string, loss boolean, valid boolean").fields])

    def run(batches):
        last, state, number = object(), "", 0
        for batch in batches:
            found = []
            for i, (conversation, role, text) in enumerate(zip(*(c.to_pylist() for c in batch.columns), strict=True)):
                if conversation != last:
                    last, state, number = conversation, "", 0
                role = role or ""
                state = role if role in template.follows.get(state, ()) else "out of turn"
                for piece, loss in template.segments(role, text or ""):
                    found.append((i, number, piece, loss, state != "out of turn"))
                    number += 1
            row, *columns = zip(*found, strict=True) if found else ((), (), (), (), ())
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(row, pa.int64())), *(
                pa.array(c, kind) for c, kind in zip(columns, (pa.int64(), pa.string(), pa.bool_(), pa.bool_()), strict=True))], names=schema.names)

    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.select("conv_id", "role", "text").mapInArrow(run, schema)


def read_back(segments: DataFrame, template: Template = Template()) -> DataFrame:
    """Summaries of conversations, read from their training text and loss mask alone.

    `segments` as `format_turns` gives them. Rows: conv_id, n_turns,
    turns_sha256 (of role, newline, text, newline for each turn), loss_chars and
    loss_sha256 (of the learned texts, without their escapes), formatted_chars, valid.
    """
    schema = StructType([segments.schema["conv_id"], *StructType.fromDDL(
        "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, valid boolean").fields])

    def run(batches):
        last, key, open_, done = object(), None, None, []
        names = schema.names

        def pack():
            keys, rows = zip(*done, strict=True)
            columns = [[r[i] for r in rows] for i in range(6)]
            return pa.RecordBatch.from_arrays([pa.concat_arrays(keys), *map(pa.array, columns)], names=names)

        def finish():
            n, turns, chars, learned, size, valid, _ = open_
            done.append((key, (n, turns.hexdigest(), chars, learned.hexdigest(), size, valid)))

        for batch in batches:
            for i, (conversation, text, loss, valid) in enumerate(zip(*(c.to_pylist() for c in batch.columns), strict=True)):
                if conversation != last:
                    if open_:
                        finish()
                    last, key = conversation, batch.column(0).slice(i, 1)
                    open_ = [0, hashlib.sha256(), 0, hashlib.sha256(), 0, True, ""]
                open_[4] += len(text)
                open_[5] &= valid
                if loss:
                    plain = unescape(text)
                    open_[2] += len(plain)
                    open_[3].update(plain.encode())
                open_[6] += text
                if text.endswith(template.closing):
                    role, _, said = open_[6].removeprefix(template.opening).removesuffix(template.closing).partition("\n")
                    role = unescape(role.replace("%0A", "\n").replace("%25", "%"))
                    open_[1].update(f"{role}\n{unescape(said)}\n".encode())
                    open_[0] += 1
                    open_[6] = ""
            if len(done) > 10_000:
                yield pack()
                done = []
        if open_:
            finish()
        if done:
            yield pack()

    return segments.select("conv_id", "text", "loss", "valid").mapInArrow(run, schema)
