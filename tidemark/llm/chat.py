"""Formatting conversations as training text that can be read back exactly.

A turn is written as ``<s>[INST] role [/INST] text</s>``. Content that would
be taken for these marks is escaped with a backslash behind its first
character. What needs escaping is found by a round trip: the written turn is
parsed again and compared with its source, and escaped until both are equal.

Turns are written row by row. A conversation is the concatenation of its turns
in order; readers stream over them, so it may be of any length.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, _parse_datatype_string

from tidemark.functions.shipping import ship_with_tasks
from tidemark.llm.batches import add_column

ship_with_tasks(__name__)

#: The role whose text a model learns to write.
LEARNED = "assistant"

_TURN = re.compile(r"<s>\[INST\] (.*?) \[/INST\] (.*?)</s>", re.DOTALL)
_MARK = re.compile(r"([<\[])(\\*)(?=/?(?:s>|INST\]))")
_ESCAPED = re.compile(r"([<\[])\\(\\*)(?=/?(?:s>|INST\]))")


def escape(text: str) -> str:
    """One backslash more in everything that looks like a mark, escaped or not."""
    return _MARK.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2", text)


def parse(formatted: str) -> list[tuple[str, str]]:
    """Role and text of each turn; text that isn't a row of whole turns is an error."""
    turns, at = [], 0
    while at < len(formatted):
        if not (m := _TURN.match(formatted, at)):
            raise ValueError(f"no turn begins at character {at}")
        turns.append((unescape(m[1]), unescape(m[2])))
        at = m.end()
    return turns


def write_turn(role: str | None, text: str | None) -> dict:
    """The written turn, and where its text lies in it. A null role or text is empty."""
    role, text = role or "", text or ""
    written = role, text
    while True:
        head = f"<s>[INST] {written[0]} [/INST] "
        formatted = f"{head}{written[1]}</s>"
        try:
            if parse(formatted) == [(role, text)]:
                return {"formatted": formatted, "text_start": len(head), "text_end": len(head) + len(written[1])}
        except ValueError:
            pass
        if written != (role, text):
            raise ValueError("a turn can't be written so that it reads back the same")
        written = escape(role), escape(text)


WRITTEN = "struct<formatted: string, text_start: bigint, text_end: bigint>"


def format_turns(turns: DataFrame, into: str = "written") -> DataFrame:
    """``turns`` with column ``into``: the written turn and the characters its
    text takes there, which is the loss mask of a learned role."""

    def start():
        return lambda batch: [write_turn(r, t) for r, t in zip(batch.column("role").to_pylist(), batch.column("text").to_pylist(), strict=True)]

    return add_column(turns, into, WRITTEN, start)


def read_back(written: DataFrame) -> DataFrame:
    """Per conversation, from its written turns alone: conv_id, n_turns,
    turns_sha256 (role, line break, text, line break for each turn),
    loss_chars and loss_sha256 (the learned texts, nothing between) and
    formatted_chars.

    Rows of one conversation are read in order of turn, then role and text.
    Rows stream through a task one after another, so neither a long
    conversation nor a long text list is held in memory.
    """
    rows = written.select("conv_id", "turn", "written.formatted", "written.text_start", "written.text_end")
    schema = StructType([StructField("conv_id", rows.schema["conv_id"].dataType), *_parse_datatype_string(
        "n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, state, out, kind = None, None, [], None

        def close() -> None:
            n, turns, chars, loss, size = state
            out.append((now, n, turns.hexdigest(), chars, loss.hexdigest(), size))

        def rows() -> pa.RecordBatch:
            types = [kind, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out, strict=True), types, strict=True)], names=schema.names)

        for batch in batches:
            kind = batch.schema.field("conv_id").type
            for conv, text, start, end in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "formatted", "text_start", "text_end")), strict=True):
                if state is None or conv != now:
                    if state:
                        close()
                    now, state = conv, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, said in parse(text):
                    state[0] += 1
                    state[1].update(f"{role}\n{said}\n".encode())
                    if role == LEARNED:
                        masked = unescape(text[start:end])
                        state[2] += len(masked)
                        state[3].update(masked.encode())
                state[4] += len(text)
            if out:
                yield rows()
                out = []
        if state:
            close()
            yield rows()

    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "formatted")
    return ordered.mapInArrow(run, schema)


def formatted_digests(turns: DataFrame) -> DataFrame:
    """Format all conversations and read them back."""
    return read_back(format_turns(turns.select("conv_id", "turn", "role", "text")))
