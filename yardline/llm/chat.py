"""Conversations as training text, with a mask for what a model should learn to write.

The template marks turns with ``<|turn|>`` and ``<|end|>``. The same characters
inside a message are escaped, so a message can't end its turn or fake another,
and the formatted text reads back to exactly the messages that went in.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yardline.llm.chat_template import compile_template

TEMPLATE = (
    "{% for message in messages %}<|turn|>{{ message.role }}\n"
    '{% if message.role == "assistant" %}{% generation %}{{ message.text }}{% endgeneration %}'
    "{% else %}{{ message.text }}{% endif %}<|end|>\n{% endfor %}"
)
PART_CHARS = 1 << 16
ARROW_TYPES = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}
TURN = re.compile(r"<\|turn\|>([^\n]*)\n(.*?)<\|end\|>\n", re.S)


def escape(text: str) -> str:
    """Puts one more backslash between ``<`` and ``|``, so no ``<|`` is left."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    """The text that ``escape`` was given."""
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def escape_role(role: str) -> str:
    """As ``escape``, on one line."""
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _batches(rows: Iterable[tuple], schema: pa.Schema, at_once: int = 1000) -> Iterator[pa.RecordBatch]:
    held: list[tuple] = []
    for row in rows:
        held.append(row)
        if len(held) == at_once:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def _parts(pieces: Iterable[tuple[str, bool]]) -> Iterator[tuple[str, bool]]:
    """Joins neighbouring pieces with the same mark, up to about ``PART_CHARS``."""
    held, size, marked = [], 0, False
    for text, trained in pieces:
        if held and (trained != marked or trained or size >= PART_CHARS):
            yield "".join(held), marked
            held, size = [], 0
        held.append(text)
        size += len(text)
        marked = trained
    if held:
        yield "".join(held), marked


def format_conversations(conversations: DataFrame, template: str = TEMPLATE) -> DataFrame:
    """The formatted text of each conversation in parts: conv_id, part (from 0), text, trained.

    The parts of a conversation, joined in order, are its text; ``trained``
    marks those that the template puts under ``generation``. Messages follow
    ``turn``, then role and text. Null texts and roles are empty, and rows
    without a conv_id form one conversation. Each conversation is streamed
    through one task, as its text has an order, and is never held in memory.
    """
    kind = dict(conversations.dtypes)["conv_id"]
    schema = pa.schema([("conv_id", ARROW_TYPES[kind]), ("part", pa.int64()), ("text", pa.string()), ("trained", pa.bool_())])
    compile_template(template)  # a wrong template fails here, not in a task

    def render(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        write = compile_template(template)

        def rows() -> Iterator[tuple]:
            for conversation, turns in groupby(_rows(batches), itemgetter(0)):
                messages = ({"role": escape_role(role), "text": escape(text)} for _, role, text in turns)
                for part, (text, trained) in enumerate(_parts(write(messages))):
                    yield conversation, part, text, trained

        return _batches(rows(), schema)

    role, text = (F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text"))
    ordered = (
        conversations.select("conv_id", "turn", role, text)
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn", "role", "text")
    )
    return ordered.select("conv_id", "role", "text").mapInArrow(
        render, f"conv_id {kind}, part long, text string, trained boolean"
    )


def read_turns(parts: Iterable[str]) -> Iterator[tuple[str, str]]:
    """The messages (role, text) in a text formatted with ``TEMPLATE``, given in parts."""
    left: list[str] = []
    for part in parts:
        left.append(part)
        if "<|end|>\n" in part:
            text, at = "".join(left), 0
            for found in TURN.finditer(text):
                yield unescape_role(found[1]), unescape(found[2])
                at = found.end()
            left = [text[at:]]
    if "".join(left):
        raise ValueError("the text ends inside a turn")


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Reads formatted conversations back: one row each, with digests of its turns and of its trained text.

    ``formatted`` is the direct result of ``format_conversations``, whose tasks
    hold whole conversations in order.
    """
    columns = [("conv_id", dict(formatted.dtypes)["conv_id"]), ("n_turns", "bigint"), ("turns_sha256", "string")]
    columns += [("loss_chars", "bigint"), ("loss_sha256", "string"), ("formatted_chars", "bigint")]

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for conversation, parts in groupby(_rows(batches), itemgetter(0)):
                turns, loss = hashlib.sha256(), hashlib.sha256()
                sizes = {"loss": 0, "all": 0}

                def texts() -> Iterator[str]:
                    for _, _, text, trained in parts:
                        sizes["all"] += len(text)
                        if trained:
                            plain = unescape(text)
                            sizes["loss"] += len(plain)
                            loss.update(plain.encode())
                        yield text

                count = 0
                for role, text in read_turns(texts()):
                    turns.update(f"{role}\n{text}\n".encode())
                    count += 1
                yield conversation, count, turns.hexdigest(), sizes["loss"], loss.hexdigest(), sizes["all"]

        schema = pa.schema([(name, ARROW_TYPES[t]) for name, t in columns])
        return _batches(rows(), schema)

    return formatted.mapInArrow(read, ", ".join(f"{name} {t}" for name, t in columns))
