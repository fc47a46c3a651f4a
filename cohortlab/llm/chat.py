"""Chat formatting: render conversations and find each turn by comparing successive renderings."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

#: A template renders a list of (role, text) turns.
Template = Callable[[Sequence[tuple[str, str]]], str]

#: Strings with a meaning of their own to this template or to common chat models.
CONTROL = ("<|turn|>", "<|text|>", "<|end|>", "<s>", "</s>", "[INST]", "[/INST]")

_PLAIN = re.compile(r"\\|" + "|".join(f"{re.escape(c[0])}(?={re.escape(c[1:])})" for c in CONTROL))


def escape(text: str) -> str:
    """Break up control strings: a backslash follows their first character and every backslash."""
    return _PLAIN.sub(lambda m: m[0] + "\\", text)


def unescape(text: str) -> str:
    """Undo ``escape``."""
    return re.sub(r"\\(\\?)", r"\1", text)


def render_turns(turns: Sequence[tuple[str, str]]) -> str:
    """Render turns with a marker before the role, before the text and at the end."""
    return "".join(f"<|turn|>{escape(role)}<|text|>{escape(text)}<|end|>\n" for role, text in turns)


class TurnSpan(NamedTuple):
    """Where a turn and its text stand in the formatted conversation (ends exclusive)."""

    start: int
    end: int
    text_start: int
    text_end: int


def locate_turns(turns: Sequence[tuple[str, str]], template: Template) -> tuple[str, list[TurnSpan], bool]:
    """Render each prefix of the turns and take what it adds as the span of its last turn.

    The template is a black box. The text's place inside a span shows when the
    same turn is rendered with two other texts: what all have in common at the
    start and at the end belongs to the template. Returns the whole rendering,
    the spans, and whether the template rewrites earlier output when a turn
    follows; then a span starts where the two renderings part.
    """
    before, spans, rewrites = template([]), [], False
    for k, (role, _) in enumerate(turns):
        history = turns[:k]
        now = template(turns[:k + 1])
        start = len(before)
        if not now.startswith(before):
            rewrites = True
            start = _common(before, now)
        one, other = (template([*history, (role, probe)]) for probe in ("a", "b"))
        head = _common(one, other)
        spans.append(TurnSpan(start, len(now), head, max(head, len(now) - (len(one) - head - 1))))
        before = now
    return before, spans, rewrites


def _common(a: str, b: str) -> int:
    """Return the length of the longest common prefix."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def format_conversations(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn",
                         role: str = "role", text: str = "text", template: Template = render_turns) -> DataFrame:
    """Format each conversation and return one row for it.

    Returns the conversation's id, ``formatted``, ``spans`` (one per turn, in
    code points), ``roles`` and ``rewrites_history``. Turns come in order of
    their number, null first, and then of role and text, so repeated rows stay
    and reruns agree. A null text or role is empty. Rows without a conversation
    id form one conversation. A conversation is formatted as a whole by one
    task, since its output is one string.
    """
    grouped = turns.groupBy(F.col(f"`{conv_id}`").alias("conv_id")).agg(F.array_sort(F.collect_list(F.struct(
        F.coalesce(F.col(f"`{turn}`").cast("long"), F.lit(-2**63)).alias("turn"),
        F.coalesce(f"`{role}`", F.lit("")).alias("role"),
        F.coalesce(f"`{text}`", F.lit("")).alias("text")))).alias("turns"))
    grouped = grouped.select("conv_id", F.col("turns.role").alias("roles"), F.col("turns.text").alias("texts"))
    schema = StructType([grouped.schema["conv_id"], grouped.schema["roles"]] + StructType.fromDDL(
        "formatted string, spans array<struct<start: long, end: long, text_start: long, text_end: long>>, "
        "rewrites_history boolean").fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = to_arrow_schema(schema).types
        for batch in batches:
            found = [locate_turns(list(zip(r, t, strict=True)), template) for r, t in
                     zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True)]
            columns = [[f for f, _, _ in found], [[s._asdict() for s in spans] for _, spans, _ in found],
                       [w for _, _, w in found]]
            yield pa.RecordBatch.from_arrays(
                batch.columns[:2] + [pa.array(v, t) for v, t in zip(columns, types[2:], strict=True)],
                names=schema.names)

    return grouped.mapInArrow(run, schema)


def read_turns(formatted: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """Read the turns of ``render_turns`` back out of formatted conversations.

    Adds ``turns``: role, text and whether the text is to be learned, that is
    under the loss mask. Everything comes from ``formatted`` and ``spans``.
    """
    def part(start: F.Column, end: F.Column) -> F.Column:
        return F.regexp_replace(F.substring("formatted", start.cast("int") + 1, (end - start).cast("int")),
                                r"\\(\\?)", "$1")

    def read(span: F.Column) -> F.Column:
        role = part(span["start"] + len("<|turn|>"), span["text_start"] - len("<|text|>"))
        return F.struct(role.alias("role"), part(span["text_start"], span["text_end"]).alias("text"),
                        (role == learned_role).alias("learned"))

    return formatted.withColumn("turns", F.transform("spans", read))
