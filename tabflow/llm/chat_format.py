"""Render chat records as training text with a loss mask, and parse that text back into turns."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tabflow.functions.columns import column
from tabflow.llm.chat_layouts import (
    TURNS_ARROW_TYPE,
    LAYOUTS,
    TURNS_TYPE,
    Layout,
    normalize_turns,
)
from tabflow.llm.documents import pack_row, unpack_row, iter_utf8_texts
from tabflow.llm.rows import map_rows
from tabflow.llm.spans import EMPTY_SPANS_SQL

_SUMMARY_SCHEMA = """conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string,
    formatted_chars long"""
_PARSED_ARROW_TYPE = pa.struct([("turns", TURNS_ARROW_TYPE), ("trained", pa.string())])


@dataclass(frozen=True)
class ChatTemplate:
    """The control strings that open and close a turn for each role.

    Unlisted roles use the delimiters in ``other``, with the role name between the first two.
    Texts and role names are escaped by inserting a backslash after every backslash and after the first
    character of every control string. This prevents text from opening or closing a turn and is reversible.
    """

    marks: Mapping[str, tuple[str, str]] = field(
        default_factory=lambda: {
            "system": ("[SYS]", "[/SYS]"),
            "user": ("[INST]", "[/INST]"),
            "assistant": ("<s>", "</s>"),
        }
    )
    other: tuple[str, str, str] = ("[ROLE]", "[TURN]", "[/TURN]")
    trained_roles: Sequence[str] = ("assistant",)

    def __post_init__(self):
        suffix_chars = "".join(control[1:] for control in self.controls)
        if any(
            len(control) < 2 or "\\" in control or control[0] in suffix_chars
            for control in self.controls
        ):
            raise ValueError(
                "Control strings need two characters, no backslash and a first found only there."
            )
        openings = [self.other[0], *(opening for opening, _ in self.marks.values())]
        has_prefix_conflict = any(
            a != b and a.startswith(b) for a in self.controls for b in self.controls
        )
        if has_prefix_conflict or len(set(openings)) < len(openings):
            raise ValueError(
                "Roles must open differently, and no control string may begin with another."
            )

    @property
    def controls(self) -> list[str]:
        return sorted({*self.other, *chain.from_iterable(self.marks.values())})

    def escape(self, text: Column) -> Column:
        start_patterns = (
            rf"\Q{control[0]}\E(?=\Q{control[1:]}\E)" for control in self.controls
        )
        return F.regexp_replace(text, "|".join([r"\\", *start_patterns]), r"$0\\")

    @staticmethod
    def unescape(text: str) -> str:
        return re.sub(r"(?s)\\(.)", r"\1", text)

    def frame(self, turn: Column) -> Column:
        """Return a struct of the turn's ``opening``, escaped ``text``, ``closing`` and ``trained`` flag."""
        opening = F.concat(
            F.lit(self.other[0]), self.escape(turn.role), F.lit(self.other[1])
        )
        closing = F.lit(self.other[2])
        for role, delimiters in self.marks.items():
            opening = F.when(turn.role == role, delimiters[0]).otherwise(opening)
            closing = F.when(turn.role == role, delimiters[1]).otherwise(closing)
        text = self.escape(turn.text).alias("text")
        is_trained = turn.role.isin(*self.trained_roles).alias("trained")
        return F.struct(
            opening.alias("opening"), text, closing.alias("closing"), is_trained
        )

    def parse(self, formatted: str) -> Iterator[tuple[str, str]]:
        """Yield the role and unescaped text of each turn in the formatted text."""
        roles = self._roles
        tokens = iter(self._control_pattern.split(formatted)[1:])
        segments = zip(tokens, map(self.unescape, tokens))
        for opening, text in segments:
            yield (
                (roles[opening], text)
                if opening in roles
                else (text, next(segments)[1])
            )
            next(segments)

    @cached_property
    def _roles(self) -> dict[str, str]:
        return {opening: role for role, (opening, _) in self.marks.items()}

    @cached_property
    def _control_pattern(self) -> re.Pattern:
        return re.compile(f"({'|'.join(map(re.escape, self.controls))})")


def format_conversations(
    records: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    layouts: Sequence[Layout] = LAYOUTS,
    order_by: str | None = None,
) -> DataFrame:
    """Apply ``normalize_turns`` and add each record's ``formatted`` text and ``loss_spans``.

    Spans are half-open code point ranges that cover the text of trained roles, excluding delimiters.

    A conversation may span many records with the same ``conv_id``. Its text is their concatenation, but it
    is never collected into a single value or task. Set ``order_by`` to the position column to range-sort
    the records by conversation and position. Null positions sort last, and ties are broken by role, then
    text.

    Both columns are null for records with no matching layout. A null ``conv_id`` is treated like any other
    id. See ``normalize_turns`` for other edge cases.
    """
    normalized = normalize_turns(records, layouts)
    if order_by is not None:
        normalized = normalized.orderBy(*_conversation_sort_keys(column(order_by)))
    framed = pack_row(
        normalized,
        F.transform("turns", lambda turn: template.frame(turn)).alias("frames"),
    )
    texts = F.transform(
        "frames", lambda frame: F.concat(frame.opening, frame.text, frame.closing)
    )
    return unpack_row(
        framed,
        {
            "formatted": F.array_join(texts, ""),
            "loss_spans": _loss_spans(F.col("frames")),
        },
    )


def summarize_formatted(
    formatted: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    order_by: str | None = None,
) -> DataFrame:
    """Compute counts and SHA-256 digests per conversation, using only its formatted text and loss spans.

    Compare them with the source to verify that formatting is lossless. ``turns_sha256`` covers every role
    and text, each followed by a line feed; ``loss_sha256`` covers the unescaped text under the loss mask.
    Records may be in any partition and are ordered as in ``format_conversations``. Parsing runs before the
    shuffle. Only hashing, which is sequential, needs a single task per conversation; it is streamed, so
    conversations can be of any length.
    """

    @F.arrow_udf(f"turns {TURNS_TYPE}, trained string")
    def parse(texts: pa.Array, masks: pa.Array) -> pa.Array:
        records = zip(map(bytes.decode, iter_utf8_texts(texts)), masks.to_pylist())
        return pa.array(
            [_parse_formatted(text, spans or [], template) for text, spans in records],
            _PARSED_ARROW_TYPE,
        )

    parsed = formatted.select(
        F.col("conv_id").cast("long"),
        (F.lit(0) if order_by is None else column(order_by)).alias("position"),
        F.coalesce(F.length("formatted"), F.lit(0)).alias("formatted_chars"),
        parse("formatted", "loss_spans").alias("parsed"),
    ).select("conv_id", "position", "formatted_chars", "parsed.*")
    ordered = parsed.repartition("conv_id").sortWithinPartitions(
        *_conversation_sort_keys(F.col("position"))
    )
    lines = F.transform(
        "turns", lambda turn: F.concat(turn.role, F.lit("\n"), turn.text, F.lit("\n"))
    )
    turn_bytes = F.array_join(lines, "").cast("binary")
    loss_bytes = F.col("trained").cast("binary")
    pieces = ordered.select(
        "conv_id",
        F.size("turns"),
        turn_bytes,
        F.length("trained"),
        loss_bytes,
        "formatted_chars",
    )
    return map_rows(
        pieces.toDF(*StructType.fromDDL(_SUMMARY_SCHEMA).names),
        _summarize_conversations,
        _SUMMARY_SCHEMA,
    )


def _conversation_sort_keys(position: Column) -> list[Column]:
    return [F.col("conv_id"), position.asc_nulls_last(), F.col("turns")]


def _loss_spans(frames: Column) -> Column:
    def add_frame(acc: Column, frame: Column) -> Column:
        start = acc.length + F.length(frame.opening)
        end = start + F.length(frame.text)
        extended = F.array_append(
            acc.spans, F.struct(start.alias("start"), end.alias("end"))
        )
        spans = F.when(frame.trained, extended).otherwise(acc.spans)
        return F.struct(
            (end + F.length(frame.closing)).alias("length"), spans.alias("spans")
        )

    initial = F.struct(F.lit(0).alias("length"), F.expr(EMPTY_SPANS_SQL).alias("spans"))
    return F.aggregate(frames, initial, add_frame, lambda acc: acc.spans)


def _parse_formatted(
    text: str, spans: Iterable[Mapping[str, int]], template: ChatTemplate
) -> tuple:
    loss_text = "".join(
        template.unescape(text[span["start"] : span["end"]]) for span in spans
    )
    return list(template.parse(text)), loss_text


def _summarize_conversations(pieces: Iterator[tuple]) -> Iterator[tuple]:
    for conv_id, conv_rows in groupby(pieces, itemgetter(0)):
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = loss_chars = formatted_chars = 0
        for (
            _,
            turn_count,
            turn_bytes,
            loss_length,
            loss_bytes,
            formatted_length,
        ) in conv_rows:
            turns_hash.update(turn_bytes)
            loss_hash.update(loss_bytes)
            n_turns += turn_count
            loss_chars += loss_length
            formatted_chars += formatted_length
        yield conv_id, n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), formatted_chars
