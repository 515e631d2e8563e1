"""Normalize chat records from different JSON layouts into a common turn schema.

A record's fingerprint is a hash of its nested field paths. The first time a task sees a fingerprint,
it finds the layout whose required paths are all present and caches it for later records. Layouts are
declarative, so adding one needs no parsing code. In a path, ``[]`` matches every element of a list.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabflow.llm.documents import pack_row, unpack_row, iter_utf8_texts

TURNS_TYPE = "array<struct<role: string, text: string>>"
TURNS_ARROW_TYPE = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))

_PARSED_RECORD_SCHEMA = f"fingerprint string, layout string, turns {TURNS_TYPE}"
_PARSED_RECORD_ARROW_TYPE = pa.struct(
    [("fingerprint", pa.string()), ("layout", pa.string()), ("turns", TURNS_ARROW_TYPE)]
)

_ARRAY_MARKER = "[]"
# Escape path syntax in keys so they are not mistaken for nested fields.
_PATH_ESCAPES = str.maketrans({char: "\\" + char for char in "\\.[]"})


@dataclass(frozen=True)
class TurnRule:
    """A rule that extracts one turn per record, or one per value at the path ``each``.

    Values at the ``text`` paths are joined with blank lines. The role is read from ``role_at`` if set,
    otherwise ``role`` is used. An ``optional`` turn is skipped if it has no text.
    """

    text: Sequence[str]
    role: str = ""
    role_at: str | None = None
    each: str | None = None
    optional: bool = False


@dataclass(frozen=True)
class Layout:
    """Matches records that have all paths in ``requires``. ``roles`` maps source roles to canonical ones."""

    name: str
    requires: Sequence[str]
    rules: Sequence[TurnRule]
    roles: Mapping[str, str] = field(default_factory=dict)

    def turns(self, record: object) -> Iterator[tuple[str, str]]:
        for rule in self.rules:
            for source in _values(record, rule.each) if rule.each else [record]:
                text = "\n\n".join(
                    part
                    for path in rule.text
                    for part in _texts_at_path(source, path)
                    if part
                )
                role = (
                    "".join(_texts_at_path(source, rule.role_at))
                    if rule.role_at
                    else rule.role
                )
                if text or not rule.optional:
                    yield self.roles.get(role, role), text


def make_qa_layout(
    name: str, question_paths: Sequence[str], answer_path: str
) -> Layout:
    """Build a layout for one question and its answer. Of the question paths, only the first is required."""
    rules = [
        _SYSTEM_TURN_RULE,
        TurnRule(question_paths, "user"),
        TurnRule([answer_path], "assistant"),
    ]
    return Layout(name, [question_paths[0], answer_path], rules)


_SYSTEM_TURN_RULE = TurnRule(["system"], "system", optional=True)

# Common layouts of chat and instruction datasets. The first match is used.
LAYOUTS = (
    Layout(
        "authored_messages",
        ["messages[].author.role"],
        [TurnRule(["content.parts[]"], role_at="author.role", each="messages[]")],
    ),
    Layout(
        "messages",
        ["messages[].role", "messages[].content"],
        [
            _SYSTEM_TURN_RULE,
            TurnRule(["content", "content[].text"], role_at="role", each="messages[]"),
        ],
    ),
    Layout(
        "speakers",
        ["conversations[].from", "conversations[].value"],
        [
            _SYSTEM_TURN_RULE,
            TurnRule(["value"], role_at="from", each="conversations[]"),
        ],
        roles={"human": "user", "gpt": "assistant"},
    ),
    make_qa_layout("instruction", ["instruction", "input"], "output"),
    make_qa_layout("instruction_with_context", ["instruction", "context"], "response"),
    make_qa_layout("prompt", ["prompt"], "completion"),
    make_qa_layout("question", ["question"], "answer"),
    Layout("single_turn", ["role", "text"], [TurnRule(["text"], role_at="role")]),
)


def normalize_turns(
    records: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Parse the JSON in ``record`` and add its ``fingerprint``, ``layout`` and ``turns`` (role and text).

    No rows are dropped. Records with no matching layout get a null layout and turns; null, empty or invalid
    JSON also gets a null fingerprint. Null roles and texts become empty strings. Records are neither
    truncated nor deduplicated. Other columns pass through unless an output column of the same name
    replaces them. Empty input returns no rows.
    """

    @F.arrow_udf(_PARSED_RECORD_SCHEMA)
    def parse_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        layout_cache: dict[str, Layout | None] = {}
        for batch in batches:
            yield pa.array(
                [
                    _parse_record(text, layouts, layout_cache)
                    for text in iter_utf8_texts(batch)
                ],
                _PARSED_RECORD_ARROW_TYPE,
            )

    parsed = pack_row(
        records, parse_batches(F.col("record").cast("string")).alias("read")
    )
    return unpack_row(
        parsed,
        {
            arrow_field.name: f"read.{arrow_field.name}"
            for arrow_field in _PARSED_RECORD_ARROW_TYPE
        },
    )


def summarize_layouts(
    records: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Return each fingerprint's ``layout``, ``n_records`` and shortest ``example``, to help define new layouts."""
    shortest = F.min(F.struct(F.length("record"), "record"))["record"]
    by_fingerprint = normalize_turns(records.select("record"), layouts).groupBy(
        "fingerprint", "layout"
    )
    return by_fingerprint.agg(
        F.count("*").alias("n_records"), shortest.alias("example")
    )


def field_paths(record: object) -> set[str]:
    """Return the paths of all values in a record, independent of key order and list lengths."""
    paths, stack = set(), [("", record)]
    while stack:
        path, value = stack.pop()
        paths.add(path.removeprefix("."))
        if isinstance(value, dict):
            stack += [
                (f"{path}.{key.translate(_PATH_ESCAPES)}", child)
                for key, child in value.items()
            ]
        elif isinstance(value, list):
            stack += [(path + _ARRAY_MARKER, child) for child in value]
    return paths - {""}


def _parse_record(
    text: bytes, layouts: Sequence[Layout], layout_cache: dict[str, Layout | None]
) -> tuple:
    try:
        record = json.loads(text, parse_int=str, parse_float=str)
    except (ValueError, RecursionError):
        return None, None, None
    paths = field_paths(record)
    fingerprint = xxhash.xxh64_hexdigest(json.dumps(sorted(paths)))
    if fingerprint not in layout_cache:
        layout_cache[fingerprint] = next(
            (layout for layout in layouts if paths.issuperset(layout.requires)), None
        )
    layout = layout_cache[fingerprint]
    return (
        (fingerprint, layout.name, list(layout.turns(record)))
        if layout
        else (fingerprint, None, None)
    )


def _values(record: object, path: str) -> list:
    values = [record]
    for segment in filter(
        None, path.replace(_ARRAY_MARKER, f".{_ARRAY_MARKER}").split(".")
    ):
        if segment == _ARRAY_MARKER:
            values = [
                child for value in values if isinstance(value, list) for child in value
            ]
        else:
            values = [
                value[segment]
                for value in values
                if isinstance(value, dict) and segment in value
            ]
    return values


def _texts_at_path(record: object, path: str) -> list[str]:
    """Return the strings and numbers at a path. Lone surrogates, which JSON allows, become question marks."""
    return [
        value.encode(errors="replace").decode()
        for value in _values(record, path)
        if isinstance(value, str)
    ]
