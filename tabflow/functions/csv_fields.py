"""Column expressions for parsing CSV lines and matching numeric fields.

Spark's CSV reader silently repairs malformed quoting and requires one schema for all files. Validation
must detect such errors, so it parses raw lines with these expressions instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers ensure linear-time matching and avoid stack overflows on long lines.
INTEGER_TEXT = r"[+-]?[0-9]{1,18}+"
NUMBER_TEXT = r"[+-]?[0-9]++(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+"

_QUOTED = r'[^"]*+(?:""[^"]*+)*+'
_BARE = r'[^,"]*+'
_FIELD = f'(?:"{_QUOTED}"|{_BARE})'
_VALID_LINE_PATTERN = rf"\A{_FIELD}(?:,{_FIELD})*+\z"
_FIELD_CONTENT = f'"?+((?<="){_QUOTED}|{_BARE})"?,'


def split_fields(line: Column) -> Column:
    """Split a CSV line into fields and strip their enclosing quotes. Return null for malformed lines."""
    regex_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_FIELD_CONTENT), 1
    )
    unquoted_case = F.when(~line.contains('"'), F.split(line, ","))
    return unquoted_case.when(line.rlike(_VALID_LINE_PATTERN), regex_fields)


def unescape_field(field: Column) -> Column:
    """Unescape doubled quotes in a field without trimming whitespace."""
    return F.replace(field, F.lit('""'), F.lit('"'))


def field_value(field: Column) -> Column:
    """Return the unescaped field value, or null if the field is empty."""
    return F.when(field != "", unescape_field(field))


def full_match(value: Column, pattern: str) -> Column:
    """Check whether the entire value, including any trailing newline, matches ``pattern``."""
    return value.rlike(rf"\A{pattern}\z")


def all_empty_or_match(fields: Sequence[Column], pattern: str) -> Column:
    """Check with a single regex whether every field is empty or matches a comma-free ``pattern``."""
    if not fields:
        return F.lit(True)
    optional_pattern = f"(?:{pattern})?+"
    return full_match(
        F.concat_ws(",", *fields),
        f"{optional_pattern}(?:,{optional_pattern}){{{len(fields) - 1}}}+",
    )
