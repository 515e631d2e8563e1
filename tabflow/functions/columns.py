"""Helpers for quoting column names, building literals and handling non-finite values."""

from __future__ import annotations

import json

from pyspark.sql import Column
from pyspark.sql import functions as F

# Proportions and distances are rounded to this many decimal places before ranking or comparison,
# so that floating-point summation order cannot change the outcome.
DECIMALS = 9


def quoted(name: str) -> str:
    """Quote ``name`` as a SQL identifier so that dots, spaces and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Reference a top-level column by its literal name."""
    return F.col(quoted(name))


def sql_string_literal(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def double_literal(number: float | None) -> str:
    """Format ``number`` as a SQL double without loss of precision."""
    return (
        "CAST(NULL AS DOUBLE)"
        if number is None
        else f"CAST('{float(number)!r}' AS DOUBLE)"
    )


def nested_literal(value: object, sql_type: str) -> Column:
    """Encode a list or dict of any size as a single constant expression."""
    return F.from_json(F.lit(json.dumps(value)), sql_type)


def finite_sql(expression: str) -> str:
    """Build SQL that casts ``expression`` to double, replacing NaN and infinite values with null."""
    double_sql = f"CAST({expression} AS DOUBLE)"
    return f"IF(abs({double_sql}) < CAST('inf' AS DOUBLE), {double_sql}, NULL)"


def finite(col: Column | str) -> Column:
    """Cast a column to double, replacing NaN and infinite values with null."""
    if isinstance(col, str):
        return F.expr(finite_sql(quoted(col)))
    number = col.cast("double")
    return F.when(F.abs(number) < float("inf"), number)


def hash_uniform(*keys: Column | str) -> Column:
    """Hash ``keys`` to a pseudorandom value in [0, 1) that is deterministic across retries."""
    return F.shiftrightunsigned(F.xxhash64(*keys), 11) / float(1 << 53)
