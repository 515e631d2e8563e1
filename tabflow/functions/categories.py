"""Column expressions for deriving, indexing and encoding categorical values."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_match(rules: Mapping[str, Column], default: str | None) -> Column:
    """Return the label of the first matching rule, or ``default``. Null conditions are treated as false."""
    matches = [F.when(condition, label) for label, condition in rules.items()]
    return F.coalesce(*matches, F.lit(default))


def decode_codes(code: Column, labels: Mapping[int, str]) -> Column:
    """Map integer codes to labels. Unknown codes are cast to string; nulls are preserved."""
    matches = [
        F.when(code == known_code, label) for known_code, label in labels.items()
    ]
    return F.coalesce(*matches, code.cast("string"))


def one_hot_vector(index: Column, size: int, element_type: str = "int") -> Column:
    """One-hot encode ``index`` as an array of length ``size``. A negative index yields all zeros."""
    zero = F.lit(0).cast(element_type)
    one = F.lit(1).cast(element_type)
    one_hot = F.concat(
        F.array_repeat(zero, index.cast("int")),
        F.array(one),
        F.array_repeat(zero, (size - 1 - index).cast("int")),
    )
    return F.when(index >= 0, one_hot).otherwise(F.array_repeat(zero, size))


def single_quoted(text: Column) -> Column:
    """Wrap ``text`` in single quotes, escaping embedded single quotes with a backslash."""
    return F.concat(F.lit("'"), F.replace(text, F.lit("'"), F.lit("\\'")), F.lit("'"))
