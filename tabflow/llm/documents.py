"""Helpers for identifying documents and passing input columns through an operator unchanged."""

from __future__ import annotations

import pickle
from collections.abc import Iterator, Mapping
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabflow.execution import materialize
from tabflow.operators.joins import lookup_join

WHITESPACE = " \t\n\x0b\x0c\r"

# Results are joined back on the id and a hash of the text, so ids may be null or duplicated.
DOC_KEY_COLUMNS = ("doc_id", "doc_key")

_TEXTS_PER_BATCH = 256

# Lower-cases A-Z and replaces non-alphanumeric ASCII characters with spaces.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()


def doc_key_columns() -> list[Column]:
    doc_id = F.col("doc_id").cast("long")
    return [
        doc_id.alias("doc_id"),
        F.xxhash64(doc_id, F.col("text").cast("string")).alias("doc_key"),
    ]


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def word_count() -> Column:
    """Count words separated by ASCII whitespace. Splitting bytes is several times faster than ``regexp_count``."""

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        return pa.array(
            [len(text.split()) for text in iter_utf8_texts(texts)], pa.int64()
        )

    return count(text_or_empty())


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only. ``lower`` is much faster than ``translate`` and equivalent on ASCII text."""
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )


def digest(text: Column) -> Column:
    """Return the SHA-256 hash of the text, truncated to 128 bits."""
    return F.unhex(F.substring(F.sha2(text, 256), 1, 32))


def pack_row(df: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``extra_cols`` and pack the input columns into a ``row`` struct to avoid name collisions."""
    return df.select(*extra_cols, F.struct("*").alias("row"))


def unpack_row(
    df: DataFrame, results: Mapping[str, Column | str] | None = None
) -> DataFrame:
    """Restore the input columns from ``row``. Each result replaces the column of the same name or is appended."""
    result_cols = {
        name.lower(): (F.col(value) if isinstance(value, str) else value).alias(name)
        for name, value in (results or {}).items()
    }
    input_cols = [
        result_cols.pop(name.lower(), F.col("row")[name].alias(name))
        for name in df.schema["row"].dataType.names
    ]
    return df.select(*input_cols, *result_cols.values())


def join_doc_results(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Join the packed documents to ``results``, which must have at most one row per document key.

    Texts are shuffled only if ``results`` is too large to broadcast.
    """
    return lookup_join(
        pack_row(docs, *doc_key_columns()), materialize(results), DOC_KEY_COLUMNS
    )


def broadcast_with_code(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object together with its class, which a plain broadcast would import by name."""

    class CloudpickleWrapper:
        def __reduce__(self):
            return pickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def iter_utf8_texts(texts: pa.Array) -> Iterator[bytes]:
    """Yield each text in a batch as UTF-8 bytes, without copying the whole batch at once."""
    for start in range(0, len(texts), _TEXTS_PER_BATCH):
        for text in (
            texts.slice(start, _TEXTS_PER_BATCH).cast(pa.large_binary()).to_pylist()
        ):
            yield text or b""


def tokenize_words(text: bytes) -> list[bytes]:
    """Split text into runs of digits, letters and non-ASCII characters, with A-Z lower-cased."""
    return text.translate(_NORMALIZATION_TABLE).split()
