"""Synthetic documents for the tests."""

import random

from pyspark.sql import functions as F

from tests.support import frame

DOCS_SCHEMA = "doc_id long, text string"

# Edge cases for splitting, trimming, lowercasing and character counting.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "\n\n",
    "one",
    "One  TWO\r\nthree\x0bfour\n",
    "É é İ ı ß ẞ K",
    "no\u00a0break\u2003here\x85nor\x1chere\u2028either",
    "😀 🙂😀 \x00 a\x00b",
]

# Names that the operators use for their intermediate columns.
INTERNAL_COLUMN_NAMES = """row doc_key lines line_hash dropped hits graded fit read frames draw range content middle
    weight weights areas root leader leading_rows gram url_key _key _salt _right_0 block shard part""".split()


def documents(spark, docs):
    return frame(spark, DOCS_SCHEMA, docs)


def assign_doc_ids(texts, start=0):
    return list(enumerate(texts, start))


def generate_text(seed, num_words, vocab_size=5000):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def generate_overlapping_texts(
    seed, count, tokens=("a ", "b ", "A\n", "é ", "ab\t"), longest=30
):
    """Generate texts from a tiny vocabulary so that substrings repeat within and across texts."""
    rng = random.Random(seed)
    texts = [
        "".join(rng.choices(tokens, k=rng.randrange(longest))) for _ in range(count)
    ]
    return texts + rng.sample(texts, count // 4)


def add_passthrough_columns(df, *names):
    """Add passthrough columns to ``df``: ``names``, all internal names, and names that need quoting."""
    extra_columns = {
        name: F.lit(f"my {name}")
        for name in [*names, *INTERNAL_COLUMN_NAMES, "a.b", "a `b`"]
    }
    return df.withColumns(
        extra_columns | {"tags": F.create_map(F.lit("key"), F.lit(1))}
    )


def assert_passthrough_columns_preserved(rows):
    assert rows
    for row in rows:
        assert all(
            row[name] == f"my {name}"
            for name in [*INTERNAL_COLUMN_NAMES, "a.b", "a `b`"]
        )
        assert row.tags == {"key": 1}


def collect_sorted_rows(df, *columns):
    """Collect the rows as nested tuples and lists, in a deterministic order."""

    def to_builtin(value):
        if isinstance(value, tuple):
            return tuple(map(to_builtin, value))
        return list(map(to_builtin, value)) if isinstance(value, list) else value

    return sort_rows(
        map(to_builtin, (df.select(*columns) if columns else df).collect())
    )


def sort_rows(rows):
    return sorted(rows, key=repr)
