"""Corpus-wide grouping of hashes that are too numerous to store one per row.

There is about one window per word or byte, and a Spark row per window would be many times the size
of the corpus. Instead, documents are grouped into blocks, and each block sends its distinct hashes to
the shards of the hash space as packed arrays (see ``parcels``). A shard returns one result per hash.
This limits skew: however common a passage is, its shard receives it at most once per block.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabflow.llm.arrays import run_starts
from tabflow.llm.documents import doc_key_columns, text_or_empty
from tabflow.llm.parcels import (
    PARCELS,
    ShuffleRouter,
    group_round_robin,
    decode_replies,
    shuffle_partitions,
)
from tabflow.llm.rows import ddl_to_arrow_schema, rows_to_arrow_table

BLOCK_BYTES = 2 << 20

_ROW_BYTES = 16
_ROWS_PER_CHUNK = 4096
_NULL_ID_SENTINEL = np.iinfo(np.int64).max


@dataclass(frozen=True)
class Block:
    """Distinct documents sorted by id (nulls last), with the block's results from previous polls.

    ``rows`` holds the number of input rows for each document.
    """

    number: int
    ids: list[int | None]
    sort_ids: np.ndarray
    keys: list[int]
    texts: list[bytes]
    rows: list[int]
    answers: list[np.ndarray]


@dataclass(frozen=True)
class BlockedCorpus:
    """Documents partitioned into blocks by content, so recomputing a block is deterministic.

    Texts are shuffled once, and all passes of a query reuse that exchange. Rows with the same id and text
    go to the same block. If one document's duplicates would overflow a block, ``crowded`` is set and
    duplicates are pre-aggregated into counts, at the cost of a second shuffle.
    """

    docs: DataFrame
    blocks: int
    crowded: bool
    polls: int = 0
    answers: DataFrame | None = None

    @classmethod
    def of(cls, docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> BlockedCorpus:
        keyed = docs.select(
            *doc_key_columns(), text_or_empty().cast("binary").alias("text")
        )
        size = F.length("text").cast("long") + _ROW_BYTES
        row_count = F.count("*").alias("rows")
        doc_stats = keyed.groupBy("doc_key").agg(F.max(size).alias("size"), row_count)
        total_bytes, distinct_bytes, max_duplicate_bytes = doc_stats.selectExpr(
            "sum(size * rows)", "sum(size)", "max(size * (rows - 1))"
        ).first()
        is_skewed = (max_duplicate_bytes or 0) > block_bytes
        num_blocks = math.ceil(
            (distinct_bytes if is_skewed else total_bytes or 1) / block_bytes
        )
        counted = (
            keyed.groupBy(*keyed.columns).agg(row_count)
            if is_skewed
            else keyed.withColumn("rows", F.lit(1))
        )
        # Blocks are key ranges, so block numbers break ties between documents with the same id.
        block_id = F.shiftright(
            (F.shiftright("doc_key", 32) + (1 << 31)) * num_blocks, 32
        )
        return cls(
            counted.withColumn("block", block_id.cast("int")), num_blocks, is_skewed
        )

    def per_input_row(self, results: DataFrame) -> DataFrame:
        """Repeat each document's result ``rows`` times, spreading skewed documents across tasks."""
        chunks = results.withColumn(
            "share", F.expr(f"explode(sequence(0, rows - 1, {_ROWS_PER_CHUNK}))")
        )
        if self.crowded:
            chunks = chunks.repartition(shuffle_partitions(chunks), "doc_id", "share")
        copies = F.expr(f"explode(sequence(1, least(rows - share, {_ROWS_PER_CHUNK})))")
        return chunks.withColumn("copy", copies).drop("rows", "share", "copy")

    def map(self, func: Callable[[Block], list[tuple]], schema: str) -> DataFrame:
        """Apply ``func`` to each block and return the resulting rows."""
        arrow_schema = ddl_to_arrow_schema(schema)
        num_polls = self.polls
        blocks = group_round_robin(self.docs, "block", self.blocks)

        def process_block(docs: pa.Table, responses: pa.Table | None) -> pa.Table:
            return rows_to_arrow_table(
                func(_read_block(docs, responses, num_polls)), arrow_schema
            )

        if self.answers is None:
            return blocks.applyInArrow(lambda docs: process_block(docs, None), schema)
        return blocks.cogroup(
            group_round_robin(self.answers, "block", self.blocks)
        ).applyInArrow(process_block, schema)

    def poll(
        self, build_request: Callable, handle_requests: Callable, dtypes: Sequence[type]
    ) -> BlockedCorpus:
        """Run one request/response round and return the corpus with one more array in each block's ``answers``.

        ``build_request(block)`` returns sorted 64-bit hashes, used to route to shards, followed by the
        arrays to send, which are cast to ``dtypes``. ``handle_requests(*arrays)`` receives everything
        sent to one shard, in block order, and returns one byte per entry.
        """
        router = ShuffleRouter.of(self.blocks)

        def encode_requests(block: Block) -> list[tuple]:
            hashes, *arrays = build_request(block)
            arrays = [
                array.astype(dtype, copy=False)
                for array, dtype in zip(arrays, dtypes, strict=True)
            ]
            return router.parcels(block.number, hashes, arrays)

        replies = router.replies(
            self.map(encode_requests, PARCELS), handle_requests, dtypes
        )
        responses = replies.selectExpr(
            "receiver AS block", f"{self.polls} AS poll", "sender", "verdicts"
        )
        return replace(
            self,
            polls=self.polls + 1,
            answers=self.answers.union(responses) if self.polls else responses,
        )


def _read_block(docs: pa.Table, responses: pa.Table | None, num_polls: int) -> Block:
    docs = docs.sort_by([("doc_id", "ascending"), ("doc_key", "ascending")])
    sort_ids = docs["doc_id"].fill_null(_NULL_ID_SENTINEL).to_numpy()
    group_starts = run_starts(sort_ids, docs["doc_key"].to_numpy())
    distinct_docs = docs.take(group_starts).to_pydict()
    return Block(
        number=distinct_docs["block"][0],
        ids=distinct_docs["doc_id"],
        sort_ids=sort_ids[group_starts],
        keys=distinct_docs["doc_key"],
        texts=distinct_docs["text"],
        rows=np.add.reduceat(docs["rows"].to_numpy(), group_starts).tolist(),
        answers=[
            decode_replies(responses.filter(responses["poll"].to_numpy() == poll))
            for poll in range(num_polls)
        ],
    )
