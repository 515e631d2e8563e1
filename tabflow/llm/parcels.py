"""Shuffle packed arrays from blocks to hash shards and return a one-byte reply per entry.

Each message ("parcel") is a single row that batches all entries from one sender to one receiver. The
shard count grows with the corpus, so at large scale a block would send only one or two entries per
shard and row overhead would exceed the payload. In that case, entries are routed through intermediate
relays, each serving a contiguous range of blocks and a contiguous range of shards.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from tabflow.llm.arrays import lengths_to_offsets, run_starts
from tabflow.llm.rows import ddl_to_arrow_schema, rows_to_arrow_table

PARCELS = "receiver int, sender int, entries int, arrays array<binary>"
_REPLIES = "receiver int, sender int, verdicts binary"

_BLOCKS_PER_SHARD = 4
# Up to this many shards, messages are large enough to send directly, avoiding the two extra relay shuffles.
_DIRECT_SHARDS = 1 << 14


@dataclass(frozen=True)
class ShuffleRouter:
    """Routes messages between blocks and shards.

    Each relay serves ``span`` blocks and ``span`` shards, so it holds about one block's worth of entries.
    """

    blocks: int
    shards: int
    span: int

    @classmethod
    def of(cls, n_blocks: int) -> ShuffleRouter:
        n_shards = math.ceil(n_blocks / _BLOCKS_PER_SHARD)
        return cls(
            n_blocks,
            n_shards,
            1 if n_shards <= _DIRECT_SHARDS else math.isqrt(n_shards),
        )

    def parcels(
        self, block: int, hashes: np.ndarray, arrays: Sequence[np.ndarray]
    ) -> list[tuple]:
        """Build a block's outgoing messages, sharding the entries of ``arrays`` by their sorted 64-bit ``hashes``."""
        shard_ids = ((hashes >> 32) * self.shards >> 32).astype(np.uint32)
        if self.span == 1:
            return _serialize_messages(block, shard_ids, arrays)
        return _serialize_messages(
            block,
            self._first_relay(block // self.span) + shard_ids // self.span,
            [*arrays, shard_ids],
        )

    def replies(
        self, messages: DataFrame, answer: Callable, dtypes: Sequence[type]
    ) -> DataFrame:
        """Run ``answer`` on each shard and return each message's ``verdicts``, with its block as ``receiver``."""
        message_schema = ddl_to_arrow_schema(PARCELS)
        reply_schema = ddl_to_arrow_schema(_REPLIES)
        relay_dtypes = [*dtypes, np.uint32]

        def handle_requests(requests: pa.Table) -> pa.Table:
            return rows_to_arrow_table(
                _build_replies(
                    requests, answer(*_deserialize_messages(requests, dtypes))
                ),
                reply_schema,
            )

        def forward_requests(requests: pa.Table) -> pa.Table:
            *arrays, shard_ids = _deserialize_messages(requests, relay_dtypes)
            relay = requests["receiver"][0].as_py()
            order = np.argsort(shard_ids, stable=True)
            return rows_to_arrow_table(
                _serialize_messages(
                    relay, shard_ids[order], [array[order] for array in arrays]
                ),
                message_schema,
            )

        def forward_replies(requests: pa.Table, responses: pa.Table) -> pa.Table:
            *_, shard_ids = _deserialize_messages(requests, relay_dtypes)
            verdicts = np.empty(len(shard_ids), np.uint8)
            verdicts[np.argsort(shard_ids, stable=True)] = decode_replies(responses)
            return rows_to_arrow_table(_build_replies(requests, verdicts), reply_schema)

        if self.span == 1:
            return group_round_robin(messages, "receiver", self.shards).applyInArrow(
                handle_requests, _REPLIES
            )
        n_relays = self._first_relay(math.ceil(self.blocks / self.span))
        requests_by_relay = group_round_robin(messages, "receiver", n_relays)
        requests_by_shard = group_round_robin(
            requests_by_relay.applyInArrow(forward_requests, PARCELS),
            "receiver",
            self.shards,
        )
        replies_by_relay = group_round_robin(
            requests_by_shard.applyInArrow(handle_requests, _REPLIES),
            "receiver",
            n_relays,
        )
        return requests_by_relay.cogroup(replies_by_relay).applyInArrow(
            forward_replies, _REPLIES
        )

    def _first_relay(self, block_group: int) -> int:
        return block_group * math.ceil(self.shards / self.span)


def group_round_robin(df: DataFrame, number: str, n_groups: int) -> GroupedData:
    """Group by the integer id column ``number``, assigning groups to partitions round-robin.

    Assumes equal-sized groups. Hash partitioning would cause skew, making some partitions several times larger.
    """
    return df.repartitionById(min(n_groups, shuffle_partitions(df)), number).groupBy(
        number
    )


def shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def decode_replies(replies: pa.Table) -> np.ndarray:
    """Decode the verdicts in one receiver's replies, in the order in which it sent the entries."""
    return np.frombuffer(
        b"".join(replies.sort_by("sender")["verdicts"].to_pylist()), np.uint8
    )


def _serialize_messages(
    sender: int, receivers: np.ndarray, arrays: Sequence[np.ndarray]
) -> list[tuple]:
    return [
        (
            int(receivers[start]),
            sender,
            end - start,
            [array[start:end].tobytes() for array in arrays],
        )
        for start, end in pairwise([*run_starts(receivers).tolist(), len(receivers)])
    ]


def _deserialize_messages(
    messages: pa.Table, dtypes: Sequence[type]
) -> list[np.ndarray]:
    payloads = messages.sort_by("sender")["arrays"].to_pylist()
    return [
        np.frombuffer(b"".join(chunks), dtype)
        for dtype, *chunks in zip(dtypes, *payloads, strict=True)
    ]


def _build_replies(messages: pa.Table, verdicts: np.ndarray) -> list[tuple]:
    headers = messages.drop_columns("arrays").sort_by("sender").to_pydict()
    chunks = np.split(
        verdicts.astype(np.uint8), lengths_to_offsets(headers["entries"])[1:-1]
    )
    return list(
        zip(
            headers["sender"],
            headers["receiver"],
            (chunk.tobytes() for chunk in chunks),
        )
    )
