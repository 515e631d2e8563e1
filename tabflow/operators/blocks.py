"""Labelled rows encoded as cached numeric blocks, for iterative algorithms."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from contextlib import AbstractContextManager
from functools import cached_property
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabflow.execution import cached, max_broadcast_bytes
from tabflow.functions.columns import column
from tabflow.functions.network import InputEncoder
from tabflow.operators.scoring import input_columns

# Maximum rows per lane that a task processes at once, regardless of partition size.
BLOCK_ROWS = 1 << 17

# Spark sends Python thousands of rows per batch, so blocks are stored in small chunks to bound the batch size.
_PIECE_BYTES = 512

# Maps a group and its consecutive blocks (rows of compact inputs, then the label) to (key, vector) pairs.
BlockFunction = Callable[[str, Iterator[np.ndarray]], Iterator[tuple[int, np.ndarray]]]

# Like BlockFunction, but over rounds. A round holds one block per lane, for lanes at the same block index.
RoundFunction = Callable[
    [str, Iterator[dict[int, np.ndarray]]], Iterator[tuple[int, np.ndarray]]
]


class EncodedBlocks:
    """Encodes ``rows`` once, so that each later pass sends Python a few buffers instead of individual rows.

    Args:
        rows: DataFrame with the features, label and ``group``. Partitioning and row order are preserved.
        group: A string column; each block holds rows from a single group.
        encoders: The encoder for each group.
        label: The label column. Must not contain nulls.
        dtype: The NumPy dtype of the blocks.
        lane: A non-null integer column that splits a group's rows into separate sequences of blocks.
    """

    def __init__(
        self,
        rows: DataFrame,
        group: str,
        encoders: Mapping[str, InputEncoder],
        label: str,
        dtype: type = np.float64,
        lane: str | None = None,
    ):
        inputs = input_columns(*encoders.values())
        self._dtype = dtype
        self._columns = len(inputs) + 1
        block_size = BLOCK_ROWS

        def serialize_block(
            name: str, lane_id: int, block: np.ndarray
        ) -> pa.RecordBatch:
            """Split a block into binary chunks. Only the last has a non-null group, marking the end of the block."""
            offsets = pa.array(
                np.append(np.arange(0, block.nbytes, _PIECE_BYTES), block.nbytes),
                pa.int32(),
            )
            chunks = pa.Array.from_buffers(
                pa.binary(), len(offsets) - 1, [*offsets.buffers(), pa.py_buffer(block)]
            )
            names = [None] * (len(chunks) - 1) + [name]
            return pa.record_batch(
                {
                    "group": names,
                    "lane": np.full(len(chunks), lane_id, np.int32),
                    "piece": chunks,
                }
            )

        def encode_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            pending = {}
            for batch in batches:
                for name in batch["_group"].unique().to_pylist():
                    subset = batch.filter(pc.equal(batch["_group"], name))
                    encoded = np.column_stack(
                        [encoders[name].compact(subset), subset["_label"]]
                    ).astype(dtype, "C")
                    lanes = subset["_lane"].to_numpy()
                    for lane_id in np.unique(lanes).tolist():
                        parts = pending.setdefault((name, lane_id), [])
                        parts.append(encoded[lanes == lane_id])
                        while sum(map(len, parts)) >= block_size:
                            block, remainder = np.split(
                                np.concatenate(parts), [block_size]
                            )
                            parts[:] = [remainder.copy()]
                            yield serialize_block(name, lane_id, block)
            # Flush the largest partial blocks first, so they share a round with other lanes' last full blocks.
            for key in sorted(
                pending, key=lambda key: (key[0], -sum(map(len, pending[key])))
            ):
                if len(block := np.concatenate(pending.pop(key))):
                    yield serialize_block(*key, block)

        group_and_label = column(group).alias("_group"), column(label).cast(
            "double"
        ).alias("_label")
        rows = rows.select(
            *inputs.values(),
            *group_and_label,
            (column(lane) if lane else F.lit(0)).alias("_lane"),
        )
        self._table = rows.mapInArrow(
            encode_partition, "group string, lane int, piece binary"
        )

    def cached(self) -> AbstractContextManager:
        """Cache the blocks on the executors. Lost blocks are recomputed from the source rows."""
        return cached(self._table)

    @cached_property
    def _partitions(self) -> int:
        return self._table.select("group").rdd.getNumPartitions()

    def sum(
        self, compute: BlockFunction, max_output_size: int
    ) -> dict[int, np.ndarray]:
        """Sum, by key, the vectors that ``compute`` yields for all runs of blocks.

        A run is a group's consecutive blocks within a partition, streamed one block at a time.
        Each task emits one partial sum per key, at most ``max_output_size`` doubles in total. If the
        combined output is small it is collected directly; otherwise Spark aggregates it first.
        """

        def apply_to_blocks(
            name: str, rounds: Iterator[dict[int, np.ndarray]]
        ) -> Iterator[tuple[int, np.ndarray]]:
            return compute(
                name, (block for blocks in rounds for block in blocks.values())
            )

        return self.sum_rounds(apply_to_blocks, max_output_size)

    def sum_rounds(
        self, compute: RoundFunction, max_output_size: int
    ) -> dict[int, np.ndarray]:
        """Like ``sum``, but process lanes together in rounds. Each round is cleared when the iterator advances."""
        dtype, num_columns = self._dtype, self._columns

        def deserialize_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[tuple[str, int, int, np.ndarray]]:
            """Reassemble chunks and yield (group, block index within the lane, lane, block) tuples."""
            buffer, block_counts = bytearray(), Counter()
            for batch in batches:
                ends = np.flatnonzero(batch["group"].is_valid())
                chunks = batch["piece"].cast(pa.binary())
                _, offset_buffer, data = chunks.buffers()
                offsets = np.frombuffer(
                    offset_buffer, np.int32, len(chunks) + 1, 4 * chunks.offset
                )
                *block_tails, remainder = (
                    data[start:end]
                    for start, end in pairwise(offsets[[0, *ends + 1, -1]])
                )
                names, lanes = (
                    batch[key].take(ends).to_pylist() for key in ("group", "lane")
                )
                for name, lane, tail in zip(names, lanes, block_tails):
                    buffer += tail
                    block_counts[name, lane] += 1
                    yield name, block_counts[name, lane], lane, np.frombuffer(
                        buffer, dtype
                    ).reshape(-1, num_columns)
                    buffer = bytearray()
                buffer += remainder

        def iter_rounds(
            run: Iterator[tuple[str, int, int, np.ndarray]],
        ) -> Iterator[dict[int, np.ndarray]]:
            for _, round_entries in groupby(run, itemgetter(1)):
                blocks = {lane: block for *_, lane, block in round_entries}
                yield blocks
                blocks.clear()

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sums = {}
            for name, run in groupby(deserialize_blocks(batches), itemgetter(0)):
                for key, vector in compute(name, iter_rounds(run)):
                    sums[key] = sums.get(key, 0.0) + vector
            for key, vector in sums.items():
                yield pa.record_batch({"key": [key], "vector": [vector]})

        partial_sums = self._table.mapInArrow(
            sum_partition, "key bigint, vector array<double>"
        )
        if 8 * max_output_size * self._partitions > max_broadcast_bytes(
            partial_sums.sparkSession
        ):
            partial_sums = (
                partial_sums.select(
                    "key", F.posexplode_outer("vector").alias("place", "number")
                )
                .groupBy("key", "place")
                .agg(F.sum("number").alias("number"))
                .groupBy("key")
                .agg(
                    F.expr(
                        "sort_array(collect_list(struct(place, number))).number AS vector"
                    )
                )
            )
        collected, totals = partial_sums.toArrow(), {}
        for key, vector in zip(collected["key"].to_pylist(), collected["vector"]):
            totals[key] = totals.get(key, 0.0) + vector.values.to_numpy()
        return totals
