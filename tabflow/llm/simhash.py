"""Near-duplicate detection using SimHash fingerprints and pigeonhole blocking.

Two fingerprints within Hamming distance ``d`` match on at least one of any ``d + 1`` disjoint bit
blocks, so only fingerprints that share a block are compared. Oversized buckets are split
recursively in the same way, using the bits that still vary within the bucket. No matches are lost,
and blocking keys only get longer where the corpus size or a near-duplicate cluster requires it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import islice, pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabflow.execution import materialize
from tabflow.llm.arrays import run_starts
from tabflow.llm.components import EDGE_SCHEMA, connected_components, build_star_forest
from tabflow.llm.documents import (
    DOC_KEY_COLUMNS,
    doc_key_columns,
    unpack_row,
    iter_utf8_texts,
    text_or_empty,
    join_doc_results,
)
from tabflow.operators.joins import lookup_join

_SEED = 42
_SHINGLES_PER_BATCH = 1 << 15
_MEMBERS_PER_BATCH = 1 << 14
_BUCKET_KEYS = ["mask", "block"]


def fingerprint(text: Column, shingle: int = 3) -> Column:
    """Compute a 64-bit SimHash: the bits set in more than half of the word shingles' XXH64 hashes.

    Text is split on ASCII whitespace and A-Z is lowercased. A text with fewer than ``shingle`` words
    is treated as a single shingle. A text with no words has fingerprint zero.
    """

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_simhash(text, shingle) for text in iter_utf8_texts(texts)],
            pa.int64(),
        )

    return simhash(text)


def find_near_duplicate_groups(
    docs: DataFrame, shingle: int = 3, max_distance: int = 3, bucket_size: int = 2048
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (its component's smallest id).

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits. Fingerprints
    are deduplicated first, so exact duplicates add no comparisons. ``bucket_size`` limits how many
    distinct fingerprints are compared pairwise; it affects performance but not the result.

    Null and empty texts have fingerprint zero and are matched normally. Texts are never truncated.
    Rows are matched on text only, even if they share an id. ``component_id`` is null only if every id
    in the group is null. Other columns are ignored. Empty input produces empty output.
    """
    grouped = _with_representatives(docs, shingle, max_distance, bucket_size)
    return grouped.select(
        "doc_id",
        "fingerprint",
        F.coalesce("leader.doc_id", "doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle: int = 3, max_distance: int = 3, bucket_size: int = 2048
) -> DataFrame:
    """Keep one row per group from ``find_near_duplicate_groups``, with its columns unchanged.

    The row with the smallest id is kept, nulls last. Ties on id are broken by row content, and
    identical rows are reduced to one.
    """
    grouped = _with_representatives(docs, shingle, max_distance, bucket_size).filter(
        "leader IS NOT NULL"
    )
    is_representative = F.expr("leader.doc_id <=> doc_id AND leader.doc_key = doc_key")
    representative_counts = grouped.groupBy(*DOC_KEY_COLUMNS).agg(
        F.count_if(is_representative).alias("leading_rows")
    )
    duplicate_keys = materialize(representative_counts.filter("leading_rows != 1"))
    joined = join_doc_results(docs, duplicate_keys)
    deduped = joined.filter("leading_rows IS NULL").select("row")
    if not duplicate_keys.filter("leading_rows > 1").isEmpty():
        tied = joined.filter("leading_rows > 1").groupBy(*DOC_KEY_COLUMNS)
        deduped = deduped.union(
            tied.agg(F.min_by("row", F.col("row").cast("string")).alias("row")).select(
                "row"
            )
        )
    return unpack_row(deduped)


def link_similar_fingerprints(
    fingerprints: DataFrame, max_distance: int, bucket_size: int
) -> DataFrame:
    """Return edges (``node``, ``root``) with the same connectivity as all similar ``fingerprint`` pairs."""
    num_blocks = max_distance + 1
    # Assign the bits in `varying` to blocks round-robin; each block extends the bucket's mask.
    masks_sql = f"""transform(sequence(0, {num_blocks - 1}), block -> aggregate(
        filter(filter(sequence(0, 63), bit -> getbit(varying, bit) = 1), (bit, n) -> n % {num_blocks} = block),
        mask, (bits, bit) -> bits | shiftleft(1L, bit))) AS masks"""
    root_bucket = fingerprints.sparkSession.sql("SELECT 0L AS mask, -1L AS varying")
    initial_masks = F.lit(root_bucket.selectExpr(masks_sql).first()[0]).cast(
        "array<long>"
    )
    members = fingerprints.select("fingerprint", F.explode(initial_masks))
    finalized_members = []
    while True:
        members = members.toDF("fingerprint", "mask").selectExpr(
            "*", "fingerprint & mask AS block"
        )
        oversized_buckets = materialize(
            members.groupBy(*_BUCKET_KEYS)
            .agg(
                F.count("*").alias("size"),
                F.expr("bit_or(fingerprint) ^ bit_and(fingerprint) AS varying"),
            )
            .filter(f"size > {bucket_size} AND bit_count(varying) >= {num_blocks}")
            .selectExpr(*_BUCKET_KEYS, masks_sql)
        )
        if oversized_buckets.count() == 0:
            break
        joined = materialize(lookup_join(members, oversized_buckets, _BUCKET_KEYS))
        finalized_members.append(joined.filter("masks IS NULL").drop("masks"))
        members = joined.select("fingerprint", F.explode("masks")).distinct()

    buckets = reduce(DataFrame.unionByName, finalized_members, members).groupBy(
        *_BUCKET_KEYS
    )
    candidates = buckets.agg(F.collect_set("fingerprint").alias("members")).filter(
        "size(members) > 1"
    )
    return candidates.select("members").mapInArrow(
        partial(_verify_candidates, max_distance=max_distance), EDGE_SCHEMA
    )


def _with_representatives(
    docs: DataFrame, shingle: int, max_distance: int, bucket_size: int
) -> DataFrame:
    """Return each row's key, fingerprint and group representative (``leader``, null for singletons)."""
    if shingle < 1 or bucket_size < 1 or not 0 <= max_distance < 16:
        raise ValueError(
            "Shingles and buckets cannot be empty, and the distance must be from 0 to 15."
        )
    rows = materialize(
        docs.select(
            *doc_key_columns(),
            fingerprint(text_or_empty(), shingle).alias("fingerprint"),
        )
    )
    min_key = F.min(F.struct(F.isnull("doc_id").alias("no_id"), *DOC_KEY_COLUMNS))
    fingerprints = materialize(
        rows.groupBy("fingerprint").agg(
            min_key.alias("leader"), F.count("*").alias("rows")
        )
    )
    roots = connected_components(
        link_similar_fingerprints(fingerprints, max_distance, bucket_size)
    )

    fingerprints = lookup_join(
        fingerprints, roots.withColumnRenamed("node", "fingerprint"), ["fingerprint"]
    )
    fingerprints = fingerprints.withColumn("root", F.coalesce("root", "fingerprint"))
    groups = fingerprints.groupBy("root").agg(
        F.min("leader").alias("leader"), F.sum("rows").alias("rows")
    )
    representatives = materialize(groups.filter("rows > 1").drop("rows"))
    with_roots = lookup_join(
        rows, roots.withColumnRenamed("node", "fingerprint"), ["fingerprint"]
    )
    return lookup_join(
        with_roots.withColumn("root", F.coalesce("root", "fingerprint")),
        representatives,
        ["root"],
    )


def _compute_simhash(text: bytes, shingle: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(islice(words, offset, None) for offset in range(min(shingle, len(words))))
    )
    hashes = map(xxhash.xxh64_digest, map(b" ".join, shingles), repeat(_SEED))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while digests := b"".join(islice(hashes, _SHINGLES_PER_BATCH)):
        bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, 64)
        bit_counts = bit_counts + bits.sum(axis=0, dtype=np.uint16)
        num_shingles = num_shingles + len(bits)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), signed=True
    )


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        buckets = batch["members"]
        starts = run_starts(buckets.offsets.to_numpy()[:-1] // _MEMBERS_PER_BATCH)
        for start, end in pairwise([*starts, len(buckets)]):
            yield _link_bucket_members(buckets[start:end], max_distance)


def _link_bucket_members(buckets: pa.ListArray, max_distance: int) -> pa.RecordBatch:
    """Compare all pairs within each bucket and return a spanning forest of the matches."""
    values = buckets.flatten().to_numpy()
    sizes = buckets.value_lengths().to_numpy()
    bits = values.view(np.uint64)
    ends = np.repeat(np.cumsum(sizes), sizes)
    active = np.arange(len(values))
    left = []
    right = []
    for offset in range(1, sizes.max()):
        active = active[active + offset < ends[active]]
        matches = active[
            np.bitwise_count(bits[active] ^ bits[active + offset]) <= max_distance
        ]
        left.append(values[matches])
        right.append(values[matches + offset])
    return build_star_forest(np.concatenate(left), np.concatenate(right))
