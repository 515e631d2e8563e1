from pyspark.sql import functions as F

from tabflow.llm.blocks import BlockedCorpus
from tabflow.llm.repeats import remove_repeats
from tabflow.llm.substring_dedup import remove_repeated_windows
from tests.llm.samples import documents, collect_sorted_rows, generate_text

SKEWED_ROW_COUNT = 50_001


def make_skewed_docs(spark):
    """Return two distinct documents plus many null-id rows that duplicate the first one's text."""
    duplicates_df = spark.range(SKEWED_ROW_COUNT).select(
        F.lit(None).cast("long"), F.lit(generate_text(1, 50))
    )
    return documents(
        spark, [(1, generate_text(1, 50)), (2, generate_text(2, 50))]
    ).union(duplicates_df)


def test_blocking_collapses_duplicate_rows(spark):
    blocked = BlockedCorpus.of(make_skewed_docs(spark))
    assert blocked.blocks == 1 and collect_sorted_rows(
        blocked.docs, "doc_id", "rows"
    ) == [(1, 1), (2, 1), (None, SKEWED_ROW_COUNT)]


def test_all_duplicate_rows_get_results_without_partition_skew(spark):
    deduped_df = remove_repeated_windows(make_skewed_docs(spark))
    assert collect_sorted_rows(deduped_df.groupBy("doc_id", "n_removed").count()) == [
        (1, 0, 1),
        (2, 0, 1),
        (None, 50, SKEWED_ROW_COUNT),
    ]
    assert (
        deduped_df.groupBy(F.spark_partition_id())
        .count()
        .agg(F.max("count"))
        .first()[0]
        < SKEWED_ROW_COUNT / 2
    )

    counts_df = (
        remove_repeats(make_skewed_docs(spark))
        .groupBy("doc_id", F.length("kept") == 0)
        .count()
    )
    assert collect_sorted_rows(counts_df) == [
        (1, True, 1),
        (2, False, 1),
        (None, True, SKEWED_ROW_COUNT),
    ]
