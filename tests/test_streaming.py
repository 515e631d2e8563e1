"""Streaming results match batch results regardless of micro-batch boundaries and restarts."""

import pytest
from pyspark.errors import StreamingQueryException

from tabflow.operators.drift import category_distance
from tabflow.operators.evaluation import slice_metrics
from tabflow.operators.profile import feature_stats, value_counts
from tabflow.operators.scoring import predict_as_of, with_prediction
from tabflow.queries.rentals import (
    DELIVERY_FILE_KEY,
    DELIVERY_KEY,
    RENTALS,
    SCHEMAS,
    SLICINGS,
    default_regressor,
    examples,
    serving_requests,
    saved_bundles,
    saved_models,
)
from tabflow.sources.versioned import VersionedTable
from tabflow.streaming.monitors import (
    build_drift_monitor,
    build_metrics_monitor,
    build_profile_monitor,
)
from tabflow.streaming.scoring import build_prediction_stream
from tabflow.streaming.sources import (
    STATE_PARTITIONS_KEY,
    read_parquet_stream,
    create_streaming_session,
)
from tests import awkward_tables
from tests.support import assert_same_rows, get_file_mtimes, session_settings

TABLES = awkward_tables.full()


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    with session_settings(spark, {STATE_PARTITIONS_KEY: "2"}):
        yield


class StreamInputFolder:
    """Input directory for a Parquet stream that reads one file per micro-batch."""

    def __init__(self, spark, base_dir, table):
        self.table = table
        self.folder = base_dir / "inbox"
        self.folder.mkdir()
        self.stream = read_parquet_stream(
            spark, str(self.folder), SCHEMAS[table], files_per_batch=1
        )

    def receive(self, rows):
        file_name = f"{len(list(self.folder.iterdir()))}.parquet"
        awkward_tables.write_table(self.folder / f".{file_name}", self.table, rows)
        (self.folder / f".{file_name}").rename(self.folder / file_name)


def simulate_partial_write(monkeypatch, streaming_job):
    """Run ``streaming_job`` with an injected failure that leaves a micro-batch partially written."""
    original_replace = VersionedTable.replace

    def write_one_row_and_fail(table, df):
        original_replace(table, df.limit(1))
        raise OSError("made-up failure")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up"
    ):
        patch.setattr(VersionedTable, "replace", write_one_row_and_fail)
        streaming_job.catch_up()


@pytest.mark.parametrize("kind", ["profile", "drift", "metrics"])
def test_monitors_count_each_row_exactly_once(
    spark, awkward_dir, tmp_path, monkeypatch, kind
):
    source = StreamInputFolder(spark, tmp_path, "rental_examples")
    output_dir = str(tmp_path / "out")
    examples_df = examples(spark, awkward_dir)
    regressor = default_regressor(spark, awkward_dir)
    if kind == "profile":
        monitor = build_profile_monitor(
            source.stream, RENTALS.numeric, DELIVERY_KEY, output_dir
        )
        expected = feature_stats(examples_df, RENTALS.numeric, DELIVERY_KEY)
    elif kind == "drift":
        baseline_df = value_counts(serving_requests(spark, awkward_dir), ["weather"])
        monitor = build_drift_monitor(
            source.stream, baseline_df, ["weather"], DELIVERY_FILE_KEY, output_dir
        )
        counts_df = value_counts(examples_df, ["weather"], DELIVERY_FILE_KEY)
        expected = category_distance(counts_df, baseline_df, DELIVERY_FILE_KEY)
    else:
        monitor = build_metrics_monitor(
            source.stream, regressor, "count", SLICINGS, DELIVERY_KEY, output_dir
        )
        expected = slice_metrics(
            with_prediction(examples_df, regressor), "count", SLICINGS, DELIVERY_KEY
        )

    input_rows = TABLES["rental_examples"]
    source.receive(input_rows[:300])
    monitor.catch_up()
    source.receive(input_rows[300:350])
    simulate_partial_write(monkeypatch, monitor)
    source.receive(input_rows[350:])
    assert_same_rows(monitor.catch_up().select(expected.columns), expected)


def test_late_row_rewrites_only_its_data_version_partition(spark, tmp_path):
    source = StreamInputFolder(spark, tmp_path, "rental_examples")
    late_row = TABLES["rental_examples"][0]
    monitor = build_profile_monitor(
        source.stream, ["temp"], DELIVERY_KEY, str(tmp_path / "out")
    )
    source.receive(TABLES["rental_examples"])
    monitor.catch_up()
    mtimes_before = get_file_mtimes(monitor.table.path)
    assert len(list(tmp_path.glob("out/stream_state/state/0/[0-9]*"))) == 2
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"

    source.receive([late_row])
    monitor.catch_up()
    changed_paths = mtimes_before.keys() ^ get_file_mtimes(monitor.table.path).keys()
    assert {path.parent.name for path in changed_paths} == {
        f"data_version={late_row['data_version']}"
    }


def test_predictions_use_new_deployments_and_are_written_exactly_once(
    spark, awkward_dir, tmp_path, monkeypatch
):
    source = StreamInputFolder(spark, tmp_path, "serving_requests")
    now = ["2024-03-04"]

    def get_deployed_bundles():
        return saved_bundles(spark, awkward_dir).filter(f"deployed_at < '{now[0]}'")

    job = build_prediction_stream(
        source.stream,
        get_deployed_bundles,
        "requested_at",
        ["request_id"],
        str(tmp_path),
    )
    earlier_requests = [
        row for row in TABLES["serving_requests"] if str(row["requested_at"]) < now[0]
    ]
    later_requests = [
        row for row in TABLES["serving_requests"] if str(row["requested_at"]) >= now[0]
    ]
    query = job.start()
    try:
        source.receive(earlier_requests[10:])
        query.processAllAvailable()
        now[0] = "2025-01-01"
        source.receive(later_requests)
        query.processAllAvailable()
    finally:
        query.stop()
    source.receive(earlier_requests[:10])
    simulate_partial_write(monkeypatch, job)

    expected = predict_as_of(
        serving_requests(spark, awkward_dir),
        saved_models(spark, awkward_dir),
        "requested_at",
    )
    predictions_df = job.catch_up().drop("batch_id")
    assert_same_rows(predictions_df, expected.select(predictions_df.columns))


def test_state_partitions_are_configured_in_isolated_session(spark):
    with session_settings(
        spark, {STATE_PARTITIONS_KEY: "3", "spark.sql.session.timeZone": "Asia/Tokyo"}
    ):
        streaming_session = create_streaming_session(spark)
    assert [
        session.conf.get("spark.sql.shuffle.partitions")
        for session in (streaming_session, spark)
    ] == ["3", "8"]
    assert streaming_session.conf.get("spark.sql.session.timeZone") == "Asia/Tokyo"
