from types import SimpleNamespace

import pytest

from tabflow import execution
from tabflow.execution import (
    MAX_BROADCAST_BYTES,
    TooLargeError,
    collect_metadata,
    run_concurrently,
    fits_broadcast,
    new_scratch_path,
    get_checkpoint_dir,
)
from tests.support import frame, session_settings


def fake_session(master, conf):
    """Stub a SparkSession that the tests cannot start. Return the stub and its recorded checkpoint directories."""
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: next(iter(checkpoint_dirs), None),
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf=conf, sparkContext=context), checkpoint_dirs


def test_scratch_path_uses_configured_checkpoint_dir():
    session, _ = fake_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/"})
    assert new_scratch_path(session, "store").startswith("hdfs:///shared/store-")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_never_falls_back_to_local_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(fake_session(master, {})[0])


def test_local_session_sets_default_checkpoint_dir_once():
    session, checkpoint_dirs = fake_session("local[2]", {})
    assert (
        [get_checkpoint_dir(session)]
        == [get_checkpoint_dir(session)]
        == checkpoint_dirs
    )


def test_collect_metadata_enforces_row_limit(spark):
    assert len(collect_metadata(spark.range(5), "numbers", limit=5)) == 5
    with pytest.raises(TooLargeError, match="more than 5 numbers"):
        collect_metadata(spark.range(6), "numbers", limit=5)


def test_collect_metadata_enforces_byte_limit(spark, monkeypatch):
    def make_domains_df(length):
        return spark.range(3).selectExpr(
            f"array(struct(map('k', repeat('x', int(id) * {length})) AS m)) AS nested"
        )

    monkeypatch.setattr(execution, "MAX_METADATA_BYTES", 4000)
    assert (
        collect_metadata(make_domains_df(1000), "domains", limit=10)
        == make_domains_df(1000).collect()
    )
    with pytest.raises(TooLargeError, match="domains take .* bytes"):
        collect_metadata(make_domains_df(2000), "domains", limit=10)


def test_broadcast_check_measures_strings_in_bytes(spark):
    with session_settings(spark, {MAX_BROADCAST_BYTES: "1000"}):
        assert fits_broadcast(frame(spark, "text string", [("short",), (None,)]))
        assert not fits_broadcast(frame(spark, "text string", [("é" * 600,)]))


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(3).count, spark.range(1).count) == [3, 1]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(3).count, lambda: 1 / 0)
