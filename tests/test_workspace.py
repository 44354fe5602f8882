from unittest import mock

import pytest

from flightmart.concurrency import run_concurrently
from flightmart.sources import filesystem
from flightmart.workspace import new_scratch_path, scratch_folder, get_shared_dir


def make_cluster_session(conf):
    session = mock.Mock(conf=conf)
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_cluster_uses_configured_checkpoint_dir():
    session = make_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"})
    assert new_scratch_path(session).startswith("hdfs:///shared/")
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_cluster_requires_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(make_cluster_session({}))


def test_scratch_folder_is_deleted_without_affecting_siblings(spark):
    sibling_path = f"{new_scratch_path(spark)}/note"
    filesystem.publish_text(spark, sibling_path, "kept")
    with scratch_folder(spark) as scratch_dir:
        filesystem.publish_text(spark, f"{scratch_dir}/note", "temporary")
    assert not filesystem.exists(spark, scratch_dir)
    assert filesystem.exists(spark, sibling_path)


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(3).count, spark.range(1).count) == [3, 1]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(3).count, lambda: 1 / 0)
