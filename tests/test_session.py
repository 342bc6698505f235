"""Test the checkpoint and work directories used for intermediate results."""

from unittest import mock

import pytest

from almoner.session import materialize, get_shared_dir, new_work_dir


def fake_session(master, checkpoint_dir):
    spark = mock.Mock()
    spark.conf.get.return_value = checkpoint_dir
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = None
    return spark


def test_work_dir_is_under_configured_checkpoint_dir():
    assert new_work_dir(
        fake_session("yarn", "hdfs://cluster/shared/"), "job"
    ).startswith("hdfs://cluster/shared/almoner/job-")


def test_cluster_session_requires_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(fake_session("yarn", None))


def test_local_session_sets_default_checkpoint_dir():
    spark = fake_session("local[2]", None)
    spark.sparkContext.setCheckpointDir.assert_called_once_with(get_shared_dir(spark))


def test_materialize_uses_reliable_checkpoint(spark):
    lineage = materialize(spark.range(3)).rdd.toDebugString().decode()
    assert "ReliableCheckpointRDD" in lineage
