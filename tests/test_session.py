"""Test session configuration, concurrent actions and scratch directory selection."""

from types import SimpleNamespace

import pytest

from deedhouse.errors import DeedhouseError
from deedhouse.session import run_concurrently, preferring
from deedhouse.storage.scratch import scratch_root


def test_temporary_defaults_respect_explicit_settings_and_reset_on_exit(spark):
    explicit_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxPartitionBytes"
    with preferring(spark, {explicit_key: "77", unset_key: "123"}):
        assert (spark.conf.get(explicit_key), spark.conf.get(unset_key)) == ("8", "123")
    assert (spark.conf.get(explicit_key), spark.conf.get(unset_key, None)) == (
        "8",
        None,
    )


def test_run_concurrently_preserves_order_and_waits_for_all_actions_before_raising(
    spark,
):
    assert run_concurrently(
        spark, lambda size: spark.range(size).count(), [3, 1, 2]
    ) == [3, 1, 2]
    finished = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark,
            lambda divisor: finished.append(spark.range(4 // divisor).count()),
            [0, 2],
        )
    assert finished == [2]


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_root_requires_checkpoint_dir_on_cluster(master):
    # Stub a cluster session. The checkpoint directory is a dummy path.
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(DeedhouseError, match="spark.checkpoint.dir"):
        scratch_root(session)
    session.conf["spark.checkpoint.dir"] = "hdfs:///scratch/"
    assert scratch_root(session) == "hdfs:///scratch"
