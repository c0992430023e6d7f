"""Tests for checkpointing intermediate results and repartitioning small scans."""

from types import SimpleNamespace

import pytest

from tallymill import scratch
from tallymill.parallel import repartition_small_scan
from tests.helpers import get_partition_sizes


def make_fake_session(master, checkpoint_dir=None):
    set_dir_calls = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=set_dir_calls.append,
    )
    return (
        SimpleNamespace(
            sparkContext=context, conf={scratch.CHECKPOINT_DIR_SETTING: checkpoint_dir}
        ),
        set_dir_calls,
    )


def test_materialize_writes_to_session_checkpoint_dir(spark):
    files = scratch.materialize(spark.range(3)).inputFiles()
    assert files and all(
        scratch.get_checkpoint_dir(spark).removeprefix("file:") in path
        for path in files
    )


def test_cluster_requires_configured_checkpoint_dir():
    session, set_dir_calls = make_fake_session("yarn", "hdfs:///shared")
    assert scratch.get_checkpoint_dir(
        session
    ) == "hdfs:///shared" and set_dir_calls == ["hdfs:///shared"]
    with pytest.raises(ValueError, match=scratch.CHECKPOINT_DIR_SETTING):
        scratch.get_checkpoint_dir(make_fake_session("yarn")[0])


def test_repartitions_only_scans_with_few_partitions(spark):
    parallelism = spark.sparkContext.defaultParallelism
    partitioned_df = spark.range(0, 1000, numPartitions=parallelism)
    assert repartition_small_scan(partitioned_df) is partitioned_df
    assert (
        len(
            get_partition_sizes(
                repartition_small_scan(spark.range(0, 1000, numPartitions=1))
            )
        )
        == parallelism
    )
