"""Tests for storing intermediate results in the cluster's shared checkpoint directory."""

from unittest.mock import Mock

import pytest

from quayside.session import (
    checkpoint,
    materialised,
    release_checkpoints,
    releasing_checkpoints,
    get_checkpoint_dir,
)
from tests.support import as_multiset, local_path


def test_checkpoints_and_workspaces_use_shared_checkpoint_dir(spark, workspace):
    checkpoint_dir = local_path(spark.conf.get("spark.checkpoint.dir"))
    workspace_df = spark.table(workspace.copy_of(spark.range(3), "numbers"))
    files = checkpoint(spark.range(3)).inputFiles() + workspace_df.inputFiles()
    assert files and all(
        local_path(file).is_relative_to(checkpoint_dir) for file in files
    )


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_configured_checkpoint_dir(master):
    spark = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    spark.sparkContext.master = master
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(spark)


def test_partitioned_checkpoint_preserves_rows_and_writes_one_dir_per_value(spark):
    rows = [(1, True), (1, True), (None, False), (3, None)]
    df = spark.createDataFrame(rows, "id INT, flag BOOLEAN")
    checkpointed_df = checkpoint(df, split_by="flag")
    empty_df = checkpoint(df.limit(0), split_by="flag")
    assert (
        as_multiset(checkpointed_df) == as_multiset(rows)
        and empty_df.isEmpty()
        and checkpointed_df.dtypes == empty_df.dtypes == df.dtypes
    )
    assert len({local_path(file).parent for file in checkpointed_df.inputFiles()}) == 3


def test_checkpoints_are_released_when_their_scope_exits(spark):
    checkpoint_dirs = []

    def checkpoint_and_track(df):
        checkpoint_dirs.append(
            local_path((checkpointed_df := checkpoint(df)).inputFiles()[0]).parent
        )
        return checkpointed_df

    outer_df = checkpoint_and_track(spark.range(1))
    with releasing_checkpoints():
        result_df = materialised(
            lambda df: checkpoint_and_track(checkpoint_and_track(df))
        )(outer_df)
        release_checkpoints(outer_df)
        assert [path.exists() for path in checkpoint_dirs] == [
            True,
            False,
            True,
        ] and result_df.count() == 1
    assert [path.exists() for path in checkpoint_dirs] == [True, False, False]
