"""Test the shared scratch storage used for intermediate results."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from shelflife.session import (
    checkpoint,
    run_in_parallel,
    materialize,
    get_shared_root,
    temporary_scratch,
)
from tests.support import list_parquet_files


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in path for path in materialize(spark.range(3)).inputFiles()
    )
    assert (
        checkpoint(spark.range(3)).count() == 3
        and checkpoint_dir in spark.sparkContext.getCheckpointDir()
    )


def test_checkpoint_dir_is_required_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_temporary_scratch_removes_only_its_own_files_on_failure(spark):
    existing_df = materialize(spark.range(3))
    files_before = list_parquet_files(get_shared_root(spark))
    with pytest.raises(RuntimeError), temporary_scratch(spark):
        run_in_parallel(spark, materialize, [spark.range(1), spark.range(2)])
        assert list_parquet_files(get_shared_root(spark)) > files_before
        raise RuntimeError("planned failure")
    assert (
        list_parquet_files(get_shared_root(spark)) == files_before
        and existing_df.count() == 3
    )
