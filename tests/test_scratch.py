"""Test that intermediate results are staged in the shared checkpoint directory and scopes delete only their own files."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from matchlake import scratch
from matchlake.scratch import CheckpointChain, scratch_scope, get_checkpoint_dir, stage
from matchlake.session import tuned
from tests.support import list_files


def session_without_shared_folder(master: str) -> Mock:
    spark = Mock()
    spark.conf.get.return_value = spark.sparkContext.getCheckpointDir.return_value = (
        None
    )
    spark.sparkContext.master = master
    return spark


def test_stage_writes_to_configured_checkpoint_dir(spark):
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in stage(spark.range(3)).inputFiles()
    )


def test_cluster_session_requires_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(session_without_shared_folder("yarn"))


def test_local_session_defaults_to_temp_checkpoint_dir():
    spark = session_without_shared_folder("local[2]")
    get_checkpoint_dir(spark)
    assert Path(*spark.sparkContext.setCheckpointDir.call_args.args).is_dir()


def test_scratch_scope_deletes_only_its_own_directories(spark):
    outer_df = stage(spark.range(3))
    files_before = list_files(Path(get_checkpoint_dir(spark), "matchlake"))
    with scratch_scope():
        assert stage(spark.range(5)).count() == 5
    assert list_files(Path(get_checkpoint_dir(spark), "matchlake")) == files_before
    assert outer_df.count() == 3


def test_checkpoint_chain_retains_only_last_successful_result(spark):
    stage_dir, chain, df = (
        Path(get_checkpoint_dir(spark), "matchlake", "stage"),
        CheckpointChain(spark),
        stage(spark.range(3)),
    )
    dirs_before = set(stage_dir.iterdir())
    for _ in range(3):
        df = chain.advance(
            lambda previous_df: stage(previous_df).union(previous_df), df
        )
        assert len(set(stage_dir.iterdir()) - dirs_before) == 1
    with pytest.raises(ZeroDivisionError):
        chain.advance(lambda: stage(df).limit(1 // 0))
    assert df.count() == 24 and len(set(stage_dir.iterdir()) ^ dirs_before) == 1


def test_exit_cleanup_deletes_unscoped_directories(spark, monkeypatch):
    monkeypatch.setattr(scratch, "_made_outside_scopes", [])
    files_before = list_files(Path(get_checkpoint_dir(spark), "matchlake"))
    stage(spark.range(3))
    scratch._cleanup_scratch_folders()
    assert list_files(Path(get_checkpoint_dir(spark), "matchlake")) == files_before


def test_tuned_restores_session_config(spark):
    overrides = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.files.maxRecordsPerFile": "7",
    }
    original_conf = spark.conf.getAll
    with tuned(spark, overrides):
        assert overrides.items() <= spark.conf.getAll.items()
    assert spark.conf.getAll == original_conf
