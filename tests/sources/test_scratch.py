from contextlib import suppress
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import uuid

from fleetmart.concurrency import run_concurrently
from fleetmart.sources.files import Files
from fleetmart.sources.scratch import (
    CHECKPOINT_SETTING,
    new_scratch_folder,
    scratch_scope,
    stage,
)


def test_stage_materializes_rows_once_in_configured_directory(spark):
    staged_df = stage(spark.range(5).select(uuid().alias("random")))
    assert sorted(staged_df.collect()) == sorted(staged_df.select("random").collect())
    assert all(
        spark.conf.get(CHECKPOINT_SETTING) in path for path in staged_df.inputFiles()
    )


@pytest.mark.parametrize("fails", [False, True])
def test_scratch_scope_cleans_up_only_its_own_files(spark, fails):
    def stage_file() -> str:
        return stage(spark.range(1, numPartitions=1)).inputFiles()[0]

    exists = Files(spark).exists
    unscoped_file = stage_file()
    with suppress(ZeroDivisionError), scratch_scope(spark):
        scoped_files = [stage_file(), *run_concurrently(spark, stage_file)]
        with scratch_scope(spark):
            nested_file = stage_file()
        assert all(map(exists, scoped_files)) and not exists(nested_file)
        if fails:
            raise ZeroDivisionError
    assert not any(map(exists, scoped_files))
    assert exists(unscoped_file) and exists(stage_file())


def mock_session_without_checkpoint_dir(master: str) -> Mock:
    session = Mock()
    session.conf.get.return_value = None
    context = session.sparkContext
    context.master = master
    context.getCheckpointDir.return_value = None
    context.setCheckpointDir.side_effect = (
        lambda path: context.getCheckpointDir.configure_mock(return_value=path)
    )
    return session


def test_cluster_session_never_falls_back_to_local_directory():
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        new_scratch_folder(mock_session_without_checkpoint_dir("yarn"), "stage")


def test_local_session_sets_temporary_checkpoint_dir_once():
    session = mock_session_without_checkpoint_dir("local[2]")
    assert new_scratch_folder(session, "stage") != new_scratch_folder(session, "stage")
    session.sparkContext.setCheckpointDir.assert_called_once()
