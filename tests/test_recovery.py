"""Intermediate results are stored on shared storage so that jobs can recover from executor loss."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from priceloom.errors import MissingSharedDirectoryError
from priceloom.plans.history.queries import discount_episodes
from priceloom.sources.workspace import (
    CHECKPOINT_SETTING,
    materialize,
    materialize_with_stats,
    new_work_folder,
    scratch_space,
    get_checkpoint_dir,
)
from tests.helpers import assert_matches_definition, get_file_mtimes


def test_materialize_writes_to_checkpoint_dir(spark):
    get_checkpoint_dir(spark)
    checkpoint_dir = Path(urlparse(spark.sparkContext.getCheckpointDir()).path)
    entries_before = set(checkpoint_dir.iterdir())
    materialized_df = materialize(spark.range(10))
    [checkpoint_path] = set(checkpoint_dir.iterdir()) - entries_before
    assert get_file_mtimes(checkpoint_path) and materialized_df.count() == 10


def test_scratch_space_deletes_only_files_created_in_its_scope(spark):
    def materialize_and_list_files():
        materialized = materialize_with_stats(
            spark.range(10).selectExpr("array(struct('ab', id))")
        )
        assert (materialized.rows, materialized.size) == (10, 340)
        return [Path(urlparse(file).path) for file in materialized.table.inputFiles()]

    existing_files = materialize_and_list_files()
    with scratch_space(spark):
        temp_files = materialize_and_list_files()
    assert (
        all(map(Path.exists, existing_files))
        and temp_files
        and not any(map(Path.exists, temp_files))
    )


def mock_cluster_session(conf, checkpoint_dirs):
    """Return a mock YARN session, since the tests cannot start a real cluster."""
    sc = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=sc, conf=conf)


def test_work_folders_use_configured_checkpoint_dir():
    checkpoint_dirs = []
    session = mock_cluster_session(
        {CHECKPOINT_SETTING: "hdfs:///shared"}, checkpoint_dirs
    )
    work_dirs = {new_work_folder(session, "test") for _ in range(2)}
    assert len(work_dirs) == 2 and all(
        path.startswith("hdfs:///shared/") for path in work_dirs
    )
    assert set(checkpoint_dirs) == {"hdfs:///shared"}


def test_cluster_requires_shared_checkpoint_dir():
    with pytest.raises(MissingSharedDirectoryError, match=CHECKPOINT_SETTING):
        get_checkpoint_dir(mock_cluster_session({}, []))


def test_sliced_and_salted_query_is_deterministic_after_shuffle_loss(
    spark, awkward_data, as_if_large
):
    episodes_df = discount_episodes(spark, awkward_data)
    episodes_df.collect()
    spark_env = spark._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert_matches_definition(episodes_df, "discount_episodes", awkward_data)
