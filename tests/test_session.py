"""Tests for shared folder resolution and concurrent Spark actions."""

import time
from unittest.mock import Mock

import pytest

from windvane.session import (
    generate_workspace_path,
    get_shared_folder,
    run_concurrently,
)


def mock_session_without_folder(master: str) -> Mock:
    session = Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = master
    return session


def test_workspace_paths_are_unique_and_under_checkpoint_dir(spark):
    first = generate_workspace_path(spark, "job")
    second = generate_workspace_path(spark, "job")
    assert first != second and first.startswith(spark.conf.get("spark.checkpoint.dir"))


@pytest.mark.parametrize(
    "master", ["yarn", "spark://example:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_never_falls_back_to_local_folder(master):
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(mock_session_without_folder(master))


def test_local_mode_falls_back_to_temporary_folder(monkeypatch, tmp_path):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    session = mock_session_without_folder("local[2]")
    folder = get_shared_folder(session)
    assert folder.startswith(str(tmp_path))
    session.sparkContext.setCheckpointDir.assert_called_once_with(folder)


def test_run_concurrently_raises_only_after_other_actions_complete(spark):
    completed = []
    assert run_concurrently(spark, spark.range(3).count, lambda: "text") == [3, "text"]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: completed.append(time.sleep(0.2))
        )
    assert completed
