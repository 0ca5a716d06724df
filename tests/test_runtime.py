"""Intermediate results are written to shared storage."""

from __future__ import annotations

from unittest.mock import Mock

import pytest

from larder.runtime import new_scratch_path


def session(master: str, conf: dict[str, str]) -> Mock:
    return Mock(
        conf=conf,
        sparkContext=Mock(master=master, **{"getCheckpointDir.return_value": None}),
    )


def test_scratch_paths_are_unique_and_under_checkpoint_dir():
    cluster_session = session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/"})
    first_path = new_scratch_path(cluster_session, "rows")
    second_path = new_scratch_path(cluster_session, "rows")
    assert first_path != second_path and first_path.startswith(
        "hdfs:///shared/larder-rows-"
    )
    cluster_session.sparkContext.setCheckpointDir.assert_called_with("hdfs:///shared/")


def test_checkpoint_dir_is_required_except_in_local_mode():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(session("yarn", {}), "rows")
    assert new_scratch_path(session("local[2]", {}), "rows")
