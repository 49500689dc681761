from pathlib import Path
from unittest.mock import Mock

import pytest

from lakeferry.scaling import materialize
from lakeferry.session import (
    CHECKPOINT_SETTING,
    isolated_session,
    prepare_session,
    scratch_folder,
)


def create_cluster_session(checkpoint_dir):
    session = Mock()
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = None
    session.conf.get.return_value = checkpoint_dir
    return session


def test_cluster_session_requires_checkpoint_dir():
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        prepare_session(create_cluster_session(None))
    session = prepare_session(create_cluster_session("hdfs://lake/shared"))
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs://lake/shared")


def test_scratch_space_and_checkpoints_use_configured_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get(CHECKPOINT_SETTING))
    assert scratch_folder(spark, "test").startswith(f"file:{checkpoint_dir}/")
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    df, metrics = materialize(spark.range(5))
    assert set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints
    assert df.count() == metrics["rows"] == 5


def test_isolated_session_inherits_settings_without_modifying_parent(spark, settings):
    settings({"spark.sql.files.maxPartitionBytes": "12345"})
    session = isolated_session(spark, {"spark.sql.shuffle.partitions": "3"})
    assert session.conf.get("spark.sql.files.maxPartitionBytes") == "12345"
    assert [s.conf.get("spark.sql.shuffle.partitions") for s in (session, spark)] == [
        "3",
        "8",
    ]
