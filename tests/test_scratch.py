from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from bedledger.scratch import CHECKPOINT_DIR_SETTING, ScratchDir, get_checkpoint_dir


def mock_cluster_session(settings: dict):
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=settings, sparkContext=spark_context)


def test_cluster_session_requires_checkpoint_dir():
    assert (
        get_checkpoint_dir(mock_cluster_session({CHECKPOINT_DIR_SETTING: "/shared"}))
        == "/shared"
    )
    with pytest.raises(ValueError, match=CHECKPOINT_DIR_SETTING):
        get_checkpoint_dir(mock_cluster_session({}))


def test_scratch_dir_is_under_checkpoint_dir_and_deletes_only_its_own_files(spark):
    sibling_df = ScratchDir(spark).table(spark.range(2))
    with ScratchDir(spark) as scratch:
        df, total = scratch.measured_table(spark.range(5), F.sum("id"))
        assert (df.count(), total) == (5, 10)
        assert scratch.path.startswith(get_checkpoint_dir(spark))
    assert not Path(urlparse(scratch.path).path).exists()
    assert sibling_df.count() == 2
