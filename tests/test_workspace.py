from unittest.mock import Mock

import pytest

from lauter.errors import LauterError
from lauter.sources import filesystem
from lauter.workspace import ScratchDir, shared_folder


def cluster_session(checkpoint_dir):
    session = Mock()
    session.conf.get.return_value = checkpoint_dir
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_shared_folder_uses_configured_checkpoint_dir():
    assert shared_folder(cluster_session("hdfs:///shared/")) == "hdfs:///shared"


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    with pytest.raises(LauterError, match="spark.checkpoint.dir"):
        shared_folder(cluster_session(None))


def test_scratch_cleanup_removes_only_its_own_directory(spark):
    retained_df = ScratchDir(spark, "test").keep(spark.range(3))
    with ScratchDir(spark, "test") as scratch:
        [file] = scratch.keep(spark.range(0, 3, numPartitions=1)).inputFiles()
        assert filesystem.exists(spark, file)
    assert not filesystem.exists(spark, file)
    assert retained_df.count() == 3
