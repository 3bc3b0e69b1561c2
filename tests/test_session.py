"""The shared folder comes from the session's settings."""

from types import SimpleNamespace

import pytest

from tessera.session import shared_dir


def fake(master, folder):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: folder)
    return SimpleNamespace(sparkContext=context, conf=SimpleNamespace(get=lambda key, default: folder))


def test_a_cluster_needs_a_shared_folder():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_dir(fake("spark://host:7077", None))
    assert shared_dir(fake("spark://host:7077", "hdfs://store/work/")) == "hdfs://store/work"
