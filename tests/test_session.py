"""The shared folder for written tables."""

from types import SimpleNamespace

import pytest

from shelfcast.session import shared_dir


def _session(master, folder=None):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: folder, setCheckpointDir=lambda path: None)
    return SimpleNamespace(sparkContext=context, conf=SimpleNamespace(get=lambda key, default: folder))


def test_a_cluster_needs_a_folder_that_its_machines_share():
    assert shared_dir(_session("spark://host:7077", "hdfs:///work/")) == "hdfs:///work"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_dir(_session("spark://host:7077"))
