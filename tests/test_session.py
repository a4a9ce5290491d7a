"""Where intermediate state goes: the shared checkpoint folder from the session."""

from __future__ import annotations

import pytest

from claimflow.session import checkpoint_root


class _Conf:
    def __init__(self, values):
        self.values = dict(values)

    def get(self, key, default=None):
        return self.values.get(key, default)

    def set(self, key, value):
        self.values[key] = value


class _Context:
    def __init__(self, master, checkpoint_dir=None):
        self.master = master
        self.checkpoint_dir = checkpoint_dir

    def getCheckpointDir(self):
        return self.checkpoint_dir

    def setCheckpointDir(self, path):
        self.checkpoint_dir = path


class _Session:
    """Stands in for a SparkSession: only the conf and the context's master are consulted."""

    def __init__(self, master, conf=()):
        self.conf = _Conf(conf)
        self.sparkContext = _Context(master)


def test_cluster_session_without_shared_folder_is_refused():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        checkpoint_root(_Session("spark://cluster:7077"))


def test_configured_folder_is_used_as_given():
    s = _Session("yarn", {"spark.checkpoint.dir": "hdfs://nn/shared/ckpt"})
    assert checkpoint_root(s) == "hdfs://nn/shared/ckpt"
    assert s.sparkContext.getCheckpointDir() == "hdfs://nn/shared/ckpt"


def test_local_session_gets_one_folder_for_all_calls():
    s = _Session("local[2]")
    first = checkpoint_root(s)
    assert first and checkpoint_root(s) == first
    assert s.conf.get("spark.checkpoint.dir") == first
