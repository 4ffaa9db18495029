"""Where jobs keep checkpoints and written tables."""

import pytest

from tickertone.session import checkpoint_root, run_folder


class _Conf(dict):
    def get(self, key, default=None):
        return super().get(key, default)


class _Context:
    """A stand-in for a SparkContext: only what the checkpoint policy reads and sets."""

    def __init__(self, master, current=None, conf=None):
        self.master, self._dir, self._conf = master, current, _Conf(conf or {})

    def getCheckpointDir(self):
        return self._dir

    def setCheckpointDir(self, path):
        self._dir = path.rstrip("/") + "/app"

    def getConf(self):
        return self._conf


class _Session:
    def __init__(self, context, conf=None):
        self.sparkContext, self.conf = context, _Conf(conf or {})


def test_uses_the_session_setting():
    s = _Session(_Context("yarn", conf={"spark.checkpoint.dir": "hdfs://shared/ck"}))
    assert checkpoint_root(s) == "hdfs://shared/ck/app"
    assert run_folder(s, "job").startswith("hdfs://shared/ck/app/job/")


def test_keeps_an_existing_checkpoint_dir():
    s = _Session(_Context("yarn", current="s3a://example-store/ck/app/"))
    assert checkpoint_root(s) == "s3a://example-store/ck/app"


def test_sets_a_local_folder_only_in_local_mode():
    local = _Session(_Context("local[4]"))
    assert checkpoint_root(local).endswith("/app")
    with pytest.raises(RuntimeError):
        checkpoint_root(_Session(_Context("spark://cluster:7077")))
