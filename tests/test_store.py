"""Where run tables go: the configured shared checkpoint folder, else the SQL warehouse directory."""

from __future__ import annotations

import pytest

from fundlake.plans.store import TableStore, shared_root


class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)


class _Context:
    master = "local[2]"
    def __init__(self, checkpoint):
        self.checkpoint = checkpoint

    def getCheckpointDir(self):
        return self.checkpoint


class _Session:
    """A stand-in exposing only the settings the store reads."""

    def __init__(self, conf, checkpoint=None):
        self.conf = _Conf(conf)
        self.sparkContext = _Context(checkpoint)


def test_checkpoint_setting_wins():
    s = _Session({"spark.checkpoint.dir": "hdfs://shared/ckpt/", "spark.sql.warehouse.dir": "file:/wh"})
    assert shared_root(s) == "hdfs://shared/ckpt"


def test_context_checkpoint_folder_is_next():
    s = _Session({"spark.sql.warehouse.dir": "file:/wh"}, checkpoint="hdfs://shared/ckpt/uuid")
    assert shared_root(s) == "hdfs://shared/ckpt/uuid"


def test_warehouse_is_the_fallback():
    s = _Session({"spark.sql.warehouse.dir": "file:/wh/"})
    assert shared_root(s) == "file:/wh"


def test_a_cluster_needs_a_shared_folder():
    s = _Session({"spark.sql.warehouse.dir": "file:/wh/"})
    s.sparkContext.master = "spark://host:7077"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_root(s)


def test_each_run_gets_its_own_folder():
    s = _Session({"spark.checkpoint.dir": "/shared"})
    a, b = TableStore.fresh(s), TableStore.fresh(s)
    assert a.root != b.root and a.root.startswith("/shared/fundlake/")
    assert a.child("batch").path("nav") == f"{a.root}/batch/nav"
