"""Scratch-folder rules of the session helpers."""

from __future__ import annotations

import os

import pytest

from eventlens.session import checkpoint_root


class _Conf:
    def get(self, key, default=None):
        return default


class _Context:
    def __init__(self, master):
        self.master = master
        self.set_to = None

    def getCheckpointDir(self):
        return self.set_to

    def setCheckpointDir(self, path):
        self.set_to = path


class _Session:
    # Made-up session without a checkpoint setting.
    def __init__(self, master):
        self.conf = _Conf()
        self.sparkContext = _Context(master)


def test_local_session_without_setting_gets_a_private_folder():
    session = _Session("local[2]")
    root = checkpoint_root(session)
    assert os.path.isdir(root) and session.sparkContext.set_to == root


def test_cluster_session_without_setting_fails():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_root(_Session("spark://master:7077"))


def test_session_setting_is_used(spark):
    assert checkpoint_root(spark).endswith(spark.conf.get("spark.checkpoint.dir").rstrip("/"))


def test_root_stays_the_same_without_a_setting():
    session = _Session("local[2]")
    assert checkpoint_root(session) == checkpoint_root(session)
