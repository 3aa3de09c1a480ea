"""Commit markers and run folders under the shared folder."""

from __future__ import annotations

import os

import pytest

from recordsync import workspace


def test_markers_round_trip(spark, scratch):
    base = os.path.join(scratch, "markers")
    assert workspace.read_text(spark, f"{base}/a") is None
    assert workspace.list_names(spark, base) == []
    workspace.write_text(spark, f"{base}/a", "first")
    workspace.write_text(spark, f"{base}/b", "second\nline")
    assert workspace.read_text(spark, f"{base}/a") == "first"
    assert workspace.read_text(spark, f"{base}/b") == "second\nline"
    assert workspace.list_names(spark, base) == ["a", "b"]


def test_a_commit_marker_is_never_replaced(spark, scratch):
    path = os.path.join(scratch, "once")
    workspace.write_text(spark, path, "x")
    with pytest.raises(Exception):
        workspace.write_text(spark, path, "y")
    assert workspace.read_text(spark, path) == "x"
    assert [n for n in os.listdir(scratch) if n.endswith(".tmp")] == []


def test_run_folders_live_under_the_shared_folder(spark):
    root = workspace.shared_root(spark)
    a = workspace.run_dir(spark, "job")
    b = workspace.run_dir(spark, "job")
    assert a.startswith(root) and b.startswith(root) and a != b
    assert workspace.run_dir(spark, "job", "fixed") == workspace.run_dir(spark, "job", "fixed")
