"""Folder helpers never lose data: replaced content is kept, nothing is deleted."""

import os

import pytest

from lanewise import workspace
from lanewise.operators import tables


def _write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
        f.write(text)


def test_swap_in_keeps_old_content_aside(spark, tmp_path):
    target, staged = str(tmp_path / "table"), str(tmp_path / "staged")
    _write(target, "old.txt", "old")
    _write(staged, "new.txt", "new")
    kept = workspace.swap_in(spark, staged, target, aside=str(tmp_path / "aside" / "1"))
    assert os.listdir(target) == ["new.txt"]
    assert not os.path.exists(staged)
    assert open(os.path.join(kept.replace("file:", ""), "old.txt")).read() == "old"


def test_swap_in_without_a_target(spark, tmp_path):
    staged = str(tmp_path / "staged")
    _write(staged, "new.txt", "new")
    assert workspace.swap_in(spark, staged, str(tmp_path / "table")) == ""
    assert os.listdir(tmp_path / "table") == ["new.txt"]


def test_a_replacement_stopped_midway_is_finished_on_the_next_read(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "numbers")
    spark.range(10).write.parquet(path)

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        patched.setattr(workspace, "_rename", stop)
        with pytest.raises(KeyboardInterrupt):
            tables.rewrite_filtered(spark, path, "id < 3")
    assert not os.path.exists(path)
    assert tables.read_replaceable(spark, path).count() == 3
    assert tables.rewrite_filtered(spark, path, "id < 2").count() == 2


def test_set_aside_moves_instead_of_deleting(spark, tmp_path):
    batch = str(tmp_path / "out" / "batch_id=0")
    _write(batch, "part.parquet", "x")
    workspace.set_aside(spark, batch, str(tmp_path / "out" / "_abandoned"))
    assert not os.path.exists(batch)
    moved = os.listdir(tmp_path / "out" / "_abandoned")
    assert len(moved) == 1 and os.listdir(tmp_path / "out" / "_abandoned" / moved[0]) == ["part.parquet"]
    workspace.set_aside(spark, batch, str(tmp_path / "out" / "_abandoned"))  # nothing there: no-op


def test_shared_root_comes_from_the_session(spark):
    root = workspace.shared_root(spark)
    assert root and root.rstrip("/") == spark.sparkContext.getCheckpointDir().rstrip("/")
    assert workspace.new_run_dir(spark, "x").startswith(root + "/x-")
