"""Session helpers: independent work run side by side, and the shared work folder."""

from __future__ import annotations

import threading

import pytest

from ledgerlake.session import fresh_dir, side_by_side, work_root


def test_side_by_side_returns_results_by_name():
    assert side_by_side({"a": lambda: 1, "b": lambda: "two"}) == {"a": 1, "b": "two"}


def test_side_by_side_raises_after_every_piece_ends():
    finished = threading.Event()

    def slow():
        finished.wait(timeout=5)
        return "done"

    def failing():
        finished.set()
        raise ValueError("broken write")

    with pytest.raises(ValueError, match="broken write"):
        side_by_side({"failing": failing, "slow": slow})
    assert finished.is_set()


def test_fresh_dirs_sit_under_the_checkpoint_folder(spark):
    root = work_root(spark)
    a, b = fresh_dir(spark, "report"), fresh_dir(spark, "report")
    assert a != b and a.startswith(root + "/report-") and b.startswith(root + "/report-")
