"""Tests for reading small files from unreliable storage, using a fake filesystem with injected errors."""

import io
from collections import Counter

import pytest

from deskmill.sources.tree import read_texts


class FlakyStorage:
    """Fake filesystem that raises each path's configured errors, then returns the path as the file content."""

    def __init__(self, faults):
        self.faults, self.opened = faults, Counter()

    def open_input_stream(self, path, compression):
        self.opened[path] += 1
        if self.faults.get(path):
            raise self.faults[path].pop()
        return io.BytesIO(path.encode())

    def read(self, paths):
        return list(read_texts(self, paths, "strict", pauses=(0, 0)))


def test_retries_transient_errors_and_returns_none_for_unreadable_file():
    storage = FlakyStorage(
        {"slow": [TimeoutError()] * 2, "locked": [PermissionError()]}
    )
    assert storage.read(["slow", "locked", "fine"]) == ["slow", None, "fine"]
    assert storage.opened == {"slow": 3, "locked": 1, "fine": 1}


def test_task_fails_when_any_file_exhausts_retries():
    with pytest.raises(ConnectionError):
        FlakyStorage({"away": [ConnectionError()] * 9}).read(["fine", "away", "fine"])
