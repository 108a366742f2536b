"""Test doubles for observing executor POST requests and injecting job failures."""

import os
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from pathlib import Path
from unittest.mock import patch

import pytest

from caserelay.session import register_pickle_by_value
from caserelay.sources.files import SharedFolder

register_pickle_by_value(__name__)


@contextmanager
def stopped_at_commit(number: int = 1) -> Iterator[None]:
    """Inject a failure at the block's n-th commit, after its data is written but not published."""
    commit_counter = count(1)
    original_publish = SharedFolder.publish_text

    def publish_or_fail(folder: SharedFolder, name: str, text: str) -> bool:
        if next(commit_counter) == number:
            raise InterruptedError("stopped by the test")
        return original_publish(folder, name, text)

    with (
        patch.object(SharedFolder, "publish_text", publish_or_fail),
        pytest.raises(Exception, match="stopped by the test"),
    ):
        yield
