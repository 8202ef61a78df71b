"""Fault injection for simulating a job crash between writes."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

import pytest

from reviewtide.sources.tables import Table


@contextmanager
def stopped_after(name: str, writes: int = 1) -> Iterator[None]:
    """Inject a failure right after `writes` commits to the named table, and assert that the block raises it."""
    original_commit, versions = Table._commit, []

    def commit_then_fail(table: Table, *args, **kwargs) -> None:
        original_commit(table, *args, **kwargs)
        if table.folder.path.endswith(f"/{name}"):
            versions.append(table.version())
            if len(versions) == writes:
                raise RuntimeError("stopped for the test")

    with patch.object(Table, "_commit", commit_then_fail), pytest.raises(
        Exception, match="stopped for the test"
    ):
        yield
