"""Fault injection that fails a job after its files are written but before they are committed."""

from contextlib import contextmanager
from itertools import count

import pytest

from duebook.sources.versions import VersionedFolder


@contextmanager
def stopped_at_commit(number: int):
    """Inject a failure just before commit `number` (1-based) and assert that the block raises it."""
    commit_counter = count(1)
    original_new_version = VersionedFolder.new_version

    @contextmanager
    def failing_new_version(self, *args, **kwargs):
        with original_new_version(self, *args, **kwargs) as path:
            yield path
            if next(commit_counter) == number:
                raise RuntimeError("stopped on purpose")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped on purpose"
    ):
        patch.setattr(VersionedFolder, "new_version", failing_new_version)
        yield
