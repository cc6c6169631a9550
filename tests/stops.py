"""Fault injection helpers that simulate a cluster failure partway through a job."""

from contextlib import contextmanager
from unittest.mock import patch

import pytest

from stackmine.sources.folders import Folder


@contextmanager
def stopped_at(suffix, published=False):
    """Inject a failure at the folder whose path ends in ``suffix`` and assert that the block raises it.

    The failure occurs just before the folder is published, or just after if ``published`` is true.
    """
    original_publish = Folder.publish

    def raise_failure(*_):
        raise OSError("stopped for the test")

    def failing_publish(folder, write):
        if not folder.path.endswith(suffix):
            original_publish(folder, write)
        elif published:
            raise_failure(original_publish(folder, write))
        else:
            original_publish(folder, lambda path: raise_failure(write(path)))

    with patch.object(Folder, "publish", failing_publish), pytest.raises(
        Exception, match="stopped for the test"
    ):
        yield


def get_file_mtimes(folder):
    return {
        path: path.stat().st_mtime_ns for path in folder.rglob("*") if path.is_file()
    }
