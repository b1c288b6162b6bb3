from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from tastemesh.sources.folders import Folder
from tests.odd_tables import make_edge_case_tables
from tests.support import local_session, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return local_session(tmp_path_factory.mktemp("shared"))


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), **make_edge_case_tables())


@pytest.fixture
def stopped_before(monkeypatch):
    """Return a context manager that fails the job between writing and publishing a path with the given suffix."""
    original_publish = Folder.publish

    @contextmanager
    def inject_failure(path_suffix: str) -> Iterator[None]:
        def publish_or_fail(folder, name, write):
            def write_and_fail(path: str) -> None:
                write(path)
                raise RuntimeError("stopped by the test")

            return original_publish(
                folder,
                name,
                write_and_fail if folder.child(name).endswith(path_suffix) else write,
            )

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patch.setattr(Folder, "publish", publish_or_fail)
            yield

    return inject_failure
