"""Fault injection for simulating a job crash at a specific write."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from fleetspark.sources.files import Folder


@contextmanager
def dying_at(path_part: str, after_write: bool = False) -> Iterator[None]:
    """Inject and expect a failure just before or after publishing to a path containing ``path_part``."""
    original_publish = Folder.publish

    def publish_or_fail(folder: Folder, staging_name: str, name: str) -> None:
        should_fail = path_part in folder / name
        if after_write or not should_fail:
            original_publish(folder, staging_name, name)
        if should_fail:
            raise OSError("the machine went down")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="machine went down"
    ):
        patch.setattr(Folder, "publish", publish_or_fail)
        yield
