"""Fault injection that fails a job after a table is written but before it is published."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

from civicmart.sources.warehouse import Draft


class Crash(Exception):
    """A simulated process crash."""


@contextmanager
def crash_before_publishing(table_name: str) -> Iterator[None]:
    original_publish = Draft.publish

    def publish_or_crash(draft: Draft, label: str | None = None) -> None:
        if draft.table.folder.path.endswith(f"/{table_name}"):
            raise Crash(table_name)
        original_publish(draft, label)

    with patch.object(Draft, "publish", publish_or_crash):
        yield
