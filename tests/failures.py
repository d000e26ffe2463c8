"""Fault injection helpers that make a job fail on a specific write."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

from patronage.sources.tables import AppendTable


class Outage(Exception):
    """A simulated infrastructure failure, such as a lost node or a full disk."""


@contextmanager
def failing_write(table: AppendTable) -> Iterator[None]:
    """Patch ``table.append`` to raise ``Outage`` inside the ``with`` block."""
    with patch.object(table, "append", side_effect=Outage):
        yield
