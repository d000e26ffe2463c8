"""A persistent run journal that lets a later attempt resume an interrupted run."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import asdict, dataclass
from uuid import uuid4

from pyspark.sql import DataFrame

from patronage.paths import SharedPath
from patronage.settings import Settings
from patronage.sources.tables import read_table, replace_table


@dataclass(frozen=True)
class PublishedExport:
    """A journal entry for a published export, with its source row counts. ``rows`` names its output checkpoint."""

    country: str
    export: str
    attempt: int
    path: str
    rows: str
    source_rows: Mapping[str, int]


class RunJournal:
    """Reads and writes the run state under ``_runs/{run_id}`` in the output folder for a single attempt.

    An export is recorded only after it is published, and published only after it is fully written.
    If an attempt fails at any point, the next one reruns exactly the exports that have no journal entry.
    """

    def __init__(self, output_root: SharedPath, run_id: str) -> None:
        self._folder = output_root / "_runs" / run_id
        self.attempt = len((self._folder / "attempts").names()) + 1

    def settings(self, initial_settings: Settings) -> Settings:
        """Return the run's persisted settings, saving ``initial_settings`` if this is the first attempt."""
        path = self._folder / "settings.json"
        if not path.exists():
            path.write_bytes(initial_settings.to_json().encode())
        return Settings.from_json(path.read_bytes())

    def finished(self) -> list[PublishedExport]:
        """Return the exports published so far by any attempt."""
        folder = self._folder / "finished"
        return [
            PublishedExport(**json.loads((folder / name).read_bytes()))
            for name in folder.names()
        ]

    def keep(self, df: DataFrame) -> str:
        """Checkpoint a job's output so that later attempts can report on it, and return the checkpoint name."""
        marker_path = self._folder / "attempts" / str(self.attempt)
        checkpoint_name = uuid4().hex
        if not marker_path.exists():
            marker_path.write_bytes(b"")
        replace_table(df, self._folder / "rows" / checkpoint_name)
        return checkpoint_name

    def rows(self, checkpoint_name: str) -> DataFrame:
        """Read the job output saved under ``checkpoint_name``."""
        return read_table(self._folder / "rows" / checkpoint_name)

    def record(self, entry: PublishedExport) -> None:
        path = self._folder / "finished" / f"{entry.export}_{entry.country}.json"
        path.write_bytes(json.dumps(asdict(entry)).encode())
