"""Persist small models as a single human-readable JSON file that can be diffed between runs."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass
from typing import Self

from patronage.paths import SharedPath
from patronage.sources.tables import replace_file


@dataclass(frozen=True)
class StoredModel:
    """Base class that serializes a dataclass of numbers, lists and mappings to and from JSON."""

    @classmethod
    def load(cls, path: SharedPath) -> Self:
        return cls(**json.loads(path.read_bytes()))

    def save(self, path: SharedPath) -> Self:
        """Save the model and return a reloaded copy, identical to what a later job would load."""
        replace_file(json.dumps(asdict(self), indent=2).encode(), path)
        return self.load(path)
