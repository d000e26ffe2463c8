"""Customer analytics on Apache Spark for a multi-country mail-order business."""

from patronage.settings import Bins, Settings, SourceRule

__all__ = ["Bins", "Settings", "SourceRule"]
__version__ = "0.1.0"
