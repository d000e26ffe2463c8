"""Entry point for ``python -m patronage``. This file can also be passed to ``spark-submit``."""

import sys

from patronage.cli import main

if __name__ == "__main__":
    sys.exit(main())
