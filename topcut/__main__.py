"""CLI entry point for ``python -m topcut`` and ``spark-submit topcut/__main__.py``."""

import sys

from topcut.cli import main

sys.exit(main())
