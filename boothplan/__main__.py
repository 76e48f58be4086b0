"""CLI entry point for ``python -m boothplan`` and ``spark-submit``."""

import sys

from boothplan.cli import main

if __name__ == "__main__":
    sys.exit(main())
