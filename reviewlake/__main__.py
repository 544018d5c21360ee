"""CLI entry point for ``python -m reviewlake`` and ``spark-submit``."""

import sys

from reviewlake.cli import main

if __name__ == "__main__":
    sys.exit(main())
