"""CLI entry point for ``python -m priceloom`` and ``spark-submit``."""

import sys

from priceloom.cli import main

if __name__ == "__main__":
    sys.exit(main())
