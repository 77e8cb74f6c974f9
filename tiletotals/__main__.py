"""CLI entry point for `python -m tiletotals` and spark-submit."""

import sys

from tiletotals.cli import main

if __name__ == "__main__":
    sys.exit(main())
