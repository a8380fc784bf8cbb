"""CLI entry point for ``python -m churnledger`` and ``spark-submit``."""

import sys

from churnledger.cli import main

if __name__ == "__main__":
    sys.exit(main())
