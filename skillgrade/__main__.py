"""CLI entry point. Run ``python -m skillgrade``, or pass this file to spark-submit."""

import sys

from skillgrade.cli import main

if __name__ == "__main__":
    sys.exit(main())
