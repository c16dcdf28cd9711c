"""CLI entry point. Run as ``python -m triplemill``, or pass this file to ``spark-submit``."""

import sys

from triplemill.cli import main

if __name__ == "__main__":
    sys.exit(main())
