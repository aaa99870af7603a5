"""CLI entry point for ``python -m portcullis`` and ``spark-submit``."""

import sys

from portcullis.cli import main

if __name__ == "__main__":
    sys.exit(main())
