"""CLI entry point for `python -m keelbook` and `spark-submit`."""

import sys

from keelbook.cli import main

if __name__ == "__main__":
    sys.exit(main())
