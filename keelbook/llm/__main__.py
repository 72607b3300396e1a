"""`python -m keelbook.llm`: the corpus jobs as commands."""

import sys

from keelbook.cli import main
from keelbook.llm import jobs

if __name__ == "__main__":
    sys.exit(main(modules=[jobs]))
