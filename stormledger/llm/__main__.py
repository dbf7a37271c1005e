"""CLI entry point: ``python -m stormledger.llm <job> --data-dir <folder> [options]``."""

import sys

from stormledger.cli import main
from stormledger.llm import jobs

if __name__ == "__main__":
    sys.exit(main(areas=[jobs]))
