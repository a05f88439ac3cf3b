"""Entry point for ``python -m lotledger`` and ``spark-submit``."""

import sys

from lotledger.cli import main

if __name__ == "__main__":
    sys.exit(main())
