"""Entry point for ``python -m commerce_lake`` and ``spark-submit``."""

import sys

from commerce_lake.cli import main

if __name__ == "__main__":
    sys.exit(main())
