"""Entry point for ``python -m rolemart`` and ``spark-submit``."""

import sys

from rolemart.cli import main

if __name__ == "__main__":
    sys.exit(main())
