"""Entry point for ``python -m holdlake`` and ``spark-submit``."""

import sys

from holdlake.cli import main

if __name__ == "__main__":
    sys.exit(main())
