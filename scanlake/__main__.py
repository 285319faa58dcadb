"""Entry point for ``python -m scanlake`` and ``spark-submit``."""

import sys

from scanlake.cli import main

if __name__ == "__main__":
    sys.exit(main())
