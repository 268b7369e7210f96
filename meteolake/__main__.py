"""Entry point for ``python -m meteolake`` and ``spark-submit``."""

import sys

from meteolake.cli import main

if __name__ == "__main__":
    sys.exit(main())
