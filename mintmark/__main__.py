"""Entry point for ``python -m mintmark`` and ``spark-submit``."""

import sys

from mintmark.cli import main

if __name__ == "__main__":
    sys.exit(main())
