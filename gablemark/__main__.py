"""Entry point for ``python -m gablemark`` and ``spark-submit``."""

import sys

from gablemark.cli import main

if __name__ == "__main__":
    sys.exit(main())
