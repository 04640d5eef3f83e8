"""CLI entry point. Run ``python -m quietmerge`` or pass this file to ``spark-submit``."""

import sys

from quietmerge.cli import main

if __name__ == "__main__":
    sys.exit(main())
