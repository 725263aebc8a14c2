"""Entry point for ``python -m carbontally`` and for ``spark-submit``."""

import sys

from carbontally.cli import main

if __name__ == "__main__":
    sys.exit(main())
