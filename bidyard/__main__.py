"""Run the command line with ``python -m bidyard`` or ``spark-submit``."""

import sys

from bidyard.cli import main

if __name__ == "__main__":
    sys.exit(main())
