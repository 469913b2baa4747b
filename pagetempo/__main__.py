"""Entry point for `python -m pagetempo` and for spark-submit."""

import sys

from pagetempo.cli import main

if __name__ == "__main__":
    sys.exit(main())
