"""Entry point for `python -m equisift` and `spark-submit`."""

import sys

from equisift.cli import main

if __name__ == "__main__":
    sys.exit(main())
