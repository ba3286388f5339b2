"""Entry point for `python -m mainsight` and `spark-submit`."""

import sys

from mainsight.cli import main

if __name__ == "__main__":
    sys.exit(main())
