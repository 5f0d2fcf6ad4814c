"""Entry point for running a job with ``python -m keelstream`` or ``spark-submit``."""

import sys

from keelstream.cli import main

if __name__ == "__main__":
    sys.exit(main())
