"""Entry point for `python -m dwelltrace` and for `spark-submit`."""

import sys

from dwelltrace.cli import main

if __name__ == "__main__":
    sys.exit(main())
