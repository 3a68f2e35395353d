"""Entry point for ``python -m loamline``."""

import sys

from loamline.cli import main

if __name__ == "__main__":
    sys.exit(main())
