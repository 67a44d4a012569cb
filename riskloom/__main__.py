"""CLI entry point for ``python -m riskloom``."""

import sys

from riskloom.cli import main

sys.exit(main())
