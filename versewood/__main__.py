"""CLI entry point for ``python -m versewood``."""

import sys

from versewood.cli import main

sys.exit(main())
