"""CLI entry point. Run ``python -m marketlake --help`` for usage."""

import sys

from marketlake.cli import main

sys.exit(main())
