"""Entry point for `python -m nightmart` and for spark-submit."""

import sys

from nightmart.cli import main

sys.exit(main())
