"""CLI entry point for `python -m deedhouse` and `spark-submit deedhouse/__main__.py`."""

import sys

from deedhouse.cli import main

sys.exit(main())
