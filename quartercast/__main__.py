"""CLI entry point for ``python -m quartercast`` and ``spark-submit quartercast/__main__.py``."""

import sys

from quartercast.cli import main

sys.exit(main())
