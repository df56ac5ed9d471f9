"""Entry point for ``python -m tradelake`` and ``spark-submit``."""

import sys

from tradelake.cli import main

sys.exit(main())
