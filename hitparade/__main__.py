"""Entry point for ``python -m hitparade`` and for ``spark-submit``."""

import sys

from hitparade.cli import main

sys.exit(main())
