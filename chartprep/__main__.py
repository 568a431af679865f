"""Entry point for ``python -m chartprep`` and ``spark-submit``."""

import sys

from chartprep.cli import main

sys.exit(main())
