"""Entry point for ``python -m rosterfold`` and ``spark-submit``."""

import sys

from rosterfold.cli import main

sys.exit(main())
