"""Entry point for ``python -m linkloom`` and for ``spark-submit``."""

import sys

from linkloom.cli.main import main

sys.exit(main())
