"""Entry point for ``python -m smeltery``."""

import sys

from smeltery.cli import main

sys.exit(main())
