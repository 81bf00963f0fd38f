"""``python -m tillbook``: see ``tillbook.cli``."""

import sys

from tillbook.cli import main

sys.exit(main())
