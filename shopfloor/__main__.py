"""``python -m shopfloor``: see ``shopfloor.cli``."""

import sys

from shopfloor.cli import main

sys.exit(main())
