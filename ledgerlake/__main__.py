"""``python -m ledgerlake JOB SOURCE_DIR``: see ``ledgerlake.cli``."""

import sys

from ledgerlake.cli import main

sys.exit(main())
