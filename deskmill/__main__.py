"""CLI entry point. Run ``python -m deskmill`` or pass this file to spark-submit."""

import sys

from deskmill.cli import main

sys.exit(main())
