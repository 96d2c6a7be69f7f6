"""Entry point for `python -m platewise` and `spark-submit`."""

import sys

from platewise.cli import main

sys.exit(main())
