import sys

from bedcensus.cli import main

sys.exit(main())
