import sys

from lanecast.cli import main

sys.exit(main())
