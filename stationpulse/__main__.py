import sys

from stationpulse.cli import main

sys.exit(main())
