import sys

from starkeep.cli import main

sys.exit(main())
