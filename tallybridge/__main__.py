import sys

from tallybridge.cli import main

sys.exit(main())
