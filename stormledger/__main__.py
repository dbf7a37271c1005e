import sys

from stormledger.cli import main

sys.exit(main())
