import sys

from casemart.cli import main

sys.exit(main())
