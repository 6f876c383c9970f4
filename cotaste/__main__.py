"""Command-line entry point."""

import sys

from cotaste.cli import main

if __name__ == "__main__":
    sys.exit(main())
