import sys

from feira.cli import main

if __name__ == "__main__":
    sys.exit(main())
