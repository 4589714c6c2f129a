"""Entry point for ``python -m orderloom``."""

from orderloom.cli import main

if __name__ == "__main__":
    main()
