"""CLI entry point: ``python -m nutrilake --help``."""

from nutrilake.cli import main

if __name__ == "__main__":
    main()
