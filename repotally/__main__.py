"""CLI entry point: ``python -m repotally --help``."""

from repotally.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
