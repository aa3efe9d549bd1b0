"""CLI entry point for `python -m tickscope` and spark-submit."""

from tickscope.cli import main

if __name__ == "__main__":
    main()
