"""CLI entry point for `python -m starstreak` and `spark-submit`."""

from starstreak.cli import main

if __name__ == "__main__":
    main()
