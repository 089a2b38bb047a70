"""CLI entry point for ``python -m tremorgrid`` and ``spark-submit``."""

from tremorgrid.cli import main

if __name__ == "__main__":
    main()
