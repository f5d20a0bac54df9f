"""CLI entry point for ``python -m tunemart`` and ``spark-submit``."""

from tunemart.cli import main

if __name__ == "__main__":
    main()
