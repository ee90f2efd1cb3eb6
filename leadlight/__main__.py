"""CLI entry point for ``python -m leadlight`` and ``spark-submit``."""

from leadlight.cli import main

if __name__ == "__main__":
    main()
