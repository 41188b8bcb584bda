"""CLI entry point for ``python -m tracemend`` and ``spark-submit``."""

from tracemend.cli import main

if __name__ == "__main__":
    main()
