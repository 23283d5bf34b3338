"""CLI entry point for ``python -m windvane`` and ``spark-submit``."""

from windvane.cli import main

if __name__ == "__main__":
    main()
