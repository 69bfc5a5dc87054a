"""CLI entry point for ``python -m tallylake`` and ``spark-submit``."""

from tallylake.cli import main

if __name__ == "__main__":
    main()
