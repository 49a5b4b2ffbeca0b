"""CLI entry point for ``python -m gridloom`` and ``spark-submit``."""

from gridloom.cli import main

if __name__ == "__main__":
    main()
