"""CLI entry point for ``python -m gigledger`` and ``spark-submit``."""

from gigledger.cli import main

if __name__ == "__main__":
    main()
