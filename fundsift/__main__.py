"""CLI entry point for ``python -m fundsift`` and ``spark-submit``."""

from fundsift.cli import main

if __name__ == "__main__":
    main()
