"""CLI entry point for ``python -m mailstrata`` and ``spark-submit``."""

from mailstrata.cli import main

if __name__ == "__main__":
    main()
