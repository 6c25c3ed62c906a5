"""CLI entry point for ``python -m yieldmart`` and spark-submit."""

from yieldmart.cli import main

if __name__ == "__main__":
    main()
