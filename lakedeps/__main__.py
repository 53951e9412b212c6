"""CLI entry point for ``python -m lakedeps`` and ``spark-submit``."""

from lakedeps.cli import main

if __name__ == "__main__":
    main()
