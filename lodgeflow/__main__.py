"""CLI entry point for ``python -m lodgeflow`` and ``spark-submit``."""

from lodgeflow.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
