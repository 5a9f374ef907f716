"""Corpus CLI entry point for ``python -m lodgeflow.llm`` and ``spark-submit``."""

from lodgeflow.llm.cli import main

if __name__ == "__main__":
    main()
