"""Entry point for ``python -m tilestats`` and ``spark-submit``."""

from tilestats.cli import main

if __name__ == "__main__":
    main()
