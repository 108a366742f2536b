"""Entry point for ``python -m caserelay`` and ``spark-submit``."""

from caserelay.cli import main

if __name__ == "__main__":
    main()
